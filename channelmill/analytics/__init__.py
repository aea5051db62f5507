"""Analytical queries and reports, implemented as DataFrame transformations."""
