"""Data sources and sinks: Parquet tables, JSON Lines and relational databases."""
