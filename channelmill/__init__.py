"""Harvest, warehouse and analyse video-channel metadata on Apache Spark."""

__version__ = "0.1.0"
