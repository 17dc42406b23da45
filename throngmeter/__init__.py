"""Collect and analyse the activity of online communities over time, on Apache Spark."""

__version__ = "0.1.0"
