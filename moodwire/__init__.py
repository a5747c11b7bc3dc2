"""Sentiment analytics for short social posts, on Spark tables and streams."""

__version__ = "0.1.0"
