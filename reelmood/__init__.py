"""Sentiment analysis of film reviews on Apache Spark."""

# Part of every cache key: bump it whenever cleaning or feature logic changes.
__version__ = "0.1.0"
