"""Parse, align, update and analyse daily market and sentiment time series on Spark."""

__version__ = "0.1.0"
