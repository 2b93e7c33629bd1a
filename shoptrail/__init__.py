"""Clickstream analytics for web shops, built on PySpark DataFrames."""

__version__ = "0.1.0"
