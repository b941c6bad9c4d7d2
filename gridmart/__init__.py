"""Dimensional warehousing and OLAP on Spark, built around motor-racing results."""

__version__ = "0.1.0"
