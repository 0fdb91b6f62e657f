"""Retail sales and in-store device analytics on Apache Spark."""

__version__ = "0.1.0"
