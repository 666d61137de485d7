"""Denormalize relational tables into nested documents with Apache Spark."""

__version__ = "0.1.0"
