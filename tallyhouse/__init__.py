"""Tallyhouse: loading, warehousing and analysis of talent-contest votes on Apache Spark."""

__version__ = "0.1.0"
