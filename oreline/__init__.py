"""Oreline: bronze, silver and gold sales tables on Apache Spark, with data quality checks and reports."""

__version__ = "0.1.0"
