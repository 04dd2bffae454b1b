"""Data-quality checks, incidents and health reports for daily data feeds, on Apache Spark."""

__version__ = "0.1.0"
