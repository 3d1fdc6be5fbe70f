"""Data quality, ETL and reporting for a learning platform, on Apache Spark."""

__version__ = "0.1.0"
