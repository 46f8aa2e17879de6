"""Change-data-capture ingestion and attendance analytics for a school database, on Apache Spark."""

__version__ = "0.1.0"
