"""Data sources and sinks: Parquet tables, topics, CSV files and the source database."""
