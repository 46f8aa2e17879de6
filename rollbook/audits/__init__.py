"""Data quality checks for source tables, CDC messages and the history tables derived from them."""
