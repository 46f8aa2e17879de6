"""Read corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following Parquet tables, including any extra columns:

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality, toxic; for a subset of the documents
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url, html
    - ``conversations``: conv_id, turn, role, text
    - ``embeddings``: vec_id, embedding
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
