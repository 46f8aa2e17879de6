"""Streaming ingestion of CSV exports from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.plans.csv_exchange import CsvWarehouse
from rollbook.sources.csv_files import scan_exports
from rollbook.streaming.batches import start_batches


def start_folder_load(
    landing_path: str, warehouse: CsvWarehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest each new CSV file under ``landing_path`` once. Files must be complete before they get their final name."""
    exports_df = scan_exports(
        warehouse.namespace.spark, landing_path, list(warehouse.tables), stream=True
    )
    checkpoint_path = warehouse.namespace.position("csv-folder")
    return start_batches(
        exports_df,
        checkpoint_path,
        lambda batch_df, _: warehouse.load_scanned(batch_df),
        trigger_interval,
    )


def start_line_load(
    lines_df: DataFrame, warehouse: CsvWarehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest archived files from a stream of numbered lines, which may be out of order or duplicated."""
    checkpoint_path = warehouse.namespace.position("csv-lines")
    return start_batches(
        lines_df,
        checkpoint_path,
        lambda batch_df, _: warehouse.load_lines(batch_df.distinct()),
        trigger_interval,
    )
