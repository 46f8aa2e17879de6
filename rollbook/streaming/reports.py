"""End-to-end CDC pipeline, from raw messages to the weekly report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.plans.live_report import LiveReport
from rollbook.plans.weekly import refresh_report
from rollbook.sources.histories import HistoryStore
from rollbook.sources.tables import Namespace
from rollbook.streaming.ingest import start_ingest


def ingest_and_refresh(
    messages_df: DataFrame,
    store: HistoryStore,
    report_namespace: Namespace,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the daily pipeline: ingest all available CDC messages, then refresh and return the report table."""
    start_ingest(messages_df, store).awaitTermination()
    return refresh_report(store.read_school(), report_namespace, run_time)


def start_live_report(
    messages_df: DataFrame,
    store: HistoryStore,
    report: LiveReport,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the ingestion query, updating the report before it starts and after each micro-batch."""
    report.catch_up(store)
    return start_ingest(
        messages_df, store, trigger_interval, after_batch=lambda: report.catch_up(store)
    )
