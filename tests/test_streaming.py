"""Tests that streaming results are independent of input batching, message order and restarts."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from rollbook.plain_sql import load_sql
from rollbook.plans.live_report import LiveReport
from rollbook.sources.dataset import read_histories, read_sources
from rollbook.sources.histories import HistoryStore
from rollbook.sources.topics import FolderTopics
from rollbook.streaming.check_ins import EnrichedCheckIns
from rollbook.streaming.reports import start_live_report
from tests.compare import assert_matches_sql
from tests.samples import messages

StartJob = Callable[[DataFrame], StreamingQuery]


def deliver_message_batches(data_dir: str, output_dir: Path, num_batches: int):
    """Write the change messages in random order to ``num_batches`` files, yielding the index after each write."""
    change_messages = pq.read_table(f"{data_dir}/change_messages.parquet")
    shuffled_indices = Random(4).sample(
        range(len(change_messages)), len(change_messages)
    )
    output_dir.mkdir()
    for batch_index in range(num_batches):
        pq.write_table(
            change_messages.take(shuffled_indices[batch_index::num_batches]),
            output_dir / f"{batch_index}.parquet",
        )
        yield batch_index


@pytest.fixture
def run_roughly(
    spark, awkward_dir, tmp_path, monkeypatch
) -> Callable[[StartJob], None]:
    """Return a runner that feeds a job two batches. The second fails after writing, so Spark replays it on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(
        writer: DataStreamWriter, process_batch: Callable
    ) -> DataStreamWriter:
        def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_foreach_batch(writer, process_then_fail)

    def run_job(start_job: StartJob) -> None:
        topics = FolderTopics(spark, str(tmp_path / "topics"))
        for batch_index in deliver_message_batches(awkward_dir, tmp_path / "topics", 2):
            if batch_index:
                with monkeypatch.context() as patched, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patched.setattr(
                        DataStreamWriter, "foreachBatch", failing_foreach_batch
                    )
                    start_job(topics.stream()).awaitTermination()
            start_job(topics.stream()).awaitTermination()

    return run_job


def test_enriched_check_ins(spark, awkward_dir, namespace, run_roughly):
    job = EnrichedCheckIns(namespace, read_sources(spark, awkward_dir))
    run_roughly(job.start)
    assert_matches_sql(
        job.read(), awkward_dir, load_sql("streaming/stream_attendance_enrich")
    )


def test_live_report(spark, awkward_dir, namespace, run_roughly):
    store = HistoryStore(namespace)
    report = LiveReport(namespace)
    store.seed(read_histories(spark, awkward_dir).by_table())
    run_roughly(lambda stream_df: start_live_report(stream_df, store, report))
    assert_matches_sql(
        report.read(), awkward_dir, load_sql("streaming/weekly_report_after_changes")
    )
