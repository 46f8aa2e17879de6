"""Micro-batch stream processing with idempotent writes.

These jobs do not use watermarks, because changes must be applied however late they arrive. Permanent state is
kept in tables rather than a state store, so it can be queried and is limited only by storage capacity.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.folders import Folder
from rollbook.operators.layout import parallelize_scan
from rollbook.sources.tables import Namespace

BatchHandler = Callable[[DataFrame, str], None]


def start_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: BatchHandler,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, load_id)`` per micro-batch and checkpoints to ``checkpoint_path``.

    Load IDs are stable across retries and unique across checkpoints.
    With a ``trigger_interval``, such as '30 seconds', the query runs until stopped; otherwise it stops once all
    available data is processed.
    """
    identity_dir = Folder(stream_df.sparkSession, checkpoint_path) / "identity"
    [stream_id] = identity_dir.names() or [(identity_dir / uuid4().hex).create().name]
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"{stream_id}-{batch_id}")
    ).start()


def start_message_job(
    messages_df: DataFrame,
    namespace: Namespace,
    job_name: str,
    handler: BatchHandler,
    trigger_interval: str | None = None,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a job that parses messages and, as each batch's final write, appends one load to a namespace.

    Batches whose load is already committed are skipped. ``after_batch`` runs even for skipped batches.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        if not namespace.loads.finish(load_id):
            handler(parallelize_scan(batch_df, "msg_offset"), load_id)
        if after_batch:
            after_batch()

    return start_batches(
        messages_df, namespace.position(job_name), process_batch, trigger_interval
    )


class LiveTable(ABC):
    """A table maintained incrementally from a stream of raw CDC messages. ``name`` also identifies its checkpoint."""

    name: str

    def __init__(self, namespace: Namespace) -> None:
        self.namespace = namespace

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Process one micro-batch and commit the result as a single load."""

    def start(
        self, messages_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_message_job(
            messages_df, self.namespace, self.name, self.apply, trigger_interval
        )

    def catch_up(self, messages_df: DataFrame) -> DataFrame:
        """Process all available messages, then stop and return the table."""
        self.start(messages_df).awaitTermination()
        return self.read()
