"""Topics of binary key-value messages, backed by a Kafka cluster or a directory of Parquet files.

Both backends expose the ``MESSAGE_SCHEMA`` columns, so every job can run on either.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from hashlib import sha256
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    when,
    xxhash64,
)

from rollbook.folders import Folder, Loads, scan_options
from rollbook.operators.layout import cluster_by_key
from rollbook.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS
from rollbook.scratch import Scratch

PARTITIONS_PER_TOPIC = 5
# Source topic, partition and offset of a forwarded message.
ORIGIN_COLUMN_TYPES = {
    "origin_topic": "string",
    "origin_partition": "int",
    "origin_offset": "bigint",
}

_MESSAGES_PER_CORE = 1_000_000
# Spark sizes tasks by compressed bytes, which are tiny per message, but by default packs at most 32 files per task.
_MESSAGES_PER_FILE = 50_000
# Topic names may come from message data. Names that are not path-safe are stored as "+" followed by their digest.
_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9._-]{0,199}"


def partition_of_key(partitions: int = PARTITIONS_PER_TOPIC) -> Column:
    """Return a message's partition, based only on a hash of its key bytes."""
    return expr(f"CAST(pmod(xxhash64(msg_key), {partitions}) AS int)")


class Topics(Protocol):
    """Interface for a topic backend. Reads start at the earliest offset and include all topics by default."""

    spark: SparkSession

    def read(self, topics: Sequence[str] | None = None) -> DataFrame: ...

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame: ...

    def publish(self, messages_df: DataFrame, load_id: str) -> None:
        """Publish each row's ``msg_key`` and ``msg_value`` to its ``topic``."""


class FolderTopics:
    """Parquet-backed topics. Reads from any file or directory of messages and publishes to a directory.

    Each load is written exactly once to ``TOPIC/LOAD/``, and reads scan only the files of the requested topics.
    Forwarded messages record their origin and keep their partition and offset, preserving per-key ordering.
    Messages without an offset are partitioned by key and assigned offsets above all existing ones, in origin
    order if available. With ``partition_folders``, each partition is written to separate files sorted by
    offset, for consumers that read them sequentially.

    The ``partitions`` option sets the partition count. Others, such as ``maxBytesPerTrigger``, go to the file source.
    """

    _SCHEMA = ", ".join(
        [
            MESSAGE_SCHEMA,
            *(f"{name} {dtype}" for name, dtype in ORIGIN_COLUMN_TYPES.items()),
        ]
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, str] | None = None,
        partition_folders: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._partition_folders = partition_folders
        self._options = scan_options(spark, options)
        self._partitions = int(self._options.pop("partitions", PARTITIONS_PER_TOPIC))
        self._loads = Loads(
            self.folder, lambda topic, load_id: (self.folder / topic).create() / load_id
        )
        # Contains a single marker entry, named after the highest offset used by any load.
        self._last_offset = self.folder / "_last_offset"

    @classmethod
    def temporary(
        cls, spark: SparkSession, partition_folders: bool = False
    ) -> FolderTopics:
        """Create an empty topic store on shared storage, scoped to the lifetime of the application."""
        return cls(spark, Scratch(spark).path, partition_folders=partition_folders)

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        paths = [self.folder.path]
        if topic_dirs := self._own_folders(topics):
            paths = [
                (self.folder / name).path
                for name in topic_dirs
                if (self.folder / name).exists()
            ]
        return _filter_topics(
            self.spark.read.schema(self._SCHEMA)
            .options(**self._options)
            .parquet(*paths),
            topics,
        )

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        topic_dirs = self._own_folders(topics)
        path = (
            f"{self.folder.path}/{{{','.join(topic_dirs)}}}"
            if topic_dirs
            else self.folder.path
        )
        return _filter_topics(
            self.spark.readStream.schema(self._SCHEMA)
            .options(**self._options)
            .parquet(path),
            topics,
        )

    def publish(self, messages_df: DataFrame, load_id: str) -> None:
        def stage_load(staging_dir: Folder) -> None:
            [last_offset] = self._last_offset.names() or [
                (self._last_offset / self._scan_for_last_offset()).create().name
            ]
            with_offsets_df = (
                messages_df
                if "msg_offset" in messages_df.columns
                else self._placed(messages_df, int(last_offset) + 1)
            )
            df = with_offsets_df.selectExpr(
                *POSITION_COLUMNS,
                "msg_key",
                "msg_value",
                "current_timestamp() AS arrived_at",
                *ORIGIN_COLUMN_TYPES,
            )
            is_path_safe = col("topic").rlike(rf"\A{_SAFE_NAME_PATTERN}\z")
            hashed_name = concat(lit("+"), sha2("topic", 256))
            df = df.withColumn(
                Loads.PART, when(is_path_safe, col("topic")).otherwise(hashed_name)
            )
            partition_cols = [Loads.PART]
            df = df.observe(
                observation := Observation(),
                expr(f"greatest(max(msg_offset), {last_offset}L) AS last"),
            )
            if self._partition_folders:
                partition_cols.append("partition")
                df = df.withColumn(
                    "partition", col("partition_id")
                ).sortWithinPartitions(*partition_cols, "msg_offset")
            df.write.option("maxRecordsPerFile", _MESSAGES_PER_FILE).parquet(
                staging_dir.path, partitionBy=partition_cols
            )
            if (max_offset := str(observation.get["last"])) != last_offset:
                (self._last_offset / last_offset).rename(self._last_offset / max_offset)

        self._loads.apply(load_id, stage_load)

    def _scan_for_last_offset(self) -> str:
        """Scan for the highest offset. Needed only once, for a directory that was populated externally."""
        return (
            str(self.read().selectExpr("nvl(max(msg_offset), -1)").first()[0])
            if self.folder.names()
            else "-1"
        )

    def _own_folders(self, topics: Sequence[str] | None) -> list[str]:
        """Return the directory names of the given topics, or an empty list for an archive not partitioned by topic."""
        if (
            not topics
            or not self._loads.exist()
            or any(name.endswith(".parquet") for name in self.folder.names())
        ):
            return []
        return sorted(
            {
                (
                    t
                    if re.fullmatch(_SAFE_NAME_PATTERN, t)
                    else f"+{sha256(t.encode()).hexdigest()}"
                )
                for t in topics
            }
        )

    def _placed(self, messages_df: DataFrame, first_offset: int) -> DataFrame:
        self._loads.finish_all()
        if "origin_offset" in messages_df.columns:
            messages_df = cluster_by_key(messages_df, list(ORIGIN_COLUMN_TYPES))
        else:
            messages_df = messages_df.withColumns(
                {
                    name: lit(None).cast(dtype)
                    for name, dtype in ORIGIN_COLUMN_TYPES.items()
                }
            )
        offset = monotonically_increasing_id() + first_offset
        return messages_df.withColumns(
            {"partition_id": partition_of_key(self._partitions), "msg_offset": offset}
        )


class KafkaTopics:
    """Kafka-backed topics. Requires Spark's Kafka connector on the classpath.

    Kafka assigns offsets, and also partitions unless the ``partitions`` option sets a partition count. Delivery is
    at-least-once: a batch retried after a crash is republished, and downstream jobs treat its messages as replays
    that leave current state unchanged. Backlogs are split into batches that saturate the cluster but fit in its cache.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self._partitions = int(self._options.pop("partitions", 0))

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        return self.from_records(
            self.spark.read.format("kafka").options(**self.read_options(topics)).load()
        )

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        return self.from_records(
            self.spark.readStream.format("kafka")
            .options(**self.read_options(topics))
            .load()
        )

    def publish(self, messages_df: DataFrame, load_id: str) -> None:
        self.to_records(messages_df, self._partitions).write.format("kafka").options(
            **self._options
        ).save()

    def read_options(self, topics: Sequence[str] | None) -> dict[str, str]:
        subscription = (
            {"subscribePattern": "[^_].*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        batch_size = (
            max(self.spark.sparkContext.defaultParallelism, 8) * _MESSAGES_PER_CORE
        )
        return {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(batch_size),
            **subscription,
            **self._options,
        }

    @staticmethod
    def from_records(records_df: DataFrame) -> DataFrame:
        return records_df.selectExpr(
            "topic",
            "partition AS partition_id",
            "offset AS msg_offset",
            "key AS msg_key",
            "value AS msg_value",
            "timestamp AS arrived_at",
        )

    @staticmethod
    def to_records(messages_df: DataFrame, partitions: int = 0) -> DataFrame:
        """Convert messages to Kafka records.

        Brokers store records in send order, so all messages for a key are sent by one task, sorted by origin.
        """
        if sort_cols := [
            name
            for name in (*ORIGIN_COLUMN_TYPES, "msg_offset")
            if name in messages_df.columns
        ]:
            null_key_salt = when(isnull("msg_key"), xxhash64(*sort_cols))
            messages_df = messages_df.repartition(
                "topic", "msg_key", null_key_salt
            ).sortWithinPartitions(*sort_cols)
        partition_cols = (
            [partition_of_key(partitions).alias("partition")] if partitions else []
        )
        return messages_df.select(
            "topic",
            col("msg_key").alias("key"),
            col("msg_value").alias("value"),
            *partition_cols,
        )


def open_topics(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> Topics:
    """Return the Kafka backend for ``kafka://HOST:PORT[,HOST:PORT]``, or the Parquet backend for any other path."""
    if location.startswith("kafka://"):
        return KafkaTopics(spark, location.removeprefix("kafka://"), options)
    return FolderTopics(spark, location, options)


def route_to_topic(messages_df: DataFrame, topic: Column) -> DataFrame:
    """Set the destination topic, saving the source topic, partition and offset in the origin columns."""
    return messages_df.withColumns(
        {
            **{
                origin: col(name)
                for origin, name in zip(ORIGIN_COLUMN_TYPES, POSITION_COLUMNS)
            },
            "topic": topic,
        }
    )


def select_by_origin(published_df: DataFrame, *exprs: str) -> DataFrame:
    """Select SQL expressions from forwarded messages, along with their source topic, partition and offset."""
    return published_df.selectExpr(
        *(
            f"{origin} AS {name}"
            for origin, name in zip(ORIGIN_COLUMN_TYPES, POSITION_COLUMNS)
        ),
        *exprs,
    )


def _filter_topics(messages_df: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    return (
        messages_df
        if topics is None
        else messages_df.filter(col("topic").isin(list(topics)))
    )
