"""Tests for file-backed topics, Kafka producer records and Kafka read options."""

from __future__ import annotations

from pyspark.sql.functions import input_file_name, lit, spark_partition_id

from rollbook.sources.topics import (
    FolderTopics,
    KafkaTopics,
    route_to_topic,
    open_topics,
)
from tests.compare import assert_rows, collect_rows
from tests.samples import make_df, messages

NEW_MESSAGE_SCHEMA = "topic string, msg_key binary, msg_value binary"


def test_each_topic_has_own_directory_and_reads_scan_only_requested_topics(
    spark, tmp_path
):
    names = [
        "課程",
        "学生",
        "a/b",
        "a-b",
        "a%2Fb",
        "{a,b}",
        "",
        "_hidden",
        "..",
        "x" * 300 + "1",
        "x" * 300 + "2",
    ]
    topics = FolderTopics.temporary(spark)
    topics.publish(
        make_df(spark, NEW_MESSAGE_SCHEMA, [(name, b"k", b"v") for name in names]),
        "first",
    )
    assert len(topics.folder.names()) == len(names)
    for name in names:
        assert len(topics.read([name]).inputFiles()) == 1
    assert_rows(topics.read(names), zip(names), "topic")
    assert topics.read(["absent"]).count() == 0

    writer = (
        topics.stream(["学生", "a-b", "absent"])
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    (tmp_path / "broken").write_text("not Parquet")
    spark.read.text(str(tmp_path / "broken")).write.text(
        (topics.folder / "other" / "load").path
    )
    query = writer.start(checkpointLocation=str(tmp_path / "position"))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2


def test_offsets_continue_from_previous_load_without_reading_messages(
    spark, tmp_path, monkeypatch
):
    messages_df = make_df(
        spark, NEW_MESSAGE_SCHEMA, [("t", str(key).encode(), None) for key in range(50)]
    )
    with monkeypatch.context() as patched:
        patched.delattr(FolderTopics, "read")
        for load_id, batch_df in enumerate(
            [messages_df, messages_df.limit(0), messages_df]
        ):
            topics = FolderTopics(spark, str(tmp_path), {"partitions": "3"})
            topics.publish(
                batch_df.withColumn("msg_value", lit(bytes([load_id]))), str(load_id)
            )
    stored_rows = sorted(
        collect_rows(topics.read(), "msg_offset", "msg_value", "partition_id")
    )
    assert [value for _, value, _ in stored_rows] == [b"\0"] * 50 + [b"\2"] * 50
    assert {partition for _, _, partition in stored_rows} == {0, 1, 2}


def test_kafka_records_are_partitioned_by_key_and_preserve_order(spark):
    messages_df = messages(
        spark,
        [(str(offset % 7).encode(), str(offset).encode()) for offset in range(300)],
    )
    records_df = KafkaTopics.to_records(
        route_to_topic(messages_df.repartition(6, "msg_offset"), lit("out")),
        partitions=3,
    )
    positions_by_key = {}
    for key, *position in collect_rows(
        records_df, "key", "spark_partition_id()", "partition", "int(string(value))"
    ):
        positions_by_key.setdefault(key, []).append(position)
    assert all(
        positions == sorted(positions) and positions[0][:2] == positions[-1][:2]
        for positions in positions_by_key.values()
    )


def test_kafka_reads_limit_offsets_per_trigger(spark):
    assert (
        int(
            open_topics(spark, "kafka://broker.invalid:9092").read_options(None)[
                "maxOffsetsPerTrigger"
            ]
        )
        > 0
    )


def test_highly_compressible_messages_are_read_by_multiple_tasks(spark):
    messages_df = spark.range(120_000, numPartitions=1).selectExpr(
        "'t' AS topic", "X'00' AS msg_key", "X'01' AS msg_value"
    )
    topics = FolderTopics.temporary(spark)
    topics.publish(messages_df, "backlog")
    counts_by_file_df = topics.read().groupBy(input_file_name()).count()
    assert_rows(counts_by_file_df, [(50_000,), (50_000,), (20_000,)], "count")
    assert topics.read().select(spark_partition_id()).distinct().count() > 1
    assert topics.read().select("msg_offset").distinct().count() == 120_000
