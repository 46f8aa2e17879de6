"""Filter messages and route them to topics and partitions. Key and value bytes are never modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, regexp_replace, when

from rollbook.cdc.envelopes import is_captured
from rollbook.functions.expressions import evaluate_once, sql_literal
from rollbook.functions.json_values import json_string, member, with_parsed_json
from rollbook.operators.ordered import OFFSET_BLOCK, BlockedWindow
from rollbook.schemas import TABLES, SourceTable, default_schema
from rollbook.sources.topics import (
    PARTITIONS_PER_TOPIC,
    route_to_topic,
    partition_of_key,
)

# Default routing rule: map PREFIX.school_data.TABLE to TABLE.
ROUTE_PATTERN = "(.*).school_data.(.*)"
ROUTE_REPLACEMENT = "$2"


def filter_by_tables(
    messages: DataFrame, tables: Sequence[SourceTable] = TABLES
) -> DataFrame:
    """Filter messages to the given tables and add a ``source_table`` column.

    The table is read from the payload. Tombstones have none, so they are matched on the topic's
    ``.SCHEMA.TABLE`` suffix.
    """
    spark = messages.sparkSession
    table_identifiers = [
        {"schema": table.source_schema or default_schema(spark), "table": table.name}
        for table in tables
    ]

    def build_source_expr(field: str) -> str:
        names_by_suffix = {
            ".{schema}.{table}".format(**identifier): identifier[field]
            for identifier in table_identifiers
        }
        when_clauses = " ".join(
            f"WHEN endswith(topic, {sql_literal(suffix)}) THEN {sql_literal(name)}"
            for suffix, name in names_by_suffix.items()
        )
        return f"IF(msg_value IS NULL, CASE {when_clauses} END, {json_string(member('_value', f'source.{field}'))})"

    parsed = with_parsed_json(messages, _value="msg_value")
    with_source = evaluate_once(
        parsed,
        source_schema=build_source_expr("schema"),
        source_table=build_source_expr("table"),
    )
    return with_source.filter(is_captured(spark, tables)).select(
        *messages.columns, "source_table"
    )


def route(
    messages: DataFrame,
    pattern: str = ROUTE_PATTERN,
    replacement: str = ROUTE_REPLACEMENT,
) -> DataFrame:
    """Reroute messages whose topic name fully matches a Java regular expression. Others keep their topic."""
    return route_to_topic(
        messages, regexp_replace("topic", rf"(?s)\A(?:{pattern})\z", replacement)
    )


def repartition_by_key(
    messages: DataFrame, num_partitions: int = PARTITIONS_PER_TOPIC
) -> DataFrame:
    """Assign each message a partition by key and a consecutive zero-based offset, preserving per-key order.

    Messages with a null key are distributed evenly. A partition holds a fifth of its topic or more, so offsets
    are computed in blocks, and the output is range-partitioned so that many tasks can write it in parallel.
    """
    null_key_partition = expr(
        f"CAST(pmod(xxhash64(msg_offset), {num_partitions}) AS int)"
    )
    assigned = route_to_topic(messages, col("topic")).withColumn(
        "partition_id",
        when(isnull("msg_key"), null_key_partition).otherwise(
            partition_of_key(num_partitions)
        ),
    )
    origin_order_window = BlockedWindow(
        keys=["topic", "partition_id"],
        order=["origin_partition", "origin_offset"],
        block=f"struct(origin_partition, {OFFSET_BLOCK})",
    )
    with_new_offsets = origin_order_window.preceding(assigned, "sum", "1", "new_offset")
    renumbered = with_new_offsets.drop("msg_offset").withColumnRenamed(
        "new_offset", "msg_offset"
    )
    return renumbered.repartitionByRange("topic", "partition_id", "msg_offset")
