"""CDC message audits: topic health, ingestion outcomes, lost updates, schema drift and column changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, octet_length

from rollbook.cdc.envelopes import is_captured, parse_envelopes, with_typed_row
from rollbook.functions.calendar import utc_date
from rollbook.functions.expressions import evaluate_once, sql_literal, sql_literal_list
from rollbook.functions.json_values import all_children, json_type, may_contain_word
from rollbook.operators.ordered import OFFSET_BLOCK, VERSION_WINDOW, BlockedWindow
from rollbook.schemas import POSITION_COLUMNS, TABLES, SourceTable, all_columns
from rollbook.scratch import materialize

_PARTITION_KEYS = ["topic", "partition_id"]


def topic_health(messages: DataFrame) -> DataFrame:
    """Report volume, missing offsets, byte-identical replays and out-of-order events per topic partition.

    Replays are detected by SHA-256 digests of keys and values to avoid shuffling the raw payloads.
    """
    digests = (
        expr(f"unhex(sha2({column}, 256))") for column in ("msg_key", "msg_value")
    )
    digest_stats = messages.groupBy(*_PARTITION_KEYS, *digests).agg(
        count("*").alias("copies"),
        count("msg_value").alias("with_value"),
        F.sum(octet_length("msg_value")).alias("value_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    partition_stats = digest_stats.groupBy(_PARTITION_KEYS).agg(
        expr("sum(copies) AS messages"),
        expr("sum(copies - with_value) AS tombstones"),
        expr("coalesce(sum(value_bytes), 0) AS value_bytes"),
        expr("min(first_offset) AS first_offset"),
        expr("max(last_offset) AS last_offset"),
        expr(
            "max(last_offset) - min(first_offset) - (sum(copies) - 1) AS missing_offsets"
        ),
        expr("sum(greatest(with_value - 1, 0)) AS replays"),
    )
    event_times = materialize(
        parse_envelopes(messages)
        .filter("reason IS NULL")
        .select(*POSITION_COLUMNS, "ts_ms")
    )
    out_of_order = (
        BlockedWindow(_PARTITION_KEYS, ["msg_offset"], OFFSET_BLOCK)
        .preceding(event_times, "max", "ts_ms", "latest_before")
        .groupBy(_PARTITION_KEYS)
        .agg(expr("count_if(ts_ms < latest_before) AS out_of_order"))
    )
    return partition_stats.join(out_of_order, _PARTITION_KEYS, "left").fillna(
        {"out_of_order": 0}
    )


def message_outcomes(
    messages: DataFrame, tables: Sequence[SourceTable] = TABLES
) -> DataFrame:
    """Count messages by topic, arrival date and ``outcome`` to verify that ingestion accounts for every message.

    The outcome is 'change', 'tombstone', 'not_captured' or a dead-letter reason.
    """
    outcome_expr = f"""CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN {is_captured(messages.sparkSession, tables)} THEN IF(image_fits, 'change', 'bad_row')
        ELSE 'not_captured' END AS outcome"""
    classified = with_typed_row(parse_envelopes(messages), "image", tables).selectExpr(
        "topic", "arrived_at", outcome_expr
    )
    tombstones = messages.filter("msg_value IS NULL").selectExpr(
        "topic", "arrived_at", "'tombstone'"
    )
    by_day = classified.union(tombstones).groupBy(
        "topic", utc_date("arrived_at").alias("arrival_dt"), "outcome"
    )
    return by_day.agg(count("*").alias("messages"))


def lost_updates(
    messages: DataFrame, tables: Sequence[SourceTable] = TABLES
) -> DataFrame:
    """Find updates and deletes whose before image differs from the previous change's after image.

    A mismatch means a change was lost between ``lost_after`` and ``lost_before``. History tables cannot reveal this:
    they store no before images, and a missing update still leaves a valid sequence. Replays are deduplicated.
    """

    def build_struct_sql(prefix: str) -> str:
        return f"struct({', '.join(f'{prefix}_{name} AS {name}' for name in all_columns(tables))})"

    changes = (
        with_typed_row(
            with_typed_row(
                _parse_captured_envelopes(messages, tables), "image", tables
            ),
            "before",
            tables,
        )
        .filter("image_fits")
        .selectExpr(
            "*",
            "image_id AS id",
            "timestamp_millis(ts_ms) AS cdc_ts",
            f"CASE WHEN op = 'd' THEN {build_struct_sql('image')} WHEN op = 'u' AND before_fits THEN {build_struct_sql('before')} END AS found",
            f"IF(op = 'd', NULL, {build_struct_sql('image')}) AS made",
        )
        .groupBy("source_table", "id", "cdc_ts", "op", "found", "made")
        .agg(expr("min(struct(msg_offset, topic, partition_id)) AS sent"))
    )
    change_window = replace(
        VERSION_WINDOW, keys=["source_table", "id"], order=["cdc_ts", "sent"]
    )
    return (
        change_window.lag(changes, "struct(made, cdc_ts)", "previous")
        .filter("found != previous.made")
        .selectExpr(
            "*", "sent.*", "previous.cdc_ts AS lost_after", "cdc_ts AS lost_before"
        )
        .select(
            *POSITION_COLUMNS, "source_table", "id", "op", "lost_after", "lost_before"
        )
    )


def schema_drift(
    messages: DataFrame, tables: Sequence[SourceTable] = TABLES
) -> DataFrame:
    """Report the fields and JSON types in each table's row images, marking missing declared columns as 'absent'."""
    schema_cases = " ".join(
        f"WHEN {sql_literal(table.name)} THEN array({sql_literal_list(table.columns)})"
        for table in tables
    )
    envelopes = _parse_captured_envelopes(messages, tables)
    # arrays_zip pads with nulls, so missing declared columns appended after the image's fields get null content.
    field_names_expr = (
        "concat(map_keys(present), array_except(columns, map_keys(present)))"
    )
    return (
        evaluate_once(
            envelopes,
            present=all_children("image"),
            columns=f"CASE source_table {schema_cases} END",
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip({field_names_expr}, map_values(present))) AS (member, content)",
        )
        .selectExpr(
            "*",
            f"{json_type('content')} AS json_type",
            "array_contains(columns, member) AS declared",
        )
        .groupBy("source_table", "member", "json_type", "declared")
        .agg(
            count("*").alias("messages"),
            expr("timestamp_millis(min(ts_ms)) AS first_seen"),
            expr("timestamp_millis(max(ts_ms)) AS last_seen"),
        )
    )


def column_changes(
    messages: DataFrame, tables: Sequence[SourceTable] = TABLES
) -> DataFrame:
    """Return old and new values as strings for each declared column an update changed. Both images must be valid."""
    columns = all_columns(tables)
    candidates = messages.filter(may_contain_word("msg_value", "u"))
    updates = _parse_captured_envelopes(candidates, tables).filter("op = 'u'")
    typed_updates = with_typed_row(
        with_typed_row(updates, "image", tables), "before", tables
    )
    stack_args = ", ".join(
        f"'{name}', CAST(before_{name} AS string), CAST(image_{name} AS string)"
        for name in columns
    )
    return (
        typed_updates.filter("image_fits AND before_fits")
        .selectExpr(
            "*",
            f"stack({len(columns)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            *POSITION_COLUMNS,
            "column_name",
            "source_table",
            "image_id AS id",
            "timestamp_millis(ts_ms) AS changed_at",
            "old_value",
            "new_value",
        )
    )


def _parse_captured_envelopes(
    messages: DataFrame, tables: Sequence[SourceTable]
) -> DataFrame:
    return parse_envelopes(messages).filter(
        f"reason IS NULL AND {is_captured(messages.sparkSession, tables)}"
    )
