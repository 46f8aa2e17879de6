"""Completeness and timeliness audits for CDC history tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr

from rollbook.cdc.capture import net_changes
from rollbook.functions.calendar import month_start, utc_date
from rollbook.operators.layout import repartition_by_hash, estimate_task_count
from rollbook.operators.ordered import VERSION_WINDOW
from rollbook.operators.versions import first_by_key, row_number_sql
from rollbook.schemas import SourceTable

_CHANGE_DEDUP_KEYS = ["id", "block", "cdc_ts", "op", "content"]


def reconcile(history: DataFrame, source: DataFrame, table: SourceTable) -> DataFrame:
    """Compare a source table with its history's current rows and return the mismatched ids and columns."""
    status_expr = "CASE op WHEN 'c' THEN 'only_in_source' WHEN 'd' THEN 'only_in_history' ELSE 'differs' END AS status"
    mismatch_exprs = ", ".join(
        f"IF(before.{name} <=> after.{name}, NULL, '{name}')"
        for name in table.value_columns
    )
    diff_columns_expr = (
        f"IF(op = 'u', concat_ws(',', {mismatch_exprs}), NULL) AS differing_columns"
    )
    return net_changes(history, source, table).selectExpr(
        "id", status_expr, diff_columns_expr
    )


def find_sequence_anomalies(history: DataFrame, table: SourceTable) -> DataFrame:
    """Find duplicate versions ('replay') and invalid operation sequences that indicate a lost message.

    Invalid sequences are 'no_create' (an id starts with an update or delete), 'double_create' and 'after_delete'.
    A replay shares its original's timestamp, so one shuffle by time block finds both replays and predecessors.
    The history is counted first to choose enough partitions for every step that buffers rows in memory.
    """
    version_cols = ["id", "cdc_ts", "cdc_seq", "op"]
    num_partitions = estimate_task_count(history)
    versions = history.selectExpr(
        *version_cols,
        f"struct({', '.join(table.value_columns)}, source_table) AS content",
    )
    deduplicated = repartition_by_hash(
        versions, version_cols, num_partitions
    ).distinct()
    partitioned = repartition_by_hash(
        deduplicated.selectExpr("*", f"{VERSION_WINDOW.block} AS block"),
        ["id", "block"],
        num_partitions,
    )
    flagged = partitioned.selectExpr(
        *version_cols,
        "block",
        f"{row_number_sql(_CHANGE_DEDUP_KEYS, 'cdc_seq')} > 1 AS replay",
    )

    finding_expr = """CASE
        WHEN replay THEN 'replay'
        WHEN op IN ('u', 'd') AND previous_op IS NULL THEN 'no_create'
        WHEN op IN ('u', 'd') AND previous_op = 'd' THEN 'after_delete'
        WHEN op = 'c' AND previous_op != 'd' THEN 'double_create' END AS finding"""
    window = replace(
        VERSION_WINDOW, keys=["id", "replay"], block="block", tasks=num_partitions
    )
    return (
        window.lag(flagged, "op", "previous_op")
        .selectExpr(*version_cols, finding_expr)
        .filter("finding IS NOT NULL")
    )


def late_attendance_entries(attendance_history: DataFrame) -> DataFrame:
    """Summarize days from class to first attendance entry by class month, to show when monthly totals stabilize."""
    first_inserts = first_by_key(
        attendance_history.filter("op = 'c'"), ["id"], "cdc_ts, cdc_seq"
    )
    return (
        first_inserts.filter("attend_dt IS NOT NULL")
        .withColumn("delay", datediff(utc_date("cdc_ts"), "attend_dt"))
        .groupBy(month_start("attend_dt").alias("month_start"))
        .agg(
            count("*").alias("entries"),
            expr("count_if(delay > 0) AS late_entries"),
            expr("count_if(delay > 7) AS over_week"),
            F.max("delay").alias("max_delay"),
            expr("sum(delay) / count(*) AS mean_delay"),
        )
    )
