"""Derive current and point-in-time table state from append-only CDC histories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.functions.calendar import as_utc, utc_date

IS_LIVE = "op != 'd'"
NEWEST_FIRST = "cdc_ts DESC, cdc_seq DESC"
# Offsets from different partitions can tie. Prefer a version without a topic (stored before the stream
# started), then the highest topic and partition. The result never depends on arrival order.
NEWEST_MESSAGE_FIRST = f"{NEWEST_FIRST}, topic DESC NULLS FIRST, partition_id DESC"


def row_number_sql(key: Sequence[str], order_by: str) -> str:
    """Build a SQL expression that numbers each key's rows from 1 in the given order."""
    return f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"


def first_by_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key in the given SQL order. Null keys are treated as equal.

    Spark plans this filter as a group limit on both sides of the shuffle. Each map task therefore emits at
    most one row per key, so a key with many versions does not skew its reducer.
    """
    return (
        df.selectExpr("*", f"{row_number_sql(key, order_by)} AS _rank")
        .filter("_rank = 1")
        .drop("_rank")
    )


def get_latest_versions(history: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Return the latest version per key, including deletes."""
    return first_by_key(
        history,
        key,
        NEWEST_MESSAGE_FIRST if "topic" in history.columns else NEWEST_FIRST,
    )


def current_rows(history: DataFrame) -> DataFrame:
    """Return the current rows. Deletes are filtered out last; otherwise earlier versions would reappear."""
    return get_latest_versions(history).filter(IS_LIVE)


def captured_before(history: DataFrame, timestamp: datetime) -> DataFrame:
    return history.filter(col("cdc_ts") < as_utc(timestamp))


def captured_since(history: DataFrame, timestamp: datetime) -> DataFrame:
    return history.filter(col("cdc_ts") >= as_utc(timestamp))


def get_rows_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the rows as of ``timestamp``, including changes captured at exactly that time."""
    return current_rows(history.filter(col("cdc_ts") <= as_utc(timestamp)))


def get_end_of_day_versions(history: DataFrame) -> DataFrame:
    """Return the latest version per id and UTC day (``change_dt``), limiting each id to one row per day."""
    return get_latest_versions(
        history.withColumn("change_dt", utc_date("cdc_ts")), ["id", "change_dt"]
    )
