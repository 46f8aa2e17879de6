"""Partitioning and file layout helpers."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

_TASKS_PER_SPLIT = 8
_MIN_BYTES_PER_TASK = 128 * 1024
_ROWS_PER_TASK = 500_000


def estimate_task_count(scan: DataFrame) -> int | None:
    """Estimate the tasks needed to sort in memory, rounded up to a multiple of the core count. None if one suffices.

    Spark sizes tasks by compressed bytes, a poor proxy for memory use. Parquet row counts come from metadata alone.
    """
    min_tasks = ceil(scan.count() / _ROWS_PER_TASK)
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return ceil(min_tasks / num_cores) * num_cores if min_tasks > 1 else None


def repartition_by_hash(
    df: DataFrame, key: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Hash-partition by ``key``. If ``num_partitions`` is None, Spark chooses the partition count."""
    return (
        df.repartition(num_partitions, *key) if num_partitions else df.repartition(*key)
    )


def repartition_by_range(
    df: DataFrame, key: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Like :func:`repartition_by_hash`, but each partition holds a contiguous key range."""
    return (
        df.repartitionByRange(num_partitions, *key)
        if num_partitions
        else df.repartitionByRange(*key)
    )


def cluster_by_key(
    df: DataFrame, sort_key: Sequence[str], tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort rows so that Parquet statistics let readers skip most files.

    ``tie_breakers`` should make the sort order unique. A hot key can then be split across several files
    instead of landing in one task.
    """
    sort_columns = list(dict.fromkeys([*sort_key, *tie_breakers]))
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def parallelize_scan(
    scan: DataFrame, column: str, sizing_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan with too few splits to keep the cores busy, ahead of expensive per-row work.

    Compressed rows are much cheaper to read than to parse or encode. A large input has enough splits and is not
    shuffled. For a small one, the input size caps the number of tasks and therefore of output files. A stream
    cannot be measured, so for one over a fixed archive, pass a batch read of the archive as ``sizing_df``.
    """
    sizing_df = scan if sizing_df is None else sizing_df
    num_splits = sizing_df.rdd.getNumPartitions()
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        sizing_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    num_partitions = min(
        num_cores, num_splits * _TASKS_PER_SPLIT, size_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        scan.repartition(num_partitions, column)
        if num_partitions >= 2 * num_splits > 0
        else scan
    )


def rebalance_for_write(filtered_df: DataFrame) -> DataFrame:
    """Rebalance the output of a selective filter to avoid writing one small file per task."""
    return filtered_df.hint("rebalance")
