"""Tests for seeding the history store from external history tables."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from rollbook.schemas import COURSE
from rollbook.sources.histories import HistoryStore
from tests.samples import make_course_history


def test_seed_range_partitions_large_history_by_key(spark, namespace, tasks_of):
    store = HistoryStore(namespace, [COURSE])
    tasks = tasks_of(lambda: store.seed({COURSE: make_course_history(spark, 600_000)}))
    assert max(task.rows_held for task in tasks) <= 500_000

    file_stats = (
        store.read(COURSE)
        .groupBy(input_file_name())
        .agg(F.min("id"), F.max("id"), F.count("*"))
        .collect()
    )
    key_ranges = sorted((min_id, max_id) for _, min_id, max_id, _ in file_stats)
    assert all(
        prev_range[1] < next_range[0] for prev_range, next_range in pairwise(key_ranges)
    )
    assert sum(count for *_, count in file_stats) == 600_000
