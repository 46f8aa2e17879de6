"""Tests for the generic DataFrame operators against naive equivalents that do not scale."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from rollbook.operators.components import connected_components
from rollbook.operators.diff import diff_rows
from rollbook.operators.layout import cluster_by_key, parallelize_scan
from rollbook.operators.ordered import BlockedWindow
from rollbook.operators.versions import current_rows, get_rows_as_of
from rollbook.schemas import COURSE
from tests.compare import assert_rows, collect_rows
from tests.samples import make_df, make_history, moment


@pytest.mark.parametrize("block", ["place DIV 7", "place", "0"])
def test_blocked_window_matches_native_window(spark, block):
    rng = Random(1)
    rows = [
        (rng.choice("aaabc"), position, rng.choice([None, *range(9)]))
        for position in range(300)
    ]
    df = make_df(spark, "key string, place int, value int", [*rows, ("alone", 0, 1)])
    window = BlockedWindow(["key"], ["place"], block)
    over_prefix = "OVER (PARTITION BY key ORDER BY place"
    over_preceding = f"{over_prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    result_df = window.lead(window.lag(df, "value", "previous"), "value", "next")
    result_df = window.preceding(
        window.preceding(result_df, "sum", "value", "total"), "max", "value", "peak"
    )

    lag_lead_exprs = (f"lag(value) {over_prefix})", f"lead(value) {over_prefix})")
    assert_rows(
        result_df,
        df.selectExpr(
            "*",
            *lag_lead_exprs,
            f"coalesce(sum(value) {over_preceding}, 0)",
            f"max(value) {over_preceding}",
        ),
    )


def test_deleted_row_is_absent_until_recreated(spark):
    versions_df = make_history(
        spark,
        COURSE,
        [
            ("c", "2024-01-04", 1, "1", None),
            ("d", "2024-01-03", 9, "1", "second"),
            ("u", "2024-01-02", 8, "1", "second"),
            ("u", "2024-01-02", 7, "1", "lost the tie"),
            ("c", "2024-01-01", 6, "1", "first"),
        ],
    )
    assert_rows(
        get_rows_as_of(versions_df, moment("2024-01-02")), [("second",)], "name"
    )
    assert_rows(get_rows_as_of(versions_df, moment("2024-01-03")), [], "name")
    assert_rows(current_rows(versions_df), [(None,)], "name")


def test_diff_treats_nulls_as_equal_in_keys_and_values(spark):
    schema = "a int, b int, value string"
    old_df = make_df(spark, schema, [(1, None, None), (2, None, "x"), (3, 3, "gone")])
    new_df = make_df(
        spark, schema, [(1, None, None), (2, None, None), (None, None, None)]
    )
    assert_rows(
        diff_rows(old_df, new_df, ["a", "b"]),
        [(2, None, "u"), (3, 3, "d"), (None, None, "c")],
        "a",
        "b",
        "op",
    )


def test_cluster_by_key_splits_hot_key_across_partitions(spark):
    df = spark.range(40_000).selectExpr("IF(id % 2 = 0, 7, id) AS key", "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = collect_rows(
            cluster_by_key(df, ["key"], ["id"]).groupBy(spark_partition_id()).count(),
            "count",
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes) < (10_000,)


def test_parallelize_scan_shuffles_only_large_input_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    large_df = spark.range(10**6, numPartitions=cores)
    small_df = spark.range(100, numPartitions=1)
    assert (
        parallelize_scan(large_df, "id") is large_df
        and parallelize_scan(small_df, "id") is small_df
    )
    assert parallelize_scan(large_df.coalesce(1), "id").rdd.getNumPartitions() == min(
        8, cores
    )


def test_connected_components_handles_long_chain_star_and_separate_graphs(spark):
    chain_nodes = Random(2).sample(range(400), 400)
    chain_edges = [("g", a, b) for a, b in zip(chain_nodes, chain_nodes[1:])]
    star_edges = [("g", 1000, leaf) for leaf in range(1001, 1200)]
    other_edges = [("h", 0, 1000), ("h", 1000, 0), ("h", 1, 2), ("h", 9, 9)]
    edges_df = make_df(
        spark,
        "graph string, node bigint, neighbour bigint",
        chain_edges + star_edges + other_edges,
    )
    labels_df = connected_components(edges_df)
    components_df = (
        labels_df.groupBy("graph", "component")
        .agg(F.min("node"), count("*"))
        .drop("component")
    )
    assert_rows(
        components_df, [("g", 0, 400), ("g", 1000, 200), ("h", 0, 2), ("h", 1, 2)]
    )
