"""Connected components by randomised contraction.

Based on Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local contractions" (2018): every node
merges into the lowest-ranked node within two hops, using a new pseudo-random order per iteration. A star takes one
iteration, even a long chain takes only a logarithmic number, and the edge table never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from rollbook.operators.joins import skew_join
from rollbook.scratch import materialize

_JOINS_PER_PLAN = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``(graph, node, neighbour)`` edges as ``(graph, node, component)``.

    Each value of ``graph`` is an independent graph. A component is identified by one of its nodes. Nodes with
    only self-loops are excluded.
    """
    mappings: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges))
    while edges.count():
        mappings.append(materialize(_merge_targets(edges, seed=len(mappings))))
        for endpoint in ("node", "neighbour"):
            edges = _relabel_nodes(edges, endpoint, mappings[-1])
        edges = materialize(_normalize_edges(edges))

    # Later mappings are much smaller than earlier ones, so compose them in reverse order.
    labels = (
        mappings.pop()
        if mappings
        else edges.withColumnRenamed("neighbour", "component")
    )
    for join_count, mapping in enumerate(reversed(mappings), start=1):
        labels = _relabel_nodes(mapping, "component", labels)
        if join_count % _JOINS_PER_PLAN == 0:
            labels = materialize(labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("node != neighbour")
        .selectExpr(
            "graph",
            "least(node, neighbour) AS node",
            "greatest(node, neighbour) AS neighbour",
        )
        .distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_by_hash = expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS component")
    directed_edges = edges.selectExpr(
        "graph", "stack(2, node, neighbour, neighbour, node) AS (node, candidate)"
    )
    one_hop_candidates = directed_edges.selectExpr(
        "graph", "node", "explode(array(node, candidate)) AS candidate"
    )
    one_hop_targets = one_hop_candidates.groupBy("graph", "node").agg(min_by_hash)
    return (
        _relabel_nodes(directed_edges, "candidate", one_hop_targets)
        .groupBy("graph", "node")
        .agg(min_by_hash)
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target in ``mapping``, if any."""
    targets = mapping.selectExpr("graph", f"node AS {column}", "component AS _target")
    joined = skew_join(df, targets, ["graph", column], "left")
    return joined.withColumn(column, coalesce("_target", column)).select(df.columns)
