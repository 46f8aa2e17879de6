"""Classify URLs by explicit rules, falling back to link-based host reputation when no rule matches.

Trust propagates from trusted hosts along links (Gyongyi, Garcia-Molina and Pedersen, "Combating web spam with
TrustRank", 2004). Distrust propagates backwards from blocked hosts to the hosts that link to them. Both are
personalised PageRank, computed together with one join and one aggregation per iteration.

Distrust is divided by the target's in-degree, so the members of a large link farm receive almost none. Exposure also
propagates backwards, but is divided by the source's out-degree. It is the rank of the blocked hosts in the source's
own personalised PageRank, which does not depend on which other hosts link to them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    when,
)

from rollbook.llm.columns import (
    ascii_lower,
    temp_column_name,
    text_or_empty,
    with_derived,
)
from rollbook.operators.joins import skew_join
from rollbook.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST, _PATH = r"://([^/?#]*)", r"://[^/?#]*+([^?#]*)"
_LINKED_HOST_PATTERN = r"""<[aA]\s(?:[^<>]*?\s)?(?i:href)\s*+=\s*+["']?\s*+(?i:https?:)?//([^/?#"'\s<>]+)"""
_EXPOSURE = "exposure"
_STEPS_PER_PLAN = 5


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation. Each seed has a total mass of 1.

    By default, exposure reaches ``least_distrust`` once 40% of a host's outlinks point directly to blocked seeds,
    regardless of graph size. Fewer are enough if its other links reach blocked seeds indirectly.
    """

    damping: float = 0.85
    steps: int = 20
    least_distrust: float = 0.05


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add or replace the ``host`` and ``path`` parsed from ``url``, the longest matching ``rule`` and its ``verdict``.

    The host follows the first ``://``, with A to Z lowercased. A URL that is null or lacks ``://`` has an empty host
    and path. Among rules of equal length, the first listed wins. If none matches, ``rule`` and ``verdict`` are null.
    """

    def match_rules(url_parts: Column) -> dict[str, Column]:
        host, path = url_parts[0], url_parts[1]
        matches = [
            when(
                concat(lit("."), host).endswith(f".{rule.host}")
                & path.startswith(rule.path),
                lit([rule.host + rule.path, rule.verdict]),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        ]
        longest_match = coalesce(*matches, lit(None).cast("array<string>"))
        return {
            "host": host,
            "path": path,
            "rule": longest_match[0],
            "verdict": longest_match[1],
        }

    return with_derived(
        pages,
        array(_extract_host(), regexp_extract(text_or_empty("url"), _PATH, 1)),
        match_rules,
    )


def _extract_host() -> Column:
    return ascii_lower(regexp_extract(text_or_empty("url"), _HOST, 1))


def extract_hyperlinks(pages: DataFrame) -> DataFrame:
    """Return a ``(source, target)`` edge from each page's host to each host linked by an anchor in its ``html``."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    links = pages.select(
        _extract_host().alias("source"), explode(targets).alias("target")
    )
    return links.withColumn("target", ascii_lower(col("target")))


def parent_domain_links(hosts: DataFrame) -> DataFrame:
    """Return bidirectional links along each ``host``'s chain of parent domains, up to the second-level domain.

    A subdomain and its parent usually have the same owner, so they share reputation even if no page links them.
    """
    label_count = explode(sequence(lit(3), size(split("host", r"\.")))).alias("labels")
    # DNS names are limited to 253 characters, so a longer host has no parent domain.
    subdomains = hosts.filter(
        col("host").like("%.%.%") & (length("host") <= 253)
    ).select("host", label_count)
    return subdomains.selectExpr(
        "substring_index(host, '.', -labels) AS child",
        "substring_index(host, '.', 1 - labels) AS parent",
    ).selectExpr("stack(2, child, parent, parent, child) AS (source, target)")


def seed_hosts(rule_results: DataFrame, blocked_words: Sequence[str] = ()) -> DataFrame:
    """Return ``(host, seed)`` for each host in the output of :func:`apply_rules`.

    ``seed`` is ``block`` if the hostname contains one of ``blocked_words``, delimited by dots or hyphens. Otherwise it
    is the verdict that the rules assign to more than half of the host's pages, or null.
    """
    blocked_pattern = "|".join(map(re.escape, blocked_words))
    seed = when(
        lit(bool(blocked_words))
        & col("host").rlike(f"(^|[.-])({blocked_pattern})([.-]|$)"),
        BLOCK,
    )
    for verdict in (ALLOW, BLOCK):
        seed = seed.when(2 * count_if(col("verdict") == verdict) > count("*"), verdict)
    return rule_results.filter("host != ''").groupBy("host").agg(seed.alias("seed"))


def host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``(host, trust, distrust, verdict)`` for each ``(host, seed)`` and every host reachable from it.

    A seed keeps its verdict, and one listed with both verdicts is blocked. Any other host is blocked if its distrust
    or exposure is at least ``least_distrust`` and exceeds its trust. ``(source, target)`` links are deduplicated;
    self-links and links with a null or empty endpoint are ignored.
    """
    links = (
        links.filter("source != target AND source != '' AND target != ''")
        .select("source", "target")
        .distinct()
    )
    edges_expr = f"""stack(3,
        '{ALLOW}', source, target, source,
        '{BLOCK}', target, source, target,
        '{_EXPOSURE}', target, source, source
    ) AS (seed, host, onward, divider)"""
    edges = materialize(links.selectExpr(edges_expr))
    degree_keys = ["seed", "divider"]
    edges = materialize(
        skew_join(edges, edges.groupBy(degree_keys).count(), degree_keys).drop(
            "divider"
        )
    )
    seeds = materialize(seeds.select("seed", "host").dropna().distinct())

    exposure_seeds = seeds.filter(col("seed") == BLOCK).withColumn(
        "seed", lit(_EXPOSURE)
    )
    ranks = restart = seeds.union(exposure_seeds).withColumn(
        "rank", lit(1 - propagation.damping)
    )
    for step in range(1, propagation.steps + 1):
        contributions = skew_join(edges, ranks, ["seed", "host"]).select(
            "seed", "onward", propagation.damping * col("rank") / col("count")
        )
        ranks = (
            restart.union(contributions)
            .groupBy("seed", "host")
            .agg(F.sum("rank").alias("rank"))
        )
        if step % _STEPS_PER_PLAN == 0:
            ranks = materialize(ranks)

    scores = ranks.groupBy("host").agg(
        expr(f"sum(IF(seed = '{ALLOW}', rank, 0)) AS trust"),
        expr(f"sum(IF(seed = '{BLOCK}', rank, 0)) AS distrust"),
        expr(f"sum(IF(seed = '{_EXPOSURE}', rank, 0)) AS exposure"),
    )
    risk_score = greatest("distrust", "exposure")
    should_block = (risk_score >= propagation.least_distrust) & (
        risk_score > col("trust")
    )
    verdict = coalesce("seed", when(should_block, BLOCK).otherwise(ALLOW))
    seed_verdicts = seeds.groupBy("host").agg(F.max("seed").alias("seed"))
    return scores.join(seed_verdicts, "host", "left").select(
        "host", "trust", "distrust", verdict.alias("verdict")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = (),
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Run :func:`apply_rules`, add the host's ``trust`` and ``distrust``, and use its verdict if no rule matches.

    The graph combines :func:`extract_hyperlinks` and :func:`parent_domain_links` for all pages and is seeded by
    :func:`seed_hosts`. Hosts unreachable from any seed are allowed. All rows are preserved, including duplicates.
    """
    rule_results = apply_rules(pages, rules)
    seeds = materialize(seed_hosts(rule_results, blocked_words))
    reputation = host_reputation(
        extract_hyperlinks(pages).union(parent_domain_links(seeds)), seeds, propagation
    )

    temp_col = temp_column_name(rule_results)
    host_info = col(temp_col)
    hosts = materialize(reputation).select(struct("*").alias(temp_col))
    joined = rule_results.join(hosts, col("host") == host_info["host"], "left")
    scores = {
        score: coalesce(host_info[score], lit(0.0)) for score in ("trust", "distrust")
    }
    return joined.withColumns(
        {"verdict": coalesce("verdict", host_info["verdict"], lit(ALLOW)), **scores}
    ).drop(temp_col)
