"""Tests for URL rules, and for trust propagation against a dense PageRank reference. All hosts are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from rollbook.llm.recipe import URL_RULES
from rollbook.llm.url_filter import (
    PropagationConfig,
    UrlRule,
    apply_rules,
    host_reputation,
    extract_hyperlinks,
    classify_urls,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    with_conflicting_columns,
)
from tests.samples import make_df

PAGE_SCHEMA = "url string, html string"
SHORT_PROPAGATION = PropagationConfig(steps=3)


def make_page(host: str, *linked_hosts: str) -> tuple[str, str]:
    return f"https://{host}/", "".join(
        f'<a href="https://{target}/x">x</a>' for target in linked_hosts
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.com/en/a?b=/c#d",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, None),
        ("http://net/fr/?u=http://a.com/", "net", "/fr/", "net/fr/", "block"),
        ("http://É.org/a\nb", "É.org", "/a\nb", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    assert_rows(
        apply_rules(
            make_df(spark, "url string", [row[:1] for row in expected]), URL_RULES
        ),
        expected,
    )


def test_extracts_links_from_anchor_tags(spark):
    html = """<A class=x HREF='HTTP://One.test/a'> <a href=//two.test> <a href="/local"> <img src="http://no.test/">
        <a data-href="http://no.test/"> <a href="https://one.test?again">"""
    links = extract_hyperlinks(
        make_df(spark, PAGE_SCHEMA, [("http://me.test/", html)])
    ).distinct()
    assert_rows(links, [("me.test", "one.test"), ("me.test", "two.test")])


def test_trust_and_distrust_match_personalised_pagerank(spark):
    rng = Random(1)
    hosts = [f"h{i}" for i in range(30)]
    edges = [
        (rng.randrange(30), rng.choice([0, rng.randrange(30)])) for _ in range(150)
    ]
    seeds = [
        ("h1", "allow"),
        ("h2", "allow"),
        ("h2", "allow"),
        ("h3", "block"),
        ("h4", None),
    ]
    host_edges = [(hosts[source], hosts[target]) for source, target in edges] + [
        ("h1", None),
        ("", "h3"),
    ]
    graph = make_df(spark, "source string, target string", host_edges)
    reputation = host_reputation(
        graph, make_df(spark, "host string, seed string", seeds)
    )

    adjacency = np.zeros((30, 30))
    for source, target in edges:
        adjacency[source, target] = source != target
    for column, matrix, seed_ids in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [3]),
    ):
        ranks = restart = 0.15 * np.isin(np.arange(30), seed_ids)
        for _ in range(20):
            ranks = (
                restart + 0.85 * (ranks / np.maximum(matrix.sum(axis=1), 1)) @ matrix
            )
        scores = dict(collect_rows(reputation, "host", column))
        assert [scores.get(host, 0.0) for host in hosts] == pytest.approx(
            ranks.tolist()
        )


def test_unmatched_hosts_are_classified_by_link_graph(spark):
    pages = [
        make_page("library.test", "forum.test"),
        make_page("forum.test", "casino-win.test"),
        make_page("casino-win.test"),
        make_page("farm.test", "casino-win.test"),
        make_page("feeder.test", "farm.test"),
        make_page("loner.test"),
    ]
    classified = classify_urls(
        make_df(spark, PAGE_SCHEMA, pages),
        [UrlRule("allow", "library.test")],
        ["casino"],
        SHORT_PROPAGATION,
    )
    assert_rows(
        classified.filter("verdict = 'block'"),
        [("casino-win.test",), ("farm.test",), ("feeder.test",)],
        "host",
    )
    assert_native_plan(classified)


def test_blocks_link_farms_regardless_of_size(spark):
    blocked, allowed, rules = [], [], []
    for size in (2, 3, 1000):
        casino_host, farm_hosts = f"casino-{size}.test", [
            f"farm{i}-of-{size}.test" for i in range(size)
        ]
        blocked += [
            make_page(casino_host),
            *(make_page(host, casino_host) for host in farm_hosts),
            make_page(f"feeder-{size}.test", farm_hosts[0]),
        ]
    other_hosts = [f"other{i}.test" for i in range(9)]
    allowed.append(make_page("portal.test", casino_host, *other_hosts))
    allowed.append(make_page("forum.test", casino_host))
    # The forum receives all of a seed's propagated trust and is allowed. A farm host receiving a tenth is still blocked.
    for trusted_host, linked_hosts in {
        "library.test": ["forum.test"],
        "index.test": [farm_hosts[1], *other_hosts],
    }.items():
        allowed.append(make_page(trusted_host, *linked_hosts))
        rules.append(UrlRule("allow", trusted_host))

    classified = classify_urls(
        make_df(spark, PAGE_SCHEMA, blocked + allowed),
        rules,
        ["casino"],
        SHORT_PROPAGATION,
    )
    expected = [(url, "block") for url, _ in blocked] + [
        (url, "allow") for url, _ in allowed
    ]
    assert_rows(classified, expected, "url", "verdict")


def test_handles_edge_case_rows(spark):
    long_html = "<a " * 200_000 + make_page("", "spam.test")[1]
    rows = [
        (None, None),
        ("", long_html),
        *[make_page("spam.test")] * 2,
        ("http://a.test/", long_html),
        make_page("x." * 100_000 + "test"),
    ]
    pages = with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows)).selectExpr(
        "*", "1 AS host", "2 AS verdict", "3 AS source"
    )
    classified = classify_urls(pages, [], ["spam"], SHORT_PROPAGATION)
    expected = [
        (0, "allow"),
        (0, "allow"),
        (9, "block"),
        (9, "block"),
        (6, "block"),
        (200_004, "allow"),
    ]
    assert_rows(classified, expected, "length(host)", "verdict")
    assert_conflicting_columns_preserved(classified)
    assert (
        classify_urls(pages.limit(0), URL_RULES, propagation=SHORT_PROPAGATION).count()
        == 0
    )
