"""Tests for line deduplication against a brute-force reference, and for the line index lifecycle."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from rollbook.llm.line_dedup import (
    LineIndex,
    drop_repeated_lines,
    hash_lines,
    remove_lines,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)

FOOTER = "This footer stands under a great many of the pages."


def brute_force(
    rows: list[tuple[int, str]], min_docs: int = 5
) -> list[tuple[int, str]]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    def should_keep(doc_id: int, line: str) -> bool:
        return (
            len(normalize(line)) < 40
            or len(doc_ids_by_line[normalize(line)]) < min_docs
            or doc_id == max(doc_ids_by_line[normalize(line)])
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    return [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(doc_id, line)),
        )
        for doc_id, text in rows
    ]


def corpus(seed: int, size: int) -> list[tuple[int, str]]:
    rng = Random(seed)
    lines = [random_text(rng, rng.randint(4, 9)) for _ in range(size)]
    lines += [
        FOOTER,
        f"\t{FOOTER.upper()}\x0b\r",
        f"\xa0{FOOTER}",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ] * (size // 20)
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 12))))
        for doc_id in range(size)
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_matches_brute_force_regardless_of_batch_count(spark, batches):
    rows = corpus(1, 150)
    assert brute_force(rows) != rows
    assert_rows(
        drop_repeated_lines(documents(spark, rows), batches=batches), brute_force(rows)
    )


def test_index_compacts_resumes_and_ignores_replayed_batches(spark, tmp_path):
    rows = corpus(2, 100)
    tables_before = spark.catalog.listTables()
    for batch_id in (0, 1, 2, 2, 3, 4, 0):
        index = LineIndex(spark, str(tmp_path / "my index"), runs_per_level=2)
        index.add(batch_id, hash_lines(documents(spark, rows[batch_id::5])))
    assert [run[:3] for run in index.runs()] == [(0, 3, 2), (4, 4, 0)]
    docs_df = documents(spark, rows)
    assert_rows(
        remove_lines(docs_df, index.surplus(hash_lines(docs_df))), brute_force(rows)
    )
    assert spark.catalog.listTables() == tables_before


def test_batch_skips_lines_already_resolved_by_existing_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), least_docs=2)
    assert index.repeated().count() == 0
    index.add(0, hash_lines(documents(spark, [(8, FOOTER), (9, FOOTER)])))
    index.add(1, hash_lines(documents(spark, [(1, f"{FOOTER}\n{'new ' * 12}")])))
    assert_rows(
        spark.read.parquet(str(tmp_path / index.runs()[-1].name)),
        [(1, 1)],
        "n_docs",
        "keeper",
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{FOOTER}\nshort\n" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (None, FOOTER),
        (3, FOOTER),
        (3, FOOTER),
        (3, f"a\n{FOOTER}"),
        (4, long_text),
        (5, FOOTER),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = drop_repeated_lines(
        docs_df, least_docs=3, batches=1, count_column="dropped"
    )
    expected = [
        (1, None, 0),
        (2, "", 0),
        (None, FOOTER, 0),
        (3, "", 1),
        (3, "", 1),
        (3, "a", 1),
        (5, FOOTER, 0),
    ]
    assert_rows(
        result_df,
        [*expected, (4, "short\n" * 50_000, 50_000)],
        "doc_id",
        "text",
        "dropped",
    )
    assert_conflicting_columns_preserved(result_df)
    assert_rows(
        drop_repeated_lines(docs_df, least_docs=4, batches=1), rows, "doc_id", "text"
    )
    assert drop_repeated_lines(docs_df.limit(0)).count() == 0
