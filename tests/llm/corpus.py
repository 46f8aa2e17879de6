"""Helpers for testing with small synthetic text corpora."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.samples import make_df

SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "ku",
    "la",
    "me",
    "ni",
    "po",
    "ru",
    "sa",
    "te",
    "vé",
    "wo",
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_work",
    "_word",
    "count",
    "words",
    "seed",
    "bucket",
    "line_numbers",
    "text_hash",
    "label",
    "component_id",
)


def random_text(rng: Random, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with random words."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", list(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS),
        "*",
        "named_struct('a', 1, 'b', 2) AS `x.y`",
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    assert result_df.columns[: len(CONFLICTING_COLUMNS)] == list(CONFLICTING_COLUMNS)
    assert result_df.selectExpr(
        *CONFLICTING_COLUMNS, "`x.y`.b"
    ).distinct().collect() == [(*["mine"] * len(CONFLICTING_COLUMNS), 2)]


def assert_native_plan(result_df: DataFrame) -> None:
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
