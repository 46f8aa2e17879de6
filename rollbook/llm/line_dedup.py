"""Deduplicate lines shared by many documents, using an incremental index.

The index is a set of runs: tables of line hashes with the same bucketing and sort order. Each new batch is anti-joined
against every run with a sort-merge join, which shuffles only the batch, and the remaining rows become a level 0 run.
When a level is full, its runs are compacted into one run at the next level, so the number of runs stays logarithmic in
the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from rollbook.folders import Folder
from rollbook.llm.columns import ascii_lower, bind
from rollbook.llm.joins import bloom_prefilter, join_findings
from rollbook.operators.joins import skew_join
from rollbook.scratch import Scratch, materialize

_RUN_SCHEMA = "line_hash binary, n_docs bigint, keeper bigint"
_LINES_PER_BUCKET = 4_000_000
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def hash_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return ``(doc_id, text_hash, line_no, line_hash)`` for normalized lines of at least ``min_chars`` code points.

    Lines are split on ``\\n`` and normalized by trimming ASCII whitespace and lowercasing A to Z. The line hash has
    128 bits, so accidental collisions are negligible even across trillions of lines.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    lines = texts.filter("doc_id IS NOT NULL").select(
        "*", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed = btrim("line", lit(_WHITE_SPACE))
    line_hash = unhex(md5(ascii_lower(trimmed))).alias("line_hash")
    return lines.filter(length(trimmed) >= min_chars).select(
        "doc_id", "text_hash", "line_no", line_hash
    )


class IndexRun(NamedTuple):
    """Metadata for a run that covers consecutive batches. The fields form its folder name."""

    first_batch: int
    last_batch: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return "-".join(map(str, self))


class LineIndex:
    """Tracks which normalized lines occur in at least ``least_docs`` documents, and the largest ``doc_id`` for each.

    All state is stored in the folder, so another session can resume from it. Each run is published with a single
    rename. Runs superseded by compaction are ignored, and the folder's owner is responsible for deleting them. A new
    index gets enough buckets for a total of ``expected_lines``, with at least one bucket per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        least_docs: int = 5,
        runs_per_level: int = 3,
        expected_lines: int = 0,
    ) -> None:
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self.spark = spark
        self.folder = Folder(spark, path).absolute()
        self.least_docs = least_docs
        self.runs_per_level = runs_per_level
        self._buckets = max(
            spark.sparkContext.defaultParallelism, expected_lines // _LINES_PER_BUCKET
        )

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        stored_runs = (
            IndexRun(*map(int, name.split("-"))) for name in self.folder.names()
        )
        active_runs: list[IndexRun] = []
        for run in sorted(stored_runs, key=lambda run: (run.first_batch, -run.level)):
            if not active_runs or run.first_batch > active_runs[-1].last_batch:
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index the :func:`hash_lines` output for new documents. Batch ids increase from 0; replays are idempotent."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last_batch:
            entries = lines.groupBy("line_hash").agg(
                count_distinct("doc_id").alias("n_docs"),
                F.max("doc_id").alias("keeper"),
            )
            # A known duplicate only needs a new entry if it now occurs in a document with a larger id.
            for run in runs:
                known = (
                    self._read(run)
                    .filter(col("n_docs") >= self.least_docs)
                    .hint("merge")
                )
                known = known.selectExpr(
                    "line_hash AS known_hash", "keeper AS known_keeper"
                )
                entries = entries.join(
                    known,
                    expr("line_hash = known_hash AND keeper <= known_keeper"),
                    "left_anti",
                )
            self._write(
                IndexRun(
                    batch_id, batch_id, 0, runs[0].buckets if runs else self._buckets
                ),
                entries,
            )
        self._compact()

    def repeated(self) -> DataFrame:
        """Return ``(line_hash, keeper)`` for lines in at least ``least_docs`` documents across all indexed batches."""
        return (
            self._merged(self.runs())
            .filter(col("n_docs") >= self.least_docs)
            .drop("n_docs")
        )

    def surplus(self, lines: DataFrame) -> DataFrame:
        """Return the line numbers to remove from each document, given the output of :func:`hash_lines`.

        These are the repeated lines that are retained in another document.
        """
        repeated = materialize(self.repeated())
        return (
            skew_join(
                bloom_prefilter(lines, repeated, "line_hash"), repeated, ["line_hash"]
            )
            .filter("doc_id != keeper")
            .groupBy("doc_id", "text_hash")
            .agg(collect_set("line_no").alias("line_numbers"))
        )

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs()[-self.runs_per_level :])
            == self.runs_per_level
        ):
            first, last = latest_runs[0], latest_runs[-1]
            if first.level != last.level:
                return
            self._write(
                IndexRun(
                    first.first_batch, last.last_batch, last.level + 1, last.buckets
                ),
                self._merged(latest_runs),
            )

    def _merged(self, runs: Sequence[IndexRun]) -> DataFrame:
        """Combine runs with sort-merge joins.

        Spark 4.1 treats a union of bucketed scans as bucketed, so aggregating a union would produce only partial sums.
        """

        def merge(newer: DataFrame, older: DataFrame) -> DataFrame:
            joined = newer.join(
                older.toDF("line_hash", "more_docs", "other_keeper").hint("merge"),
                "line_hash",
                "full",
            )
            return joined.selectExpr(
                "line_hash",
                "nvl(n_docs, 0) + nvl(more_docs, 0) AS n_docs",
                "greatest(keeper, other_keeper) AS keeper",
            )

        tables = [self._read(run) for run in reversed(runs)]
        return (
            reduce(merge, tables)
            if tables
            else self.spark.createDataFrame([], _RUN_SCHEMA)
        )

    def _write(self, run: IndexRun, entries: DataFrame) -> None:
        # Repartition by Spark's own bucket id so that each bucket is written by one task as a single file.
        bucket_id = pmod(F.hash("line_hash"), lit(run.buckets))
        writer = entries.repartition(bucket_id).write.bucketBy(run.buckets, "line_hash")
        with (
            self.folder / run.name
        ).publishing() as staging_dir, self._catalog_entry() as table:
            writer.sortBy("line_hash").saveAsTable(
                table, format="parquet", path=staging_dir.path
            )

    def _read(self, run: IndexRun) -> DataFrame:
        with self._catalog_entry() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION {{folder}}",
                folder=(self.folder / run.name).path,
            )
            return self.spark.table(table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. Data files and existing query plans remain valid after
        the table is dropped.
        """
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def remove_lines(
    docs: DataFrame, duplicate_lines: DataFrame, count_column: str | None = None
) -> DataFrame:
    """Remove the :meth:`LineIndex.surplus` lines from ``text``, recording their count in ``count_column`` if given."""

    def derive_columns(finding: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            line_numbers = array_except(
                sequence(lit(0), size(lines) - 1), finding["line_numbers"]
            )
            return array_join(
                transform(line_numbers, lambda line_no: lines[line_no]), "\n"
            )

        text = when(finding.isNull(), col("text")).otherwise(
            bind(split("text", "\n"), join_remaining_lines)
        )
        counts = (
            {count_column: coalesce(array_size(finding["line_numbers"]), lit(0))}
            if count_column
            else {}
        )
        return {"text": text, **counts}

    return join_findings(
        docs, duplicate_lines, derive_columns, text_hash=xxhash64("text")
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    least_docs: int = 5,
    batches: int = 4,
    count_column: str | None = None,
) -> DataFrame:
    """Remove lines shared by at least ``least_docs`` documents from all but the one with the largest ``doc_id``.

    Lines are normalized and loaded into a new :class:`LineIndex` in ``batches`` batches; the batch count does not
    affect the result. All rows are returned and only ``text`` is modified, becoming empty if no lines remain. Rows with
    a null text or id are unchanged. Rows with the same id count as one document but are rewritten independently.
    """
    with Scratch(docs.sparkSession) as scratch:
        lines = hash_lines(docs, min_chars).withColumn(
            "batch", pmod(xxhash64("doc_id"), lit(batches))
        )
        lines = scratch.materialize(lines.sortWithinPartitions("batch"))
        index = LineIndex(
            docs.sparkSession,
            (scratch / "index").path,
            least_docs,
            expected_lines=lines.count(),
        )
        for batch_id in range(batches):
            index.add(batch_id, lines.filter(col("batch") == batch_id))
        duplicate_lines = materialize(index.surplus(lines))
    return remove_lines(docs, duplicate_lines, count_column)
