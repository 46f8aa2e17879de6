"""Tests for the corpus queries against reference SQL, and for each pipeline stage."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, size, split

import corpus_pipeline
from rollbook.llm import queries
from rollbook.llm.recipe import LANGUAGE_WEIGHTS
from rollbook.llm.tables import read_table
from rollbook.plain_sql import load_sql
from rollbook.scratch import materialize
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.llm.test_near_dedup import find_similar_pairs


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.repeated_line_report, queries.near_duplicates],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), sample_dir, load_sql(f"llm/{query.__name__}")
    )


def test_every_url_is_classified_and_rules_take_precedence(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir)
    assert_rows(verdicts.select("verdict").distinct(), [("allow",), ("block",)])
    rule_verdicts = verdicts.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_verdicts, sample_dir, load_sql("llm/url_rules"))


def test_every_conversation_is_formatted(spark, sample_dir):
    turns = read_table(spark, sample_dir, "conversations")
    assistant_turn_counts = turns.groupBy("conv_id").agg(
        count_if(col("role") == "assistant")
    )
    assert_rows(
        queries.formatted_chats(spark, sample_dir)
        .groupBy("conv_id")
        .agg(F.sum(size("loss_spans"))),
        assistant_turn_counts,
    )


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir):
    outputs = [read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], sample_dir)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    raw, filtered, trimmed, deduplicated, decontaminated, mixed = (
        dict(collect_rows(df, "doc_id", "nvl(text, '')")) for df in outputs
    )

    labels = dict(
        collect_rows(
            read_table(spark, sample_dir, "labels").dropna(), "doc_id", "quality"
        )
    )
    assert sum(
        (doc_id in filtered) == label for doc_id, label in labels.items()
    ) > 0.98 * len(labels)
    assert filtered.items() < raw.items()

    assert (
        trimmed.keys() == filtered.keys()
        and trimmed != filtered
        and outputs[2].filter("n_chars != length(text)").isEmpty()
    )
    assert deduplicated.items() < trimmed.items() and not find_similar_pairs(
        list(deduplicated.values())[:400], 5
    )

    benchmark_texts = [
        " ".join(text.split())
        for text, in collect_rows(read_table(spark, sample_dir, "benchmark"), "text")
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(map(" ".join(text.split()).__contains__, benchmark_texts))
    }
    assert (
        contaminated_ids
        and contaminated_ids <= deduplicated.keys() - decontaminated.keys()
        and len(deduplicated) - len(decontaminated) <= 1.2 * len(contaminated_ids)
    )

    token_counts = dict(
        collect_rows(
            outputs[-1].groupBy("domain").agg(F.sum(size(split("text", r"\s+"))))
        )
    )
    assert mixed.items() <= decontaminated.items()
    assert {
        lang: n / sum(token_counts.values()) for lang, n in token_counts.items()
    } == pytest.approx(LANGUAGE_WEIGHTS, abs=0.05)


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_failed_pipeline_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "corpus")
    spark.range(6).toDF("doc_id").write.parquet(f"{input_dir}/documents.parquet")

    def make_filter_stage(condition):
        return lambda spark, docs, data_dir: docs.filter(condition)

    failing_stage = make_filter_stage("assert_true(doc_id != 5) IS NULL")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id > 1")), ("second", failing_stage)],
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.run_with_checkpoints(spark, input_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage("doc_id < 4"))],
    )
    assert_rows(
        corpus_pipeline.run_with_checkpoints(spark, input_dir, output_dir)["second"],
        [(2,), (3,)],
    )
