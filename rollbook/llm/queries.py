"""Queries that run the corpus operators on the full tables in a data directory, using the project's settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from rollbook.llm import (
    chat,
    decontamination,
    line_dedup,
    near_dedup,
    pii,
    quality,
    recipe,
    secret_scan,
    top_k,
)
from rollbook.llm.columns import text_or_empty
from rollbook.llm.pii_candidates import KINDS
from rollbook.llm.pii_examples import generate_synthetic_examples
from rollbook.llm.shingles import Similarity
from rollbook.llm.tables import read_table
from rollbook.llm.url_filter import classify_urls


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all vectors, of each vector whose ID is divisible by 50."""
    vectors = top_k.quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_k.top_k_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts and a digest of those in a well-known format."""
    docs_with_spans = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(docs_with_spans, list(secret_scan.PATTERNS))


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often to sample each document so that each language's token share meets its target weight."""
    return recipe.build_language_plan(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped for appearing in at least five documents, and hash the remaining text."""
    texts = read_table(spark, data_dir, "documents").select(
        "doc_id", text_or_empty().alias("text")
    )
    with_line_counts = texts.withColumn(
        "n_lines", size(split("text", "\n")).cast("long")
    )
    return line_dedup.drop_repeated_lines(
        with_line_counts, count_column="n_dropped"
    ).select(
        "doc_id",
        "n_lines",
        col("n_dropped").cast("long"),
        sha2("text", 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and count the benchmark items they match."""
    docs = read_table(spark, data_dir, "documents")
    flagged = decontamination.flag_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "matched_words")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching URL rule, falling back to host reputation."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"),
        recipe.URL_RULES,
        recipe.BLOCKED_HOST_WORDS,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return near_dedup.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), Similarity(words=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the labels of the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, recipe.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest of the validated spans."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_spans = pii.find_personal_data(
        docs, pii.fit_span_model(generate_synthetic_examples(docs))
    )
    kinds = lit(list(KINDS))
    by_kind = transform(
        "spans",
        lambda span: struct(array_position(kinds, span["kind"]), span.alias("span")),
    )
    return _build_span_report(
        docs_with_spans.withColumn("spans", sort_array(by_kind)["span"]),
        ("email", "ip", "card", "phone"),
    )


def _build_span_report(
    docs_with_spans: DataFrame, counted_kinds: Sequence[str]
) -> DataFrame:
    def serialize(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    validated_spans = F.filter("spans", lambda span: span["sure"])
    digest = sha2(serialize(validated_spans), 256).alias("base_sha256")
    return docs_with_spans.select(
        "doc_id",
        *map(count_kind, counted_kinds),
        digest,
        serialize(col("spans")).alias("spans"),
    )
