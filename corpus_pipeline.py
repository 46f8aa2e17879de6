"""Five-stage pipeline that builds a training corpus from raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory containing the labels and
benchmark tables. All stages except the last preserve the input columns.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage writes one table to the output directory; the last is the corpus. Rerun to resume an interrupted job.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rollbook.folders import Folder
from rollbook.llm import recipe
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.line_dedup import drop_repeated_lines
from rollbook.llm.mixing import sample_mixture
from rollbook.llm.near_dedup import drop_near_duplicates
from rollbook.llm.quality import filter_by_quality
from rollbook.llm.tables import read_table
from rollbook.scratch import materialize
from rollbook.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop the documents it rejects."""
    return filter_by_quality(
        docs, recipe.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that appear in at least five documents and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target mixture weights, adding ``domain``, ``rate`` and ``copy_no``."""
    return sample_mixture(
        docs, recipe.build_language_plan(docs, read_table(spark, sf_dir, "labels"))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but checkpoint each stage to ``output_dir/STAGE`` and return the results by stage name.

    A checkpoint is published only after it is fully written. Stages with an existing checkpoint are skipped.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        checkpoint_dir = Folder(spark, output_dir) / name
        if not checkpoint_dir.exists():
            with checkpoint_dir.publishing() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
        docs = results[name] = spark.read.parquet(checkpoint_dir.path)
    return results


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Build a training corpus from the documents of a data folder."
    )
    parser.add_argument("data_folder")
    parser.add_argument(
        "output_folder", help="new, or that of a stopped run over the same data"
    )
    arguments = parser.parse_args()
    tables = run_with_checkpoints(
        build_session("corpus-pipeline"), arguments.data_folder, arguments.output_folder
    )
    for stage_name, table in tables.items():
        print(f"{stage_name}: {table.count()} rows")
