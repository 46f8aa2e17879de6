"""Temporary directories on the cluster's shared storage, for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollbook.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return spark.sparkContext.getCheckpointDir()


class Scratch(Folder):
    """A new temporary directory, deleted when its ``with`` block exits, or otherwise on application exit."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, f"{get_checkpoint_root(spark)}/rollbook_{uuid4().hex}")
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
        self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back to truncate lineage and give the planner an accurate size."""
        path = (self / uuid4().hex).path
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a result that must stay readable until the application exits; see :meth:`Scratch.materialize`."""
    return Scratch(rows.sparkSession).materialize(rows)
