"""Shared fixtures for the Spark session, task metrics and sample datasets."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from rollbook.session import build_session
from rollbook.sources.tables import Namespace
from tests.awkward_data import EdgeCaseData

# The tests run many short jobs, for which the JVM's optimizing compiler costs more than it saves.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:MetaspaceSize=512m -Xms2g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    root = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.stream.error.file={root / 'derby.log'}",
        "spark.checkpoint.dir": str(root / "checkpoints"),
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return build_session("rollbook-tests", "local[*]", spark_conf)


@pytest.fixture
def namespace(spark: SparkSession) -> Namespace:
    return Namespace.temporary(spark)


class Task(NamedTuple):
    rows_scanned: int
    bytes_scanned: int
    rows_shuffled: int
    rows_written: int
    # Input plus shuffle-read rows if the task used execution memory (e.g. to sort or aggregate), otherwise 0.
    rows_held: int

    @classmethod
    def of(cls, metrics: dict) -> Task:
        input_metrics = metrics["Input Metrics"]
        shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
        return cls(
            input_metrics["Records Read"],
            input_metrics["Bytes Read"],
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
            metrics["Output Metrics"]["Records Written"],
            (
                input_metrics["Records Read"] + shuffle_rows_read
                if metrics["Peak Execution Memory"]
                else 0
            ),
        )


@pytest.fixture
def tasks_of(spark, tmp_path_factory) -> Callable[[Callable[[], object]], list[Task]]:
    """Return a function that runs a job and collects its task metrics from a dedicated event log."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def collect_task_metrics(job: Callable[[], object]) -> list[Task]:
        log_dir = tmp_path_factory.mktemp("events")
        listener_args = (
            "job",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            job()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "job").read_text().splitlines())
        return [
            Task.of(event["Task Metrics"])
            for event in events
            if "Task Metrics" in event
        ]

    return collect_task_metrics


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the realistic dataset named by ``TEST_DATA_SET`` under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01"))
    )


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate the edge-case dataset and return its path. Set ``TEST_SEED`` to vary the data."""
    return EdgeCaseData(int(os.environ.get("TEST_SEED", "1"))).write(
        tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the path for dataset-agnostic tests: edge-case data, or realistic data if ``TEST_DATA_SET`` is set."""
    return request.getfixturevalue(
        "sample_dir" if "TEST_DATA_SET" in os.environ else "awkward_dir"
    )
