"""Erase former students from the append-only histories, including old versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, lit

from rollbook.operators.joins import skew_join
from rollbook.operators.versions import current_rows, get_latest_versions
from rollbook.plans.history_upkeep import compact_versions
from rollbook.schemas import ATTENDANCE, ENROLLMENT
from rollbook.scratch import Scratch
from rollbook.sources.histories import HistoryStore
from rollbook.sources.tables import Namespace, Table

# Tables that reference students, mapped to the date column that records student activity.
ACTIVITY_DATE_COLUMNS = {ENROLLMENT: "enroll_dt", ATTENDANCE: "attend_dt"}


def erasure_log(namespace: Namespace) -> Table:
    """Return the audit table of removed version counts per erasure and table. It holds no student identifiers."""
    return Table(
        namespace,
        "erasure_log",
        "cut_off date, source_table string, removed_versions bigint",
    )


def get_active_students(store: HistoryStore, cut_off: date) -> DataFrame:
    """Return the students with a current enrollment or check-in on or after the cut-off."""
    enrolled, attended = (
        current_rows(store.read(table))
        .filter(col(date_column) >= cut_off)
        .select("student_id")
        for table, date_column in ACTIVITY_DATE_COLUMNS.items()
    )
    return enrolled.union(attended).distinct()


def with_erased_flag(history: DataFrame, active_students: DataFrame) -> DataFrame:
    """Add ``erased``, true if the version or the latest version of its id references an inactive student.

    Erasing only the latest version of an id would make an older one current again.
    """

    def flag_inactive(versions: DataFrame) -> DataFrame:
        joined = skew_join(
            versions,
            active_students.selectExpr("*", "true AS stays"),
            ["student_id"],
            "left",
        )
        return joined.selectExpr(
            *versions.columns, "student_id IS NOT NULL AND stays IS NULL AS erased"
        )

    erased_ids = (
        flag_inactive(get_latest_versions(history))
        .filter("erased")
        .selectExpr("id", "true AS lost")
    )
    flagged = skew_join(flag_inactive(history), erased_ids, ["id"], "left")
    return flagged.selectExpr(*history.columns, "erased OR lost IS TRUE AS erased")


def erase_former_students(store: HistoryStore, cut_off: date) -> list[str]:
    """Rewrite both histories without students inactive since the cut-off, and log the removed version counts.

    The set of active students does not depend on erased rows, so a run interrupted between tables is safe to retry.
    Returns the folders written by earlier runs that may still contain erased versions. The erasure is complete
    once their owner has deleted them.
    """
    log = erasure_log(store.namespace)
    with Scratch(store.namespace.spark) as scratch:
        active_students = scratch.materialize(get_active_students(store, cut_off))
        for table in ACTIVITY_DATE_COLUMNS:
            _erase(store.histories[table], table.name, active_students, cut_off, log)
    return [
        folder
        for table in ACTIVITY_DATE_COLUMNS
        for folder in store.histories[table].remove_superseded()
    ]


def _erase(
    history: Table,
    source_table: str,
    active_students: DataFrame,
    cut_off: date,
    log: Table,
) -> None:
    """Flag each version once, and count the erased versions as the rewrite drops them.

    The count is observed after the last shuffle, where Spark counts each task once even if it is retried.
    It is logged under the revision it describes, so rerunning after an interruption does not duplicate the entry.
    """
    revision = history.revision()
    observation = Observation()

    def drop_erased_versions(versions: DataFrame) -> DataFrame:
        flagged = compact_versions(
            with_erased_flag(versions, active_students),
            apart=["erased"],
            measured=versions,
        )
        return flagged.observe(
            observation, expr("count_if(erased) AS removed_versions")
        ).filter("NOT erased")

    with history.rewriting(drop_erased_versions):
        values = {"cut_off": cut_off, "source_table": source_table, **observation.get}
        entry = log.spark.range(1, numPartitions=1).withColumns(
            {name: lit(values[name]) for name in log.columns}
        )
        log.append(entry, f"{source_table}-{cut_off}-{revision}")
