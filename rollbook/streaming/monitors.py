"""Running counts over the CDC stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from rollbook.cdc.envelopes import decode_valid_changes
from rollbook.operators.versions import get_latest_versions
from rollbook.schemas import ATTENDANCE, SESSION_KEY
from rollbook.scratch import Scratch
from rollbook.session import cached
from rollbook.sources.indexed_tables import Tally
from rollbook.sources.keyed_tables import KeyedTable
from rollbook.sources.tables import Namespace
from rollbook.streaming.batches import LiveTable, start_batches
from rollbook.streaming.replicas import replica_table

_COUNT_COLUMN_BY_OP = {
    "c": "creates",
    "u": "updates",
    "d": "deletes",
    "r": "snapshot_reads",
}


class ChangeCounts(LiveTable):
    """Maintains the ``change_counts`` view: counts of valid changes by table, capture hour (UTC) and operation.

    This is a streaming aggregation without a watermark. Its state is one row per table and hour, so it grows with
    time rather than data volume.
    """

    name = "change_counts"

    def __init__(self, namespace: Namespace) -> None:
        super().__init__(namespace)
        count_cols = list(_COUNT_COLUMN_BY_OP.values())
        schema = ", ".join(
            [
                "source_table string, hour_start timestamp",
                *(f"{name} bigint" for name in count_cols),
            ]
        )
        # Counts only increase, so the version with the highest total is the latest.
        version_order = f"{' + '.join(count_cols)} DESC"
        self._table = KeyedTable(
            namespace, self.name, schema, ["source_table", "hour_start"], version_order
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def start(
        self, messages_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        counts_df = (
            decode_valid_changes(messages_df)
            .groupBy("source_table", window("cdc_ts", "1 hour"))
            .agg(
                *(
                    expr(f"count_if(op = '{op}') AS {name}")
                    for op, name in _COUNT_COLUMN_BY_OP.items()
                )
            )
            .selectExpr(
                "source_table",
                "window.start AS hour_start",
                *_COUNT_COLUMN_BY_OP.values(),
            )
        )
        return start_batches(
            counts_df,
            self.namespace.position(self.name),
            self.apply,
            trigger_interval,
            "update",
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        # Spark commits state only when the batch is evaluated, so force evaluation even if the load already exists.
        with cached(batch_df):
            self._table.upsert(batch_df, load_id)


class LiveHeadcounts(LiveTable):
    """Maintains the ``headcounts`` view: the exact distinct student count per session, after updates and deletes.

    Each change applies a -1 delta to the check-in's previous session and a +1 delta to its current one. A headcount
    changes only when a student's first check-in is added or their last is removed. Each batch reads only the stored
    check-ins in its ID ranges and the counts in its date ranges.
    """

    name = "headcounts"

    def __init__(self, namespace: Namespace) -> None:
        super().__init__(namespace)
        key_schema = "schedule_id bigint, attend_dt date"
        day_expr = "unix_date(attend_dt)"
        self._check_ins = replica_table(
            namespace, ATTENDANCE, "headcount_check_ins", place="id"
        )
        self._students = Tally(
            namespace,
            "headcount_students",
            f"{key_schema}, student_id bigint, copies bigint",
            day_expr,
        )
        self._headcounts = Tally(
            namespace, self.name, f"{key_schema}, student_attending bigint", day_expr
        )

    def read(self) -> DataFrame:
        return self._headcounts.read()

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        check_in_versions = self._check_ins.versions
        students = self._students
        headcounts = self._headcounts
        with Scratch(self.namespace.spark) as scratch:
            changes_df = scratch.materialize(
                get_latest_versions(
                    decode_valid_changes(batch_df, [ATTENDANCE]).select(
                        check_in_versions.columns
                    )
                )
            )
            student_deltas_df = scratch.materialize(
                students.summed(self._check_ins.effect(changes_df, "copies")).dropna()
            )
            previous_counts_df = students.summed(
                students.entries.lookup(student_deltas_df.select(students.key))
            )
            joined_df = student_deltas_df.join(
                previous_counts_df.withColumnRenamed("copies", "known"),
                students.key,
                "left",
            ).fillna({"known": 0})
            presence_deltas_df = joined_df.selectExpr(
                *SESSION_KEY,
                "int(known + copies > 0) - int(known > 0) AS student_attending",
            )
            headcount_deltas_df = scratch.materialize(
                headcounts.summed(presence_deltas_df)
            )
            self.namespace.append(
                load_id,
                {
                    check_in_versions: changes_df,
                    students.entries: student_deltas_df,
                    headcounts.entries: headcount_deltas_df,
                },
            )
        for table in (self._check_ins, students, headcounts):
            table.compact_if_due()
