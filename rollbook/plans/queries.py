"""Warehouse batch jobs. Each runs once over a data directory and writes any tables to a temporary namespace."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rollbook.cdc.envelopes import to_history_versions, decode_valid_changes
from rollbook.cdc.queries import SOURCE_READ_TIME
from rollbook.operators.diff import diff_rows
from rollbook.operators.versions import (
    captured_before,
    captured_since,
    current_rows,
    get_rows_as_of,
)
from rollbook.plans import csv_exchange, datamart, history_upkeep, timelines
from rollbook.plans.erasure import erase_former_students
from rollbook.plans.live_report import LiveReport, classify_report_changes
from rollbook.schemas import (
    ATTENDANCE,
    ENROLLMENT,
    SCHEDULE,
    TABLES,
    VERSION_COLUMNS,
    SourceTable,
    all_columns,
    union_tables,
)
from rollbook.scratch import Scratch
from rollbook.sources.dataset import (
    read_csv_lines,
    read_histories,
    read_history,
    read_messages,
    read_source,
    read_sources,
)
from rollbook.sources.histories import HistoryStore
from rollbook.sources.tables import Namespace, save_table

REPORT_BACKFILL_TIME = datetime(2024, 10, 1, tzinfo=timezone.utc)
REPORT_LAST_UPDATE = datetime(2024, 12, 1, tzinfo=timezone.utc)
REPORT_RUN_TIME = datetime(2024, 12, 10, tzinfo=timezone.utc)
RETENTION_CUT_OFF = datetime(2024, 1, 1, tzinfo=timezone.utc)
ERASURE_CUT_OFF = date(2023, 8, 1)
RESTORE_MOMENT = datetime(2024, 2, 1, tzinfo=timezone.utc)


def roster_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct enrolled students per schedule and semester."""
    return datamart.count_enrolled_students(read_source(spark, sf_dir, ENROLLMENT))


def daily_attendees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct attendees per schedule and day."""
    return datamart.count_session_attendees(read_source(spark, sf_dir, ATTENDANCE))


def attendance_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the fact table of attendee count and roster size per class session."""
    fact = datamart.attendance_fact(read_sources(spark, sf_dir))
    return save_table(fact, Namespace.temporary(spark), "attendance_fact")


def attendance_datamart(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export the attendance rate per semester, study week and course as CSV."""
    return datamart.export_datamart(
        read_sources(spark, sf_dir), output or _new_export_path(spark)
    )


def datamart_from_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the attendance datamart from the CDC history tables, avoiding a separate source load."""
    return datamart.build_attendance_datamart(
        read_histories(spark, sf_dir).map(current_rows)
    )


def explode_course_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each schedule into one row per listed weekday, with its course name."""
    school = read_sources(spark, sf_dir)
    return datamart.course_day_items(school.schedule, school.course)


def study_week_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the month, calendar week and study week for each schedule's attendance dates."""
    return datamart.build_study_week_calendar(read_source(spark, sf_dir, ATTENDANCE))


def csv_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the archived CSV exports into four typed, sorted tables.

    The archive stores the files as numbered lines. Use :meth:`CsvWarehouse.load_folder` to load CSV files directly.
    """
    return union_tables(_load_warehouse(spark, sf_dir).read_school().by_table())


def csv_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the CSV lines that cannot be loaded, with file, line number and reason."""
    rejected = csv_exchange.rejected_lines(
        csv_exchange.parse_lines(read_csv_lines(spark, sf_dir))
    )
    return save_table(rejected, Namespace.temporary(spark), "rejected_lines")


def csv_to_datamart(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run the batch pipeline end to end: load the CSV exports, build the datamart and export it."""
    return _load_warehouse(spark, sf_dir).export_datamart(
        output or _new_export_path(spark)
    )


def sorted_table_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write attendance clustered by schedule, student and date, and return each row with its file and row index."""
    sorted_table = csv_exchange.write_sorted_table(
        read_source(spark, sf_dir, ATTENDANCE), ATTENDANCE, Namespace.temporary(spark)
    )
    return spark.table(sorted_table.qualified_name).selectExpr(
        "*", "_metadata.file_name", "_metadata.row_index AS file_row"
    )


def history_current_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register a current-state view for each of the four history tables and return their union."""
    views = history_upkeep.register_current_views(
        read_histories(spark, sf_dir).by_table()
    )
    current = union_tables({table: spark.table(view) for table, view in views.items()})
    return current.selectExpr("source_table", *all_columns(), "op", "cdc_ts", "cdc_seq")


def history_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the attendance history sorted and deduplicated, keeping every distinct version."""
    return _compact_and_read(spark, sf_dir, ATTENDANCE, None)


def history_retention(
    spark: SparkSession, sf_dir: str, cut_off: datetime = RETENTION_CUT_OFF
) -> DataFrame:
    """Purge the enrollment versions that were superseded before a cut-off."""
    return _compact_and_read(spark, sf_dir, ENROLLMENT, cut_off)


def student_erasure(
    spark: SparkSession, sf_dir: str, cut_off: date = ERASURE_CUT_OFF
) -> DataFrame:
    """Erase students inactive since a cut-off from the history tables, and return the remaining rows."""
    store = HistoryStore(Namespace.temporary(spark), [ENROLLMENT, ATTENDANCE])
    store.seed({table: read_history(spark, sf_dir, table) for table in store.tables})
    erase_former_students(store, cut_off)
    remaining = union_tables({table: store.read(table) for table in store.tables})
    return remaining.selectExpr(
        "source_table", *all_columns(store.tables), "op", "cdc_ts", "cdc_seq"
    )


def current_state_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge CDC messages into the current attendance table, and return each row's merge outcome."""
    target = history_upkeep.CurrentTable(Namespace.temporary(spark), ATTENDANCE)
    target.start_from(read_history(spark, sf_dir, ATTENDANCE))
    before = target.read()
    target.merge(
        to_history_versions(
            decode_valid_changes(read_messages(spark, sf_dir), [ATTENDANCE]), ATTENDANCE
        ),
        "archive",
    )
    return history_upkeep.classify_merge_outcomes(before, target.read(), ATTENDANCE)


def enrollment_as_of(
    spark: SparkSession, sf_dir: str, as_of: datetime = RESTORE_MOMENT
) -> DataFrame:
    """Return a point-in-time snapshot of the enrollment table."""
    return get_rows_as_of(read_history(spark, sf_dir, ENROLLMENT), as_of).selectExpr(
        *ENROLLMENT.columns, "cdc_ts"
    )


def schedule_validity_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the schedule history as an SCD Type 2 dimension with one validity period per state."""
    periods = timelines.build_validity_periods(
        read_history(spark, sf_dir, SCHEDULE), SCHEDULE
    )
    return save_table(periods, Namespace.temporary(spark), "schedule_periods")


def attendance_with_schedule_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each attendance record to its schedule's lecturer and course as of the attendance date."""
    histories = read_histories(spark, sf_dir)
    return timelines.attendance_with_schedule_as_of(
        histories.attendance, histories.schedule
    )


def roster_size_over_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each schedule's roster size and net change for every day the size changed."""
    return timelines.roster_size_over_time(read_history(spark, sf_dir, ENROLLMENT))


def _new_export_path(spark: SparkSession) -> str:
    return (Scratch(spark) / "export").path


def _load_warehouse(spark: SparkSession, sf_dir: str) -> csv_exchange.CsvWarehouse:
    warehouse = csv_exchange.CsvWarehouse(Namespace.temporary(spark))
    warehouse.load_lines(read_csv_lines(spark, sf_dir))
    return warehouse


def _compact_and_read(
    spark: SparkSession, sf_dir: str, table: SourceTable, cut_off: datetime | None
) -> DataFrame:
    store = HistoryStore(Namespace.temporary(spark), [table])
    store.seed({table: read_history(spark, sf_dir, table)})
    history_upkeep.compact_history(store.histories[table], cut_off)
    return store.read(table).select(*table.columns, *VERSION_COLUMNS)
