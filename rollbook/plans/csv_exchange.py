"""Load CSV exports into typed warehouse tables, and export tables in the same format."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

from rollbook.folders import Folder
from rollbook.functions import csv_fields
from rollbook.functions.expressions import evaluate_once, sql_literal
from rollbook.operators.joins import skew_join
from rollbook.operators.layout import cluster_by_key, rebalance_for_write
from rollbook.plans.datamart import export_datamart
from rollbook.schemas import (
    TABLES,
    Field,
    ColumnKind,
    School,
    SourceTable,
    all_columns,
    all_fields,
    union_tables,
)
from rollbook.scratch import Scratch
from rollbook.session import cached, run_concurrently
from rollbook.sources.csv_files import (
    number_lines,
    scan_exports,
    write_exchange_files,
    write_multiline_files,
)
from rollbook.sources.tables import Namespace, Table

REJECT_SCHEMA = "file_name string, line_no bigint, source_table string, reason string, line_text string"
LOG_SCHEMA = (
    "file_name string, source_table string, loaded bigint, rejected bigint, skipped bigint, "
    "min_id bigint, max_id bigint"
)
HELD_BACK_FOLDER = "held_back"
UNLOADABLE_FOLDER = "unloadable"
_FILE_KEY = ["file_name", "source_table"]
_LOG_TOTALS = (
    *(f"sum({status}) AS {status}" for status in ("loaded", "rejected", "skipped")),
    *(f"{bound}({bound}_id) AS {bound}_id" for bound in ("min", "max")),
)
# Loaded line numbers are tracked in a bitmap, 64 lines per row.
_LOADED_LINES_SCHEMA = (
    "file_name string, source_table string, line_word bigint, line_bits bigint"
)
_LINE_WORD = "shiftright(line_no, 6) AS line_word"
_LINE_BIT = "shiftleft(1L, CAST(line_no & 63 AS int))"


def parse_lines(lines: DataFrame, tables: Sequence[SourceTable] = TABLES) -> DataFrame:
    """Parse each line into a ``status`` and its table's typed columns, in a single pass for all tables.

    Headers and empty lines are 'skipped'. A 'rejected' line keeps its text, and ``reason`` is the first failed check:
    'unknown_table', 'bad_quoting', 'field_count', 'bad_number' or 'bad_date'. All other lines are 'loaded'.
    """
    fields = all_fields(tables)

    def build_table_case(value_fn: Callable[[SourceTable], object]) -> str:
        return f"CASE source_table {' '.join(f'WHEN {sql_literal(table.name)} THEN {value_fn(table)}' for table in tables)} END"

    def extract_field_text(field: Field) -> str:
        index_expr = build_table_case(
            lambda table: table.fields.index(field) if field in table.fields else "NULL"
        )
        return csv_fields.unquote(f"get(_fields, {index_expr})")

    def has_parse_error(*kinds: ColumnKind) -> str:
        conditions = (
            f"(_{field.name} IS NOT NULL AND {field.name} IS NULL)"
            for field in fields
            if field.kind in kinds
        )
        return " OR ".join(["false", *conditions])

    parse_exprs = {
        field.name: csv_fields.parse_field(f"_{field.name}", field.kind)
        for field in fields
    }
    expected_field_count = build_table_case(lambda table: len(table.fields))
    validation_expr = f"""CASE
        WHEN line_no = 1 OR _line IN ('', {build_table_case(lambda table: sql_literal(csv_fields.header(table)))}) THEN 'skipped'
        WHEN {expected_field_count} IS NULL THEN 'unknown_table'
        WHEN _fields IS NULL THEN 'bad_quoting'
        WHEN size(_fields) != {expected_field_count} THEN 'field_count'
        WHEN {has_parse_error(ColumnKind.ID, ColumnKind.NUMBER, ColumnKind.FLAG)} THEN 'bad_number'
        WHEN {has_parse_error(ColumnKind.DATE)} THEN 'bad_date'
        ELSE 'loaded' END"""

    parsed = evaluate_once(lines, _line=csv_fields.strip_carriage_return("line_text"))
    parsed = evaluate_once(parsed, _fields=csv_fields.split_fields("_line"))
    parsed = evaluate_once(
        parsed, **{f"_{field.name}": extract_field_text(field) for field in fields}
    )
    parsed = evaluate_once(parsed, **parse_exprs)
    is_accepted = "_verdict IN ('skipped', 'loaded')"
    return evaluate_once(parsed, _verdict=validation_expr).selectExpr(
        "file_name",
        "line_no",
        "source_table",
        f"IF({is_accepted}, _verdict, 'rejected') AS status",
        f"IF({is_accepted}, NULL, _verdict) AS reason",
        f"IF({is_accepted}, NULL, line_text) AS line_text",
        *all_columns(tables),
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    rejected = parsed.filter("status = 'rejected'")
    return rebalance_for_write(
        rejected.select("file_name", "line_no", "source_table", "reason", "line_text")
    )


def load_log(parsed: DataFrame) -> DataFrame:
    """Return each file's line counts by status and its range of loaded ids."""
    status_counts = [
        expr(f"count_if(status = '{status}') AS {status}")
        for status in ("loaded", "rejected", "skipped")
    ]
    id_range = [
        expr(f"{bound}(id) FILTER (WHERE status = 'loaded') AS {bound}_id")
        for bound in ("min", "max")
    ]
    return parsed.groupBy(_FILE_KEY).agg(*status_counts, *id_range)


class CsvWarehouse:
    """One sorted table per source table, plus the ``rejected_lines`` quarantine and ``load_log``; created if missing."""

    def __init__(
        self, namespace: Namespace, tables: Sequence[SourceTable] = TABLES
    ) -> None:
        self.namespace = namespace
        self.tables = {
            table: Table(namespace, table.name, table.schema) for table in tables
        }
        self.quarantine = Table(namespace, "rejected_lines", REJECT_SCHEMA)
        self._log = Table(namespace, "load_log_entries", LOG_SCHEMA)
        self._loaded_lines = Table(namespace, "loaded_lines", _LOADED_LINES_SCHEMA)
        totals_sql = f"SELECT {', '.join([*_FILE_KEY, *_LOG_TOTALS])} FROM {self._log.qualified_name} GROUP BY ALL"
        namespace.define_view("load_log", totals_sql)

    def read_log(self) -> DataFrame:
        """Return the :func:`load_log` aggregated across all loads."""
        return self._log.read().groupBy(_FILE_KEY).agg(*map(expr, _LOG_TOTALS))

    def read_school(self) -> School:
        return School(*(self.tables[table].read() for table in TABLES))

    def load_folder(self, folder: str) -> None:
        """Load the CSV files under a folder that have not been loaded yet.

        All files are scanned. For a folder that keeps growing, the streaming loader opens only the new ones.
        """
        self.load_scanned(scan_exports(self.namespace.spark, folder, list(self.tables)))

    def load_scanned(self, scanned: DataFrame) -> None:
        """Load the output of :func:`scan_exports`, from either a folder or a streaming micro-batch.

        Files are identified by name and loaded only once.
        """
        self.namespace.loads.finish_all("csv-")
        with Scratch(self.namespace.spark) as scratch:
            loaded_files = self._log.read().select(_FILE_KEY)
            self.load_lines(
                skew_join(
                    number_lines(scanned, scratch), loaded_files, _FILE_KEY, "left_anti"
                )
            )

    def load_lines(self, lines: DataFrame) -> None:
        """Load distinct numbered lines from whole or partial files, skipping lines that are already loaded.

        Rows, rejected lines and log entries are committed as one load, so the log stays consistent with the data.
        """
        self.namespace.loads.finish_all("csv-")
        bitmap_key = [*_FILE_KEY, "line_word"]
        if self._loaded_lines.load_count():
            loaded_bitmaps = (
                self._loaded_lines.read()
                .groupBy(bitmap_key)
                .agg(bit_or("line_bits").alias("line_bits"))
            )
            joined = lines.selectExpr("*", _LINE_WORD).join(
                loaded_bitmaps, bitmap_key, "left"
            )
            lines = joined.filter(f"nvl(line_bits, 0) & {_LINE_BIT} = 0").select(
                lines.columns
            )
        with cached(parse_lines(lines, list(self.tables))) as parsed:
            if parsed.isEmpty():
                return
            new_bitmaps = (
                parsed.selectExpr("*", _LINE_WORD)
                .groupBy(bitmap_key)
                .agg(expr(f"bit_or({_LINE_BIT}) AS line_bits"))
            )
            outputs = {
                self.quarantine: rejected_lines(parsed),
                self._log: load_log(parsed),
                self._loaded_lines: new_bitmaps,
            }
            for table, target_table in self.tables.items():
                valid_df = parsed.filter(
                    f"status = 'loaded' AND source_table = {sql_literal(table.name)}"
                )
                outputs[target_table] = cluster_by_key(
                    valid_df, table.sort_key, tie_breakers=["line_no"]
                )
            self.namespace.append(f"csv-{uuid4().hex}", outputs)

    def export_datamart(self, folder: str) -> DataFrame:
        """Export the datamart from the loaded tables, which, unlike the source database, may have duplicate ids."""
        return export_datamart(self.read_school(), folder, unique_ids=False)


def write_sorted_table(
    df: DataFrame, table: SourceTable, namespace: Namespace
) -> Table:
    """Overwrite a warehouse table with ``df``, clustered on the table's sort key."""
    target_table = Table(namespace, table.name, table.schema)
    target_table.replace(cluster_by_key(df, table.sort_key, tie_breakers=["id"]))
    return target_table


def export_tables(sources: Mapping[SourceTable, DataFrame], folder: str) -> None:
    """Export each table to ``FOLDER/TABLE/*.csv``. The folder must not exist and is published only when complete.

    The loader accepts every record in those files. It cannot parse line breaks or negative numbers, so such records go
    to ``FOLDER/unloadable/TABLE``. A date outside the two-digit year range would load as a different date, so such rows
    are written as Parquet to ``FOLDER/held_back`` instead.
    """

    def build_export_filter(table: SourceTable) -> str:
        date_checks = (
            csv_fields.fits_two_digit_year(field.name)
            for field in table.fields
            if field.kind is ColumnKind.DATE
        )
        return " AND ".join(["true", *date_checks])

    unexportable_df = union_tables(
        {
            table: df.filter(f"NOT ({build_export_filter(table)})")
            for table, df in sources.items()
        }
    )
    with Folder(unexportable_df.sparkSession, folder).publishing() as staging:
        writes = [
            lambda: unexportable_df.write.parquet((staging / HELD_BACK_FOLDER).path)
        ]
        for table, df in sources.items():
            exportable_df, unloadable_folder = (
                df.filter(build_export_filter(table)),
                staging / UNLOADABLE_FOLDER / table.name,
            )
            is_loadable = expr(
                " AND ".join(
                    csv_fields.is_loadable(field.name, field.kind)
                    for field in table.fields
                )
            )
            writes.append(
                partial(
                    write_exchange_files,
                    exportable_df.filter(is_loadable),
                    table,
                    staging / table.name,
                )
            )
            writes.append(
                partial(
                    write_multiline_files,
                    exportable_df.filter(~is_loadable),
                    table,
                    unloadable_folder,
                )
            )
        run_concurrently(staging.spark, *writes)
