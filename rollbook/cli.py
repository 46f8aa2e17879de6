"""Command-line entry point. Each command is a function below; its parameters are the command's arguments."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollbook.catalog import all_queries
from rollbook.cdc import capture, routing
from rollbook.cdc.extract import extract_database
from rollbook.cdc.flat import FLAT_TOPIC_PREFIX
from rollbook.operators.versions import current_rows
from rollbook.plans import weekly
from rollbook.plans.csv_exchange import CsvWarehouse, export_tables
from rollbook.plans.datamart import export_datamart
from rollbook.plans.erasure import erase_former_students
from rollbook.plans.history_upkeep import compact_history, repair_histories
from rollbook.plans.live_report import LiveReport
from rollbook.schemas import TABLES, School, SourceTable, union_tables
from rollbook.session import build_session
from rollbook.sources.database import SourceDatabase
from rollbook.sources.dataset import read_source
from rollbook.sources.histories import HistoryStore
from rollbook.sources.tables import Namespace
from rollbook.sources.topics import Topics, open_topics
from rollbook.streaming import relay as relays
from rollbook.streaming.bootstrap import bootstrap_warehouse
from rollbook.streaming.check_ins import EnrichedCheckIns, FirstVisits
from rollbook.streaming.ingest import (
    replay_dead_letters,
    start_ingest,
    start_materialize,
)
from rollbook.streaming.landing import start_folder_load
from rollbook.streaming.monitors import ChangeCounts, LiveHeadcounts
from rollbook.streaming.onboarding import Onboarding, parse_table_settings
from rollbook.streaming.replicas import DistinctChanges, Replicas
from rollbook.streaming.reports import ingest_and_refresh, start_live_report

TableReader = Callable[[SourceTable], DataFrame]
Names = Sequence[str] | None

LIVE_TABLES = {
    job.name: job
    for job in (Replicas, DistinctChanges, ChangeCounts, LiveHeadcounts, FirstVisits)
}
COMMANDS: dict[str, Callable[..., None]] = {}


def command(job: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[job.__name__.replace("_", "-")] = job
    return job


@command
def load_csv(folder: str, namespace: Namespace) -> None:
    """Load the CSV files under a folder into typed, sorted tables."""
    CsvWarehouse(namespace).load_folder(folder)


@command
def watch_csv(folder: str, namespace: Namespace, every: str | None = None) -> None:
    """Load CSV files as they land in a folder."""
    start_folder_load(folder, CsvWarehouse(namespace), every).awaitTermination()


@command
def csv_to_datamart(folder: str, namespace: Namespace, output: str) -> None:
    """Load CSV files, then export the attendance datamart from the loaded tables."""
    warehouse = CsvWarehouse(namespace)
    warehouse.load_folder(folder)
    warehouse.export_datamart(output)


@command
def datamart(database: TableReader, output: str) -> None:
    """Export the attendance datamart from the source tables."""
    export_datamart(School(*map(database, TABLES)), output)


@command
def history_datamart(namespace: Namespace, output: str) -> None:
    """Export the attendance datamart from the current rows of the history tables."""
    export_datamart(HistoryStore(namespace).read_school().map(current_rows), output)


@command
def export_csv(
    database: TableReader, output: str, tables: Sequence[SourceTable] = TABLES
) -> None:
    """Export the source tables in the CSV exchange format."""
    export_tables({table: database(table) for table in tables}, output)


@command
def snapshot(
    database: TableReader,
    destination: Topics,
    position: str,
    tables: Sequence[SourceTable] = TABLES,
) -> None:
    """Publish every source row as a snapshot message."""
    capture.publish_snapshot(
        {table: database(table) for table in tables}, destination, position, _now()
    )


@command
def capture_changes(
    database: TableReader,
    namespace: Namespace,
    destination: Topics,
    tables: Sequence[SourceTable] = TABLES,
) -> None:
    """Publish the net changes between the history tables and the source tables."""
    store = HistoryStore(namespace, tables)
    run_time = _now()
    for table in tables:
        capture.publish_net_changes(
            store.read(table), database(table), table, destination, run_time
        )


@command
def extract(
    database: TableReader, source: Topics, namespace: Namespace, capture_lag: float = 60
) -> None:
    """Initialize the history tables from a consistent database snapshot that ingestion can resume from."""
    extract_database(database, source, HistoryStore(namespace), _now(), capture_lag)


@command
def route(
    source: Topics,
    destination: Topics,
    position: str,
    topics: Names = None,
    tables: Sequence[SourceTable] | None = None,
    pattern: str = routing.ROUTE_PATTERN,
    replacement: str = routing.ROUTE_REPLACEMENT,
    every: str | None = None,
) -> None:
    """Forward messages to one topic per table, optionally filtering by table."""
    messages = (
        routing.filter_by_tables(source.stream(topics), tables)
        if tables
        else source.stream(topics)
    )
    routed = routing.route(messages, pattern, replacement)
    relays.start_forwarding(routed, destination, position, every).awaitTermination()


@command
def fan_in(
    source: Topics,
    destination: Topics,
    position: str,
    topics: Sequence[str],
    every: str | None = None,
) -> None:
    """Merge several topics into the combined topic."""
    combined = relays.fan_in([source.stream([topic]) for topic in topics])
    relays.start_forwarding(combined, destination, position, every).awaitTermination()


@command
def relay(
    source: Topics,
    destination: Topics,
    namespace: Namespace,
    topics: Names = None,
    key_by_row: bool = False,
    every: str | None = None,
) -> None:
    """Flatten raw change messages and publish them to one flat topic per table."""
    relays.start_relay(
        source.stream(topics), destination, namespace, key_by_row, every
    ).awaitTermination()


@command
def materialize(
    source: Topics,
    table: SourceTable,
    namespace: Namespace,
    relayed: bool = False,
    every: str | None = None,
) -> None:
    """Append a table's flat topic to its history."""
    records = source.stream([FLAT_TOPIC_PREFIX + table.name])
    start_materialize(
        records, _open_store_with_views(namespace, [table]), table, relayed, every
    ).awaitTermination()


@command
def ingest(
    source: Topics, namespace: Namespace, topics: Names = None, every: str | None = None
) -> None:
    """Append raw change messages to the four history tables."""
    start_ingest(
        source.stream(topics), _open_store_with_views(namespace), every
    ).awaitTermination()


@command
def replay(namespace: Namespace) -> None:
    """Replay the dead letters that were rejected only because a date was encoded as a string."""
    replay_dead_letters(HistoryStore(namespace)).groupBy(
        "source_table", "recovered"
    ).count().show()


@command
def refresh_report(
    namespace: Namespace, reports: Namespace, run_time: datetime | None = None
) -> None:
    """Recompute the weekly report from the history tables and upsert it. Intended as a daily scheduled job."""
    weekly.refresh_report(HistoryStore(namespace).read_school(), reports, run_time)


@command
def update_report(namespace: Namespace, reports: Namespace) -> None:
    """Incrementally update the live report from the versions stored since its last update."""
    LiveReport(reports).catch_up(HistoryStore(namespace))


@command
def ingest_and_report(
    source: Topics,
    namespace: Namespace,
    reports: Namespace,
    topics: Names = None,
    run_time: datetime | None = None,
) -> None:
    """Ingest all available change messages, then refresh the weekly report."""
    ingest_and_refresh(
        source.stream(topics), _open_store_with_views(namespace), reports, run_time
    )


@command
def live_report(
    source: Topics,
    namespace: Namespace,
    reports: Namespace,
    topics: Names = None,
    every: str | None = None,
) -> None:
    """Ingest change messages and update the weekly report after each batch."""
    store = _open_store_with_views(namespace)
    start_live_report(
        source.stream(topics), store, LiveReport(reports), every
    ).awaitTermination()


@command
def follow(
    live_table: str,
    source: Topics,
    namespace: Namespace,
    topics: Names = None,
    every: str | None = None,
) -> None:
    """Keep one of the live tables up to date from the change messages."""
    LIVE_TABLES[live_table](namespace).start(
        source.stream(topics), every
    ).awaitTermination()


@command
def enrich(
    source: Topics,
    database: TableReader,
    namespace: Namespace,
    topics: Names = None,
    every: str | None = None,
) -> None:
    """Store each new check-in with its course, lecturer and enrollment status."""
    EnrichedCheckIns(namespace, School(*map(database, TABLES))).start(
        source.stream(topics), every
    ).awaitTermination()


@command
def compact(
    namespace: Namespace,
    tables: Sequence[SourceTable] = TABLES,
    cut_off: datetime | None = None,
) -> None:
    """Sort and deduplicate the history tables, and purge the versions superseded before a cutoff."""
    for history in HistoryStore(namespace, tables).histories.values():
        compact_history(history, cut_off=cut_off)
        print("no longer needed:", *history.superseded_folders())


@command
def repair(
    database: TableReader, namespace: Namespace, run_time: datetime | None = None
) -> None:
    """Append the net changes that reconcile the history tables with the source tables as read at the run time."""
    sources = {table: database(table) for table in TABLES}
    repairs = repair_histories(sources, HistoryStore(namespace), run_time or _now())
    union_tables(repairs).groupBy("source_table", "op").count().show()


@command
def erase(namespace: Namespace, inactive_since: date) -> None:
    """Erase students with no enrollment or check-in since the given date from the history tables."""
    if pending_deletion := erase_former_students(
        HistoryStore(namespace), inactive_since
    ):
        print("to complete the erasure, delete:", *pending_deletion)


@command
def bootstrap(
    database: TableReader, namespace: Namespace, run_time: datetime | None = None
) -> None:
    """Build the topics, history tables and both reports using only the source tables."""
    bootstrap_warehouse(School(*map(database, TABLES)), namespace, run_time or _now())


@command
def onboard(
    declarations: Sequence[SourceTable],
    source: Topics,
    destination: Topics,
    namespace: Namespace,
    topics: Names = None,
    every: str | None = None,
) -> None:
    """Publish and store changes for additional tables declared in a settings file."""
    Onboarding(declarations, destination, namespace).start(
        source.stream(topics), every
    ).awaitTermination()


@command
def peek(source: Topics, topic: str, limit: int = 5) -> None:
    """Stream a few messages from a topic, print them and stop."""
    messages = relays.first_messages(source, topic, limit)
    messages.selectExpr(
        "partition_id", "msg_offset", "string(msg_key)", "string(msg_value)"
    ).show(limit, False)


@command
def query(
    spark: SparkSession, name: str, folder: str, output: str | None = None
) -> None:
    """Run a named query over a data folder, and write its result as Parquet or print the first rows."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, folder)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _open_store_with_views(
    namespace: Namespace, tables: Sequence[SourceTable] = TABLES
) -> HistoryStore:
    store = HistoryStore(namespace, tables)
    store.create_current_views()
    return store


def _source_table(name: str) -> SourceTable:
    tables_by_name = {table.name: table for table in TABLES}
    if name not in tables_by_name:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(tables_by_name)}")
    return tables_by_name[name]


def _read_declarations(path: str) -> list[SourceTable]:
    return parse_table_settings(json.loads(Path(path).read_text(encoding="utf-8")))


def _options(spark: SparkSession, group: str) -> dict[str, str]:
    """Read options from the ``spark.rollbook.GROUP.*`` config, which keeps passwords off the command line."""
    prefix = f"spark.rollbook.{group}."
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }


def _open_namespace(spark: SparkSession, text: str) -> Namespace:
    name, _, location = text.partition("=")
    return Namespace(spark, name, location)


def _open_topics(spark: SparkSession, location: str) -> Topics:
    return open_topics(spark, location, _options(spark, "topics"))


def _open_database(spark: SparkSession, location: str) -> TableReader:
    if location.startswith("jdbc:"):
        return SourceDatabase(spark, location, _options(spark, "database")).read
    return partial(read_source, spark, location)


# argparse settings for each parameter. Parameters with a default become options; the rest are positional.
ARGUMENTS: dict[str, dict[str, object]] = {
    "capture_lag": {
        "type": float,
        "help": "seconds that a commit may take to reach the topics",
    },
    "cut_off": {
        "type": datetime.fromisoformat,
        "help": "ISO time, in UTC unless it has an offset",
    },
    "database": {"help": "a JDBC URL, or a data folder with the source tables"},
    "declarations": {
        "type": _read_declarations,
        "help": "a JSON file with the columns of each SCHEMA.TABLE",
    },
    "destination": {"help": "topics to write: kafka://HOST:PORT or a folder"},
    "every": {
        "help": "keep running with one batch per interval, such as '30 seconds', instead of catching up once"
    },
    "folder": {"help": "the folder to read"},
    "inactive_since": {"type": date.fromisoformat, "help": "ISO date"},
    "key_by_row": {
        "action": "store_true",
        "help": "keep each row's key instead of keying by table name",
    },
    "limit": {"type": int, "help": "how many messages to read"},
    "live_table": {"choices": LIVE_TABLES},
    "name": {"help": "the name of the query"},
    "namespace": {"help": "where the job's tables are: NAME, or NAME=FOLDER"},
    "output": {"help": "a new folder; a datamart may also replace an earlier one"},
    "pattern": {"help": "a Java regular expression for whole topic names"},
    "position": {"help": "a shared folder in which the job saves its progress"},
    "relayed": {
        "action": "store_true",
        "help": "the records come from the relay and carry their raw offset",
    },
    "replacement": {"help": "the new topic name, with $1, $2 for the pattern's groups"},
    "reports": {"help": "where the report is: NAME, or NAME=FOLDER"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "ISO time that identifies the run; by default now",
    },
    "source": {
        "help": "topics to read: kafka://HOST:PORT, or a Parquet file or folder"
    },
    "table": {"type": _source_table, "help": "a source table"},
    "tables": {"type": _source_table, "nargs": "+", "help": "source tables"},
    "topic": {"help": "a topic name"},
    "topics": {"nargs": "+", "help": "topic names"},
}
# Factories for the parameters that refer to resources requiring an active SparkSession.
OPENERS: dict[str, Callable[[SparkSession, str], object]] = {
    "database": _open_database,
    "destination": _open_topics,
    "namespace": _open_namespace,
    "reports": _open_namespace,
    "source": _open_topics,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rollbook", description="Change capture and attendance reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=parameter.default, **ARGUMENTS[parameter.name]
                )
            elif parameter.name != "spark":
                subparser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    name = args.pop("command")
    spark = SparkSession.getActiveSession() or build_session(f"rollbook {name}")
    kwargs = {
        key: OPENERS[key](spark, value) if key in OPENERS else value
        for key, value in args.items()
    }
    if "spark" in inspect.signature(COMMANDS[name]).parameters:
        kwargs["spark"] = spark
    COMMANDS[name](**kwargs)
