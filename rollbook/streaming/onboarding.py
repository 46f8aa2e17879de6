"""Config-driven onboarding of source tables into topics and history tables, with any schema and nested columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from rollbook.cdc.envelopes import (
    dead_letters,
    decode_changes,
    to_history_versions,
    is_captured,
    parse_envelopes,
)
from rollbook.schemas import (
    POSITION_COLUMNS,
    Field,
    ColumnKind,
    ListOf,
    Record,
    SourceTable,
)
from rollbook.scratch import Scratch
from rollbook.session import map_concurrently
from rollbook.sources.histories import HistoryStore
from rollbook.sources.indexed_tables import Tally
from rollbook.sources.tables import Namespace
from rollbook.sources.topics import ORIGIN_COLUMN_TYPES, Topics, route_to_topic
from rollbook.streaming.batches import start_message_job

# A configured column type: a ColumnKind name, a single-element list (array), or a mapping of field types (struct).
KindSetting = str | Sequence["KindSetting"] | Mapping[str, "KindSetting"]

_RESERVED_COLUMNS = {
    *(
        "op",
        "cdc_ts",
        "cdc_seq",
        "source_table",
        "commit_ms",
        "run_no",
        "reason",
        "fits",
    ),
    *("topic", "partition_id", "msg_offset", "msg_key", "msg_value"),
}


def parse_table_settings(
    settings: Mapping[str, Mapping[str, KindSetting]],
) -> list[SourceTable]:
    """Parse table settings such as ``{"hr.room": {"fee": "real", "has": {"gear": ["text"]}}}``; ``id`` is implicit."""
    tables = []
    for qualified_name, columns in settings.items():
        schema, _, name = qualified_name.partition(".")
        if conflicts := _RESERVED_COLUMNS.intersection(map(str.lower, columns)):
            raise ValueError(
                f"{qualified_name} cannot declare {sorted(conflicts)}: histories use those names themselves"
            )
        fields = _parse_kind({"id": "id", **columns}).fields
        tables.append(
            SourceTable(
                _validate_identifier(name),
                fields,
                source_schema=_validate_identifier(schema),
            )
        )
    return tables


def _parse_kind(setting: KindSetting) -> ColumnKind | ListOf | Record:
    match setting:
        case str() if setting.upper() in ColumnKind.__members__:
            return ColumnKind[setting.upper()]
        case [item]:
            return ListOf(_parse_kind(item))
        case {**members} if members:
            return Record(
                tuple(
                    Field(_validate_identifier(name), _parse_kind(kind))
                    for name, kind in members.items()
                )
            )
    raise ValueError(f"{setting!r} is not a kind of column")


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain name")
    return name


def topic_name(table: SourceTable) -> str:
    return f"{table.source_schema}.{table.name}"


class Onboarding:
    """Routes each configured table's changes to its own ``SCHEMA.TABLE`` topic and history table.

    Envelopes from all other tables are counted in ``skipped_envelopes``.
    """

    def __init__(
        self, tables: Sequence[SourceTable], destination: Topics, namespace: Namespace
    ) -> None:
        self.store = HistoryStore(namespace, tables)
        self.skipped = Tally(
            namespace,
            "skipped_envelopes",
            "source_schema string, source_table string, count bigint",
        )
        self._destination = destination

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_message_job(
            messages, self.store.namespace, "onboarding", self._apply, trigger_interval
        )

    def _apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Classify a micro-batch's messages, then decode, publish and store the changes for each table.

        Decoding per table lets two tables use the same column name with different types. Classified and decoded rows
        are materialized as compressed files, since parsed messages take many times their stored size when cached.
        The raw key and value are dropped for envelopes that are only counted.
        """
        spark, store = batch_df.sparkSession, self.store
        needs_payload = f"reason IS NOT NULL OR {is_captured(spark, store.tables)}"
        payload_exprs = (
            f"IF({needs_payload}, {name}, NULL) AS {name}"
            for name in ("msg_key", "msg_value")
        )
        classified = parse_envelopes(batch_df).selectExpr(
            *POSITION_COLUMNS, "reason", "source_schema", "source_table", *payload_exprs
        )
        with Scratch(spark) as scratch:
            parsed = scratch.materialize(classified)
            envelopes = parsed.filter("reason IS NULL")

            def decode_table(table: SourceTable) -> DataFrame:
                table_df = envelopes.filter(is_captured(spark, [table])).select(
                    *POSITION_COLUMNS, "msg_key", "msg_value"
                )
                return scratch.materialize(decode_changes(table_df, [table]))

            decoded = dict(
                zip(store.tables, map_concurrently(spark, decode_table, store.tables))
            )
            valid_changes = {
                table: df.filter("reason IS NULL") for table, df in decoded.items()
            }
            self._destination.publish(
                _union_all(map(_rekey_by_id, valid_changes, valid_changes.values())),
                load_id,
            )

            skipped_df = envelopes.filter(
                f"{is_captured(spark, store.tables)} IS NOT TRUE"
            )
            outputs = {
                store.histories[table]: to_history_versions(df, table)
                for table, df in valid_changes.items()
            }
            outputs[store.dead_letters] = _union_all(
                map(dead_letters, [parsed, *decoded.values()])
            )
            outputs[self.skipped.entries] = skipped_df.groupBy(self.skipped.key).count()
            store.namespace.append(load_id, outputs)
        self.skipped.compact_if_due()


def _rekey_by_id(table: SourceTable, changes: DataFrame) -> DataFrame:
    """Key each message by its row image's id, since the original key may be missing or inconsistently formatted."""
    routed_df = route_to_topic(changes, lit(topic_name(table)))
    return routed_df.selectExpr(
        "topic",
        "CAST(to_json(struct(id)) AS binary) AS msg_key",
        "msg_value",
        *ORIGIN_COLUMN_TYPES,
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
