"""Decode raw change messages. Decoding is stateless and shuffle-free, so it supports both batch and streaming.

An *envelope* is a message whose value is a JSON object with an operation (``op``: 'c' create, 'u' update, 'd'
delete, 'r' snapshot read), a capture timestamp (``ts_ms``), a table (``source.table``) and a *row image*:
``before`` for a delete, otherwise ``after``. It is *captured* if its schema and table are among those requested,
and a *valid change* if the image also matches the table's declared schema. A message with a null value is a
*tombstone*, which only matters to the broker. Anything else is a *dead letter*, with one of these reasons:

``bad_utf8``      the key or value is not UTF-8
``bad_json``      the value, or a non-null key, is not exactly one JSON object
``bad_envelope``  the operation, timestamp or table is missing or invalid
``no_row``        the row image is not an object
``bad_row``       a captured image has no integer id, or a value of the wrong type in a declared column
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollbook.functions.expressions import evaluate_once, sql_literal, sql_literal_list
from rollbook.functions.json_values import (
    bad_utf8,
    child,
    is_missing,
    is_object,
    json_millis,
    json_string,
    json_typed,
    member,
    with_parsed_json,
)
from rollbook.operators.layout import rebalance_for_write
from rollbook.schemas import (
    POSITION_COLUMNS,
    TABLES,
    VERSION_COLUMNS,
    Field,
    SourceTable,
    all_columns,
    all_fields,
    default_schema,
)

OPERATIONS = ("c", "u", "d", "r")

# Fast path: nearly every key looks like {"id":7}, which a regex can validate as an object without JSON parsing.
_SIMPLE_KEY_PATTERN = sql_literal(r'\A\{"\w++":[1-9][0-9]{0,18}\}\z')


def is_captured(spark: SparkSession, tables: Sequence[SourceTable] = TABLES) -> str:
    """Return a SQL predicate that tests whether ``source_schema`` and ``source_table`` match one of ``tables``."""
    names_by_schema = defaultdict(list)
    fallback_schema = default_schema(spark)
    for table in tables:
        names_by_schema[sql_literal(table.source_schema or fallback_schema)].append(
            table.name
        )
    predicates = (
        f"source_schema = {schema} AND source_table IN ({sql_literal_list(names_by_schema[schema])})"
        for schema in names_by_schema
    )
    return f"({' OR '.join(predicates)})"


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Parse the envelope of every non-tombstone message, setting ``reason`` if it is malformed.

    Adds ``op``, ``ts_ms``, ``commit_ms``, ``source_schema``, ``source_table``, and the variant columns ``image``
    and ``before``.
    """
    key_to_parse_expr = f"IF(CAST(msg_key AS string) RLIKE {_SIMPLE_KEY_PATTERN}, NULL, msg_key) AS _other_key"
    non_tombstones = messages.filter("msg_value IS NOT NULL").selectExpr(
        "*", key_to_parse_expr
    )
    parsed = evaluate_once(
        with_parsed_json(non_tombstones, _key="_other_key", _value="msg_value"),
        op=json_string(member("_value", "op")),
        source_schema=json_string(member("_value", "source.schema")),
        source_table=json_string(member("_value", "source.table")),
        _time=member("_value", "ts_ms"),
    )
    before = member("_value", "before")
    after = member("_value", "after")
    parsed = evaluate_once(
        parsed, ts_ms=json_millis("_time"), image=f"IF(op = 'd', {before}, {after})"
    )
    has_required_fields = f"op IN ({sql_literal_list(OPERATIONS)}) AND ts_ms IS NOT NULL AND source_table IS NOT NULL"
    reason_expr = f"""CASE
        WHEN _value IS NULL OR (_key IS NULL AND _other_key IS NOT NULL)
            THEN IF({bad_utf8("msg_key")} OR {bad_utf8("msg_value")}, 'bad_utf8', 'bad_json')
        WHEN ({has_required_fields}) IS NOT TRUE THEN 'bad_envelope'
        WHEN NOT {is_object("image")} THEN 'no_row' END"""
    return evaluate_once(parsed, reason=reason_expr).selectExpr(
        "* EXCEPT (_other_key, _key, _value, _time)",
        f"{before} AS before",
        f"{json_millis(member('_value', 'source.ts_ms'))} AS commit_ms",
    )


def with_typed_row(
    envelopes: DataFrame,
    image_col: str,
    tables: Sequence[SourceTable],
    text_dates: bool = False,
) -> DataFrame:
    """Add ``<image_col>_<column>`` for each column of ``tables``, and an ``<image_col>_fits`` validity flag.

    Values are cast to their source types. Columns that the row's own table does not declare are null.
    """
    fields = {f"{image_col}_{field.name}": field for field in all_fields(tables)}

    def extract_if_declared(field: Field) -> str:
        declaring_tables = sql_literal_list(
            table.name for table in tables if field in table.fields
        )
        return f"IF(source_table IN ({declaring_tables}), {child(image_col, field.name)}, NULL)"

    checks = [f"{image_col}_id IS NOT NULL"] + [
        f"({name} IS NOT NULL OR {is_missing(f'_{name}')})"
        for name, field in fields.items()
        if not field.lenient
    ]
    cast_exprs = {
        name: json_typed(f"_{name}", field.kind, text_dates)
        for name, field in fields.items()
    }
    extracted = envelopes.selectExpr(
        "*",
        *(f"{extract_if_declared(field)} AS _{name}" for name, field in fields.items()),
    )
    return evaluate_once(
        evaluate_once(extracted, **cast_exprs),
        **{f"{image_col}_fits": " AND ".join(checks)},
    )


def decode_changes(
    messages: DataFrame,
    tables: Sequence[SourceTable] = TABLES,
    text_dates: bool = False,
) -> DataFrame:
    """Decode messages into the valid changes of ``tables`` (with a null ``reason``) and dead letters.

    A valid change has the position columns, the declared columns in their source types, the version columns and
    ``commit_ms``. Set ``text_dates`` to also accept dates encoded as ``yyyy-MM-dd`` strings.
    """
    captured_or_invalid = parse_envelopes(messages).filter(
        f"reason IS NOT NULL OR {is_captured(messages.sparkSession, tables)}"
    )
    return decode_parsed_envelopes(captured_or_invalid, tables, text_dates)


def decode_parsed_envelopes(
    parsed: DataFrame, tables: Sequence[SourceTable], text_dates: bool = False
) -> DataFrame:
    """Cast and validate row images, as the second step of :func:`decode_changes`.

    Expects parsed messages already filtered to ``tables`` and dead letters.
    """
    return with_typed_row(parsed, "image", tables, text_dates).selectExpr(
        *POSITION_COLUMNS,
        "msg_key",
        "msg_value",
        "coalesce(reason, IF(image_fits, NULL, 'bad_row')) AS reason",
        *(f"image_{column} AS {column}" for column in all_columns(tables)),
        "op",
        "timestamp_millis(ts_ms) AS cdc_ts",
        "source_table",
        "msg_offset AS cdc_seq",
        "commit_ms",
    )


def decode_valid_changes(
    messages: DataFrame, tables: Sequence[SourceTable] = TABLES
) -> DataFrame:
    """Return only the valid changes from :func:`decode_changes`."""
    return decode_changes(messages, tables).filter("reason IS NULL").drop("reason")


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Select the dead letters from decoded messages, with their reason and raw bytes."""
    return rebalance_for_write(
        decoded.filter("reason IS NOT NULL").selectExpr(
            *POSITION_COLUMNS, "reason", "msg_key", "msg_value"
        )
    )


def drop_valid_raw_bytes(decoded: DataFrame) -> DataFrame:
    """Keep the raw bytes of dead letters only, which makes a decoded batch several times cheaper to cache."""
    return decoded.withColumns(
        {
            column: expr(f"IF(reason IS NULL, NULL, {column})")
            for column in ("msg_key", "msg_value")
        }
    )


def to_history_versions(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Convert one table's valid changes to history versions, keeping topic and partition as tiebreakers."""
    table_changes = changes.filter(f"source_table = {sql_literal(table.name)}")
    return table_changes.selectExpr(
        *table.history_casts, *VERSION_COLUMNS, "topic", "partition_id"
    )
