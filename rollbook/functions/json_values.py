"""Strict JSON parsing based on Spark's ``variant`` type.

``from_json`` is too permissive for message validation: it coerces the number 5 to the string "5" and cannot
distinguish a missing field from one of the wrong type. A variant preserves each value's original JSON type.
The expression builders here take and return SQL strings, and the expressions never raise on any input.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.calendar import EPOCH
from rollbook.functions.expressions import evaluate_once, sql_literal
from rollbook.functions.large_json import exceeds_limits, truncate_to_limits
from rollbook.schemas import ColumnKind, ListOf, Record

# Dates and timestamps outside the years 1900 to 2299 are assumed to be in the wrong unit.
MIN_EPOCH_DAY = (date(1900, 1, 1) - EPOCH.date()).days
MAX_EPOCH_DAY = (date(2299, 12, 31) - EPOCH.date()).days
MILLIS_PER_DAY = 86_400_000

_MEMBER_MAP_TYPE = "map<string, variant>"
_UNICODE_ESCAPE = sql_literal(r"\u")
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Group 2 is the next number outside a string that is not a short integer; group 1 is the text before it.
_NEXT_INEXACT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]{1,18}+(?![0-9.eE]))*+)(-?[0-9][0-9.eE+-]*+)'
_NUMBER_SENTINEL = uuid4().hex


def with_parsed_json(df: DataFrame, **sources: str) -> DataFrame:
    """Parse each source into a variant column for :func:`member`, or null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is parsed
    as the first element of an array whose second element is its checksum. The checksum is found in second
    position only if the text was exactly one value.

    For duplicate keys, the last value wins. Spark only supports this through a session config, which
    :func:`rollbook.session.build_session` sets and this function also enables for any other session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    truncated_cols = {
        f"_reduced{target}": expr(
            f"IF({exceeds_limits(source)}, {truncate_to_limits(f'string({source})')}, NULL)"
        )
        for target, source in sources.items()
    }
    df = df.withColumns(truncated_cols)
    for target, source in sources.items():
        text = (
            f"coalesce(_reduced{target}, try_validate_utf8(CAST({source} AS string)))"
        )
        checksum = f"CAST(xxhash64({source}) AS string)"
        checksum_matches = f"to_json(try_variant_get(_sealed, '$[1]')) = {checksum}"
        is_single_object = f"{checksum_matches} AND try_variant_get(_sealed, '$[0]', 'struct<>') IS NOT NULL"
        parsed_df = evaluate_once(
            df, _sealed=f"try_parse_json(concat('[', {text}, ',', {checksum}, ']'))"
        )
        df = evaluate_once(
            parsed_df, **{target: f"IF({is_single_object}, _sealed, NULL)"}
        ).drop("_sealed")
    return df.drop(*truncated_cols)


def member(document: str, path: str) -> str:
    """Extract the variant at a dotted path in a document, or null if the path does not exist."""
    return f"try_variant_get({document}, '$[0].{path}')"


def all_members(document: str) -> str:
    """Extract the top-level fields of a document as a map."""
    return f"try_variant_get({document}, '$[0]', '{_MEMBER_MAP_TYPE}')"


def child(value: str, name: str) -> str:
    """Extract a field from a variant, or null if the variant is not an object or has no such field."""
    return f"try_variant_get({value}, '$.{name}')"


def all_children(value: str) -> str:
    return f"try_cast({value} AS {_MEMBER_MAP_TYPE})"


def may_contain_word(source: str, word: str) -> str:
    """Cheaply prefilter unparsed JSON for a string equal to the alphabetic ``word``, with no false negatives."""
    text = f"CAST({source} AS string)"
    return f"""(contains({text}, '"{word}"') OR contains({text}, {_UNICODE_ESCAPE}))"""


def bad_utf8(source: str) -> str:
    return f"NOT is_valid_utf8(CAST({source} AS string))"


def is_missing(value: str) -> str:
    """Check whether a field is absent or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def is_object(value: str) -> str:
    return f"(try_cast({value} AS struct<>) IS NOT NULL)"


def is_array(value: str) -> str:
    return f"(try_cast({value} AS array<struct<>>) IS NOT NULL)"


def json_string(value: str) -> str:
    """Extract a JSON string, or null for other types. Any variant casts to string, but only strings cast to binary."""
    return f"CAST(try_cast({value} AS binary) AS string)"


def json_integer(value: str) -> str:
    """Extract a 64-bit integer written without a fraction or exponent, or null for any other value."""
    return _cast_scalar(value, "BIGINT")


def json_boolean(value: str) -> str:
    return _cast_scalar(value, "BOOLEAN")


def json_millis(value: str) -> str:
    """Extract an integer timestamp in epoch milliseconds, or null if it is invalid or out of range."""
    return _within(
        json_integer(value),
        MIN_EPOCH_DAY * MILLIS_PER_DAY,
        (MAX_EPOCH_DAY + 1) * MILLIS_PER_DAY - 1,
    )


def json_date(value: str) -> str:
    """Convert an integer number of days since 1970-01-01 to a date, or null if it is invalid or out of range."""
    return f"date_from_unix_date(CAST({_within(json_integer(value), MIN_EPOCH_DAY, MAX_EPOCH_DAY)} AS int))"


def json_text_date(value: str) -> str:
    """Parse a strict ``yyyy-MM-dd`` string as a date, or null if it is invalid or out of range."""
    text = json_string(value)
    epoch_day = _within(
        f"unix_date(try_cast({text} AS date))", MIN_EPOCH_DAY, MAX_EPOCH_DAY
    )
    return f"CASE WHEN {text} RLIKE {sql_literal(_ISO_DATE_PATTERN)} THEN date_from_unix_date(CAST({epoch_day} AS int)) END"


def json_typed(
    value: str, kind: ColumnKind | ListOf | Record, allow_text_dates: bool = False
) -> str:
    """Cast a field to its column's source type, or null if it is missing or has a type mismatch at any depth."""

    def matches_type(
        nested_value: str, nested_kind: ColumnKind | ListOf | Record
    ) -> str:
        return f"({is_missing(nested_value)} OR {json_typed(nested_value, nested_kind, allow_text_dates)} IS NOT NULL)"

    if isinstance(kind, ListOf):
        items = f"try_cast({value} AS array<variant>)"
        typed_item = json_typed("item", kind.item, allow_text_dates)
        return f"IF(forall({items}, item -> {matches_type('item', kind.item)}), transform({items}, item -> {typed_item}), NULL)"
    if isinstance(kind, Record):
        checks = [
            is_object(value),
            *(
                matches_type(child(value, field.name), field.kind)
                for field in kind.fields
            ),
        ]
        struct_fields = (
            f"{json_typed(child(value, f.name), f.kind, allow_text_dates)} AS {f.name}"
            for f in kind.fields
        )
        return f"IF({' AND '.join(checks)}, struct({', '.join(struct_fields)}), NULL)"
    return {
        ColumnKind.ID: json_integer(value),
        ColumnKind.NUMBER: f"try_cast({json_integer(value)} AS int)",
        ColumnKind.TEXT: json_string(value),
        ColumnKind.DATE: (
            f"coalesce({json_date(value)}, {json_text_date(value)})"
            if allow_text_dates
            else json_date(value)
        ),
        ColumnKind.FLAG: json_boolean(value),
        ColumnKind.LONG: json_integer(value),
        ColumnKind.REAL: f"IF({json_type(value)} = 'number', try_cast({value} AS double), NULL)",
    }[kind]


def json_type(value: str) -> str:
    """Return 'null', 'boolean', 'number', 'string', 'array' or 'object', or 'absent' if the field does not exist."""
    return f"""CASE
        WHEN {value} IS NULL THEN 'absent'
        WHEN is_variant_null({value}) THEN 'null'
        WHEN {is_object(value)} THEN 'object'
        WHEN {is_array(value)} THEN 'array'
        WHEN schema_of_variant({value}) = 'STRING' THEN 'string'
        WHEN schema_of_variant({value}) = 'BOOLEAN' THEN 'boolean'
        ELSE 'number' END"""


def serializes_losslessly(value: str, text: str) -> str:
    """Check whether ``to_json`` is guaranteed to preserve the digits of every number in a value parsed from ``text``.

    Returns false for text with Unicode escapes, because a malformed escape in a key makes ``schema_of_variant`` raise.
    """
    return f"IF(contains({text}, {_UNICODE_ESCAPE}), false, schema_of_variant({value}) NOT RLIKE 'DECIMAL|DOUBLE')"


def protect_numbers(text: str) -> str:
    """Wrap the non-integer numbers and very long integers of valid JSON in sentinel-delimited strings.

    A variant would serialize ``5.0`` as ``5`` and round long numbers. Protected numbers round-trip through a
    variant unchanged, and :func:`restore_numbers` restores the original literals.
    """
    return f"""regexp_replace({text}, {sql_literal(_NEXT_INEXACT_NUMBER_PATTERN)}, '$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"')"""


def restore_numbers(text: str) -> str:
    return f"""replace(replace({text}, '"{_NUMBER_SENTINEL}'), '{_NUMBER_SENTINEL}"')"""


def _cast_scalar(value: str, sql_type: str) -> str:
    """Extract a scalar of type ``sql_type``, or null. Casting its JSON text is faster than casting the variant."""
    return f"""CASE
        WHEN {is_object(value)} OR {is_array(value)} THEN NULL
        WHEN schema_of_variant({value}) = '{sql_type}' THEN try_cast(to_json({value}) AS {sql_type}) END"""


def _within(value: str, low: int, high: int) -> str:
    """Null out values outside ``low`` < 0 to ``high`` > 0, using overflow to evaluate the expensive ``value`` once."""
    upper_offset = 2**63 - 1 - high
    lower_offset = 2**63 + low
    return f"(try_subtract(try_add({value}, {upper_offset}L) - {upper_offset}L, {lower_offset}L) + {lower_offset}L)"
