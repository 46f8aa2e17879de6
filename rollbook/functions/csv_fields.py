"""SQL expression builders that parse and format lines and fields of the CSV exchange format.

Spark's CSV reader silently repairs malformed quoting, accepts signs and spaces in numbers and reads every two-digit
year as 20xx. Its writer alters line breaks inside fields. The exchange format allows none of this.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from rollbook.functions.expressions import sql_literal
from rollbook.schemas import ColumnKind, SourceTable

# The exchange format: dates such as 04-Oct-99, English month names, CRLF line endings.
DATE_FORMAT = "dd-MMM-yy"
MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
LINE_END = "\r\n"
# Pivot year: two-digit years map to the 100-year window that starts here.
FIRST_YEAR = 1970

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = sql_literal(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
_DIGITS_PATTERN = sql_literal(r"\A[0-9]++\z")
_DATE_PATTERN = sql_literal(r"\A[0-9]{2}-[A-Za-z]{3}-[0-9]{2}\z")
_NEEDS_QUOTES_PATTERN = sql_literal(r'[",\r\n]')
_LINE_BREAK_PATTERN = sql_literal(r"[\r\n]")


def header(table: SourceTable) -> str:
    return ",".join(table.columns).upper()


def strip_carriage_return(line: str) -> str:
    return f"IF(endswith({line}, '\\r'), left({line}, length({line}) - 1), {line})"


def split_fields(line: str) -> str:
    """Split a line into fields, keeping their quotes. Return null unless each is fully quoted or has no quotes."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {_LINE_PATTERN} THEN regexp_extract_all(concat(',', {line}), {sql_literal(f",({_FIELD_PATTERN})")}, 1) END"""


def unquote(field: str) -> str:
    """Unquote and unescape a well-formed field. Empty fields become null, whether quoted or not."""
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field} END"""


def parse_field(text: str, kind: ColumnKind) -> str:
    """Parse a field's text as ``kind``, returning null if it is invalid for that type."""
    if kind is ColumnKind.DATE:
        year = f"{FIRST_YEAR} + pmod(try_cast(right({text}, 2) AS int) - {FIRST_YEAR}, 100)"
        # Avoid upper(): it first loads the full Unicode case tables, which takes seconds on each executor.
        month = f"find_in_set(translate(substr({text}, 4, 3), '{ascii_lowercase}', '{ascii_uppercase}'), '{MONTHS}')"
        iso_date = f"concat({year}, '-', {month}, '-', left({text}, 2))"
        return f"CASE WHEN {text} RLIKE {_DATE_PATTERN} THEN try_cast({iso_date} AS date) END"
    if kind in (ColumnKind.ID, ColumnKind.NUMBER):
        return f"CASE WHEN {text} RLIKE {_DIGITS_PATTERN} THEN try_cast({text} AS {kind.source_type}) END"
    return f"try_cast({text} AS {kind.source_type})"


def format_field(value: str, kind: ColumnKind) -> str:
    """Format a value as a CSV field. Nulls become empty fields, and strings are quoted only when necessary."""
    if kind is ColumnKind.DATE:
        text = f"date_format({value}, '{DATE_FORMAT}')"
    elif kind is ColumnKind.TEXT:
        text = f"""IF({value} RLIKE {_NEEDS_QUOTES_PATTERN}, concat('"', replace({value}, '"', '""'), '"'), {value})"""
    else:
        text = f"CAST({value} AS string)"
    return f"coalesce({text}, '')"


def fits_two_digit_year(date_col: str) -> str:
    """Check whether a date is null or round-trips through the two-digit year format."""
    return f"({date_col} IS NULL OR {date_col} BETWEEN DATE'{FIRST_YEAR}-01-01' AND DATE'{FIRST_YEAR + 99}-12-31')"


def is_loadable(value: str, kind: ColumnKind) -> str:
    """Check whether a value is null or readable by the loader, which rejects multiline records and signed numbers."""
    checks = {
        ColumnKind.TEXT: f"{value} NOT RLIKE {_LINE_BREAK_PATTERN}",
        ColumnKind.ID: f"{value} >= 0",
        ColumnKind.NUMBER: f"{value} >= 0",
    }
    return f"({checks.get(kind, 'true')}) IS NOT FALSE"
