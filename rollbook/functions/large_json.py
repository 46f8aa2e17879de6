"""SQL expression builders for valid JSON that exceeds the limits of Spark's variant parser.

Such documents are rare and are processed token by token, without recursion. Content over the limits is validated and
then replaced with a small placeholder, so the rest of the message can be parsed normally.
"""

from __future__ import annotations

from collections.abc import Sequence

from rollbook.functions.expressions import sql_literal, sql_literal_list

# Parser limits on nesting depth and on the length of numbers, keys and strings.
_PARSER_DEPTH = 1000
_NUMBER_CHARS = 1000
_NAME_CHARS = 50_000
_STRING_CHARS = 20_000_000
# Spark traverses variants recursively, and a stack overflow would crash the executor.
_MAX_VARIANT_DEPTH = 250
_TOKENS_PER_BLOCK = 256

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_NAME_PATTERN = rf"{_STRING_PATTERN}[ \t\r\n]*+:"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_TOKEN_PATTERN = sql_literal(
    rf'(?s){_NAME_PATTERN}|{_STRING_PATTERN}|".*+|{_NUMBER_PATTERN}|[^"\[\]{{}},0-9-]++|.'
)
_UNLIMITED_DEPTH_OPTIONS = (
    f"map('maxNestingDepth', '{2**31 - 1}', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'refused')"
)


def exceeds_limits(source: str) -> str:
    """Check whether raw JSON exceeds the parser limits. Cheap prechecks skip the trial parse for nearly all messages.

    The trial parse wraps the text in enough arrays that the parser rejects anything too deeply nested for a variant.
    """
    text = f"CAST({source} AS string)"
    size = f"octet_length({source})"
    padding = _PARSER_DEPTH - _MAX_VARIANT_DEPTH
    has_many_brackets = f"{size} - octet_length(replace(replace({text}, '{{'), '[')) > {_MAX_VARIANT_DEPTH}"
    has_long_digit_run = (
        f"{size} > {_NUMBER_CHARS} AND {text} RLIKE '[0-9]{{{_NUMBER_CHARS // 4}}}'"
    )
    return f"""CASE
        WHEN {size} > {2 * _MAX_VARIANT_DEPTH} AND ({size} > {_NAME_CHARS} OR {has_many_brackets} OR {has_long_digit_run})
        THEN try_parse_json(concat(repeat('[', {padding}), {text}, repeat(']', {padding}))) IS NULL
        ELSE false END"""


def truncate_to_limits(text: str) -> str:
    """Empty containers at the depth limit and replace oversized tokens. Return an empty string for invalid JSON.

    An oversized number becomes the nearest double, and an oversized key becomes its hash. An oversized string becomes
    an empty array, so a column that reads it fails validation instead of being silently truncated.
    """

    def is_oversized(pattern: str, max_chars: int) -> str:
        return f"octet_length(token) > {max_chars} AND token RLIKE {sql_literal(rf'\A{pattern}\z')}"

    replacement = f"""CASE
        WHEN {is_oversized(_NUMBER_PATTERN, _NUMBER_CHARS)} THEN replace(CAST(CAST(token AS double) AS string), 'Infinity', '1e999')
        WHEN {is_oversized(_NAME_PATTERN, _NAME_CHARS)} THEN concat('"', sha2(token, 256), '":')
        WHEN {is_oversized(_STRING_PATTERN, _STRING_CHARS)} THEN '[]'
        ELSE token END"""
    full_depth_json = f"array_join(transform(regexp_extract_all({text}, {_TOKEN_PATTERN}, 0), token -> {replacement}), '')"
    is_valid = f"is_valid_utf8({text}) AND from_json({full_depth_json}, 'refused string', {_UNLIMITED_DEPTH_OPTIONS}).refused IS NULL"
    truncated_json = _rewrite_tokens(
        text, f"IF(depth < {_MAX_VARIANT_DEPTH}, {replacement}, '')"
    )
    return f"IF({is_valid}, {truncated_json}, '')"


def extract_raw_object(text: str, key: str, excluded_keys: Sequence[str]) -> str:
    """Extract the raw text of the nested object at ``key`` from a valid JSON object, omitting ``excluded_keys``."""

    def extract_key(member: str) -> str:
        return f"nvl(CAST(try_parse_json(regexp_extract({member}, {sql_literal(_STRING_PATTERN)}, 0)) AS string), '')"

    # Valid JSON never contains a raw chr(1) or chr(2), so they can delimit the fields of the first two levels.
    delimited_token = """CASE
        WHEN depth = 0 THEN ''
        WHEN depth = 1 AND token = ',' THEN chr(1)
        WHEN depth = 1 AND token IN ('{', '}') OR depth = 2 AND token = ',' THEN chr(2)
        ELSE token END"""
    matches = f"filter(split({_rewrite_tokens(text, delimited_token)}, chr(1)), member -> {extract_key('member')} = {key})"
    is_included = f"""place > 0 AND contains(member, '"') AND {extract_key("member")} NOT IN ({sql_literal_list(excluded_keys)})"""
    members = f"filter(split(element_at({matches}, -1), chr(2)), (member, place) -> {is_included})"
    return f"concat('{{', array_join({members}, ','), '}}')"


def _rewrite_tokens(text: str, replacement: str) -> str:
    """Replace each JSON token with the ``replacement`` expression, which can use ``token`` and its nesting ``depth``.

    Appending to a string copies it, so tokens are concatenated in blocks.
    """
    depth = "so_far.open - CAST(token IN (']', '}') AS int)"
    merge_expr = f"struct(depth + CAST(token IN ('[', '{{') AS int) AS open, concat(so_far.text, {replacement}) AS text)"
    block_expr = f"""aggregate(
        slice(tokens, start, {_TOKENS_PER_BLOCK}),
        struct(done.open AS open, '' AS text),
        (so_far, token) -> {_bind("depth", depth, merge_expr)},
        block -> struct(block.open AS open, concat(done.texts, array(block.text)) AS texts))"""
    rewrite_expr = f"""aggregate(
        sequence(1, size(tokens) + 1, {_TOKENS_PER_BLOCK}),
        struct(0 AS open, array('') AS texts),
        (done, start) -> {block_expr},
        done -> array_join(done.texts, ''))"""
    return _bind(
        "tokens", f"regexp_extract_all({text}, {_TOKEN_PATTERN}, 0)", rewrite_expr
    )


def _bind(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"
