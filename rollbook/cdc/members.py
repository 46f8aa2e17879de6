"""Inspect JSON messages without a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.expressions import evaluate_once
from rollbook.functions.json_values import (
    all_members,
    json_integer,
    json_string,
    json_type,
    with_parsed_json,
)
from rollbook.schemas import POSITION_COLUMNS


def merge_key_value_members(messages: DataFrame) -> DataFrame:
    """Explode each message's key and value into one row per top-level JSON member.

    The value takes precedence when both contain the same name. ``scalar_text`` holds the string representation
    of strings, booleans and 64-bit integers. Messages are dropped if the value is not a JSON object, or if the
    key is neither a JSON object nor null.
    """
    parsed = with_parsed_json(messages, _key="msg_key", _value="msg_value")
    valid = parsed.filter(
        "_value IS NOT NULL AND (_key IS NOT NULL OR msg_key IS NULL)"
    )
    exploded = (
        evaluate_once(valid, in_key=all_members("_key"), in_value=all_members("_value"))
        .selectExpr("*", "explode(array('key', 'value')) AS origin")
        .selectExpr(
            "*", "explode(IF(origin = 'key', in_key, in_value)) AS (member, content)"
        )
        .filter("origin = 'value' OR NOT map_contains_key(in_value, member)")
    )
    scalar_text_expr = f"""CASE json_type
        WHEN 'string' THEN {json_string("content")}
        WHEN 'boolean' THEN to_json(content)
        WHEN 'number' THEN CAST({json_integer("content")} AS string) END"""
    typed = evaluate_once(exploded, json_type=json_type("content"))
    return typed.selectExpr(
        *POSITION_COLUMNS,
        "member",
        "origin",
        "json_type",
        f"{scalar_text_expr} AS scalar_text",
    )
