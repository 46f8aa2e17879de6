"""Tests for decoding, flattening and routing CDC messages. The corrupt messages are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from random import Random

import pytest

from rollbook.audits.messages import column_changes
from rollbook.cdc.envelopes import decode_changes, decode_valid_changes
from rollbook.cdc.members import merge_key_value_members
from rollbook.cdc.queries import keyed_partition
from rollbook.cdc.routing import filter_by_tables, route
from rollbook.schemas import (
    COURSE,
    POSITION_COLUMNS,
    Field,
    ColumnKind,
    SourceTable,
    all_fields,
)
from rollbook.sources.dataset import change_topics
from rollbook.sources.topics import KafkaTopics, open_topics
from tests.compare import assert_rows, collect_rows
from tests.samples import day, make_envelope, make_df, messages, moment

VALID_ENVELOPE = make_envelope("course", "c", 1000, id=1, name="Optics")


def make_envelope_with_image(image: str, table: str = "course") -> bytes:
    return make_envelope(table, "c", 1000).replace(b"{}", image.encode())


REJECT_REASON_CASES = [
    (VALID_ENVELOPE, None),
    (b" \n" + VALID_ENVELOPE + b"\t\r\n", None),
    ((b'{ "id": "any", "more": [] }', VALID_ENVELOPE), None),
    (make_envelope_with_image('{"id": "first", "id": 1}'), None),
    (
        make_envelope_with_image(
            '{"\\u0069d": -0, "name": null, "semester": "not a column of course"}'
        ),
        None,
    ),
    (
        make_envelope_with_image(
            '{"id": 9223372036854775807, "note": "%s"}' % ("[{" * 400)
        ),
        None,
    ),
    (
        make_envelope_with_image(
            '{"id": 1, "start_dt": -25567, "end_dt": 120529}', "schedule"
        ),
        None,
    ),
    ((b"\xff", b"{"), "bad_utf8"),
    (VALID_ENVELOPE.replace(b"Optics", b"\xed\xa0\x80"), "bad_utf8"),
    (b"", "bad_json"),
    ((b"", VALID_ENVELOPE), "bad_json"),
    ((b"7", VALID_ENVELOPE), "bad_json"),
    ((b'{"id":07}', VALID_ENVELOPE), "bad_json"),
    (b"\xef\xbb\xbf" + VALID_ENVELOPE, "bad_json"),
    (VALID_ENVELOPE + VALID_ENVELOPE, "bad_json"),
    (VALID_ENVELOPE + b"]", "bad_json"),
    (VALID_ENVELOPE + b",1", "bad_json"),
    (b"[" + VALID_ENVELOPE + b"]", "bad_json"),
    (VALID_ENVELOPE.replace(b'"', b"'"), "bad_json"),
    (make_envelope_with_image('{"id": 1,}'), "bad_json"),
    (make_envelope_with_image('{"id": 1 /* one */}'), "bad_json"),
    (make_envelope_with_image('{"id": 1, "x": NaN}'), "bad_json"),
    (make_envelope_with_image('{"id": 1, "name": "raw\nbreak"}'), "bad_json"),
    (make_envelope_with_image('{"id": ' * 900 + "1" + "}" * 899), "bad_json"),
    (b"{}", "bad_envelope"),
    (make_envelope("course", "C", 1000, id=1), "bad_envelope"),
    (make_envelope("course", "c", 1000.0, id=1), "bad_envelope"),
    (make_envelope("course", "c", 10_413_792_000_000, id=1), "bad_envelope"),
    (make_envelope(7, "c", 1000, id=1), "bad_envelope"),
    (make_envelope_with_image("null"), "no_row"),
    (make_envelope_with_image("[]", "uncaptured"), "no_row"),
    (make_envelope_with_image('{"ID": 1}'), "bad_row"),
    (make_envelope_with_image('{"id": 1, "id": null}'), "bad_row"),
    (make_envelope_with_image('{"id": "1"}'), "bad_row"),
    (make_envelope_with_image('{"id": 1.0}'), "bad_row"),
    (make_envelope_with_image('{"id": 1e0}'), "bad_row"),
    (make_envelope_with_image('{"id": true}'), "bad_row"),
    (make_envelope_with_image('{"id": 9223372036854775808}'), "bad_row"),
    (make_envelope_with_image('{"id": {"\\ud800": 1, "a": 2}}'), "bad_row"),
    (make_envelope_with_image('{"id": ' * 240 + "1" + "}" * 240), "bad_row"),
    (make_envelope_with_image('{"id": ' * 900 + "1" + "}" * 900), "bad_row"),
    (make_envelope_with_image('{"id": %s}' % ("1" * 1200)), "bad_row"),
    (make_envelope_with_image('{"id": 1, "name": 5}'), "bad_row"),
    (
        make_envelope_with_image('{"id": 1, "semester": 2147483648}', "enrollment"),
        "bad_row",
    ),
    (make_envelope_with_image('{"id": 1, "start_dt": -25568}', "schedule"), "bad_row"),
]


def test_decode_changes_assigns_expected_reject_reasons(spark):
    decoded_df = decode_changes(
        messages(spark, [payload for payload, _ in REJECT_REASON_CASES])
    )
    assert_rows(
        decoded_df,
        enumerate(reason for _, reason in REJECT_REASON_CASES),
        "msg_offset",
        "reason",
    )


@pytest.mark.parametrize("depth", [0, 260])
def test_json_validation_matches_strict_parser(spark, depth):
    rng = Random(3)

    def make_mutated_envelope() -> bytes:
        pos = rng.randrange(len(VALID_ENVELOPE) + 1)
        value = (
            VALID_ENVELOPE[:pos]
            + bytes(rng.choices(b'{}[]",:\\ \n0.-eu', k=rng.randrange(3)))
            + VALID_ENVELOPE[pos + pos % 2 :]
        )
        return b'{"a":' * depth + value + b"}" * depth

    def is_json_object(value: bytes) -> bool:
        try:
            return isinstance(json.loads(value.decode()), dict)
        except ValueError:
            return False

    values = [make_mutated_envelope() for _ in range(4000)]
    rejected_df = decode_changes(messages(spark, values)).filter("reason = 'bad_json'")
    assert_rows(
        rejected_df,
        [(value,) for value in values if not is_json_object(value)],
        "msg_value",
    )


def test_decode_uses_before_image_for_deletes_and_skips_tombstones_and_other_tables(
    spark,
):
    delete_event = make_envelope(
        "course_attendance", "d", 1_700_000_000_123, id=2**40, attend_dt=19_000
    )
    skipped_events = [
        None,
        make_envelope("room", "c", 1, id=1),
        make_envelope("course", "c", 1, schema="staging", id="x"),
    ]
    expected = (2**40, None, day("2022-01-08"), "d", moment("2023-11-14T22:13:20.123"))
    decoded_df = decode_changes(messages(spark, [delete_event, *skipped_events]))
    assert_rows(decoded_df, [expected], "id", "student_id", "attend_dt", "op", "cdc_ts")


def test_decodes_any_declared_table(spark):
    room = SourceTable(
        "room",
        (
            Field("id", ColumnKind.ID),
            Field("seats", ColumnKind.NUMBER),
            Field("open", ColumnKind.FLAG),
        ),
    )
    messages_df = messages(
        spark,
        [make_envelope("room", "c", 1, id=1, seats=30, open=True), VALID_ENVELOPE],
    )
    assert_rows(
        decode_valid_changes(messages_df, [room]), [(1, 30, True)], *room.columns
    )
    assert_rows(filter_by_tables(messages_df, [room]), [(0,)], "msg_offset")
    with pytest.raises(ValueError, match="seats"):
        all_fields([room, COURSE.widened(seats=ColumnKind.TEXT)])


def test_value_members_override_key_members_even_when_null(spark):
    messages_df = messages(
        spark,
        [
            (
                b'{"id": 1, "a": 2, "A": "x"}',
                b'{"a": 1, "a": null, "f": 2.0, "l": [], "t": true}',
            )
        ],
    )
    expected = [
        ("id", "key", "number", "1"),
        ("A", "key", "string", "x"),
        ("a", "value", "null", None),
        ("f", "value", "number", None),
        ("l", "value", "array", None),
        ("t", "value", "boolean", "true"),
    ]
    assert_rows(
        merge_key_value_members(messages_df),
        expected,
        "member",
        "origin",
        "json_type",
        "scalar_text",
    )


def test_update_is_audited_even_when_op_is_unicode_escaped(spark):
    update = make_envelope("course", "u", 1, id=1, name="new").replace(
        b"null", b'{"id": 1}'
    )
    messages_df = messages(
        spark,
        [
            update,
            update.replace(b'"u"', b'"\\u0075"'),
            make_envelope("course", "c", 1, id=1, name="u"),
        ],
    )
    assert_rows(
        column_changes(messages_df),
        [(0, None, "new"), (1, None, "new")],
        "msg_offset",
        "old_value",
        "new_value",
    )


def test_routing_matches_full_topic_names(spark):
    topics = [
        "p.school_data.course",
        "a.school_data.b_school_data_c",
        "p.SCHOOL_DATA.x",
        "school_data.x",
    ]
    df = make_df(
        spark,
        "topic string, partition_id int, msg_offset bigint",
        [(topic, 0, 0) for topic in topics],
    )
    assert collect_rows(route(df), "topic") == [
        ("course",),
        ("c",),
        ("p.SCHOOL_DATA.x",),
        ("school_data.x",),
    ]
    assert collect_rows(route(df, r"p|school_data\.(.)", "to_$1"), "topic") == [
        *zip(topics[:3]),
        ("to_x",),
    ]


def test_repartition_by_key_assigns_contiguous_offsets_and_preserves_per_key_order(
    spark, data_dir
):
    result_df = keyed_partition(spark, data_dir)
    assert_rows(
        result_df, change_topics(spark, data_dir).read(), *POSITION_COLUMNS, "msg_key"
    )
    offsets_by_partition = defaultdict(list)
    positions_by_key = defaultdict(list)
    keys_by_topic = defaultdict(lambda: defaultdict(set))
    for topic, _, _, key, partition, offset in sorted(collect_rows(result_df)):
        offsets_by_partition[topic, partition].append(offset)
        if key is not None:
            positions_by_key[topic, key].append((partition, offset))
            keys_by_topic[topic][partition].add(key)
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(
        positions == sorted(positions) and positions[0][0] == positions[-1][0]
        for positions in positions_by_key.values()
    )
    for keys_by_partition in keys_by_topic.values():
        key_counts = [len(keys_by_partition[partition]) for partition in range(5)]
        assert len(keys_by_partition) == 5
        assert sum(key_counts) < 1000 or all(
            0.1 <= count / sum(key_counts) <= 0.3 for count in key_counts
        )


def test_kafka_records_round_trip_through_messages(spark):
    kafka = open_topics(
        spark, "kafka://broker.invalid:9092", {"maxOffsetsPerTrigger": "9"}
    )
    assert kafka.read_options(["a", "b"]) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = KafkaTopics.from_records(
        make_df(
            spark, schema, [(b"k", VALID_ENVELOPE, "raw", 0, 0, moment("2025-01-01"))]
        )
    )
    assert_rows(messages_df, messages(spark, [(b"k", VALID_ENVELOPE)]))
    assert_rows(
        KafkaTopics.to_records(messages_df),
        [("raw", b"k", VALID_ENVELOPE)],
        "topic",
        "key",
        "value",
    )
