"""Tests for config-driven table onboarding and warehouse bootstrapping. The invalid rows are synthetic."""

from __future__ import annotations

import json

import pytest
from rollbook.sources.topics import FolderTopics
from rollbook.streaming.onboarding import Onboarding, parse_table_settings
from rollbook.streaming.queries import cdc_table_onboarding
from tests.compare import assert_rows, collect_rows
from tests.samples import make_envelope, messages


def test_validates_field_types_at_any_nesting_depth(spark, tmp_path):
    valid_cases = [
        (
            {"fee": 5, "paid": True, "needs": {"seats": 2**40, "more": 1}},
            (5.0, True, 2**40, None),
        ),
        ({"needs": {"gear": ["a", None]}}, (None, None, None, ["a", None])),
        ({"fee": 1.25e-3, "needs": {"gear": []}}, (0.00125, None, None, [])),
        ({"fee": None, "needs": None}, (None, None, None, None)),
    ]
    invalid_images = [
        {"fee": "5"},
        {"fee": True},
        {"paid": 1},
        {"needs": []},
        {"needs": {"seats": 2.0}},
    ]
    invalid_images += [{"needs": {"gear": gear}} for gear in ("a", [1], [["a"]], {})]
    images = [image for image, _ in valid_cases] + invalid_images
    messages_df = messages(
        spark,
        [make_envelope("room_booking", "c", 1, id=1, **image) for image in images],
    )
    messages_df.write.parquet(str(tmp_path / "change_messages.parquet"))
    stored_df = cdc_table_onboarding(spark, str(tmp_path)).orderBy("msg_offset")
    assert collect_rows(stored_df, "fee", "paid", "seats", "gear") == [
        expected for _, expected in valid_cases
    ]


def test_creates_topic_and_history_per_table_and_preserves_per_key_order(
    spark, namespace, tmp_path
):
    tables = parse_table_settings(
        {"hr.room": {"size": "number"}, "staging.room": {"size": "text"}}
    )
    destination = FolderTopics(spark, str(tmp_path / "out"), {"partitions": "3"})
    for run in range(2):
        envelopes = [
            make_envelope("room", "u", 1, "hr", id=offset % 20, size=offset)
            for offset in range(60)
        ]
        envelopes += [
            make_envelope("room", "c", 1, schema, id=1, size="large")
            for schema in ("staging", "hr", "other", None)
        ]
        batch_df = messages(
            spark, [*envelopes, b"{", None], first_offset=100 * run
        ).repartition(3)
        batch_df.write.parquet(str(tmp_path / "in"), mode="append")
        job = Onboarding(tables, destination, namespace)
        job.start(FolderTopics(spark, str(tmp_path / "in")).stream()).awaitTermination()

    assert [job.store.read(table).count() for table in tables] == [120, 2]
    assert destination.folder.names() == ["hr.room", "staging.room"]
    assert_rows(
        job.store.dead_letters.read(), [("bad_row",), ("bad_json",)] * 2, "reason"
    )
    assert_rows(
        spark.table(job.skipped.qualified_name),
        [("other", "room", 2), (None, "room", 2)],
    )
    positions_by_id = {}
    published_df = destination.read(["hr.room"]).orderBy("msg_offset")
    for key, *position in collect_rows(
        published_df, "msg_key", "partition_id", "origin_offset"
    ):
        positions_by_id.setdefault(json.loads(key)["id"], []).append(position)
    assert all(
        positions == sorted(positions) and positions[0][0] == positions[-1][0]
        for positions in positions_by_id.values()
    )
    assert {positions[0][0] for positions in positions_by_id.values()} == {0, 1, 2}


def test_bytes_scanned_per_task_stay_well_below_uncompressed_batch_size(
    spark, namespace, tmp_path, tasks_of
):
    envelopes = [
        make_envelope(table, "c", 1, "hr", id=key, note="x" * 5000)
        for key in range(500)
        for table in ("room", "desk")
    ]
    messages(spark, envelopes).coalesce(1).write.parquet(
        str(tmp_path / "in"), compression="zstd"
    )
    [room] = parse_table_settings({"hr.room": {}})
    job = Onboarding([room], FolderTopics.temporary(spark), namespace)
    tasks = tasks_of(
        lambda: job.start(
            FolderTopics(spark, str(tmp_path / "in")).stream()
        ).awaitTermination()
    )
    assert max(task.bytes_scanned for task in tasks) < sum(map(len, envelopes)) / 10
    assert job.store.read(room).count() == 500
    assert_rows(job.skipped.read(), [("hr", "desk", 500)])


@pytest.mark.parametrize(
    "settings",
    [
        {"room": {}},
        *(
            {"a.b": columns}
            for columns in ({"op": "id"}, {"x y": "id"}, {"x": "?"}, {"x": {}})
        ),
    ],
)
def test_rejects_invalid_table_settings(settings):
    with pytest.raises(ValueError):
        parse_table_settings(settings)
