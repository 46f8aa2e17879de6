"""Tests that tables stay consistent and readable after retried, failed or interrupted writes."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from rollbook.folders import Folder
from rollbook.plans.history_upkeep import CurrentTable, compact_history
from rollbook.plans.queries import sorted_table_write
from rollbook.schemas import ATTENDANCE, COURSE
from rollbook.scratch import Scratch, get_checkpoint_root
from rollbook.sources.dataset import read_source
from rollbook.sources.keyed_tables import DerivedTable, KeyedTable
from rollbook.sources.tables import Namespace, Table
from tests.compare import assert_rows, collect_rows
from tests.samples import make_df, make_history, moment


def test_append_is_idempotent_even_after_rewrite(spark, namespace):
    table = Table(namespace, "numbers", "id bigint")
    table.append(spark.range(2), "first")
    table.replace(table.read())
    table.append(spark.range(2), "first")
    table.append(spark.range(2, 3), "second")
    assert_rows(spark.table(table.qualified_name), [(0,), (1,), (2,)])


def test_read_since_returns_rows_written_after_revision(spark, namespace):
    table = Table(namespace, "numbers", "id bigint")
    table.append(spark.range(1), "z")
    first_revision = table.revision()
    table.append(spark.range(1, 2), "a")
    assert_rows(table.read_since(first_revision), [(1,)])
    table.rewrite(lambda df: df)
    assert_rows(table.read_since(first_revision), [(0,), (1,)])
    assert_rows(table.read_since(table.revision()), [])


def test_failed_write_leaves_table_unchanged(spark, namespace):
    table = Table(namespace, "numbers", "id bigint")
    table.append(spark.range(1), "first")
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('lost task'), id) AS id"
    )
    for write in (table.replace, lambda df: table.append(df, "second")):
        with pytest.raises(Exception, match="lost task"):
            write(failing_df)
    assert_rows(table.read(), [(0,)])
    table.append(spark.range(1, 2), "second")
    assert_rows(table.read(), [(0,), (1,)])


def test_interrupted_multi_table_load_recovers_without_duplicates(
    spark, namespace, monkeypatch
):
    left = Table(namespace, "left_side", "id bigint")
    right = Table(namespace, "right_side", "id bigint")
    original_rename = Folder.rename

    def interrupt_at_second_table(folder: Folder, target: Folder) -> None:
        if folder.path.endswith(right.name):
            raise KeyboardInterrupt
        original_rename(folder, target)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Folder, "rename", interrupt_at_second_table)
        namespace.append("both", {left: spark.range(1), right: spark.range(2)})
    namespace.loads.finish_all()
    assert right.read().count() == 2
    namespace.append("both", {left: spark.range(5), right: spark.range(5)})
    assert (left.read().count(), right.read().count()) == (1, 2)


def test_reader_keeps_snapshot_after_replace(spark, namespace):
    table = Table(namespace, "numbers", "id bigint")
    table.append(spark.range(1), "first")
    snapshot_df = table.read()
    original_path = table.edition.path
    table.replace(spark.range(5, 6))
    assert table.superseded_folders() == [original_path]
    assert_rows(snapshot_df, [(0,)])
    assert_rows(spark.table(table.qualified_name), [(5,)])


def test_rewrite_preserves_concurrent_appends(spark, namespace, monkeypatch):
    table = Table(namespace, "numbers", "id bigint")
    original_rename = Folder.rename
    table.append(spark.range(2), "before")

    def append_before_rename(folder: Folder, target: Folder) -> None:
        monkeypatch.undo()
        table.append(spark.range(3, 4), "last")
        original_rename(folder, target)

    with table.rewriting(lambda df: df.filter("id > 0")):
        table.append(spark.range(2, 3), "meanwhile")
        assert_rows(spark.table(table.qualified_name), [(0,), (1,), (2,)])
        revision_before_commit = table.revision()
        monkeypatch.setattr(Folder, "rename", append_before_rename)
    assert_rows(spark.table(table.qualified_name), [(1,), (2,), (3,)])
    assert (3,) in collect_rows(table.read_since(revision_before_commit))


def test_rewrite_fails_on_concurrent_replace(spark, namespace):
    table = Table(namespace, "numbers", "id bigint")
    with pytest.raises(
        RuntimeError, match="while it was being rewritten"
    ), table.rewriting(lambda df: df):
        table.replace(spark.range(1))
    assert_rows(table.read(), [(0,)])


def test_load_delta_contains_retractions_and_inserts(spark, namespace):
    schema = "id bigint, version int, room string"
    table = KeyedTable(
        namespace,
        "seats",
        schema,
        ["id"],
        "version DESC",
        "room IS NOT NULL",
        place="id",
    )
    table.upsert(
        make_df(spark, schema, [(key, 5, "old") for key in range(1, 6)]), "first"
    )
    changes_df = make_df(
        spark,
        schema,
        [(1, 6, "moved"), (2, 4, "late"), (3, 5, "old"), (4, 6, None), (9, 1, "new")],
    )
    expected = [(1, "old", -1), (1, "moved", 1), (4, "old", -1), (9, "new", 1)]
    assert_rows(table.effect(changes_df, "sign"), expected, "id", "room", "sign")


def test_initial_load_delta_requires_no_shuffle(spark, namespace, tasks_of):
    schema = "id bigint, version int, room string"
    table = KeyedTable(
        namespace,
        "seats",
        schema,
        ["id"],
        "version DESC",
        "room IS NOT NULL",
        place="id",
    )
    delta_df = table.effect(
        make_df(spark, schema, [(1, 1, "new"), (2, 1, None)]), "sign"
    )
    assert not any(task.rows_shuffled for task in tasks_of(delta_df.collect))
    assert_rows(delta_df, [(1, 1, "new", 1)])


def test_table_reopens_in_new_namespace_and_supports_schema_evolution(spark, namespace):
    Table(namespace, "numbers", "id bigint").replace(spark.range(1))
    new_namespace = Namespace(spark, f"{namespace.name}_again", namespace.folder.path)
    assert_rows(
        spark.table(Table(new_namespace, "numbers", "id bigint").qualified_name), [(0,)]
    )
    evolved_table = Table(new_namespace, "numbers", "id bigint, label string")
    evolved_table.append(make_df(spark, "label string, id int", [("one", 1)]), "wider")
    assert_rows(spark.table(evolved_table.qualified_name), [(0, None), (1, "one")])

    old_schema_table = Table(new_namespace, "numbers", "id bigint")
    old_schema_table.rewrite(lambda df: df)
    assert_rows(evolved_table.read(), [(0, None), (1, "one")])


def test_table_created_outside_library_is_not_overwritten(spark, namespace):
    spark.range(1).write.saveAsTable(f"{namespace.name}.numbers")
    with pytest.raises(ValueError, match="not made by this library"):
        Table(namespace, "numbers", "id bigint")
    assert_rows(spark.table(f"{namespace.name}.numbers"), [(0,)])


def test_tombstone_survives_compaction_and_suppresses_late_version(spark, namespace):
    schema = "key string, version int, gone boolean"
    table = KeyedTable(namespace, "things", schema, ["key"], "version DESC", "NOT gone")
    table.upsert(make_df(spark, schema, [("a", 1, False), (None, 1, False)]), "first")
    table.upsert(make_df(spark, schema, [("a", 3, True), (None, 2, False)]), "second")
    table.compact_if_due(after_loads=2)
    assert table.versions.read().count() == 2
    table.upsert(make_df(spark, schema, [("a", 2, False)]), "late")
    assert_rows(table.read(), [(None, 2, False)])
    assert_rows(spark.table(table.qualified_name), [(None, 2, False)])


def test_derived_table_updates_only_rows_in_scope(spark, namespace):
    schema = "part int, key int, value int"
    table = DerivedTable(namespace, "sums", schema, ["part", "key"])
    table.replace(make_df(spark, schema, [(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 4)]))
    scope_df = make_df(spark, "part int", [(1,)])
    for load_id, recomputed_rows in enumerate(
        [[(1, 1, 1), (1, 2, 5), (1, 4, 6)], [(1, 2, 7), (1, 3, 8)]]
    ):
        table.upsert(
            table.as_load(
                table.differences(make_df(spark, schema, recomputed_rows), scope_df)
            ),
            str(load_id),
        )
        assert_rows(table.read(), [*recomputed_rows, (2, 1, 4)])
        table.compact_if_due(after_loads=2)


def test_in_place_purge_is_idempotent(spark, namespace):
    old_rows = [
        ("c", "2023-01-01", 1, "1", "a"),
        ("d", "2023-02-01", 2, "1", "a"),
        ("c", "2023-01-01", 3, "10", "b"),
    ]
    recent_rows = [("u", "2024-01-01", 4, "10", "c"), ("c", "2024-05-01", 5, "2", "d")]
    table = Table(namespace, "course_history", COURSE.history_schema)
    table.append(make_history(spark, COURSE, 2 * (recent_rows + old_rows)), "all")
    for _ in range(2):
        compact_history(table, cut_off=moment("2024-01-01"))
        assert collect_rows(table.read(), "id", "cdc_seq") == [
            ("1", 2),
            ("10", 3),
            ("10", 4),
            ("2", 5),
        ]


def test_merge_is_idempotent(spark, namespace):
    target = CurrentTable(namespace, COURSE)
    target.start_from(
        make_history(
            spark,
            COURSE,
            [("c", "2024-01-02", 1, "1", "a"), ("c", "2024-01-02", 2, "2", "b")],
        )
    )
    changes = [
        ("u", "2024-01-01", 3, "1", "late"),
        ("d", "2024-01-03", 4, "2", "b"),
        ("c", "2024-01-03", 5, "3", "c"),
    ]
    for load_id in ("once", "again"):
        target.merge(make_history(spark, COURSE, changes), load_id)
        assert_rows(target.read(), [("1", "a"), ("3", "c")], "id", "name")


def test_sorted_write_produces_ordered_non_overlapping_files(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored_df = sorted_table_write(spark, data_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows_in_file_order = sorted(
        collect_rows(stored_df, "file_name", "file_row", *ATTENDANCE.sort_key)
    )
    sort_keys = [
        [(value is not None, value) for value in row[2:]] for row in rows_in_file_order
    ]
    assert (
        sort_keys == sorted(sort_keys)
        and len({row[0] for row in rows_in_file_order}) > 1
    )
    assert_rows(
        stored_df, read_source(spark, data_dir, ATTENDANCE), *ATTENDANCE.columns
    )


def test_scratch_uses_checkpoint_root_and_removes_only_its_own_directory(spark):
    with Scratch(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
    assert scratch.path.startswith(spark.conf.get("spark.checkpoint.dir") + "/")
    assert not scratch.exists() and Folder(spark, get_checkpoint_root(spark)).exists()


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
