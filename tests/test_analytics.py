"""Tests for analytics with no exact SQL equivalent, checked against brute-force implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

from rollbook.analytics import queries
from rollbook.analytics.networks import (
    course_pairs,
    largest_session,
    student_groups,
    trace_contacts,
)
from rollbook.analytics.sketches import (
    active_students,
    busiest_schedules,
    daily_student_sketches,
)
from rollbook.cdc.envelopes import decode_valid_changes
from rollbook.plain_sql import load_sql
from rollbook.sources.dataset import read_messages, read_sources
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.samples import day, make_school


def test_student_groups_match_brute_force_connected_components(spark):
    rng = Random(5)
    enrollments = [
        (rng.randrange(150), rng.randrange(120), rng.choice(["y", None]), 1, None)
        for _ in range(330)
    ]
    edge_cases = [
        (None, 1, "y", 1, None),
        (900, None, "y", 1, None),
        (901, 901, None, None, None),
        enrollments[0],
    ]

    expected = [("_S0", 901, 901, 1)]
    for year in ("y", None):
        students_by_schedule = defaultdict(set)
        for student, schedule, *_ in (
            enrollment for enrollment in enrollments if enrollment[2] == year
        ):
            students_by_schedule[schedule].add(student)
        groups = []
        for students in students_by_schedule.values():
            merged = students.union(*(group for group in groups if group & students))
            groups = [group for group in groups if not group & students] + [merged]
        expected += [
            (f"{year or ''}_S1", student, min(group), len(group))
            for group in groups
            for student in group
        ]

    assert_rows(
        student_groups(
            make_school(spark, enrollment=enrollments + edge_cases).enrollment
        ),
        expected,
    )


def test_contact_tracing_matches_chronological_traversal(spark):
    rng, start = Random(6), day("2024-03-01")
    rows = [
        (rng.randrange(120), rng.randrange(6), start + timedelta(rng.randint(-3, 32)))
        for _ in range(520)
    ]
    rows += [(student, 9, start) for student in (0, 1, *range(200, 212))]
    sessions = defaultdict(set)
    for student, schedule, date in rows:
        sessions[date, schedule].add(student)

    hops_by_session = {(start, 9): 0}
    for session in sorted(key for key in sessions if key[0] <= start + timedelta(28)):
        predecessor_hops = [
            hops
            for key, hops in hops_by_session.items()
            if key[0] < session[0] and sessions[key] & sessions[session]
        ]
        if predecessor_hops:
            hops_by_session[session] = min(predecessor_hops) + 1
    exposures_by_student = defaultdict(list)
    for session, hops in hops_by_session.items():
        for student in sessions[session]:
            exposures_by_student[student].append((hops, session[0]))
    expected = [
        (student, *map(min, zip(*exposures)))
        for student, exposures in exposures_by_student.items()
    ]
    assert any(
        (hops, date) not in exposures_by_student[student]
        for student, hops, date in expected
    )

    edge_cases = [
        (None, 9, start),
        (5, None, start),
        (5, 9, None),
        *[(7, 0, start)] * 30,
    ]
    attendance = make_school(spark, attendance=rows + edge_cases).attendance
    assert_rows(trace_contacts(attendance, largest_session(attendance)), expected)


def test_contact_tracing_and_grouping_handle_empty_tables(spark):
    empty = make_school(spark)
    assert_rows(trace_contacts(empty.attendance, largest_session(empty.attendance)), [])
    assert_rows(student_groups(empty.enrollment), [])


def test_course_pairs_are_independent_of_tile_size(spark, awkward_dir):
    pairs = course_pairs(read_sources(spark, awkward_dir), courses_per_tile=1)
    assert_matches_sql(pairs, awkward_dir, load_sql("analytics/course_pairs"))


def assert_student_estimates_close(estimates, attendance):
    students, check_ins = defaultdict(set), Counter()
    for student, date in collect_rows(
        attendance.select("student_id", "attend_dt").dropna()
    ):
        period_starts = {
            "day": date,
            "month": date.replace(day=1),
            "year": date.replace(month=1, day=1),
            "all": None,
        }
        for period in period_starts.items():
            students[period].add(student)
            check_ins[period] += 1
    rows = collect_rows(estimates)
    assert {row[:2]: row[2] for row in rows} == check_ins and len(rows) == len(
        check_ins
    )
    assert all(
        abs(row[3] - len(students[row[:2]])) <= max(2, 0.05 * len(students[row[:2]]))
        for row in rows
    )


def assert_heavy_hitters_found(estimates, attendance):
    check_ins = collect_rows(
        attendance.selectExpr("trunc(attend_dt, 'month')", "schedule_id").dropna()
    )
    counts = Counter(check_ins)
    totals = Counter(month for month, _ in check_ins)
    heavy_hitters = {
        (month, schedule): (total, count)
        for month, schedule, total, count in collect_rows(estimates)
    }
    assert {
        key for key, count in counts.items() if 100 * count >= totals[key[0]]
    } <= set(heavy_hitters)
    for key, (total, count) in heavy_hitters.items():
        assert (
            total == totals[key[0]] <= 200 * counts[key]
            and 200 * abs(count - counts[key]) <= total
        )


def test_sketches_stay_within_error_bounds_on_datasets(spark, data_dir):
    attendance = read_sources(spark, data_dir).attendance
    assert_student_estimates_close(
        queries.approx_active_students(spark, data_dir), attendance
    )
    assert_heavy_hitters_found(
        queries.approx_busiest_schedules(spark, data_dir), attendance
    )


def test_sketches_stay_within_error_bounds_when_over_capacity(spark):
    attendance = spark.range(200_000).selectExpr(
        "id DIV 2 AS student_id",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 3 = 0 THEN -2 WHEN id % 151 = 0 THEN -3 ELSE id END AS schedule_id",
        "date_add(DATE'2024-01-01', CAST(id % 7 AS int)) AS attend_dt",
    )
    assert_student_estimates_close(
        active_students(daily_student_sketches(attendance)), attendance
    )
    assert_heavy_hitters_found(busiest_schedules(attendance), attendance)


def test_capture_lag_percentiles_are_within_rank_error(spark, data_dir):
    lags = defaultdict(list)
    changes = decode_valid_changes(read_messages(spark, data_dir)).filter(
        "op != 'r' AND commit_ms IS NOT NULL"
    )
    for table, cdc_ts, lag in collect_rows(
        changes, "source_table", "cdc_ts", "unix_millis(cdc_ts) - commit_ms"
    ):
        lags[table, cdc_ts.date()].append(lag)
    rows = collect_rows(queries.approx_capture_lag(spark, data_dir))
    assert len(rows) == len(lags) > 0
    for table, date, count, max_lag, *estimates in rows:
        sorted_lags = sorted(lags[table, date])
        assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            acceptable_lags = [
                lag
                for rank, lag in enumerate(sorted_lags, 1)
                if abs(rank - quantile * count) <= 0.005 * count + 1
            ]
            assert estimate in acceptable_lags
