"""Generate a small dataset with frequent edge cases: nulls, ties, duplicates, orphan records and malformed input.

All data, including the corrupted messages and lines, is synthetic.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from rollbook.functions.calendar import EPOCH, epoch_millis
from rollbook.schemas import (
    CSV_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    SCHEDULE,
    TABLES,
    ColumnKind,
    SourceTable,
)
from tests.samples import make_arrow_table, moment

SOURCE_FILES = ("course", "course_schedule", "enrollment", "course_attendance")
HISTORY_FILES = (
    "course_history",
    "schedule_history",
    "enrollment_history",
    "attendance_history",
)
ROWS = {"course": 9, "schedule": 12, "enrollment": 90, "course_attendance": 900}

NAMES = [
    "Optics",
    "Optics",
    "optics",
    " Optics ",
    "",
    'A, "B"',
    "a\\b",
    "one\ntwo",
    "a\r\nb\r",
    "\u00e9",
    "e\u0301",
]
WEEKDAY_LISTS = [
    "2,4,6",
    "1,7",
    "3",
    "3,3",
    "",
    "2, 4",
    "0,3,8",
    "6,,2",
    "Tue",
    "4\n",
    "1,2,3,4,5,6,7",
]
# Timestamps at and near the cutoffs used by the queries.
STORED_AT = [
    "2023-12-31T23:59:59.999",
    "2024-01-01",
    "2024-01-09",
    "2024-02-01",
    "2024-10-01",
    "2024-12-01",
]
SENT_AT = ["2024-01-09", "2024-12-01", "2025-01-30", "2025-03-01"]
ARRIVED_AT = ["2025-02-01", "2025-03-01", "2025-03-17", "2025-04-30"]
INVALID_JSON_VALUES = [
    "7",
    "2024-01-05",
    "2023-02-29",
    "1899-12-31",
    7.0,
    7.5,
    True,
    [7],
    {"a": 7},
    2**31,
    2**63,
    120530,
]
INVALID_CSV_FIELDS = [
    "-1",
    " 1",
    "x",
    "9" * 20,
    "31-Feb-24",
    "1-Jan-24",
    "01-Foo-24",
    'a"b',
    '"a',
    '"a"b',
    '""',
    "1,2",
]


class EdgeCaseData:
    def __init__(self, seed: int) -> None:
        self._random = Random(seed)

    def write(self, output_dir: Path) -> str:
        tables = {"csv_lines": (CSV_LINE_SCHEMA, self._csv_lines())}
        tables["change_messages"] = (MESSAGE_SCHEMA, self._messages(self._change, 1500))
        tables["flat_schedule_messages"] = (
            MESSAGE_SCHEMA,
            self._messages(self._flat_record, 300),
        )
        for table, source_file, history_file in zip(
            TABLES, SOURCE_FILES, HISTORY_FILES
        ):
            rows = [
                self._row(table) | {"id": row_id}
                for row_id in range(1, ROWS[table.name] + 1)
            ]
            tables[source_file] = (table.schema, [list(row.values()) for row in rows])
            tables[history_file] = (table.history_schema, self._history(table))
        for name, (schema, rows) in tables.items():
            pq.write_table(
                make_arrow_table(schema, rows), output_dir / f"{name}.parquet"
            )
        return str(output_dir)

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _now_and_then(self, one_in: int) -> bool:
        return self._random.randrange(one_in) == 0

    def _day(self, min_offset: int, max_offset: int) -> date:
        return date(2024, 1, 1) + timedelta(
            self._random.randint(min_offset, max_offset)
        )

    def _time(self, timestamps: list[str]) -> datetime:
        return moment(self._pick(*timestamps)) + timedelta(
            milliseconds=self._pick(0, 0, 0, 1, 3_600_000, 86_400_000)
        )

    def _row(self, table: SourceTable) -> dict:
        randint = self._random.randint
        values = {
            "name": self._pick(*NAMES),
            "course_id": randint(1, ROWS["course"] + 1),
            "lecturer_id": self._pick(1, 2, 2**40),
            "start_dt": self._pick(self._day(-25, -10), self._day(-25, 25)),
            "end_dt": self._day(5, 45),
            "course_days": self._pick(*WEEKDAY_LISTS),
            "student_id": self._pick(randint(1, 9), randint(1, 9), 2**40),
            "schedule_id": self._pick(
                1, randint(1, ROWS["schedule"] + 1), randint(1, ROWS["schedule"] - 2)
            ),
            "academic_year": self._pick(
                "2023/2024", "2023/2024", "2022/2023", "", "23/24", "2023/2024\n"
            ),
            "semester": self._pick(1, 1, 2, 0, 10),
            "enroll_dt": self._day(-40, 0),
            "attend_dt": self._pick(
                date(1969, 12, 31), date(2070, 1, 1), *[self._day(-20, 40)] * 30
            ),
        }
        non_key_values = {
            name: None if self._now_and_then(15) else values[name]
            for name in table.value_columns
        }
        return {"id": randint(1, ROWS[table.name]), **non_key_values}

    def _history(self, table: SourceTable) -> list[list]:
        versions = {}
        for _ in range(2 * ROWS[table.name] + 60):
            row, op, cdc_ts = (
                self._row(table),
                self._pick(*"rccuuud"),
                self._time(STORED_AT),
            )
            values = [
                str(v) if f.kind is ColumnKind.ID and v is not None else v
                for f, v in zip(table.fields, row.values())
            ]
            for delay_hours in self._pick([0], [0], [0, 0], [0, 1]):
                key = (
                    row["id"],
                    cdc_ts + timedelta(hours=delay_hours),
                    self._random.randrange(30),
                )
                versions.setdefault(key, [*values, op, key[1], table.name, key[2]])
        rows = [row for row in versions.values() for _ in range(self._pick(1, 1, 1, 3))]
        return self._random.sample(rows, len(rows))

    def _on_wire(self, row: dict) -> dict:
        row = {
            name: (value - EPOCH.date()).days if isinstance(value, date) else value
            for name, value in row.items()
        }
        if self._now_and_then(3):
            row |= {
                "room": self._pick("R1", 5, None),
                "remote": self._pick(True, False, "true"),
            }
        return self._damaged(row)

    def _damaged(self, record: dict) -> dict:
        if self._now_and_then(9):
            record[self._pick(*record)] = self._pick(None, *INVALID_JSON_VALUES)
        if self._now_and_then(25):
            del record[self._pick(*record)]
        return record

    def _change(self) -> tuple[str, dict]:
        table = self._random.choices(TABLES, [1, 2, 4, 10])[0]
        op = self._pick(*"rcccuud")
        schema = self._pick(*["school_data"] * 20, "staging")
        ts_ms = epoch_millis(self._time(SENT_AT))
        envelope = {
            "before": self._on_wire(self._row(table)) if op in "ud" else None,
            "after": None if op == "d" else self._on_wire(self._row(table)),
            "source": self._damaged(
                {
                    "schema": schema,
                    "table": table.name,
                    "ts_ms": ts_ms - self._pick(-5, 9, 400),
                }
            ),
            "op": op,
            "ts_ms": ts_ms,
        }
        return (
            f"campus1_raw.{schema}.{self._pick(*[table.name] * 9, 'other')}",
            self._damaged(envelope),
        )

    def _flat_record(self) -> tuple[str, dict]:
        metadata = {
            "op": self._pick(*"cudx"),
            "cdc_ts": epoch_millis(self._time(SENT_AT)),
            "source_table": "schedule",
        }
        return "L1_datalake_schedule", self._on_wire(
            self._row(SCHEDULE) | metadata | {"cdc_seq": 1}
        )

    def _messages(self, make_message, count: int) -> list[tuple]:
        rows, last_offsets = [], {}
        for _ in range(count):
            topic, payload = make_message()
            json_options = self._pick(
                {"separators": ",:"}, {"separators": ",:"}, {}, {"indent": 1}
            )
            value = json.dumps(
                payload, ensure_ascii=self._now_and_then(2), **json_options
            ).encode()
            value = self._pick(
                *[value] * 60,
                None,
                None,
                b"",
                value[:-9],
                value + b" x",
                value + b"\xff",
                b"[1]",
            )
            key = self._pick(
                *[b'{"id":1}', b'{"id": 2, "op": "x"}'] * 20, None, b'{"id":', b"\xff"
            )
            for _ in range(self._pick(1, 1, 1, 2)):
                partition = (topic, self._pick(0, 1))
                offset = last_offsets[partition] = last_offsets.get(
                    partition, 0
                ) + self._pick(*[1] * 40, 2, 70_000)
                rows.append(
                    (*partition, offset, key, value, moment(self._pick(*ARRIVED_AT)))
                )
        return rows

    def _csv_field(self, value: object) -> str:
        if self._now_and_then(40):
            return self._pick(*INVALID_CSV_FIELDS)
        if isinstance(value, date):
            value = self._pick(str, str, str.upper)(value.strftime("%d-%b-%y"))
        text = "" if value is None else str(value).replace("\n", " ")
        needs_quotes = '"' in text or "," in text or self._now_and_then(9)
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def _csv_lines(self) -> list[tuple]:
        rows = [
            ("rooms.csv", line_no, "room", text)
            for line_no, text in enumerate(["ID", "1", ""], start=1)
        ]
        for table in TABLES:
            header = ",".join(table.columns).upper()
            for file_no in (1, 2):
                records = [
                    ",".join(map(self._csv_field, self._row(table).values()))
                    for _ in range(ROWS[table.name])
                ]
                for line_no, text in enumerate(
                    ["\ufeff" + header, *records, header, "", *records[:3]], start=1
                ):
                    rows.append(
                        (
                            f"{table.name}_{file_no}.csv",
                            line_no,
                            table.name,
                            text + self._pick("\r", "\r", ""),
                        )
                    )
        return rows
