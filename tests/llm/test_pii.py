"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest

from rollbook.llm.pii import (
    SpanModel,
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from rollbook.llm.pii_examples import generate_synthetic_examples
from rollbook.llm.queries import personal_data_report
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    documents,
    random_text,
    with_conflicting_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_report(doc_id: int, text: str) -> tuple:
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def carriers(spark):
    rng = Random(1)
    return documents(spark, [(doc_id, random_text(rng, 10)) for doc_id in range(50)])


@pytest.fixture(scope="module")
def model(carriers):
    return fit_span_model(generate_synthetic_examples(carriers))


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    rng = Random(2)
    parts = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "10.0.",
        "0255",
        "256",
        "+1",
        " (2) ",
        "555",
        "-",
        "4111 111111111111",
        " ",
        "😀",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.choice([3, 30, 30, 1500]))) for _ in range(120)
    ]
    documents(spark, [*enumerate(texts), (-1, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        reference_report(doc_id, text) for doc_id, text in [*enumerate(texts), (-1, "")]
    ]
    assert all(sum(row[column] for row in expected) > 20 for column in (1, 2, 3, 4))
    assert_rows(personal_data_report(spark, str(tmp_path)).drop("spans"), expected)


def test_redaction_depends_on_format_and_context(spark, model):
    expected_redactions = {
        "write to pat.doe@mail.example.org today": "write to <email> today",
        "é😀 robin [at] example [dot] org wrote": "é😀 <email> wrote",
        "or +1 (202) 555-0143 at night": "or <phone> at night",
        "ring (202) 555-0143, \ufeffthen 202-555-0188.": "ring <phone>, \ufeffthen <phone>.",
        "the phone: 2025550143": "the phone: <phone>",
        "paid by card 4111 1111 1111 1112 there": "paid by card <card> there",
        "from 192.0.2.7 and 2001:db8::8a2e:73 only": "from <ip> and <ip> only",
        "it reads 000-12-3456 here": "it reads <ssn> here",
        "to XX00 1234 5678 9012 3456 78 please": "to <iban> please",
    }
    non_pii_texts = [
        "order 2025550143 left",
        "just 4111111111111112 there",
        "on 2024-03-05 at 12:30:45",
    ]
    non_pii_texts += ["in 1999-2004, 3.14159265"]
    texts = [*expected_redactions, *non_pii_texts]
    redacted = redact_personal_data(documents(spark, enumerate(texts)), model)
    assert_rows(
        redacted,
        [
            (doc_id, expected_redactions.get(text, text))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert_native_plan(redacted)


def test_precision_and_recall_on_unseen_examples(carriers, model):
    test_df = (
        generate_synthetic_examples(carriers, examples=10_000)
        .offset(8000)
        .withColumnRenamed("spans", "truth")
    )
    predictions = find_personal_data(test_df, model)
    rows = collect_rows(
        predictions,
        *(
            f"transform({column}, s -> concat_ws(':', s.start, s.end))"
            for column in ("truth", "spans")
        ),
    )
    true_positives = sum(len(set(truth) & set(spans)) for truth, spans in rows)
    assert true_positives > 0.97 * sum(
        len(truth) for truth, _ in rows
    ) and true_positives > 0.93 * sum(len(spans) for _, spans in rows)
    assert all(0.5 <= threshold < 1 for threshold in model.thresholds.values())


def test_handles_edge_case_rows(spark, model):
    long_text = f"{'x' * 500_000} {'7' * 100_000} é {'a@b.cd, ' * 5000}"
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.cd"),
        (3, "x1.2.3.4@b.cd"),
        (3, "x1.2.3.4@b.cd"),
        (4, long_text),
    ]
    redacted = redact_personal_data(
        with_conflicting_columns(documents(spark, rows)), model
    )
    expected = [
        (1, None),
        (2, ""),
        (None, "<email>"),
        *[(3, "<email>")] * 2,
        (4, long_text.replace("a@b.cd", "<email>")),
    ]
    assert_rows(redacted, expected, "doc_id", "text")
    assert_conflicting_columns_preserved(redacted)


def test_untrained_model_redacts_only_high_confidence_spans(spark):
    empty_docs = documents(spark, [])
    untrained = fit_span_model(generate_synthetic_examples(empty_docs, examples=0))
    assert (
        untrained == SpanModel((), {})
        and find_personal_data(empty_docs, untrained).count() == 0
    )
    docs = documents(spark, [(1, "a@b.cd, phone: 202-555-0143")])
    assert_rows(
        redact_personal_data(docs, untrained), [(1, "<email>, phone: 202-555-0143")]
    )
