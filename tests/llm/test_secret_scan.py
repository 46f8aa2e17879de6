"""Tests for secret scanning. All keys are synthetic and grant no access."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random
from string import ascii_letters, digits

import pytest

from rollbook.llm.queries import secret_report
from rollbook.llm.secret_scan import SecretScanner, common_identifiers, find_secrets
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)

SECRET_TEMPLATES = (
    "Authorization: Bearer {}",
    'client_credential("{}")',
    "postgres://app:{}@db.example.org",
    "signing key\n{}",
)


def random_key(rng: Random, length: int = 32) -> str:
    return "".join(rng.choices(ascii_letters + digits, k=length))


def reference_report(doc_id: int, text: str) -> tuple:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = sorted(
        ((kind, *m.span()) for kind in matches for m in matches[kind]),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        sha256(serialized_spans.encode()).hexdigest(),
    )


def test_known_secret_formats_match_reference_regexes(spark, tmp_path):
    rng = Random(1)
    parts = [
        "PassWord",
        "api_key",
        "APIKEY",
        "to\u212aen",
        "token",
        " = ",
        ":",
        '"',
        "'",
        "AKIA",
        "Q7" * 4,
        "0af" * 4,
    ]
    texts = [
        "".join(rng.choices([*parts, "abc", " ", "😀", "\n"], k=40)) for _ in range(400)
    ]
    documents(spark, [*enumerate(texts), (-1, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        reference_report(doc_id, text) for doc_id, text in [*enumerate(texts), (-1, "")]
    ]
    assert all(sum(row[column] for row in expected) > 5 for column in (1, 2, 3))
    assert_rows(secret_report(spark, str(tmp_path)).drop("spans"), expected)


@pytest.mark.parametrize("place", SECRET_TEMPLATES)
def test_random_keys_in_sensitive_context_are_flagged_as_novel(place):
    rng, scanner = Random(2), SecretScanner()
    for _ in range(100):
        key = random_key(rng, rng.randint(20, 80))
        text = f"{random_text(rng, 60)} {place.format(key)} {random_text(rng, 20)} {place.format(key)}"
        assert [
            (span.kind, text[span.start : span.end]) for span in scanner.spans(text)
        ] == [("novel", key)] * 2


@pytest.mark.parametrize(
    "place",
    [
        *SECRET_TEMPLATES,
        'password = "{}"',
        '{{"pwd":"{}","user":"app"}}',
        "config['api_key'] = '{}'",
        "redis://:{}@cache",
        "Server=db;Pwd={};Database=shop",
        "session.login(passphrase={})",
        "my password is {}, keep it safe",
    ],
)
def test_short_or_punctuated_secrets_are_matched_in_full(place):
    rng, scanner = Random(5), SecretScanner()
    multipart_key = f"{random_key(rng)}!{random_key(rng)}"
    for key in (
        "Xk9mQ2vL7aB3",
        "k9#Lm2$vQ7!xZp4&Rt8w",
        "q7#Zp@4x",
        "k9Lm2x#vQ7!",
        "zQ#xW!pL%v",
        multipart_key,
    ):
        text = f"{random_text(rng, 60)} {place.format(key)} {random_text(rng, 20)}"
        start, end = text.index(key), text.index(key) + len(key)
        (span,) = (span for span in scanner.spans(text) if span.end >= end)
        assert span.end == end and (span.sure or span.start == start)


def test_quoted_secret_can_contain_spaces_and_quotes():
    key = r"""k9# Lm2'$v\"Q7!"""
    text = f'passphrase: "{key}" and more'
    assert [text[span.start : span.end] for span in SecretScanner().spans(text)] == [
        key
    ]


@pytest.mark.parametrize("link", ["key=", "key", "pwd,", 'key="', "://a:"])
def test_detects_secret_after_many_repeated_sensitive_prefixes(link):
    text = f"{link * 50_000}\n. pwd=q7#Zp@4x"
    assert [text[span.start : span.end] for span in SecretScanner().spans(text)] == [
        "q7#Zp@4x"
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Authorization: Bearer YOUR_ACCESS_TOKEN_PLACEHOLDER",
        "key = loadDefaultEncryptionProviderV2()",
        "Bearer xxxxxxxxxxxx0000xxxxxxxxxxxx",
        "the session was held at the Donaudampfschifffahrtsgesellschaft",
        f"the picture is called {random_key(Random(3))}",
        "def zorvak_plimth_quenby(): pass\nkey = zorvak_plimth_quenby_2",
        'password = "${DB_PASSWORD}"',
        'password = "************"',
        'signing_key = os.environ["SIGNING_KEY"]',
        'the secret is "a walk in the park, every day"',
        "session: 2024-03-17T09:41:05Z",
        "webhook: https://example.org/v2",
        "the key Überraschungsmomente!",
    ],
)
def test_predictable_or_benign_strings_are_not_flagged(text):
    assert SecretScanner().spans(text) == []


def test_random_letters_are_flagged_only_when_quoted():
    scanner = SecretScanner()
    assert scanner.spans('credential("qzxvkwjhmrtplbnsdfgc")') and not scanner.spans(
        "credential qzxvkwjhmrtplbnsdfgc"
    )


def test_common_identifiers_suppress_false_positives_but_not_repeated_secrets(spark):
    identifier_text = "key = zorvakian_plimthor_quenbyx_v2"
    secret_text = f"Bearer {random_key(Random(4))}"
    docs = documents(
        spark,
        enumerate(
            [identifier_text, "quenbyx, zorvakian and plimthor", *[secret_text] * 5]
        ),
    )
    assert SecretScanner().spans(identifier_text)
    scanner = SecretScanner(common_identifiers(docs))
    assert not scanner.spans(identifier_text) and scanner.spans(secret_text)


def test_handles_edge_case_rows(spark):
    secret_text = "token=abcdef "
    rows = [
        (1, None),
        (2, ""),
        (None, secret_text),
        (3, secret_text),
        (3, secret_text),
        (4, "z" * 2_000_000 + " " + secret_text * 20_000),
    ]
    scanned = find_secrets(
        with_conflicting_columns(documents(spark, rows)).selectExpr(
            "*", "'old' AS spans"
        )
    )
    assert_rows(
        scanned,
        [(1, 0), (2, 0), (None, 1), (3, 1), (3, 1), (4, 20_000)],
        "doc_id",
        "size(spans)",
    )
    assert_conflicting_columns_preserved(scanned)
    assert find_secrets(documents(spark, [])).collect() == []
