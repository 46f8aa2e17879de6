"""Detect credentials using known patterns and a compression-based novelty score.

An identifier or phrase compresses well given the surrounding text and the corpus's common identifiers, whereas a
randomly generated key cannot be predicted from either. A string in a sensitive context is therefore reported if
zstandard, primed with both, still needs most of a byte per character to encode it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    desc,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

from rollbook.llm.columns import text_or_empty

# Maps each kind to a regex whose last group captures the secret, and the minimum length of that group.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
NOVEL = "novel"
KINDS = (*PATTERNS, NOVEL)

# Keywords and token prefixes that mark the following text as sensitive.
_CUES = "passw|passphrase|secret|token|apikey|bearer|credential|private|signature|cookie|session|webhook"
_LEADING_CUES = "pwd|key|auth"
_SENSITIVE_WORDS = (
    rf"{_CUES}|(?:(?<![a-z])|(?=(?-i:[A-Z][a-z])))(?!authors?\b)(?:{_LEADING_CUES})"
)
SENSITIVE_PATTERN = (
    rf"(?ai){_SENSITIVE_WORDS}"
    r"|://[^/\s:@]+:(?=[^/\s@]+@)|\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[-_]|AIza|eyJ)"
)
# Identifier parts that are common in code and configuration, regardless of the corpus.
CODE_WORDS = """
    access account address admin algorithm application authentication authorization callback certificate change client
    config configuration connection context create credentials current database default development dummy encryption
    endpoint environment example expiration factory generate handler header identifier insert manager message object
    parameter password placeholder private production provider public refresh replace request response sample secret
    security server service session settings signature storage string token update username validate value variable your
""".split()

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{{{least},}}+(?:(?:\.|\r?\n)[A-Za-z0-9+/_-]{{{least},}}+)*+={{0,2}}"
_PLAIN_WORDS_PATTERN = r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[/_.\r\n-])++"
# A sensitive key name and the separator before its value.
_SECRET_PREFIX_PATTERN = re.compile(
    rf"""(?ai)(?:{_SENSITIVE_WORDS})[\w-]*+(?P<gap>["']?\]?(?:\s*+(?:=>|:?=++|[:(,>])|\s++is\b:?)?\s*+)"""
)
_QUOTED_VALUE_PATTERN = re.compile(
    r"""[bru]?(["'`])(?P<value>(?:\\.|(?!\1).)*+|(?:(?!\1).)*+)\1"""
)
# An unquoted value ends at whitespace, a closing tag or the next parameter of a query or connection string.
_UNQUOTED_VALUE_PATTERN = re.compile(r"(?:(?!</\w++>|[&;,][A-Za-z_]{3,}+=)\S)*+")
_TRAILING_PUNCTUATION = ".,;:)]}>\"'`"
_URL_PASSWORD_PATTERN = re.compile(r"://[^/\s:@]*+:(?P<value>[^/\s]+)@")
_WORD_PATTERN = re.compile(
    r"[^\W\d_][^\W\d_A-Z]{2,}+|[A-Z]{3,}+|(?<!\S)[^\W\d_]++(?=[\s.'])"
)
_NUMERIC_OR_URL_PATTERN = re.compile(
    r"[($]?\d++(?:[-+.,:/T ]\d++)++[Z%]?|[a-z][a-z0-9+]*+://\S*+"
)
_IDENTIFIER_PART_PATTERN = r"(?<![a-z0-9])[A-Za-z][a-z]{3,13}+(?![a-z0-9])"
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, sure: boolean>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    sure: bool


@dataclass(frozen=True)
class NoveltyConfig:
    """Thresholds for novelty detection, which considers both tokens and whole values.

    A token has at least ``least_chars`` characters and follows a sensitive keyword within ``cue_chars``. A value has
    at least ``least_value_chars`` arbitrary characters, and directly follows a sensitive key or is a URL password.
    A word-like candidate with no digits is treated as prose or an identifier unless it is a single quoted token.
    """

    least_chars: int = 16
    cue_chars: int = 48
    context_chars: int = 256
    least_bytes_per_char: float = 0.65
    least_value_chars: int = 8


def common_identifiers(docs: DataFrame, max_words: int = 4096) -> list[str]:
    """Return the words and identifier parts with the highest document frequency.

    They are too short to mask a key that has been copied into many documents.
    """
    parts = array_distinct(
        regexp_extract_all(text_or_empty(), lit(_IDENTIFIER_PART_PATTERN), 0)
    )
    counts = (
        docs.select(explode(parts).alias("word"))
        .groupBy("word")
        .count()
        .filter("count > 1")
    )
    return [word for word, _ in counts.orderBy(desc("count"), "word").take(max_words)]


def _find_value_spans(text: str) -> Iterator[tuple[int, int, bool]]:
    """Yield the start and end offsets of each candidate value, and whether it is delimited on both sides."""
    for match in _URL_PASSWORD_PATTERN.finditer(text):
        yield *match.span("value"), True
    lower_text, limit = text.lower(), len(text)
    # Fast path: most texts have no sensitive keyword, and a substring search is much faster than the regex.
    if not any(
        keyword in lower_text for keyword in f"{_CUES}|{_LEADING_CUES}".split("|")
    ):
        return
    for prefix in reversed(
        [prefix for prefix in _SECRET_PREFIX_PATTERN.finditer(text) if prefix["gap"]]
    ):
        if quoted := _QUOTED_VALUE_PATTERN.match(text, prefix.end()):
            yield *quoted.span("value"), True
        else:
            unquoted = _UNQUOTED_VALUE_PATTERN.match(text, prefix.end(), limit)[0]
            yield prefix.end(), prefix.end() + len(
                unquoted.rstrip(_TRAILING_PUNCTUATION)
            ), False
        # A key with no whitespace before its value ends the previous unquoted value, so long chains are scanned once.
        if not any(map(str.isspace, prefix["gap"])):
            limit = prefix.start()


def _is_benign_value(value: str) -> bool:
    """Return whether a value is a date, an amount or a URL, or has no digits and consists mostly of words."""
    letter_count = sum(map(str.isalpha, value))
    word_chars = sum(map(len, _WORD_PATTERN.findall(value)))
    is_word_like = word_chars >= max(0.8 * letter_count, len(value) / 2) and not any(
        map(str.isdigit, value)
    )
    return is_word_like or bool(_NUMERIC_OR_URL_PATTERN.fullmatch(value))


class SecretScanner:
    """Scans one text at a time for secrets. It holds a primed compressor, so each task creates its own instance."""

    def __init__(
        self, identifiers: Sequence[str] = (), novelty: NoveltyConfig = NoveltyConfig()
    ) -> None:
        self.novelty = novelty
        # Matches near the end of a dictionary are the cheapest to encode, so the most common words come last.
        case_variants = [
            convert(word)
            for convert in (str.upper, str.title, str.lower)
            for word in CODE_WORDS
        ]
        vocabulary = "_".join([*reversed(identifiers), *case_variants]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            vocabulary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            level=15, dict_data=dictionary, write_content_size=False
        )
        self._candidate = re.compile(
            _CANDIDATE_PATTERN.format(least=novelty.least_chars)
        )
        self._sensitive = re.compile(SENSITIVE_PATTERN)

    def spans(self, text: str) -> list[Span]:
        matches = sorted(
            (match.start(), KINDS.index(kind), match.end())
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[match.re.groups]) >= min_length
        )
        starts = [span[0] for span in matches]
        max_ends = [0, *accumulate((span[2] for span in matches), max)]

        def is_uncovered(start: int, end: int) -> bool:
            return max_ends[bisect_right(starts, start)] < end

        token_spans = (match.span() for match in self._candidate.finditer(text))
        secrets = [
            span
            for span in token_spans
            if is_uncovered(*span) and self._is_secret(text, *span)
        ]
        secrets += [
            (start, end)
            for start, end, is_delimited in _find_value_spans(text)
            if is_uncovered(start, end)
            and self._is_secret_value(text, start, end, is_delimited)
        ]
        novel = []
        for start, end in sorted(secrets, key=lambda span: (span[0], -span[1])):
            if not novel or novel[-1][2] < end:
                novel.append((start, KINDS.index(NOVEL), end))
        return [
            Span(KINDS[kind], start, end, KINDS[kind] != NOVEL)
            for start, kind, end in sorted(matches + novel)
        ]

    def marginal_bytes(self, text: str, start: int, end: int) -> int:
        """Return the bytes a span adds to the compressed size of its context, with repeats of the span masked out."""
        candidate = text[start:end]
        radius = self.novelty.context_chars
        before = text[max(0, start - radius - len(candidate)) : start].replace(
            candidate, " " * len(candidate)
        )
        after = text[end : end + radius + len(candidate)].replace(
            candidate, " " * len(candidate)
        )
        context = after[:radius] + before[-radius:]
        baseline, total = (
            len(self._compressor.compress(part.encode()))
            for part in (context, context + candidate)
        )
        return total - baseline

    def _is_secret(self, text: str, start: int, end: int) -> bool:
        is_quoted_alpha = text[start:end].isalpha() and text[start - 1 : start] + text[
            end : end + 1
        ] in ('""', "''")
        return bool(
            self._sensitive.search(
                text, max(0, start - self.novelty.cue_chars), end + 1
            )
            and (
                is_quoted_alpha
                or not re.fullmatch(_PLAIN_WORDS_PATTERN, text[start:end])
            )
            and self._is_novel(text, start, end)
        )

    def _is_secret_value(
        self, text: str, start: int, end: int, is_delimited: bool
    ) -> bool:
        value = text[start:end]
        return (
            len(value) >= self.novelty.least_value_chars
            and (
                is_delimited
                and value.isascii()
                and value.isalpha()
                or not _is_benign_value(value)
            )
            and self._is_novel(text, start, end)
        )

    def _is_novel(self, text: str, start: int, end: int) -> bool:
        return self.marginal_bytes(
            text, start, end
        ) >= self.novelty.least_bytes_per_char * (end - start)


def find_secrets(
    docs: DataFrame, novelty: NoveltyConfig = NoveltyConfig(), output_col: str = "spans"
) -> DataFrame:
    """Add or replace an array column of ``(kind, start, end, sure)``, sorted by start and then in ``KINDS`` order.

    Offsets are in code points, and the end is exclusive. Every leftmost match of :data:`PATTERNS` has ``sure`` set.
    A novel string is added unless another span covers it. Rows are scanned independently, and null text has no spans.
    """
    identifiers = common_identifiers(docs)

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(identifiers, novelty)
        dtype = pa.list_(
            pa.struct(
                {
                    "kind": pa.string(),
                    "start": pa.int64(),
                    "end": pa.int64(),
                    "sure": pa.bool_(),
                }
            )
        )
        for texts in batches:
            yield pa.array([scanner.spans(text.as_py()) for text in texts], dtype)

    return docs.withColumn(
        output_col,
        arrow_udf(scan_batches, _SPANS_TYPE)(make_valid_utf8(text_or_empty())),
    )
