"""Column expressions that generate candidate PII spans and the features used to classify them.

Offsets are zero-based code point positions with an exclusive end. Every regex runs in time linear in the text length:
a match starts only at the beginning of a run of its characters, and its quantifiers are possessive.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    decode,
    encode,
    flatten,
    forall,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

from rollbook.llm.columns import bind, cumulative_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

# Context keywords that indicate each kind of PII (CUES) or a non-personal number (NEGATIVE_CUES).
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "connection from"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "telephone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
NEGATIVE_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "serial",
    "tracking",
    "part",
    "ticket",
    "total",
    "date",
)

_CONTEXT_CHARS = 32
_BYTE_ORDER_MARK = bytes.fromhex("0000feff")
_EMAIL_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_AT, _DOT = (rf"\x20?[\[(](?i:{word})[\])]\x20?" for word in ("at", "dot"))


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        doubled = translate(digits, "0123456789", "0246813579")
        checksum = aggregate(
            sequence(lit(1), F.length(digits)),
            lit(0),
            lambda acc, i: acc
            + when(i % 2 == 0, doubled)
            .otherwise(digits)
            .substr(-i, lit(1))
            .cast("int"),
        )
        return when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind(_extract_digits(value), passes_luhn)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class CandidateGenerator(NamedTuple):
    """A regex whose leftmost matches are candidates. Matches that ``proof`` validates are PII regardless of score."""

    kind: str
    pattern: str
    proof: Callable[[Column], Column] = lambda value: lit(False)


# Each key is a much cheaper prefilter regex; its generators run only on texts that match it.
CANDIDATE_GENERATORS = {
    "@": [
        CandidateGenerator(
            "email",
            rf"{_EMAIL_LOCAL_PART_PATTERN}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            lambda value: lit(True),
        )
    ],
    r"[\[(](?i:at)": [
        CandidateGenerator(
            "email",
            rf"{_EMAIL_LOCAL_PART_PATTERN}{_AT}[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)++",
        )
    ],
    ":[0-9A-Fa-f]{0,4}:": [
        CandidateGenerator(
            "ip", r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}+"
        )
    ],
    "[0-9]": [
        CandidateGenerator(
            "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
        ),
        CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
        CandidateGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
        CandidateGenerator(
            "phone", r"(?:\([0-9]{2,5}\)\x20?)?[0-9](?:[\x20./-]?[0-9]){6,}+"
        ),
        CandidateGenerator(
            "phone",
            r"(?:\+[0-9]{1,3}\x20?)?\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        ),
        CandidateGenerator(
            "ssn", r"(?<![0-9])[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}(?![0-9])"
        ),
        CandidateGenerator(
            "iban",
            r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}+(?:\x20?[0-9]{1,3})?",
        ),
    ],
}


def with_text_slicer(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``func`` with a ``(start, end)`` function that slices the text in time proportional to the slice length.

    ``substring`` scans a string from the start on every call. Fixed-width UTF-32 encoding allows random access instead.
    """

    def apply_with_slicer(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        return func(slice_text)

    return bind(encode(text, "UTF-32"), apply_with_slicer)


def _generate_candidates(text: Column, generator: CandidateGenerator) -> Column:
    """Return a span for each match of the generator's pattern, or null if there are no matches.

    Spark does not report match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def locate_matches(matches: Column) -> Column:
        def build_span(value: Column, end: Column) -> Column:
            fields = {
                "kind": lit(generator.kind),
                "start": end - F.length(value),
                "end": end,
                "value": value,
            }
            fields["sure"] = generator.proof(value)
            return struct(*(field.alias(name) for name, field in fields.items()))

        lengths = zip_with(
            matches,
            split(text, generator.pattern),
            lambda value, gap: F.length(concat(gap, value)),
        )
        end_offsets = cumulative_scan(
            array_compact(lengths), lambda acc, length: acc + length
        )
        spans = bind(
            end_offsets,
            lambda ends: transform(
                matches, lambda value, i: build_span(value, ends[i + 1])
            ),
        )
        return when(size(matches) > 0, spans)

    return bind(regexp_extract_all(text, lit(generator.pattern), 0), locate_matches)


def _extract_features(span: Column, prefix: Column, suffix: Column) -> Column:
    def has_preceding_cue(cues: tuple[str, ...]) -> Column:
        return prefix.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})")

    value, kind = span["value"], span["kind"]
    format_features = [
        *(kind == name for name in KINDS),
        F.length(value),
        F.length(_extract_digits(value)),
        regexp_count(value, lit("[0-9]+")),
        F.length(regexp_extract(value, "[0-9]+", 0)),
        F.length(regexp_extract(reverse(value), "[0-9]+", 0)),
        value.startswith("0"),
        value.contains("::"),
        *(
            F.length(value) - F.length(replace(value, lit(separator)))
            for separator in ".-:/( "
        ),
    ]
    context_features = [
        coalesce(
            *(
                when(kind == name, has_preceding_cue(cues))
                for name, cues in CUES.items()
            )
        ),
        has_preceding_cue(NEGATIVE_CUES),
        prefix.rlike(r"(?:[\p{L}\p{N}+$#]|[\p{L}\p{N}][_/.-]|\)\x20)\z")
        | suffix.rlike(r"\A[_/.-]?[\p{L}\p{N}]"),
    ]
    return array(
        *(feature.cast("double") for feature in format_features + context_features)
    )


def candidates(text: Column) -> Column:
    """Return all candidate spans, including overlapping ones, as an array of ``(kind, start, end, sure, features)``."""

    def concat_non_null(arrays: list[Column]) -> Column:
        return flatten(array_compact(array(*arrays)))

    def featurize_spans(spans: Column) -> Column:
        def add_features(
            span: Column, slice_text: Callable[[Column, Column], Column]
        ) -> Column:
            start, end = span["start"], span["end"]
            context = array(
                slice_text(greatest(start - _CONTEXT_CHARS, lit(0)), start),
                slice_text(end, end + 2),
            )
            features = bind(
                context, lambda ctx: _extract_features(span, ctx[0], ctx[1])
            )
            return span.withField("features", features).dropFields("value")

        featurized = with_text_slicer(
            text,
            lambda slice_text: transform(
                spans, lambda span: add_features(span, slice_text)
            ),
        )
        return when(size(spans) > 0, featurized).otherwise(array())

    span_groups = [
        when(
            text.rlike(prefilter),
            concat_non_null(
                [_generate_candidates(text, generator) for generator in generators]
            ),
        )
        for prefilter, generators in CANDIDATE_GENERATORS.items()
    ]
    return bind(concat_non_null(span_groups), featurize_spans)
