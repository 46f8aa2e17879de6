"""Render conversations as training text using a chat template, with round-trip validation.

Each rendered conversation is parsed back and compared with its source turns. On a mismatch, content that conflicts
with the template is escaped and the check is repeated. This prevents content from injecting a turn or terminating one
early, and leaves non-conflicting text unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, floor, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.columns import text_or_empty

# Opening and closing turn delimiters for each role.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Other roles are rendered by name. These delimiters go before the role name, before the text and after the text.
FALLBACK_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

_CHARS_PER_BATCH = 2**22
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "stretch": pa.int64(),
        "part": pa.int32(),
        "text": pa.string(),
        "loss_spans": _SPANS_TYPE,
        "whole": pa.bool_(),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class Turn(NamedTuple):
    role: str
    text: str


class ChatTemplate:
    """Renders and parses delimited conversation turns. Only text from ``trained_role`` contributes to the loss.

    A delimiter is escaped by inserting a backslash after its first character, so tokenizers do not match it. Content
    that already looks escaped gets an extra backslash, and parsing removes one. Other backslashes are unchanged.
    """

    def __init__(
        self,
        role_delimiters: Mapping[str, tuple[str, str]] = ROLE_DELIMITERS,
        fallback_delimiters: tuple[str, str, str] = FALLBACK_DELIMITERS,
        trained_role: str = "assistant",
    ) -> None:
        self.frames = dict(role_delimiters)
        self.other_frame = tuple(fallback_delimiters)
        self.trained_role = trained_role
        self._roles = {pair: role for role, pair in self.frames.items()}
        delimiters = sorted(
            {*fallback_delimiters, *sum(self._roles, ())},
            key=lambda delimiter: (-len(delimiter), delimiter),
        )
        if len(self._roles) < len(self.frames) or any(
            len(delimiter) < 2 or "\\" in delimiter for delimiter in delimiters
        ):
            raise ValueError(
                "frames must differ, and control strings need two characters and no backslash"
            )

        def compile_escape_regex(pattern: str) -> re.Pattern:
            alternatives = (
                rf"(?<={re.escape(delimiter[0])}){pattern}(?=\\*+{re.escape(delimiter[1:])})"
                for delimiter in delimiters
            )
            return re.compile("|".join(alternatives))

        self._control = re.compile(f"({'|'.join(map(re.escape, delimiters))})")
        self._conflict = compile_escape_regex("")
        self._escape = compile_escape_regex(r"\\")

    def escape(self, content: str) -> str:
        return self._conflict.sub(r"\\", content)

    def unescape(self, content: str) -> str:
        return self._escape.sub("", content) if "\\" in content else content

    def parse(self, text: str) -> list[Turn] | None:
        """Parse rendered text into turns, or return None if it does not match the template."""
        segments = self._control.split(text)
        contents = segments[::2]
        delimiters = tuple(segments[1::2])
        turns, pos = [], 0
        while not contents[pos]:
            if pos == len(delimiters):
                return turns
            if (role := self._roles.get(delimiters[pos : pos + 2])) is not None:
                pos += 2
            elif delimiters[pos : pos + 3] == self.other_frame:
                role = self.unescape(contents[pos + 1])
                pos = pos + 3
            else:
                break
            turns.append(Turn(role, self.unescape(contents[pos - 1])))
        return None

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return text that parses back to exactly these turns, and its loss spans as code point offsets."""
        rendered_turns = [self._framed(turn, escaped=False) for turn in turns]
        unescaped_indices = set(range(len(turns)))
        while self.parse(text := "".join(map("".join, rendered_turns))) != list(turns):
            conflicts = {
                i
                for i in unescaped_indices
                if self.parse("".join(rendered_turns[i])) != [turns[i]]
            } or set(unescaped_indices)
            if not conflicts:
                raise ValueError(
                    "the template is ambiguous: its control strings overlap"
                )
            for i in conflicts:
                rendered_turns[i] = self._framed(turns[i], escaped=True)
            unescaped_indices -= conflicts

        spans, offset = [], 0
        for turn, (opening, content, closing) in zip(turns, rendered_turns):
            if turn.role == self.trained_role:
                spans.append(
                    (offset + len(opening), offset + len(opening) + len(content))
                )
            offset += len(opening) + len(content) + len(closing)
        return text, spans

    def _framed(self, turn: Turn, escaped: bool) -> tuple[str, str, str]:
        role, text = map(self.escape, turn) if escaped else turn
        role_prefix, text_prefix, closing = self.other_frame
        opening, closing = self.frames.get(
            turn.role, (role_prefix + role + text_prefix, closing)
        )
        return opening, text, closing


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_stretch: int = 256,
    chars_per_part: int = 2**20,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, stretch, part, text, loss_spans, whole)``.

    ``stretch`` buckets turns by turn number. A typical conversation fits in bucket 0 and yields one row, flagged
    ``whole``. A very large one is partitioned across tasks by bucket, and each bucket is split at turn boundaries into
    parts of about ``chars_per_part`` characters. Concatenating them by bucket and part gives the full conversation.

    Every row is a turn, including duplicates. Turns are sorted by number (nulls last), then by role and text. A null
    role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored.
    """

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, bucket), rows in groupby(
            _rows(batches), itemgetter("conv_id", "stretch")
        ):
            first_row = next(rows)
            has_other_buckets = first_row["role"] is None
            parts = _chunk_rows(
                rows if has_other_buckets else chain([first_row], rows), chars_per_part
            )
            for part_index, (part, next_part) in enumerate(
                pairwise(chain(parts, [None]))
            ):
                text, spans = template.render(
                    [Turn(row["role"], row["text"]) for row in part]
                )
                is_single_part = (
                    bucket == 0
                    and part_index == 0
                    and not has_other_buckets
                    and next_part is None
                )
                yield dict(
                    zip(
                        _PARTS_SCHEMA.names,
                        (conv_id, bucket, part_index, text, spans, is_single_part),
                    )
                )

    bucketed_df = turns_df.select(
        col("conv_id").cast("long"),
        floor(col("turn") / turns_per_stretch).alias("stretch"),
        "turn",
        *(make_valid_utf8(text_or_empty(name)).alias(name) for name in Turn._fields),
    )
    # A sentinel row with a null role sorts first in bucket 0 and signals that the conversation has other buckets.
    multi_bucket_ids_df = (
        bucketed_df.where("stretch IS DISTINCT FROM 0").select("conv_id").distinct()
    )
    bucketed_df = bucketed_df.unionByName(
        multi_bucket_ids_df.selectExpr("*", "0L AS stretch", "0 AS turn"),
        allowMissingColumns=True,
    )
    sort_keys = ("conv_id", asc_nulls_last("turn"), *Turn._fields)
    sorted_df = bucketed_df.repartition("conv_id", "stretch").sortWithinPartitions(
        *sort_keys
    )
    return _map_in_arrow(sorted_df, render_partition, _PARTS_SCHEMA)


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests for each rendered conversation, for auditing against the source.

    ``turns_sha256`` covers each role and text, both followed by a line feed. ``loss_sha256`` covers the unescaped text
    in the loss spans. Conversations flagged ``whole`` are hashed map-side, so their text is not shuffled. Hashing is
    sequential, so the parts of any other conversation are streamed in order through a single task.
    """

    def digest_single_part(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            (
                _digest_conversation(row["conv_id"], [row], template)
                if row["whole"]
                else row
            )
            for row in _rows(batches)
        )

    def digest_multipart(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, n_turns), rows in groupby(
            _rows(batches), itemgetter("conv_id", "n_turns")
        ):
            yield from (
                [_digest_conversation(conv_id, rows, template)]
                if n_turns is None
                else rows
            )

    partially_digested_df = _map_in_arrow(
        formatted_df.select(_PARTS_SCHEMA.names),
        digest_single_part,
        pa.unify_schemas([_PARTS_SCHEMA, _DIGESTS_SCHEMA]),
    )
    sorted_df = partially_digested_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("stretch"), "part"
    )
    return _map_in_arrow(sorted_df, digest_multipart, _DIGESTS_SCHEMA)


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        if (turns := template.parse(text := part["text"])) is None:
            raise ValueError(
                f"conversation {conv_id} was not rendered with this template"
            )
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns = n_turns + len(turns)
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + len(text)
    return dict(
        zip(
            _DIGESTS_SCHEMA.names,
            (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            ),
        )
    )


def _map_in_arrow(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: _to_record_batches(map_fn(batches), schema),
        from_arrow_schema(schema),
    )


def _rows(
    batches: Iterator[pa.RecordBatch], rows_per_slice: int = 256
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _chunk_rows(rows: Iterable[dict], target_chars: int) -> Iterator[list[dict]]:
    """Chunk consecutive rows, flushing once their strings reach ``target_chars``. Each counts as its length plus 1."""
    chunk, n_chars = [], 0
    for row in rows:
        chunk.append(row)
        n_chars += sum(
            len(value) + 1 for value in row.values() if isinstance(value, str)
        )
        if n_chars >= target_chars:
            yield chunk
            chunk, n_chars = [], 0
    if chunk:
        yield chunk


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in _chunk_rows(rows, _CHARS_PER_BATCH)
    )
