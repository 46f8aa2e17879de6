"""Word shingling and Jaccard similarity for near-duplicate detection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh3_64_intdigest

from rollbook.operators.joins import skew_join

# Fibonacci hashing constant (2**64 / golden ratio). Multiplying by it spreads any input change over the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hamming_distance(left: str, right: str, num_words: int) -> Column:
    """Return the Hamming distance between two arrays of ``num_words`` 64-bit integers."""
    return expr(
        " + ".join(
            f"bit_count(get({left}, {i}) ^ get({right}, {i}))" for i in range(num_words)
        )
    )


@dataclass(frozen=True)
class Similarity:
    """Two texts are near duplicates if their ``words``-word shingles have a Jaccard similarity of ``percent``% or more.

    Texts are UTF-8 bytes, split on ASCII whitespace with A to Z lowercased. A text with fewer than ``words`` words
    forms a single shingle. A text without words has no shingles and matches nothing.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes in ascending order."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.words, len(words))
        shingles = word_hashes[: len(words) - width + 1]
        for offset in range(1, width):
            shingles = (shingles ^ (shingles >> 29)) * HASH_MULTIPLIER + word_hashes[
                offset : offset + len(shingles)
            ]
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``(doc_id, other_id)`` pairs whose exact Jaccard similarity meets the threshold.

        The full shingle sets are built from the ``(doc_id, text)`` rows of ``texts``.
        """
        other_texts = texts.selectExpr("doc_id AS other_id", "text AS other_text")
        joined = skew_join(
            skew_join(pairs, texts.select("doc_id", "text"), ["doc_id"]),
            other_texts,
            ["other_id"],
        )
        return joined.select("doc_id", "other_id", "text", "other_text").mapInArrow(
            self._keep_linked, "doc_id bigint, other_id bigint"
        )

    def _keep_linked(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = []
            for text, other_text in zip(batch["text"], batch["other_text"]):
                left = self.shingles(text.as_py())
                right = self.shingles(other_text.as_py())
                overlap = len(left & right)
                mask.append(
                    overlap > 0
                    and 100 * overlap
                    >= self.percent * (len(left) + len(right) - overlap)
                )
            yield batch.select(["doc_id", "other_id"]).filter(
                pa.array(mask, pa.bool_())
            )
