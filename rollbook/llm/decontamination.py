"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed (Ma, Tromp and Li, "PatternHunter", 2002) hashes the words at a mask's 1 positions and ignores those at
its 0 positions. Documents and benchmark items are joined on their seeds, and each hit is then verified against the
surrounding words. Only hits are shuffled, each with a bounded context. Items too short for any mask are hashed whole.

A common phrase such as "which of the following is" would create a hot join key, pairing every document and item that
contain it. To avoid this, items with the same context around a seed are verified as one set, and seeds shared by many
different items are extended with those items' rarest words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_repeat,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    least,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rollbook.llm.columns import bind, text_or_empty, words
from rollbook.llm.joins import bloom_prefilter, join_findings, exclude_ids
from rollbook.operators.joins import skew_join
from rollbook.scratch import materialize

_NON_WORD_PATTERN = r"[^\p{L}\p{N}\p{M}]+"
# Matches one character of a script written without spaces. The range check skips the slow script lookup for most text.
_UNSPACED_SCRIPT_PATTERN = (
    r"[[\x{E00}-\x{10FFFF}]&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\x{30FC}\x{FF70}\p{IsBopomofo}\p{IsYi}"
    r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTai_Tham}\p{IsNew_Tai_Lue}\p{IsJavanese}\p{IsBalinese}]]\p{M}*"
)
# Padding values for documents and benchmark items. They differ so that padding never counts as a match.
_DOC_BLANK, _ITEM_BLANK = 0, 1
_FILTER_WORDS = 2**22


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for spaced-seed matching.

    An overlap is a match on ``window`` consecutive words of an item (or all of a shorter item) with a limited number
    of substitutions. The limit is the largest number, up to ``most_replaced``, that always leaves a seed intact, so
    there are no false negatives. The default masks allow 3 substitutions in 16 words, 2 in 13 to 15, 1 in 10 to 12
    and none in fewer.

    Seeds with more than ``crowd`` distinct contexts in the benchmark are extended. This does not affect the results.
    """

    masks: tuple[str, ...] = ("1110111", "111010000011")
    window: int = 16
    most_replaced: int = 3
    crowd: int = 64

    def __post_init__(self) -> None:
        if not max(map(len, self.masks)) <= self.window <= 32:
            raise ValueError("the window must hold every mask, and at most 32 words")

    @property
    def shortest(self) -> int:
        return min(map(len, self.masks))

    @property
    def margin(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - self.shortest

    def tolerance(self, length: int) -> int:
        """Return the number of substitutions allowed in ``length`` words, or 0 if no mask fits."""
        seeds = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for n_replaced in range(1, self.most_replaced + 1):
            if not all(
                any(map(set(indices).isdisjoint, seeds))
                for indices in combinations(range(length), n_replaced)
            ):
                return n_replaced - 1
        return self.most_replaced


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    filter_words: int = _FILTER_WORDS,
) -> DataFrame:
    """Return ``(doc_id, item_id, matched_words)`` for each overlapping document and ``(item_id, text)`` benchmark row.

    ``matched_words`` is the number of matching words in the pair's best window. Words are case-insensitive runs of
    letters and digits, or single characters in scripts written without spaces. Items too short for any mask must match
    in full. Null texts and texts without words never match. Rows with the same id count as one document or item.
    ``filter_words`` caps the size of the broadcast Bloom filter of benchmark seeds. It does not affect the results,
    however large the benchmark is.
    """
    matches, members = _matches(docs, benchmark, seeds, filter_words)
    overlaps = skew_join(matches, members, ["item_set"]).groupBy("doc_id", "item_id")
    return overlaps.agg(F.max("matched_words").alias("matched_words"))


def _matches(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds,
    filter_words: int = _FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``(doc_id, item_set, matched_words)`` overlaps and the ``(item_set, item_id)`` membership table."""
    lengths = (
        benchmark.select(least(size(_tokenize()), lit(seeds.shortest)))
        .distinct()
        .collect()
    )
    short_lengths = sorted(
        length for (length,) in lengths if 0 < length < seeds.shortest
    )
    index = materialize(_build_benchmark_index(benchmark, seeds, short_lengths))
    pattern_cols = ["key", "item_words", "needed"]
    patterns = index.groupBy(pattern_cols).agg(
        bit_xor(xxhash64("item_id")).alias("item_set")
    )
    members = (
        skew_join(index, patterns, pattern_cols)
        .select("item_set", "item_id")
        .distinct()
    )

    hits = bloom_prefilter(
        _explode_seeds(docs, "doc_id", seeds, short_lengths, _DOC_BLANK),
        index,
        "seed",
        filter_words,
    )
    hits = hits.select(
        "doc_id", "seed", _seed_context(seeds).alias("doc_words")
    ).distinct()
    hot_seeds = (
        index.filter("key != seed").selectExpr("seed", "true AS crowded").distinct()
    )
    join_keys = when(col("crowded"), _extended_seeds("doc_words")).otherwise(
        array("seed")
    )
    probes = skew_join(hits, hot_seeds, ["seed"], "left").select(
        "doc_id", "doc_words", explode(join_keys).alias("key")
    )
    scored = (
        skew_join(probes, patterns, ["key"])
        .groupBy("doc_id", "item_set", "needed")
        .agg(F.max(_max_window_matches(seeds)).alias("matched_words"))
    )
    return scored.filter("matched_words >= needed").drop("needed"), members


def _build_benchmark_index(
    benchmark: DataFrame, seeds: SpacedSeeds, short_lengths: Sequence[int]
) -> DataFrame:
    """Build the ``(item_id, seed, key, item_words, needed)`` index of benchmark seeds.

    A document that joins on ``key`` overlaps the item if a window has at least ``needed`` matching words.
    """
    min_matches_by_length = lit(
        [length - seeds.tolerance(length) for length in range(seeds.window + 1)]
    )
    min_matches = min_matches_by_length[least("n_words", lit(seeds.window))].alias(
        "needed"
    )
    is_valid_seed = f"IF(whole > 0, place = 0 AND n_words = whole, place + {seeds.shortest} <= n_words)"
    item_seeds = _explode_seeds(
        benchmark, "item_id", seeds, short_lengths, _ITEM_BLANK
    ).filter(is_valid_seed)
    contexts = materialize(
        item_seeds.select(
            "item_id", "seed", _seed_context(seeds).alias("item_words"), min_matches
        )
    )
    context_counts = contexts.groupBy("seed").agg(
        count_distinct(xxhash64("item_words")).alias("variety")
    )
    hot_seeds = context_counts.filter(col("variety") > seeds.crowd)
    regular_entries = skew_join(contexts, hot_seeds, ["seed"], "left_anti").withColumn(
        "key", col("seed")
    )
    extended_entries = _build_extended_entries(
        skew_join(contexts, hot_seeds, ["seed"], "left_semi"), seeds
    )
    return regular_entries.unionByName(extended_entries).distinct()


def _extended_seeds(context_col: str) -> Column:
    """Hash the seed with each context word and its offset."""
    return transform(context_col, lambda word, offset: xxhash64("seed", offset, word))


def _build_extended_entries(contexts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Build an index entry for each window and each word that could be its rarest match with a document.

    With ``n`` mismatches allowed, the rarest match is among the ``n + 1`` rarest words. Any rarer words must be
    mismatches and are masked out, so items that share only a phrase produce entries that are either rare or identical.
    """
    tokens = contexts.select(
        "*", posexplode(_extended_seeds("item_words")).alias("offset", "key")
    )
    tokens = tokens.filter(col("item_words")[col("offset")] != _ITEM_BLANK)
    window_offsets = F.filter(
        "by_rarity", lambda offset: (offset - col("start")).between(0, seeds.window - 1)
    )
    max_mismatches = size("by_rarity") - col("needed")

    def mask_skipped_word(word: Column, offset: Column) -> Column:
        return when(array_contains("compared", offset), word).otherwise(_ITEM_BLANK)

    return (
        skew_join(tokens, tokens.groupBy("key").count(), ["key"])
        .groupBy(contexts.columns)
        .agg(
            sort_array(collect_set(struct("count", "offset")))["offset"].alias(
                "by_rarity"
            )
        )
        .withColumn("start", explode(sequence(lit(0), lit(seeds.margin))))
        .withColumn("by_rarity", window_offsets)
        .filter(max_mismatches >= 0)
        .withColumn("skipped", explode(sequence(lit(0), max_mismatches)))
        .withColumn("compared", F.slice("by_rarity", col("skipped") + 1, seeds.window))
        .withColumn("key", _extended_seeds("item_words")[col("compared")[0]])
        .select(
            "item_id",
            "seed",
            "key",
            transform("item_words", mask_skipped_word).alias("item_words"),
            "needed",
        )
    )


def _tokenize() -> Column:
    return words(
        regexp_replace(lower(text_or_empty()), _UNSPACED_SCRIPT_PATTERN, " $0 "),
        _NON_WORD_PATTERN,
    )


def _explode_seeds(
    texts: DataFrame,
    id_col: str,
    seeds: SpacedSeeds,
    short_lengths: Sequence[int],
    padding: int,
) -> DataFrame:
    """Return one row per word position and mask. ``padding`` must differ between the two sides of the join.

    Each of ``short_lengths`` adds an all-ones mask. ``whole`` holds the length for these masks and 0 for all others.
    """
    masks = [*seeds.masks, *("1" * length for length in short_lengths)]
    min_mask_length = min(map(len, masks))
    pad = lit(padding).cast("long")
    word_hashes = transform(_tokenize(), lambda word: xxhash64(word))
    padded = concat(
        array_repeat(pad, seeds.margin), word_hashes, array_repeat(pad, seeds.window)
    )
    seed_hashes = [
        xxhash64(
            lit(mask_id),
            *(
                col("words")[col("place") + seeds.margin + offset]
                for offset in _mask_offsets(mask)
            ),
        )
        for mask_id, mask in enumerate(masks)
    ]
    return (
        texts.select(id_col, explode(array(padded)).alias("words"))
        .withColumn("n_words", size("words") - seeds.margin - seeds.window)
        .filter(col("n_words") >= min_mask_length)
        .withColumn(
            "place", explode(sequence(lit(0), col("n_words") - min_mask_length))
        )
        .select("*", posexplode(array(*seed_hashes)).alias("mask", "seed"))
        .withColumn(
            "whole", lit([*[0] * len(seeds.masks), *short_lengths])[col("mask")]
        )
    )


def _seed_context(seeds: SpacedSeeds) -> Column:
    """Return the words of all windows that can contain the seed at ``place``, or only a whole-item seed's own words."""
    span = F.slice("words", col("place") + seeds.margin + 1, col("whole"))
    return when(col("whole") > 0, span).otherwise(
        F.slice("words", col("place") + 1, seeds.margin + seeds.window)
    )


def _max_window_matches(seeds: SpacedSeeds) -> Column:
    match_flags = zip_with(
        "doc_words", "item_words", lambda left, right: (left == right).cast("long")
    )
    bitmap = aggregate(match_flags, lit(0).cast("long"), lambda acc, bit: 2 * acc + bit)
    masks = lit([(2**seeds.window - 1) << start for start in range(seeds.margin + 1)])
    return bind(
        bitmap,
        lambda bits: array_max(
            transform(masks, lambda mask: bit_count(bits.bitwiseAND(mask)))
        ),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add or replace ``contaminated``, ``n_items`` and ``matched_words`` (the maximum over all overlaps).

    Rows with a null id are never flagged. The item count is computed once per distinct combination of item sets and
    reused for all documents with that combination.
    """
    matches, members = _matches(docs, benchmark, seeds)
    doc_matches = matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_set")).alias("item_sets"),
        F.max("matched_words").alias("matched_words"),
    )
    doc_matches = materialize(doc_matches.withColumn("profile", xxhash64("item_sets")))
    profiles = doc_matches.select(
        "profile", explode("item_sets").alias("item_set")
    ).distinct()
    profile_items = (
        skew_join(profiles, members, ["item_set"])
        .select("profile", "item_id")
        .distinct()
    )
    item_counts = profile_items.groupBy("profile").agg(count("*").alias("n_items"))
    return join_findings(
        docs,
        skew_join(doc_matches.drop("item_sets"), item_counts, ["profile"]),
        lambda row: {
            "contaminated": row.isNotNull(),
            "n_items": coalesce(row["n_items"], lit(0)),
            "matched_words": coalesce(row["matched_words"], lit(0)),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving the columns unchanged."""
    matches, _ = _matches(docs, benchmark, seeds)
    return exclude_ids(docs, matches.select("doc_id").distinct())
