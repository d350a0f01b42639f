"""Detect benchmark contamination in training texts using spaced seeds, allowing word substitutions.

A text is contaminated if a window of 13 consecutive words matches a window of a benchmark item with
at most two substitutions. Words are case-insensitive runs of letters and digits. Items of 8 to 11
words must match in full, and items of 12 words may differ by one. Shorter items are too short to
indicate contamination and are ignored.

A seed is a hash of the words selected by a binary mask (Ma et al., "PatternHunter", 2002). For any
two substitutions, some mask placement avoids both, so joining on seeds has no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    sha2,
    sort_array,
    struct,
    unhex,
)

from sunsift.llm.characters import (
    HASH_BASE,
    DIGIT,
    to_code_points,
    classify_code_points,
    to_lowercase,
    find_label_runs,
    mix_hashes,
    hash_spans,
)
from sunsift.llm.columns import unique_column_name, map_chunks, to_valid_utf8
from sunsift.operators.joins import lookup
from sunsift.operators.ranking import first_per_key
from sunsift.workspace import materialize

WINDOW, SUBSTITUTIONS = 13, 2
SEED_MASKS = ("11101011", "11001111")

_SEED_SPAN = len(SEED_MASKS[0])
# Each seed stores the word hashes of every window containing it, padded with 0 outside the text.
_CONTEXT_OFFSETS = np.arange(_SEED_SPAN - WINDOW, WINDOW)
_SEEDS_SCHEMA = "words int, seeds array<struct<seed: long, context: array<int>, start: int, end: int>>"

# The Bloom filter of benchmark seeds uses 2 to 64 MB. Overfilling it only sends more false
# positives to the join. Each probe reads the seed's bits starting at one of the shifts below.
_FILTER_BITS_PER_SEED = 256
_SMALLEST_FILTER = 1 << 24
_LARGEST_FILTER = 1 << 29
_PROBE_SHIFTS = (0, 11, 22, 33)


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text"
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``overlaps`` with ``benchmark`` (``item_id``, ``text``).

    Each overlap has an ``item_id`` and the ``start`` and ``end`` offsets in the text, spanning its
    first to last verified seed. A passage that appears verbatim in several items is attributed to
    the lowest id. Null and empty texts are never flagged, and an empty benchmark flags nothing.
    Matching depends only on the text, so duplicate rows and ids are preserved.
    """
    digest_col = unique_column_name(docs, "digest")
    overlaps_col = unique_column_name(docs, "found")
    overlap = struct("item_id", "start", "end")
    overlaps_df = (
        _find_overlaps(docs, benchmark, text)
        .groupBy(col("digest").alias(digest_col))
        .agg(sort_array(collect_list(overlap)).alias(overlaps_col))
    )
    return (
        lookup(
            docs.withColumn(digest_col, _digest(text)),
            materialize(overlaps_df),
            [digest_col],
        )
        .withColumn("contaminated", col(overlaps_col).isNotNull())
        .withColumn("overlaps", coalesce(overlaps_col, array()))
        .drop(digest_col, overlaps_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text"
) -> DataFrame:
    """Drop the rows that :func:`mark_contaminated` would flag and return the rest unchanged."""
    digest_col = unique_column_name(docs, "digest")
    contaminated_df = (
        _find_overlaps(docs, benchmark, text)
        .select(col("digest").alias(digest_col))
        .distinct()
    )
    hashed_df = docs.withColumn(digest_col, _digest(text))
    return lookup(
        hashed_df, materialize(contaminated_df), [digest_col], "left_anti"
    ).drop(digest_col)


def _find_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str) -> DataFrame:
    """Return one row per overlapping pair of distinct text and benchmark item.

    A Bloom filter prunes seeds during the scan, before any shuffle.
    """
    benchmark_seeds_df = materialize(
        benchmark.select("item_id", _seeds_column("text").alias("found"))
        .selectExpr(
            "item_id",
            f"least(found.words, {WINDOW - SUBSTITUTIONS}) AS needed",
            "inline(found.seeds)",
        )
        .groupBy("seed", col("context").alias("item_context"), "needed")
        .agg(F.min("item_id").alias("item_id"))
    )
    candidates_df = docs.select(
        _digest(text_col).alias("digest"),
        _seeds_column(text_col, _build_bloom_filter(benchmark_seeds_df))["seeds"].alias(
            "seeds"
        ),
    ).filter("size(seeds) > 0")
    candidate_seeds_df = first_per_key(
        candidates_df, ["digest"], ["digest"]
    ).selectExpr("digest", "inline(seeds)")
    return (
        lookup(candidate_seeds_df, benchmark_seeds_df, ["seed"], "inner")
        .withColumn(
            "same", expr("zip_with(context, item_context, (a, b) -> a = b AND a != 0)")
        )
        .filter(
            f"""exists(sequence(1, {len(_CONTEXT_OFFSETS) - WINDOW + 1}),
                first -> size(array_remove(slice(same, first, {WINDOW}), false)) >= needed)"""
        )
        .groupBy("digest", "item_id")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _digest(text_col: str) -> Column:
    return unhex(sha2(col(text_col).cast("string"), 256))


def _build_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    target_bits = 1 << (seeds_df.count() * _FILTER_BITS_PER_SEED).bit_length()
    num_bits = min(max(target_bits, _SMALLEST_FILTER), _LARGEST_FILTER)
    probes_sql = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {num_bits - 1}" for shift in _PROBE_SHIFTS
    )
    nonzero_blocks = (
        seeds_df.selectExpr(f"explode(array({probes_sql})) AS bit")
        .groupBy(expr("bit div 64 AS place"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bloom.view(np.uint64)


def _seeds_column(text_col: str, bloom: np.ndarray | None = None) -> Column:
    return map_chunks(
        lambda texts: _find_seeds(texts, bloom), to_valid_utf8(text_col), _SEEDS_SCHEMA
    )


def _find_seeds(texts: pa.Array, bloom: np.ndarray | None) -> list:
    """Return each text's word count and seeds, pruned by the Bloom filter if one is given."""
    code_points, text_offsets = to_code_points(texts)
    starts, ends = find_label_runs(classify_code_points(code_points) >= DIGIT)
    word_hashes = hash_spans(to_lowercase(code_points), starts, ends)
    word_offsets = starts.searchsorted(text_offsets)

    seeds = np.column_stack(
        [_compute_masked_hashes(word_hashes, mask) for mask in SEED_MASKS]
    ).ravel()
    seed_idx = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS if bloom is not None else ():
        bit_idx = seeds[seed_idx] >> shift & len(bloom) * 64 - 1
        seed_idx = seed_idx[
            bloom[(bit_idx >> 6).view(np.int64)] >> (bit_idx & 63) & 1 == 1
        ]
    seed_starts = seed_idx // len(SEED_MASKS)
    text_idx = word_offsets.searchsorted(seed_starts, side="right") - 1
    fits_in_text = seed_starts + _SEED_SPAN <= word_offsets[text_idx + 1]
    seed_idx = seed_idx[fits_in_text]
    seed_starts = seed_starts[fits_in_text]
    text_idx = text_idx[fits_in_text]

    context_idx = seed_starts[:, None] + _CONTEXT_OFFSETS
    in_bounds = (context_idx >= word_offsets[text_idx, None]) & (
        context_idx < word_offsets[text_idx + 1, None]
    )
    context = np.where(
        in_bounds, word_hashes.take(context_idx, mode="clip").astype(np.int32) | 1, 0
    )
    seed_structs = pa.StructArray.from_arrays(
        [
            seeds[seed_idx].view(np.int64),
            pa.ListArray.from_arrays(
                np.arange(len(seed_starts) + 1) * len(_CONTEXT_OFFSETS), context.ravel()
            ),
            (starts[seed_starts] - text_offsets[text_idx] - 1).astype(np.int32),
            (ends[seed_starts + _SEED_SPAN - 1] - text_offsets[text_idx] - 1).astype(
                np.int32
            ),
        ],
        names=["seed", "context", "start", "end"],
    )
    seeds_per_text = pa.ListArray.from_arrays(
        text_idx.searchsorted(np.arange(len(word_offsets))), seed_structs
    )
    return [np.diff(word_offsets), seeds_per_text]


def _compute_masked_hashes(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    hashes = np.full(max(len(word_hashes) - _SEED_SPAN + 1, 0), int(mask, 2), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            hashes = hashes * HASH_BASE + word_hashes[offset:][: len(hashes)]
    return mix_hashes(hashes)
