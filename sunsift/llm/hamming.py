"""Connect 64-bit fingerprints within a given Hamming distance using the pigeonhole principle.

Based on Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). When split into
``d + k`` blocks, two fingerprints within distance ``d`` share at least ``k`` identical blocks.
Joining on every combination of ``k`` blocks therefore puts each such pair in a common bucket, where
its distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from sunsift.llm.columns import prepare_workers
from sunsift.operators.joins import lookup
from sunsift.workspace import materialize

# At distance 3 this gives 20 keys of about 32 bits, so even with billions of unrelated
# fingerprints, each collides with only a few others.
_BLOCKS_PER_KEY = 3


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 2048
) -> DataFrame:
    """Return spanning edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within ``max_distance``.

    Pairwise comparison is limited to buckets of at most ``bucket_limit`` fingerprints. Larger
    buckets are split repeatedly on the bits that vary within them, without losing any matches.
    """
    if not 0 <= max_distance <= 64 - _BLOCKS_PER_KEY:
        raise ValueError(f"A distance of {max_distance} bits is out of range.")
    prepare_workers(fingerprints.sparkSession)
    root_bucket_df = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", f"{_key_masks_sql(max_distance)} AS masks"
    )
    members_df = _assign_buckets(root_bucket_df)
    edge_dfs = []
    while not (
        oversized_df := _find_oversized_buckets(members_df, max_distance, bucket_limit)
    ).isEmpty():
        with_masks_df = materialize(lookup(members_df, oversized_df, ["bucket"]))
        edge_dfs.append(
            _verify_candidates(with_masks_df.filter("masks IS NULL"), max_distance)
        )
        members_df = _assign_buckets(with_masks_df.filter("masks IS NOT NULL"))
    return reduce(
        DataFrame.union, [*edge_dfs, _verify_candidates(members_df, max_distance)]
    )


def _key_masks_sql(max_distance: int) -> str:
    num_blocks = max_distance + _BLOCKS_PER_KEY
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = np.array(
        [sum(combo) for combo in combinations(block_masks, _BLOCKS_PER_KEY)], np.uint64
    )
    return f"array({', '.join(f'{mask}L' for mask in masks.view(np.int64))})"


def _assign_buckets(members_df: DataFrame) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per mask, keyed by its masked bits."""
    return members_df.selectExpr(
        "fingerprint", "bucket", "explode(masks) AS mask"
    ).selectExpr("fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket")


def _find_oversized_buckets(
    members_df: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return the buckets to split, with their varying bits assigned round-robin to ``masks``."""
    num_blocks = max_distance + 1
    return materialize(
        members_df.groupBy("bucket")
        .agg(
            expr("count(*) AS size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        .filter(f"size > {bucket_limit} AND bit_count(varying) >= {num_blocks}")
        .selectExpr(
            "bucket", "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1) AS bits"
        )
        .selectExpr(
            "bucket",
            f"""transform(sequence(0, {max_distance}), block -> aggregate(
                filter(bits, (bit, turn) -> turn % {num_blocks} = block),
                0L, (mask, bit) -> mask | shiftleft(1L, bit))) AS masks""",
        )
    )


def _verify_candidates(members_df: DataFrame, max_distance: int) -> DataFrame:
    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(batch.column(0), max_distance) for batch in batches
        )

    buckets_df = members_df.groupBy("bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    candidates_df = buckets_df.filter("size(members) > 1").select("members")
    return candidates_df.mapInArrow(build_forests, "a long, b long")


def _build_spanning_forest(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Return one edge from each non-root fingerprint to the root of its connected component.

    Pairwise comparisons are vectorized across all buckets, one index offset at a time.
    """
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bits = fingerprints.view(np.uint64)
    unique_values, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_values))
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    left_idx = np.arange(len(fingerprints))
    for offset in range(1, sizes.max(initial=0)):
        left_idx = left_idx[left_idx + offset < bucket_ends[left_idx]]
        match_idx = left_idx[
            np.bitwise_count(bits[left_idx] ^ bits[left_idx + offset]) <= max_distance
        ]
        roots = _union_components(
            roots, node_ids[match_idx], node_ids[match_idx + offset]
        )
    has_parent = roots != np.arange(len(unique_values))
    return pa.record_batch(
        {"a": unique_values[has_parent], "b": unique_values[roots[has_parent]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
