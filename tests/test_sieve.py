"""Test that Bloom filters produce no false negatives and few false positives."""

import pytest

from sunsift.operators import sieve
from sunsift.operators.sieve import (
    build_bloom_filter,
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("crowded", [False, True])
def test_split_flags_all_duplicate_keys_and_preserves_all_rows(
    spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(sieve, "_WORDS", 2)
    df = spark.range(1000).selectExpr("id", "nullif(id % 900, 0) AS key")
    unique_ids, candidate_ids = (
        [row[0] for row in collect_sorted_rows(split_df)]
        for split_df in split_by_bloom_filter(
            df, ["key"], build_duplicate_bloom_filter(df, ["key"])
        )
    )
    assert sorted(unique_ids + candidate_ids) == list(range(1000))
    assert set(candidate_ids) >= {*range(100), *range(900, 1000)}
    assert (len(candidate_ids) > 200) == crowded


def test_bloom_filter_matches_equal_int_and_long_keys(spark):
    df = spark.range(10).selectExpr("int(id) AS id")
    _, candidates_df = split_by_bloom_filter(
        df, ["id"], build_bloom_filter(spark.range(3), ["id"])
    )
    assert collect_sorted_rows(candidates_df) == [(0,), (1,), (2,)]
