"""Tests that SimHash groups match an all-pairs comparison, even with oversized buckets."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sunsift.llm.hamming import find_spanning_edges
from sunsift.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_text,
    table,
    with_extra_columns,
    make_words,
)
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows

ALL_BITS = (1 << 64) - 1
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_fingerprint(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    shingles = (
        [tokens[n : n + 3] for n in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def reference_clusters(fingerprints, max_distance=3):
    """Map each key of ``{key: fingerprint}`` to the smallest key in its connected component."""
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def make_near_duplicate_chain(seed, count):
    """Yield texts with cumulative one-word edits, so the last is dissimilar to the first."""
    rng = random.Random(seed)
    words = make_words(600, seed)
    for _ in range(count):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
        yield " ".join(words)


@pytest.mark.parametrize("plans", [{}, NO_BROADCAST_CONF])
def test_fingerprints_and_groups_match_brute_force(spark, settings, plans):
    settings(plans)
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one  TWO",
        "one\x0btwo",
        "É a b",
        "é a b",
        "a\xa0b\x1fc",
    ]
    texts = [
        *edge_cases,
        *make_near_duplicate_chain(1, 40),
        *make_near_duplicate_chain(2, 20),
        "x y z " * 9,
        make_text(60_000, 3),
    ]
    random.Random(0).shuffle(texts)
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = reference_clusters(fingerprints)
    assert len(set(groups.values())) < len(set(fingerprints.values())) - 20

    actual = collect_sorted_rows(find_near_duplicate_groups(make_docs_df(spark, texts)))
    assert [
        (n, fingerprint & ALL_BITS, component_id)
        for n, fingerprint, component_id in actual
    ] == [(n, fingerprints[n], groups[n]) for n in fingerprints]


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(0, 2048), (3, 2048), (3, 25), (5, 60)]
)
def test_bucket_splitting_preserves_connected_components(
    spark, max_distance, bucket_limit
):
    rng = random.Random(max_distance)
    base_fingerprint = rng.getrandbits(64)
    neighbours = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(24, 64), rng.randint(2, 7)))
        for _ in range(500)
    }
    fingerprints = (
        np.array([*neighbours, 0, 1 << 63, ALL_BITS], np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = table(spark, zip(fingerprints), "fingerprint long")
    edges = collect_sorted_rows(
        find_spanning_edges(fingerprints_df, max_distance, bucket_limit)
    )
    assert reference_components(fingerprints, edges) == reference_clusters(
        dict(zip(fingerprints, fingerprints)), max_distance
    )


def test_null_and_duplicate_ids_are_preserved_without_merging_groups(spark):
    a, b, c = (make_text(50, seed) for seed in range(3))
    docs_df = table(spark, [(5, a), (5, a), (None, a), (5, b), (3, b), (None, c)])
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == [(None, None), (None, 5), (3, 3), (5, 3), (5, 5), (5, 5)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    a, b, c = (make_text(50, seed) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, a.upper()),
        (5, b),
        (None, c),
        (None, c),
        (9, None),
    ]
    extra_columns = ("fingerprint", "_identity", "identity", "position", "row", "a.b")
    docs_df = with_extra_columns(table(spark, [*rows, (8, "")]), *extra_columns)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, c),
        *sorted([(5, a), (5, b)]),
        (8, ""),
    ]
    assert_extra_columns_preserved(deduplicated_df, *extra_columns)


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []
