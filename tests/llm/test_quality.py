"""Tests for quality filtering by importance weighting and resampling."""

import math

import numpy as np
import pyarrow as pa
import pytest

from sunsift.llm.quality import (
    NUM_BUCKETS,
    count_ngrams,
    fit_log_ratios,
    hash_ngrams,
    resample,
    select_by_labels,
    add_importance_weights,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    column,
    make_docs_df,
    make_text,
    table,
    with_extra_columns,
    make_words,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality long"
WEIGHTS_SCHEMA = "doc_id long, log_weight double"


def make_spam_text(seed):
    """Generate synthetic spam: all caps, a navigation menu, symbol noise or repeated words."""
    words = make_words(100, seed)
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        "### ".join(words),
        " ".join(sorted(words[:4] * 25)),
    ][seed % 4]


def test_selects_unlabelled_prose_and_rejects_unlabelled_spam(spark):
    is_clean = [n % 5 != 0 for n in range(400)]
    texts = [
        make_text(100, n) if clean else make_spam_text(n)
        for n, clean in enumerate(is_clean)
    ]
    labels_df = table(spark, [(n, int(is_clean[n])) for n in range(100)], LABELS_SCHEMA)
    sampled_df = select_by_labels(
        make_docs_df(spark, texts), labels_df, max_target_docs=50
    )
    assert column(sampled_df, "selected") == is_clean


def test_weights_match_ngram_log_likelihood_ratios(spark):
    texts = [
        None,
        "",
        " ",
        "One, two!",
        "One, two!",
        make_spam_text(0),
        make_text(40, 1),
        make_text(200_000, 2),
    ]
    counts = np.array(
        [
            np.bincount(
                hash_ngrams(pa.array([text], pa.string()))[0].ravel(),
                minlength=NUM_BUCKETS,
            )
            for text in texts
        ]
    )
    assert counts.sum(axis=1)[:4].tolist() == [0, 0, 0, 12]
    raw_df = make_docs_df(spark, texts)
    assert np.array_equal(count_ngrams(raw_df), counts.sum(axis=0))

    target_counts = counts[6] + 1.0
    raw_counts = counts.sum(axis=0) * counts[6].sum() / counts.sum() + 1
    expected = counts @ (
        np.log(target_counts / target_counts.sum())
        - np.log(raw_counts / raw_counts.sum())
    )
    log_ratios = fit_log_ratios(raw_df.filter("doc_id = 6"), raw_df, smoothing=1)
    weights = column(add_importance_weights(raw_df, log_ratios), "log_weight")
    assert weights[:3] == [None] * 3 and weights[3:] == pytest.approx(expected[3:])


def test_resampling_is_proportional_to_weights_and_deterministic(spark):
    rows = [(n, math.log(3) * (n % 2)) for n in range(40_000)]

    def sample_ids(num_partitions, seed):
        sampled_df = resample(
            table(spark, rows, WEIGHTS_SCHEMA, num_partitions), count=1000, seed=seed
        )
        return [
            n for (n,) in collect_sorted_rows(sampled_df.filter("selected"), "doc_id")
        ]

    ids = sample_ids(3, seed=0)
    assert len(ids) == 1000 and sum(n % 2 for n in ids) == pytest.approx(750, abs=45)
    assert sample_ids(7, seed=0) == ids != sample_ids(3, seed=1)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"count": 0}, []),
        ({"count": 1}, [1, 1]),
        ({"count": 99}, [None, 1, 1, 2]),
        ({}, [None, 1, 1]),
        ({"min_share": 0.9}, [None, 1, 1, 2]),
    ],
)
def test_resampling_includes_ties_and_excludes_null_weights(spark, options, expected):
    weights_df = table(
        spark,
        [(1, 90.0), (1, 90.0), (None, 40.0), (2, -50.0), (3, None)],
        WEIGHTS_SCHEMA,
    )
    assert collect_sorted_rows(
        resample(weights_df, **options).filter("selected"), "doc_id"
    ) == list(zip(expected))


def test_selects_all_texts_with_tokens_when_no_labels_are_usable(spark):
    extra_columns = ("quality", "position", "_fields", "a.b")
    docs_df = with_extra_columns(
        make_docs_df(spark, ["a b", make_spam_text(1), None, ""]),
        *extra_columns,
        "selected",
    )
    sampled_df = select_by_labels(
        docs_df, table(spark, [(0, None), (None, None)], LABELS_SCHEMA)
    )
    assert column(sampled_df, "selected") == [True, True, False, False]
    assert_extra_columns_preserved(sampled_df, *extra_columns)
    assert (
        select_by_labels(
            docs_df.limit(0), table(spark, [(0, 1), (0, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )
