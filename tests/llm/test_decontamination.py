"""Tests that spaced seeds find exactly the same overlaps as a brute-force sliding window."""

import random
import re
from itertools import combinations

import pytest

from sunsift.llm.decontamination import (
    SEED_MASKS,
    SUBSTITUTIONS,
    WINDOW,
    drop_contaminated,
    mark_contaminated,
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
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows

BENCHMARK_ITEM = make_text(30, 99, "cc")


def make_benchmark_df(spark, texts):
    return table(spark, enumerate(texts), "item_id long, text string")


def overlaps(text, item):
    doc_tokens, item_tokens = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    for shift in range(-len(item_tokens), len(doc_tokens)):
        matches = [
            0 <= shift + i < len(doc_tokens) and doc_tokens[shift + i] == token
            for i, token in enumerate(item_tokens)
        ]
        max_matches = max(
            (sum(matches[start : start + 13]) for start in range(len(matches))),
            default=0,
        )
        if max_matches >= max(min(len(item_tokens), 11), 8):
            return True
    return False


def test_seed_masks_cover_all_substitution_patterns():
    for substituted_positions in combinations(range(WINDOW), SUBSTITUTIONS):
        assert any(
            all(
                start + offset not in substituted_positions
                for offset, bit in enumerate(mask)
                if bit == "1"
            )
            for mask in SEED_MASKS
            for start in range(WINDOW - len(mask) + 1)
        )


@pytest.mark.parametrize("plans", [{}, NO_BROADCAST_CONF])
def test_overlaps_match_brute_force(spark, settings, plans):
    settings(plans)
    rng = random.Random(0)
    items = [make_words(size, 500 + size) for size in (7, 8, 11, 12, 13, 14, 25)]
    texts = []
    for seed in range(300):
        passage = rng.choice(items)[rng.choice((0, 0, 1, 3)) :]
        passage = ["swapped" if rng.random() < 0.12 else word for word in passage]
        padding = make_words(rng.choice((0, 2, 9)), seed)
        texts.append(" ".join(padding + passage + padding[: rng.randrange(9)]))
    items = [" ".join(item) for item in items]
    expected = [
        [item_id for item_id, item in enumerate(items) if overlaps(text, item)]
        for text in texts
    ]
    assert 60 < sum(map(bool, expected)) < 240

    actual = column(
        mark_contaminated(make_docs_df(spark, texts), make_benchmark_df(spark, items)),
        "overlaps",
    )
    assert [
        [overlap.item_id for overlap in doc_overlaps] for doc_overlaps in actual
    ] == expected


def test_locates_passage_at_end_of_long_text_ignoring_case_and_separators(spark):
    passage = ",\n“ ".join(BENCHMARK_ITEM.upper().split())
    text = f"🙂 {make_text(400_000, 1)}. {passage}!"
    marked_df = mark_contaminated(
        make_docs_df(spark, [text]),
        make_benchmark_df(spark, [None, "", BENCHMARK_ITEM, BENCHMARK_ITEM]),
    )
    (overlap,) = marked_df.first().overlaps
    assert (overlap.item_id, text[overlap.start : overlap.end]) == (2, passage)


def test_does_not_match_across_document_boundaries(spark):
    item_tokens = BENCHMARK_ITEM.split()[:16]
    docs_df = table(
        spark,
        enumerate([" ".join(item_tokens[:8]), " ".join(item_tokens[8:])]),
        partitions=1,
    )
    assert (
        drop_contaminated(
            docs_df, make_benchmark_df(spark, [" ".join(item_tokens)])
        ).count()
        == 2
    )


def test_matches_on_text_only_and_preserves_columns(spark):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (1, "clean"),
        (None, BENCHMARK_ITEM),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    extra_columns = ("_digest", "digest", "_found", "seed", "item_id", "a.b")
    docs_df = with_extra_columns(table(spark, rows), *extra_columns, "overlaps")
    benchmark_df = make_benchmark_df(spark, [BENCHMARK_ITEM])
    marked_df = mark_contaminated(docs_df, benchmark_df)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted_rows(marked_df.filter("contaminated"), "doc_id") == [
        (None,),
        (1,),
        (1,),
    ]
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (2, ""),
        (2, ""),
    ]
    assert clean_df.columns == docs_df.columns
    assert_extra_columns_preserved(marked_df, *extra_columns)


def test_empty_inputs_produce_no_overlaps(spark):
    assert (
        drop_contaminated(
            make_docs_df(spark, [BENCHMARK_ITEM]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        mark_contaminated(
            make_docs_df(spark, []), make_benchmark_df(spark, [BENCHMARK_ITEM])
        ).collect()
        == []
    )
