"""Tests for Merkle tree equality checks and diffs between texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from sunsift.llm.merkle import (
    add_merkle_trees,
    diff_corpus_versions,
    compare_trees,
    merkle_tree,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    column,
    make_docs_df,
    make_text,
    table,
    with_extra_columns,
)

PARAGRAPHS = [make_text(12, seed) for seed in range(200)]


def compare(spark, *pairs):
    pairs_df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    comparison = compare_trees(merkle_tree("a"), merkle_tree("b"))
    return column(pairs_df.select("n", comparison.alias("result")), "result", order="n")


def extract_spans(text, spans):
    return [text[span.start : span.end] for span in spans]


def test_root_hashes_match_only_for_identical_texts(spark):
    distinct_texts = [
        "",
        "\n",
        "\n\n",
        " ",
        "a",
        "a\n",
        "\na",
        "a\nb",
        "b\na",
        "a\n\nb",
        "ab",
        "a\r\nb",
    ]
    trees = column(
        add_merkle_trees(make_docs_df(spark, [*distinct_texts, *distinct_texts, None])),
        "tree",
    )
    roots = [tree.root for tree in trees]
    assert len(set(roots)) == len(distinct_texts)
    assert roots == roots[: len(distinct_texts)] * 2 + roots[:1]


def test_diff_spans_use_code_point_offsets(spark):
    edited = ["🙂 new start", *PARAGRAPHS[:50], "changed", *PARAGRAPHS[52:]]
    old = "\n".join(PARAGRAPHS)
    new = "\n".join(edited)
    (result,) = compare(spark, (old, new))
    assert extract_spans(old, result.removed) == ["\n".join(PARAGRAPHS[50:52])]
    assert extract_spans(new, result.added) == ["🙂 new start", "changed"]
    assert not result.equal and 0.98 < result.likeness < 1


def test_diff_locates_edits_within_a_paragraph(spark):
    old = "Añejo one. Two! Is it 3.5? Four."
    new = "Añejo one. Deux 🙂! Is it 3.5? Four. Five."
    (result,) = compare(spark, (old, new))
    assert extract_spans(old, result.removed) == ["Two!"]
    assert extract_spans(new, result.added) == ["Deux 🙂!", "Five."]


def test_tree_diff_matches_brute_force_sentence_diff(spark):
    def count_sentences(*texts):
        return Counter(
            part for text in texts for part in re.split(r"\n|(?<=[.!?]) ", text)
        )

    rng, pairs = random.Random(0), []
    parts = ["a", "b.", "é!", "🙂?", " ", " ", ". ", "\n", "\n\n"]
    for _ in range(1500):
        old = rng.choices(parts, k=rng.randrange(80))
        new = [rng.choice(parts) if rng.random() < 0.05 else part for part in old]
        pairs.append(("".join(old), "".join(new)))
    for (old, new), result in zip(pairs, compare(spark, *pairs), strict=True):
        removed, added = count_sentences(old) - count_sentences(new), count_sentences(
            new
        ) - count_sentences(old)
        assert result.equal == (old == new)
        assert count_sentences(*extract_spans(old, result.removed)) == removed
        assert count_sentences(*extract_spans(new, result.added)) == added
        edited_chars = sum(
            len(sentence) + 1 for sentence in (removed + added).elements()
        )
        assert result.likeness == pytest.approx(
            1 - edited_chars / (len(old) + len(new) + 2)
        )


def test_insertion_changes_only_one_section_hash(spark):
    texts = [
        "\n".join(PARAGRAPHS),
        "\n".join([*PARAGRAPHS[:9], "inserted", *PARAGRAPHS[9:]]),
    ]
    old_hashes, new_hashes = (
        {section.hash for section in tree.sections}
        for tree in column(add_merkle_trees(make_docs_df(spark, texts)), "tree")
    )
    assert len(old_hashes) > 10 and len(old_hashes - new_hashes) == 1


def test_similarity_is_unchanged_fraction_of_both_texts(spark):
    pairs = [
        (None, ""),
        ("a", "x"),
        ("abc\ndef", "abc\nxyz"),
        ("a\nb", "b\na"),
        ("a\na\na", "a"),
    ]
    results = compare(spark, *pairs)
    assert [result.equal for result in results] == [True, False, False, False, False]
    assert [result.likeness for result in results] == pytest.approx([1, 0, 0.5, 1, 0.5])


def test_detects_change_at_end_of_long_text(spark):
    text = "\n".join(f"line {n}" for n in range(150_000))
    (result,) = compare(spark, (text, text + "!"))
    assert extract_spans(text, result.removed) == ["line 149999"]


def test_comparison_with_null_tree_returns_null(spark):
    trees_df = add_merkle_trees(make_docs_df(spark, ["a\nb", "a\nb"]))
    nullable_tree = when(col("doc_id") == 1, col("tree"))
    compared_df = trees_df.withColumn(
        "likeness", compare_trees(col("tree"), nullable_tree)["likeness"]
    )
    assert column(compared_df, "likeness") == [None, 1]


def test_diffs_corpus_versions_by_doc_id(spark):
    old = [(1, "a"), (1, "a"), (2, "abc\ndef"), (3, "x"), (5, None), (None, "y")]
    new = [(1, "a"), (2, "abc\nxyz"), (4, "x"), (5, ""), (None, "z")]
    old, new = (
        with_extra_columns(add_merkle_trees(table(spark, rows)), "status")
        for rows in (old, new)
    )
    assert sorted(diff_corpus_versions(old, new).collect()) == [
        (1, "unchanged", None, None, None),
        (2, "edited", 0.5, [(4, 7)], [(4, 7)]),
        (3, "gone", None, None, None),
        (4, "new", None, None, None),
        (5, "unchanged", None, None, None),
    ]
    assert diff_corpus_versions(old.limit(0), new.limit(0)).collect() == []


def test_preserves_extra_columns_and_overwrites_tree_column(spark):
    docs_df = with_extra_columns(make_docs_df(spark, ["a"]), "tree", "root")
    assert len(add_merkle_trees(docs_df).first().tree.root) == 64
    assert_extra_columns_preserved(add_merkle_trees(docs_df), "root")
    assert add_merkle_trees(docs_df.limit(0)).collect() == []
