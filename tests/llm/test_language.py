"""Tests for language identification: accuracy, calibration and out-of-distribution rejection."""

import numpy as np
import pyarrow as pa
import pytest

from sunsift.llm.language import identify_language, train_language_model
from tests.llm.support import (
    SYLLABLES,
    assert_extra_columns_preserved,
    column,
    make_docs_df,
    make_text,
    table,
    with_extra_columns,
)
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (make_text(120, seed, lang), lang) for lang in SYLLABLES for seed in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(table(spark, TRAINING_ROWS, LABELLED_SCHEMA))


def test_identifies_language_of_held_out_texts(spark, model):
    expected = list(SYLLABLES) * 50
    texts = [
        make_text(12, 1000 + seed, lang).title() for seed, lang in enumerate(expected)
    ]
    rows = sorted(identify_language(make_docs_df(spark, texts), model).collect())
    assert [row.lang_pred for row in rows] == expected
    assert all(0.9 < row.score <= 1 and not row.rejected for row in rows)


def test_confidence_scores_are_calibrated(spark):
    # Assign two labels to the same language, so the classes are indistinguishable.
    ambiguous_rows = [(make_text(120, seed), "ab"[seed % 2]) for seed in range(200)]
    ambiguous_model = train_language_model(
        table(spark, ambiguous_rows, LABELLED_SCHEMA)
    )
    predictions_df = identify_language(
        make_docs_df(spark, [make_text(60, -n) for n in range(300, 400)]),
        ambiguous_model,
    )
    assert np.mean(column(predictions_df, "score")) < 0.6
    assert np.mean(column(predictions_df, "rejected")) > 0.9


def test_rejects_unseen_scripts(spark, model):
    texts = ["это совсем другой язык " * 30, "これは全く別の言語です" * 30]
    predictions_df = identify_language(make_docs_df(spark, texts), model)
    assert all(
        row.rejected and row.lang_pred in SYLLABLES for row in predictions_df.collect()
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_language(
        make_docs_df(spark, [None, "", " \n", "12 ½ !? \u0301"]), model
    )
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score", "rejected")
        == [("und", 0, True)] * 4
    )


def test_long_text_is_classified_by_dominant_language(spark, model):
    text = make_text(20_000, 0, "aa") + " " + make_text(300_000, 0, "bb")
    predictions_df = identify_language(make_docs_df(spark, [text, text]), model)
    assert column(predictions_df, "lang_pred") == ["bb"] * 2


def test_training_ignores_row_order_duplicates_and_invalid_rows(spark, model):
    invalid_rows = [(None, "aa"), ("", "zz"), ("123", "zz"), (make_text(50, 0), None)]
    retrained_model = train_language_model(
        table(
            spark,
            TRAINING_ROWS[::-1] + TRAINING_ROWS[:9] + invalid_rows,
            LABELLED_SCHEMA,
            5,
        )
    )
    assert retrained_model.languages == model.languages
    assert np.array_equal(retrained_model.table, model.table)


def test_learns_rare_language_from_bounded_sample(spark):
    rows = [(make_text(60, seed), "aa") for seed in range(500)] + [
        (make_text(200, 0, "cc"), "cc")
    ]
    sampled_model = train_language_model(
        table(spark, rows, LABELLED_SCHEMA), passages=30
    )
    probabilities, _ = sampled_model.predict(
        pa.array([make_text(30, 900, "aa"), make_text(30, 900, "cc")])
    )
    assert probabilities.argmax(axis=1).tolist() == [0, 1]


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert column(
        identify_language(make_docs_df(spark, ["word"]), model), "lang_pred"
    ) == ["und"]


def test_preserves_extra_columns_and_overwrites_output_columns(spark, model):
    docs_df = with_extra_columns(
        make_docs_df(spark, [make_text(20, 0)]), "score", "_fields"
    )
    predictions_df = identify_language(docs_df, model)
    assert predictions_df.first().score > 0.9
    assert_extra_columns_preserved(predictions_df, "_fields")
    assert identify_language(docs_df.limit(0), model).collect() == []
