"""Tests that each pipeline stage drops only the expected rows from the previous stage's output."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sunsift.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from sunsift.workspace import materialize
from tests.llm.support import (
    SYLLABLES,
    assert_extra_columns_preserved,
    make_text,
    table,
    with_extra_columns,
)
from tests.llm.test_quality import make_spam_text
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA_COLUMNS = (
    "selected",
    "log_weight",
    "score",
    "rejected",
    "fingerprint",
    "ids",
    "passed_2",
    "a.b",
)
BENCHMARK_ITEM = make_text(30, 7000)
CLEAN_DOCS = [
    (n, make_text(150, n, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 30)
]
CLEAN_EDGE_CASE_DOCS = [
    (None, make_text(150, 800), "aa"),
    (801, make_text(150, 801), None),
]
# Documents each filter should drop, in stage order.
BAD_DOCS_BY_STAGE = [
    [
        *((n, make_spam_text(n), "aa") for n in range(100, 124)),
        (124, None, "aa"),
        (125, "", None),
    ],
    [(200, "это совсем другой язык и ещё много других слов " * 20, None)],
    [
        (300, CLEAN_DOCS[0][1], "aa"),
        (301, CLEAN_DOCS[1][1].replace(" ", "\n", 3), "bb"),
        CLEAN_DOCS[2],
    ],
    [(400, f"{make_text(100, 400)} {BENCHMARK_ITEM}", "aa")],
]


def make_documents_df(spark, rows):
    return table(spark, [(*row, None, None) for row in rows], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1) for n in (*range(40), 200)] + [(n, 0) for n in range(100, 112)]
    for name, df in {
        "documents": with_extra_columns(
            make_documents_df(
                spark, sum(BAD_DOCS_BY_STAGE, CLEAN_DOCS + CLEAN_EDGE_CASE_DOCS)
            ),
            *EXTRA_COLUMNS,
        ),
        "labels": table(spark, labels, "doc_id long, quality long"),
        "benchmark": table(
            spark, [(0, BENCHMARK_ITEM), (1, None)], "item_id long, text string"
        ),
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_filter_drops_expected_rows_and_preserves_columns(spark, tables):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        filtered_df = materialize(stage(spark, docs_df, tables))
        expected_df = make_documents_df(
            spark,
            sum(BAD_DOCS_BY_STAGE[stage_number:], CLEAN_DOCS + CLEAN_EDGE_CASE_DOCS),
        )
        assert collect_sorted_rows(
            filtered_df, *expected_df.columns
        ) == collect_sorted_rows(expected_df), name
        assert filtered_df.dtypes == docs_df.dtypes
        assert_extra_columns_preserved(filtered_df, *EXTRA_COLUMNS)
        docs_df = filtered_df


def test_pipeline_outputs_token_ids_for_clean_documents(spark, tables):
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    rows = corpus_pipeline.run(spark, tables).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: tokenizer.encode(text)
        for doc_id, text, _ in CLEAN_DOCS + CLEAN_EDGE_CASE_DOCS
    }
    assert len(rows) == len(CLEAN_DOCS + CLEAN_EDGE_CASE_DOCS) and all(
        row.round_trips for row in rows
    )


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES).values(), (2, 2, 2, 5, 5))),
)
def test_each_stage_handles_nulls_long_duplicates_and_empty_input(
    spark, tables, stage, rows_left
):
    long_row = (1, make_text(100_000, 1), "aa")
    rows = [(None, None, None), (None, None, None), (2, "", "aa"), long_row, long_row]
    assert (
        len(stage(spark, make_documents_df(spark, rows), tables).collect()) == rows_left
    )
    assert stage(spark, make_documents_df(spark, []), tables).collect() == []
