"""Convert raw documents to token IDs by applying four sequential filters, then tokenizing.

Usage: ``python corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER``. The table folder must contain
``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``.

The filters preserve all input columns, including extra columns of any name. Every stage
processes texts without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sunsift import build_session
from sunsift.llm.columns import filter_with_operator
from sunsift.llm.decontamination import drop_contaminated
from sunsift.llm.language import identify_language, train_language_model
from sunsift.llm.pieces import encode_pieces
from sunsift.llm.quality import select_by_labels
from sunsift.llm.queries import (
    PIECE_MODEL,
    read_documents,
    read_table,
    resolve_tokenizer_path,
)
from sunsift.llm.simhash import drop_near_duplicates
from sunsift.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled good as the target.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    resample = partial(select_by_labels, labels=read_table(spark, sf_dir, "labels"))
    return filter_with_operator(docs, ["doc_id", "text"], resample, "selected")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the input's ``lang`` and keep confidently classified texts.

    Texts that are null or contain no letters are dropped. If no row has a ``lang`` to train on,
    all rows are dropped; otherwise a null ``lang`` alone does not exclude a row. Duplicate rows
    are either all kept or all dropped.
    """
    identify = partial(identify_language, model=train_language_model(docs))
    return filter_with_operator(docs, ["text"], identify, "NOT rejected")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the lowest ID in each group (nulls last).

    Exact duplicates are removed too, and all null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece IDs and flag whether they decode to the original text.

    A null text produces nulls, and an empty text produces no IDs.
    """
    encoded = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), verify=True)
    return encoded.select("doc_id", "ids", "n_tokens", "round_trips")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each reads its input from Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
