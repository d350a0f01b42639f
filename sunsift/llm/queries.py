"""Queries that run the operators on the tables in a folder, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from sunsift.llm.decontamination import mark_contaminated
from sunsift.llm.language import identify_language, train_language_model
from sunsift.llm.pieces import encode_pieces
from sunsift.llm.quality import select_by_labels
from sunsift.llm.sharding import assign_shards
from sunsift.llm.simhash import find_near_duplicate_groups
from sunsift.llm.token_files import read_index, read_records, write_token_files
from sunsift.operators.partitioning import repartition_if_small
from sunsift.workspace import materialize, new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
SHARDS, BYTES_PER_ROW = 40, 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to use all cores."""
    return repartition_if_small(read_table(spark, folder, "documents"), ["doc_id"])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out(id_col: str) -> Column:
    """Flag the third of ids that must be excluded from training. Null ids are not held out."""
    return (crc32(col(id_col).cast("string")) % 3).eqNullSafe(1)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with SentencePiece and check that the ids decode back to its text."""
    encoded_df = encode_pieces(
        read_documents(spark, folder), resolve_tokenizer_path(PIECE_MODEL), verify=True
    )
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trips")


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out split."""
    docs = read_documents(spark, folder).withColumn("held_out", is_held_out("doc_id"))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def find_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def find_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing benchmark passages, with the matching items and positions."""
    docs = read_documents(spark, folder)
    benchmark = read_table(spark, folder, "benchmark")
    return mark_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "overlaps"
    )


def assign_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size. Null text is treated as empty."""
    digests = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        f"bigint(octet_length(coalesce(text, ''))) + {BYTES_PER_ROW} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(materialize(digests), SHARDS, size="size").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "byte_offset",
    )


def round_trip_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, then read back and summarize each record."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=END_ID,
        by_word=True,
    )
    return read_records(
        read_index(spark, output_dir), output_dir, packed=True
    ).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def select_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight and selection flag, based on the quality labels."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return select_by_labels(docs, read_table(spark, folder, "labels"), keep_text=False)
