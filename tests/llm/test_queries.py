"""Tests each query on the sample corpus against a reference result or an accuracy threshold."""

import struct
import zlib
from itertools import accumulate
from statistics import mean

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from sunsift.llm import queries
from tests.llm.test_sharding import reference_shard_positions
from tests.llm.test_simhash import plain_fingerprint, reference_clusters
from tests.llm.test_token_files import WORDS, expected_ids
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def read(fleet):
    return lambda name, *columns: collect_sorted_rows(
        pq.read_table(f"{fleet}/{name}.parquet"), *columns
    )


@pytest.fixture(scope="module")
def texts(read):
    return dict(read("documents", "doc_id", "text"))


def test_sentencepiece_tokenization(spark, fleet, texts):
    tokenizer = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    assert collect_sorted_rows(
        queries.tokenize_documents(spark, fleet), "doc_id", "ids", "round_trips"
    ) == [(doc_id, tokenizer.encode(text), True) for doc_id, text in texts.items()]


def test_predicted_languages(spark, fleet, read):
    labels = dict(read("documents", "doc_id", "lang"))
    predictions_df = queries.predict_document_languages(spark, fleet)
    held_out = dict(
        collect_sorted_rows(predictions_df.filter("held_out"), "doc_id", "lang_pred")
    )
    assert list(held_out) == [
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 3 == 1
    ]
    assert mean(lang == labels[doc_id] for doc_id, lang in held_out.items()) >= 0.99


def test_simhash_groups(spark, fleet, texts):
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    assert collect_sorted_rows(queries.find_simhash_groups(spark, fleet)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_clusters(fingerprints).items()
    ]


def test_benchmark_overlaps(spark, fleet, read, texts):
    items = [item for (item,) in read("benchmark", "text")]
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    is_contaminated = dict(
        collect_sorted_rows(
            queries.find_benchmark_overlaps(spark, fleet), "doc_id", "contaminated"
        )
    )
    assert list(is_contaminated) == list(texts)
    assert exact_match_ids and all(
        is_contaminated[doc_id] for doc_id in exact_match_ids
    )
    assert sum(is_contaminated.values()) <= 1.25 * len(exact_match_ids)


def test_balanced_shards(spark, fleet, texts):
    contents = [text.encode() for text in texts.values()]
    sizes = [len(content) + 16 for content in contents]
    assert collect_sorted_rows(queries.assign_balanced_shards(spark, fleet)) == [
        (doc_id, size, zlib.crc32(content), "bytes", shard, slot, None, offset)
        for doc_id, content, size, (shard, slot, offset) in zip(
            texts, contents, sizes, reference_shard_positions(sizes, 40)
        )
    ]


def test_token_record_digests(spark, fleet, texts):
    sequences = expected_ids(WORDS, texts.values())
    offsets = accumulate(map(len, sequences), initial=0)
    assert collect_sorted_rows(queries.round_trip_token_records(spark, fleet)) == [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, offset, ids in zip(texts, offsets, sequences)
    ]


def test_quality_selection(spark, fleet, read, texts):
    is_selected = dict(
        collect_sorted_rows(
            queries.select_by_quality(spark, fleet), "doc_id", "selected"
        )
    )
    assert list(is_selected) == list(texts)
    assert (
        mean(
            is_selected[doc_id] == quality
            for doc_id, quality in read("labels", "doc_id", "quality")
        )
        >= 0.97
    )
