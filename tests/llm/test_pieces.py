"""Tests that the Viterbi encoder matches SentencePiece and that decoding restores the text."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from sunsift.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from sunsift.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from sunsift.llm.word_cache import IDS, WordCache
from tests.llm.support import (
    assert_extra_columns_preserved,
    column,
    make_docs_df,
    make_text,
    table,
    with_extra_columns,
)

MODEL_PATH = resolve_tokenizer_path(PIECE_MODEL)
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces " + " " * 37 + "and many",
    "line\nbreak\ttab\r\n\x00",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa =================================",
    "<s> </s> <0x41> <unk>",
    "Grüße, 世界! 🙂 𒀀𒀁 ﬁ 12345",
    "unbelievably antidisestablishmentarian getElementById",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(MODEL_PATH).read_bytes())


def make_unigram_model(byte_fallback):
    """Build a unigram model from the vocabulary with random scores and whitespace normalization."""
    model = ModelProto.FromString(Path(MODEL_PATH).read_bytes())
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.remove_extra_whitespaces = True
    if not byte_fallback:
        del model.pieces[3:259]
    for piece in model.pieces:
        piece.score = -rng.uniform(1, 12) if piece.type == piece.NORMAL else 0
    return model.SerializeToString()


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(st.sampled_from("aeilnrst  ▁=.\n") | st.characters(codec="utf-8")))
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == library.encode(
        texts
    )


def test_merges_match_sentencepiece_across_vocabulary(codec, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, len(library))]
    texts = [
        piece + "".join(rng.choices(pieces, k=2)).replace("▁", "") for piece in pieces
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("spells_bytes", [True, False])
def test_unigram_model_selects_highest_scoring_path(spells_bytes):
    model = make_unigram_model(spells_bytes)
    texts = [make_text(30, seed) for seed in range(20)] + [
        "",
        " Grüße,  𒀀𒀁 a𒀀",
        "𒀀",
        "𒀁 x ",
    ]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert PieceCodec(model).encode(pa.array(texts)).to_pylist() == expected


def test_encode_decode_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_text(500_000, 1), "a" * 20_000]
    encoded_df = encode_pieces(make_docs_df(spark, texts), MODEL_PATH, verify=True)
    rows = sorted(decode_pieces(encoded_df, MODEL_PATH).collect())
    assert [row.ids for row in rows] == library.encode(texts)
    assert [row.decoded for row in rows] == texts
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in rows)


def test_propagates_nulls_and_flags_whitespace_marker_as_lossy(spark):
    encoded_df = encode_pieces(
        make_docs_df(spark, [None, "a▁b"]), MODEL_PATH, verify=True
    )
    null_row, marker_row = sorted(decode_pieces(encoded_df, MODEL_PATH).collect())
    assert (
        null_row.ids,
        null_row.n_tokens,
        null_row.round_trips,
        null_row.decoded,
    ) == (None,) * 4
    assert (marker_row.round_trips, marker_row.decoded) == (False, "a b")


def test_decodes_control_unknown_and_invalid_ids(spark, library):
    (hello_id,), lead_byte_id = library.encode("Hello"), library.piece_to_id("<0xE2>")
    sequences = [
        [1, hello_id, 2],
        [hello_id, None, -5, 10**12],
        [hello_id, lead_byte_id, lead_byte_id],
        [],
    ]
    encoded_df = table(spark, enumerate(sequences), "doc_id long, ids array<long>")
    assert column(decode_pieces(encoded_df, MODEL_PATH), "decoded") == [
        "Hello",
        "Hello" + " ⁇ " * 3,
        "Hello\ufffd\ufffd",
        "",
    ]


def test_invalid_utf8_is_read_as_replacement_characters(spark, library):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.sql("SELECT 0 AS doc_id, string(x'61FF62') AS text")
    assert column(encode_pieces(corrupt_df, MODEL_PATH), "ids") == [
        library.encode("a\ufffdb")
    ]


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs_df = with_extra_columns(make_docs_df(spark, ["a"]), "IDS", "_fields", "a.b")
    encoded_df = encode_pieces(docs_df, MODEL_PATH)
    assert encoded_df.columns == ["doc_id", "text", "ids", "_fields", "a.b", "n_tokens"]
    assert_extra_columns_preserved(encoded_df, "_fields", "a.b")
    assert encode_pieces(docs_df.limit(0), MODEL_PATH).collect() == []


def test_rejects_unsupported_model_type(spark, tmp_path):
    model = ModelProto.FromString(Path(MODEL_PATH).read_bytes())
    model.trainer_spec.model_type = TrainerSpec.WORD
    (tmp_path / "word.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="unigram or BPE"):
        encode_pieces(make_docs_df(spark, []), str(tmp_path / "word.model"))


@pytest.mark.parametrize(("capacity", "encodings"), [(1 << 20, 3), (0, 4)])
def test_word_cache_reencodes_only_after_eviction(capacity, encodings):
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([list(word.encode()) for word in words.to_pylist()], IDS)

    cache = WordCache(encode, capacity)
    for texts in ([["a", "bc", "a"], []], [["d"], ["bc"]], [["a", "d"]]):
        expected = [list("".join(text).encode()) for text in texts]
        assert cache.encode_texts(pa.array(texts)).to_pylist() == expected
    assert len(cache_misses) == encodings
