"""SentencePiece encoding and decoding, for unigram and BPE models, without a shuffle."""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from sunsift.llm.characters import lengths_to_offsets
from sunsift.llm.columns import map_chunks_streaming, to_valid_utf8, with_struct_fields
from sunsift.llm.piece_search import NO_PIECE, PieceSearch
from sunsift.llm.word_cache import WordCache

_SPACE_MARK = "▁"
# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Larger chunks let the vectorized search process more words at once.
_CHUNK_SIZE = 2 << 20


def encode_pieces(
    docs: DataFrame, model_file: str, *, text: str = "text", verify: bool = False
) -> DataFrame:
    """Add token ``ids``, matching the sentencepiece library's output, and ``n_tokens``.

    Null text yields null for both, and empty text yields no ids. Rows are encoded independently,
    so duplicates are kept. With ``verify``, the ids are also decoded and ``round_trips`` reports
    whether the result equals the input. It is false if the model's normalization changes the text
    or the text contains the space marker U+2581. Runtime is linear in the text length. The worst
    case is a single very long word, which cannot be batched (about 15,000 characters per second).
    """
    model = _read_model(model_file)

    def encode(texts: pa.Array) -> list[pa.Array]:
        codec = _get_codec(model)
        ids = codec.encode(texts)
        checks = (
            [pc.equal(codec.decode(ids), texts.cast(pa.string()))] if verify else []
        )
        return [ids, pc.list_value_length(ids), *checks]

    schema = "ids array<int>, n_tokens int" + (
        ", round_trips boolean" if verify else ""
    )
    return with_struct_fields(
        docs, map_chunks_streaming(encode, to_valid_utf8(text), schema, _CHUNK_SIZE)
    )


def decode_pieces(df: DataFrame, model_file: str, *, ids: str = "ids") -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column; a null list yields null.

    Control pieces are skipped, null and out-of-vocabulary ids decode to the model's unknown
    token text, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = _read_model(model_file)
    decoded = map_chunks_streaming(
        lambda id_lists: [_get_codec(model).decode(id_lists)],
        col(ids).cast("array<bigint>"),
        "decoded string",
    )
    return with_struct_fields(df, decoded)


def _read_model(model_file: str) -> bytes:
    model_bytes = Path(model_file).read_bytes()
    model = ModelProto.FromString(model_bytes)
    piece_type = ModelProto.SentencePiece
    if (
        model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or model.trainer_spec.treat_whitespace_as_suffix
        or any(
            piece.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
            for piece in model.pieces
        )
    ):
        raise ValueError(
            f"{model_file} must be a unigram or BPE model that marks the starts of words "
            "and has no user-defined or unused pieces."
        )
    return model_bytes


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    """Return the worker's cached codec, so that its word cache is reused across tasks."""
    return PieceCodec(model)


class PieceCodec:
    """Encodes and decodes Arrow arrays using a serialized SentencePiece model."""

    def __init__(self, model_bytes: bytes) -> None:
        model = ModelProto.FromString(model_bytes)
        piece_type = ModelProto.SentencePiece
        ids = {}
        surfaces = []
        self._byte_ids = np.full(256, NO_PIECE, np.int32)
        for piece_id, piece in enumerate(model.pieces):
            surface = b""
            if piece.type == piece_type.NORMAL:
                surface = piece.piece.replace(_SPACE_MARK, " ").encode()
                ids[surface.decode()] = piece_id
            elif piece.type == piece_type.BYTE:
                surface = bytes([int(piece.piece.strip("<>"), 16)])
                self._byte_ids[surface[0]] = piece_id
            elif piece.type == piece_type.UNKNOWN:
                surface = model.trainer_spec.unk_surface.encode()
                self._unknown_id = piece_id
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._spells_bytes = model.trainer_spec.byte_fallback

        spec = model.normalizer_spec
        normalizes = spec.precompiled_charsmap or spec.remove_extra_whitespaces
        self._normalizer = (
            SentencePieceProcessor(model_proto=model_bytes) if normalizes else None
        )
        self._prefix = " " if spec.add_dummy_prefix else ""

        # Split words at character boundaries where the adjacent byte pair occurs in no piece.
        self._separates = np.tile(_is_utf8_start_byte(np.arange(256)), 256)
        for piece in ids:
            self._separates[
                _pack_byte_pairs(np.frombuffer(piece.encode(), np.uint8))
            ] = False

        scores = np.array([piece.score for piece in model.pieces])
        scores[self._unknown_id] = scores[list(ids.values())].min() - _UNKNOWN_PENALTY
        is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self._search = PieceSearch(ids, scores, self._unknown_id, is_bpe)
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = self._cache.encode_texts(self._words(self._normalize(texts)))
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        if not self._spells_bytes:
            ids, offsets = self._merge_unknowns(ids, offsets)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(NO_PIECE).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0))
        pieces = pa.ListArray.from_arrays(offsets, self._surfaces.take(ids))
        texts = [
            _decode_utf8(data).removeprefix(self._prefix)
            for data in pc.binary_join(pieces, b"").to_pylist()
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    def _normalize(self, texts: pa.Array) -> list[bytes]:
        strings = texts.fill_null("").to_pylist()
        if self._normalizer:
            strings = map(self._normalizer.normalize, strings)
        else:
            strings = (text and self._prefix + text for text in strings)
        return [text.replace(_SPACE_MARK, " ").encode() for text in strings]

    def _words(self, texts: list[bytes]) -> pa.ListArray:
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = lengths_to_offsets(list(map(len, texts)))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separates[_pack_byte_pairs(data)]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(boundaries.searchsorted(offsets), words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        joined = "".join(words.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        pieces = self._search.cut(
            code_points, lengths_to_offsets(pc.utf8_length(words))
        )

        # Each byte emits at most one id: a piece id, or a byte fallback for an unknown character.
        data = np.frombuffer(joined.encode(), np.uint8)
        is_start_byte = _is_utf8_start_byte(data)
        pieces = pieces[np.cumsum(is_start_byte) - 1]
        ids = np.where(is_start_byte, pieces, NO_PIECE)
        if self._spells_bytes:
            ids = np.where(pieces == self._unknown_id, self._byte_ids[data], ids)
        offsets = lengths_to_offsets(ids != NO_PIECE)[
            lengths_to_offsets(pc.binary_length(words))
        ]
        return pa.ListArray.from_arrays(offsets, ids[ids != NO_PIECE])

    def _merge_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Collapse consecutive unknown ids within each text into a single id."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown_id) | (ids[:-1] != self._unknown_id)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )
