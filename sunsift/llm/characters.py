"""Vectorized code point operations and span hashing for batches of text."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

SPACE, SYMBOL, DIGIT, LETTER = range(4)

# Odd base for polynomial hashing modulo 2**64, derived from 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into one code point array and return it with the separator offsets.

    A space separator is inserted before each text and after the last one.
    """
    strings = texts.fill_null("").to_numpy(zero_copy_only=False)
    encoded = " ".join(["", *strings, ""]).encode("utf-32-le")
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    return np.frombuffer(encoded, "<u4"), lengths_to_offsets(lengths + 1)


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point. Combining marks count as letters."""
    return _build_unicode_tables()[0].take(code_points)


def to_lowercase(code_points: np.ndarray) -> np.ndarray:
    return _build_unicode_tables()[1].take(code_points)


def find_label_runs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of equal nonzero labels.

    ``labels`` must start and end with 0.
    """
    boundaries = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    nonzero_runs = np.flatnonzero(labels[boundaries])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def hash_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent 64-bit hash of each span's content."""
    powers = np.cumprod(np.full(len(code_points), HASH_BASE))
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers, out=prefix_sums[1:])
    # Scale every span to the same power of the base, then cancel it with its modular inverse.
    inverse_power = np.uint64(pow(int(HASH_BASE), -len(code_points), 1 << 64))
    return mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][starts] * inverse_power
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply avalanche mixing so that any subset of the bits can be used as a bucket index."""
    hashes = (hashes ^ hashes >> 32) * HASH_BASE
    return hashes ^ hashes >> 32


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between consecutive offsets. The last offset must equal the row count."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    nonempty_segments = np.flatnonzero(np.diff(offsets))
    sums[nonempty_segments] = np.add.reduceat(
        values, offsets[nonempty_segments], dtype=np.float64
    )
    return sums


@cache
def _build_unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    char_classes = np.full(len(code_points), SYMBOL, np.uint8)
    char_classes[np.strings.isspace(characters)] = SPACE
    char_classes[np.strings.isnumeric(characters)] = DIGIT
    char_classes[np.strings.isalpha(characters)] = LETTER
    first_two_planes = range(0x20000)
    char_classes[
        [code for code in first_two_planes if unicodedata.category(chr(code))[0] == "M"]
    ] = LETTER
    lowercase_map = code_points.copy()
    uppercase_codes = np.flatnonzero(np.strings.istitle(characters))
    lowercase_map[uppercase_codes] = [
        ord(chr(code).lower()[0]) for code in uppercase_codes
    ]
    return char_classes, lowercase_map
