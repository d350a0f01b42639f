"""A fastText-style linear softmax classifier over averaged embeddings of hashed subwords.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunsift.llm.characters import (
    HASH_BASE,
    LETTER,
    to_code_points,
    classify_code_points,
    to_lowercase,
    sum_segments,
)

Example = tuple[str, str]  # (text, language)

_BUCKET_BITS = 18
_NO_SUBWORD = 1 << _BUCKET_BITS
_MAX_SUBWORD_LENGTH = 4
_EMBEDDING_DIM = 16
_LEARNING_RATE = 1.0
_EPOCHS = 2
_MIN_UPDATES = 3000
# Calibration runs a grid search over these values.
_GAIN_GRID = np.geomspace(0.25, 16, 13)
_HALF_SATURATION_GRID = np.geomspace(1, 256, 9)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size depends only on the number of languages (1 MB each).

    ``table`` has one row per hash bucket, containing the embedding multiplied by the linear layer
    (which commutes with averaging), a flag that is 1 if the bucket was seen in training, and a
    constant 1 for counting subwords. Logits are scaled by a factor that approaches ``gain`` for
    long texts and equals ``gain / 2`` at ``half_evidence`` subwords.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    gain: float
    half_evidence: float
    min_familiarity: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language probabilities and whether it resembles a known language."""
        logits, coverage, subword_counts = _score_texts(self.table, texts)
        probabilities = _calibrate_probabilities(
            logits, subword_counts, self.gain, self.half_evidence
        )
        return probabilities, coverage >= self.min_familiarity


def fit(
    examples: Sequence[Example], held_out: Sequence[Example], seed: int = 0
) -> LanguageModel:
    """Train on ``examples`` and calibrate by maximizing the likelihood of ``held_out``.

    A text is out of distribution if its coverage (the fraction of its subwords seen in training) is
    closer to that of random buckets than to the median of the held-out examples.
    """
    languages = tuple(sorted({language for _, language in examples}))
    table = _train_sgd(
        *_split_texts_and_labels(examples, languages), len(languages), seed
    )
    texts, labels = _split_texts_and_labels(held_out, languages)
    logits, coverage, subword_counts = _score_texts(table, texts)

    def log_likelihood(params: tuple[float, float]) -> float:
        probabilities = _calibrate_probabilities(logits, subword_counts, *params)
        return np.log(probabilities[np.arange(len(labels)), labels] + 1e-4).sum()

    gain, half_saturation = max(
        product(_GAIN_GRID, _HALF_SATURATION_GRID), key=log_likelihood
    )
    baseline_coverage = table[:, -2].mean()
    min_coverage = (baseline_coverage + np.median(coverage)) / 2
    return LanguageModel(
        languages, table, float(gain), float(half_saturation), float(min_coverage)
    )


def _split_texts_and_labels(
    examples: Sequence[Example], languages: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    texts, label_names = zip(*examples)
    return pa.array(texts), np.array([languages.index(name) for name in label_names])


def _train_sgd(
    texts: pa.Array, labels: np.ndarray, num_classes: int, seed: int
) -> np.ndarray:
    """Minimize cross-entropy loss with stochastic gradient descent, one example per update."""
    buckets, offsets = _hash_subwords(texts)
    subword_bags = []
    for start, end in pairwise(offsets):
        bag = buckets[:, start:end]
        bucket_ids, counts = np.unique(bag[bag != _NO_SUBWORD], return_counts=True)
        subword_bags.append(
            (bucket_ids, (counts / max(counts.sum(), 1)).astype(np.float32))
        )

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_NO_SUBWORD + 1, _EMBEDDING_DIM), np.float32)
    weights = rng.standard_normal((_EMBEDDING_DIM, num_classes), np.float32)
    epochs = max(_EPOCHS, _MIN_UPDATES // len(subword_bags))
    order = np.concatenate([rng.permutation(len(subword_bags)) for _ in range(epochs)])
    learning_rates = np.linspace(
        _LEARNING_RATE, 0, len(order), endpoint=False, dtype=np.float32
    )
    for example_idx, learning_rate in zip(order, learning_rates):
        bucket_ids, frequencies = subword_bags[example_idx]
        bag = embeddings.take(bucket_ids, axis=0)
        mean_embedding = frequencies @ bag
        error = _softmax(mean_embedding @ weights)
        error[labels[example_idx]] -= 1
        error *= learning_rate
        embeddings[bucket_ids] = bag - frequencies[:, None] * (weights @ error)
        weights -= mean_embedding[:, None] * error

    table = np.zeros((_NO_SUBWORD + 1, num_classes + 2), np.float32)
    table[:, :num_classes] = embeddings @ weights
    table[buckets[buckets != _NO_SUBWORD], -2] = 1
    table[:_NO_SUBWORD, -1] = 1
    return table


def _hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return subword hash buckets, indexed by length and start position, and the text offsets.

    Subwords are n-grams of lowercased letters and may include a word boundary at either end.
    """
    code_points, offsets = to_code_points(texts)
    code_points = np.pad(code_points, (0, _MAX_SUBWORD_LENGTH))
    is_letter = classify_code_points(code_points) == LETTER
    num_chars = offsets[-1]
    symbols = np.where(is_letter, to_lowercase(code_points), 1)
    buckets = np.empty((_MAX_SUBWORD_LENGTH, num_chars), np.int32)
    hashes = np.zeros(num_chars, np.uint64)
    within_word = np.ones(num_chars, bool)
    for last_idx in range(_MAX_SUBWORD_LENGTH):
        hashes = (hashes + symbols[last_idx:][:num_chars]) * HASH_BASE
        if last_idx >= 2:
            within_word &= is_letter[last_idx - 1 :][:num_chars]
        is_valid = (
            within_word
            if last_idx >= 2
            else is_letter[:num_chars] | is_letter[last_idx:][:num_chars]
        )
        buckets[last_idx] = np.where(is_valid, hashes >> 64 - _BUCKET_BITS, _NO_SUBWORD)
    return buckets, offsets


def _score_texts(
    table: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's logits, coverage (fraction of known subwords) and subword count."""
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded_words = words.flatten().dictionary_encode()
    buckets, offsets = _hash_subwords(encoded_words.dictionary)
    word_sums = sum_segments(sum(table.take(row, axis=0) for row in buckets), offsets)
    text_sums = sum_segments(
        word_sums.take(encoded_words.indices, axis=0), words.offsets.to_numpy()
    )
    means = text_sums / np.maximum(text_sums[:, -1:], 1)
    return means[:, :-2], means[:, -2], text_sums[:, -1]


def _calibrate_probabilities(
    logits: np.ndarray, subword_counts: np.ndarray, gain: float, half_saturation: float
) -> np.ndarray:
    return _softmax(
        logits * (gain * subword_counts / (subword_counts + half_saturation))[:, None]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
