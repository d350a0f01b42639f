"""Cache token ids per distinct word, since nearly all words in a corpus are repeats."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IDS = pa.list_(pa.int32())


class WordCache:
    """A cache of words and their token ids, in two Arrow arrays that share ``capacity`` bytes.

    ``encode`` returns a list of ids for each word in an array. When full, the cache evicts all but
    the words from the latest call.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = 48 << 20
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], IDS)

    def encode_texts(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text. Texts must already be split into words."""
        words = texts.flatten().cast(pa.string()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(texts.offsets), ids.values)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._words, value_set=distinct_words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = self._encode(new_words)
        ids = pa.concat_arrays([*self._ids.filter(indices.is_valid()).chunks, new_ids])
        ids = ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._words, self._ids = pa.chunked_array(
                [distinct_words]
            ), pa.chunked_array([ids])
        elif len(new_words):
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return ids
