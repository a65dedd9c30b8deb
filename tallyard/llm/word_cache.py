"""Cache tokenizer results for each distinct word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 32 * 2**20
_WORDS_PER_CALL = 5_000


class WordCache:
    """Memoizes the result of ``compute_fn`` for each word in compact Arrow arrays.

    When the cache exceeds ``CACHE_BYTES``, all words outside the latest batch are evicted.
    Eviction affects performance only.
    """

    def __init__(
        self, compute_fn: Callable[[list[str]], list], value_type: pa.DataType
    ):
        self._compute = compute_fn
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def values_of(self, words: pa.StringArray) -> pa.Array:
        """Return each word's value, computing it on a cache miss. ``words`` may have duplicates."""
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        cache_indices = self._places_of(distinct_words)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > CACHE_BYTES:
            self._words, self._values = distinct_words, values
        return values.take(dict_encoded.indices)

    def _places_of(self, distinct_words: pa.StringArray) -> np.ndarray:
        # Arrow builds a hash table from value_set, so pass the smaller side there.
        query_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[query_indices[hits]] = hits
        return cache_indices

    def _learn(self, words: pa.StringArray) -> None:
        new_values = [
            pa.array(
                self._compute(words[i : i + _WORDS_PER_CALL].to_pylist()),
                self._values.type,
            )
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        self._values = pa.concat_arrays([self._values, *new_values])
        self._words = pa.concat_arrays([self._words, words])
