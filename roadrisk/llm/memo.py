"""Per-task memoization to avoid reprocessing repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadrisk.llm.batches import Ragged

MAX_CACHE_BYTES = 1 << 25


class WordCache:
    """Memoizes a function from word bytes to numeric rows. Resets once words and results exceed ``max_bytes``."""

    def __init__(
        self, function: Callable[[Ragged], Ragged], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._function = function
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._answers = Ragged.of_lengths(np.empty(0, np.int32), [])

    def __call__(self, words: Ragged) -> Ragged:
        if self._words.nbytes + self._answers.values.nbytes > self._max_bytes:
            self._forget()
        encoded = words.to_binary().dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._learn(encoded.dictionary.take(misses))
        return self._answers.take(cache_indices[encoded.indices.to_numpy()])

    def _learn(self, words: pa.Array) -> None:
        cached = self._answers
        computed = self._function(Ragged.of_bytes(words))
        self._words = pa.concat_arrays([self._words, words])
        self._answers = Ragged(
            np.concatenate([cached.values, computed.values]),
            np.concatenate([cached.offsets, cached.offsets[-1] + computed.offsets[1:]]),
        )
