"""Exact token counts for every prefix of a text, computed by dynamic programming.

Removing the last token of a byte-pair encoding leaves the encoding of the preceding text. A prefix's token count is
therefore one more than the count at the start of its last token, which can be derived from the last tokens of shorter
prefixes. Once the counts are stored, token budget and truncation queries are array lookups that need no tokenizer.
"""

import math
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    least,
    lit,
    reverse,
    size,
    transform,
    when,
)

from roadrisk.llm.batches import (
    Batches,
    Ragged,
    select_id_and_text,
    concat_ranges,
    prefix_sums,
    slice_batches,
)
from roadrisk.llm.byte_bpe import SplitResult, Vocabulary, WordSplitter, load_vocabulary
from roadrisk.llm.memo import WordCache

TOKEN_PAIR_CACHE_SIZE = 1 << 18


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens`` for each document, where ``prefix_tokens[n]`` (zero-based)
    is the token count of the first ``n`` characters encoded on their own.

    Null or empty text yields ``[0]``. A special token in the text counts as one token.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    def count_tokens(batches: Batches) -> Batches:
        counter = PrefixCounter(vocabulary)
        for batch in slice_batches(batches):
            texts = Ragged.of_bytes(batch["text"])
            counts = counter(texts).to_lists()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": texts.lengths,
                    "prefix_tokens": counts,
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_tokens, "doc_id bigint, n_bytes bigint, prefix_tokens array<int>"
    )


def total_tokens(prefix_tokens: Column) -> Column:
    """Return the token count of the full text."""
    return element_at(prefix_tokens, -1)


def count_prefix_tokens(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``n_chars`` characters."""
    return get(prefix_tokens, least(lit(n_chars), size(prefix_tokens) - 1).cast("int"))


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget`` tokens, or null if the budget is negative.

    A longer prefix can have fewer tokens than a shorter one, so the search starts from the end.
    """
    budget = lit(budget)
    match_position = array_position(
        transform(reverse(prefix_tokens), lambda count: count <= budget), True
    )
    position_from_end = when(total_tokens(prefix_tokens) <= budget, 1).when(
        budget >= 0, match_position
    )
    return size(prefix_tokens) - position_from_end


def truncate(text: Column, prefix_tokens: Column, budget: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``budget`` tokens."""
    return F.left(text, longest_prefix_within(prefix_tokens, budget).cast("int"))


class PrefixCounter:
    """Computes prefix token counts at each character boundary of UTF-8 texts. Reuse one instance per task."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_ids = vocabulary.byte_ids.tolist()
        self._specials = vocabulary.specials
        self._size = dict.fromkeys(self._byte_ids, 1)
        self._merged = {}
        self._rank = {}
        self._right_part = {}
        for left, right, merged, rank in vocabulary.rules.table.tolist():
            self._merged[left, right], self._rank[merged], self._right_part[merged] = (
                merged,
                rank,
                right,
            )
            self._size[merged] = self._size[left] + self._size[right]
        self._grown = lru_cache(TOKEN_PAIR_CACHE_SIZE)(self._grow)
        self._split = WordSplitter(vocabulary.specials)
        self._steps_of_words = WordCache(self._steps)

    def __call__(self, texts: Ragged) -> Ragged:
        split = self._split(texts)
        counts = prefix_sums(self._steps_of_words(split.words).values)
        counts[split.unsettled] = self._recount(texts, split, counts)

        char_bounds = np.append(
            np.flatnonzero(texts.values & 0xC0 != 0x80), len(texts.values)
        )
        char_offsets = np.searchsorted(char_bounds, texts.offsets)
        n_prefixes = np.diff(char_offsets) + 1
        prefix_counts = counts[
            char_bounds[concat_ranges(char_offsets[:-1], n_prefixes)]
        ]
        prefix_counts -= np.repeat(counts[texts.offsets[:-1]], n_prefixes)
        return Ragged.of_lengths(prefix_counts.astype(np.int32), n_prefixes)

    def _recount(
        self, texts: Ragged, split: SplitResult, counts: np.ndarray
    ) -> np.ndarray:
        """Recount prefixes that pre-tokenize differently from the full text, using their last three words."""
        stops = split.unsettled
        first_words = split.first_words[np.searchsorted(texts.offsets, stops) - 1]
        starts = split.words.offsets[
            np.maximum(np.searchsorted(split.words.offsets, stops) - 3, first_words)
        ]
        tails = Ragged.of_lengths(
            texts.values[concat_ranges(starts, stops - starts)], stops - starts
        )
        tail_counts = prefix_sums(self._steps_of_words(self._split(tails).words).values)
        return counts[starts] + np.diff(tail_counts[tails.offsets])

    def _steps(self, words: Ragged) -> Ragged:
        """Return the token count delta at each byte of each word."""
        byte_ids = self._byte_ids
        token_lengths = self._size
        find_merge = self._grown
        data, deltas = words.values.tobytes(), []
        for word_start, word_stop in pairwise(words.offsets.tolist()):
            word = data[word_start:word_stop]
            last_tokens = [None]
            counts = [0]
            for stop, byte in enumerate(word, 1):
                token, start = byte_ids[byte], stop - 1
                while (
                    start
                    and (merged := find_merge(last_tokens[start], token)) is not None
                ):
                    token = merged
                    start = stop - token_lengths[merged]
                deltas.append(counts[start] + 1 - counts[-1])
                counts.append(counts[start] + 1)
                last_tokens.append(token)
            if word in self._specials:
                deltas[-1] = 1 - counts[-2]
        return Ragged(np.array(deltas, np.int32), words.offsets)

    def _grow(self, left_token: int, token: int) -> int | None:
        """Return the merged token, if any, when ``token`` follows a prefix whose own encoding ends in ``left_token``.

        At earlier merge steps, the prefix ended in the right child of ``left_token``, then in that token's right child,
        and so on. ``token`` merges with the earliest of these whose rule applies before the child merges to its left.
        """
        best_merge, parent_rank = None, math.inf
        while left_token is not None:
            merged = self._merged.get((left_token, token))
            if merged is not None and self._rank[merged] < parent_rank:
                best_merge = merged
            left_token, parent_rank = self._right_part.get(left_token), self._rank.get(
                left_token
            )
        return best_merge
