"""Byte-pair encoding (BPE) using an agenda (priority queue) of adjacent symbol pairs.

A word's agenda holds the merge rule, if any, for each adjacent pair. Each step pops and merges the lowest-ranked pair
(the leftmost on ties) and pushes the two resulting pairs, until the agenda is empty.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from roadrisk.llm.batches import Ragged

# Up to this many symbols, a vectorised scan over all words is faster than one heap per word.
SHORT_WORD_LENGTH = 64

_SYMBOL_BITS = 24
_BLANK = (1 << _SYMBOL_BITS) - 1
_NO_RULE = -1


class MergeRules:
    """BPE rules ``(left, right, merged, rank)`` over integer symbols. Lower ranks apply first, and ranks may tie."""

    def __init__(self, rules: Sequence[tuple[int, int, int, int]]):
        self.table = np.array(rules, np.int32).reshape(-1, 4)
        left, right, self._merged, rank = self.table.T
        self._pairs = pd.Index(left.astype(np.int64) << _SYMBOL_BITS | right)
        self._rank = np.append(rank, np.int32(np.iinfo(np.int32).max))

    def apply(self, words: Ragged) -> Ragged:
        """Merge the symbols of each word until no rule applies. Words must be non-empty."""
        results = self._merge_short_words(words)
        for row in np.flatnonzero(words.lengths > SHORT_WORD_LENGTH):
            symbols = self._merge_long_word(
                words.values[words.offsets[row] : words.offsets[row + 1]]
            )
            results.append((np.array([row]), np.array([symbols], np.int32)))
        merged = Ragged.of_lengths(
            np.concatenate([symbols.ravel() for _, symbols in results]),
            np.concatenate([np.full(*symbols.shape) for _, symbols in results]),
        )
        return merged.take(np.argsort(np.concatenate([rows for rows, _ in results])))

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << _SYMBOL_BITS | right
        return (
            self._pairs.get_indexer(pairs.ravel()).astype(np.int32).reshape(pairs.shape)
        )

    def _merge_short_words(self, words: Ragged) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge equal-length words as a sentinel-padded matrix. Each merge moves a word to the next shorter batch."""
        lengths = words.lengths
        max_length = lengths.max(initial=1, where=lengths <= SHORT_WORD_LENGTH)
        rows = np.empty(0, np.int64)
        symbols = np.empty((0, max_length + 2), np.int32)
        agenda = np.empty((0, max_length + 1), np.int32)
        results = []
        for length in range(max_length, 0, -1):
            new_rows = np.flatnonzero(lengths == length)
            new_symbols = np.full((len(new_rows), length + 2), _BLANK, np.int32)
            new_symbols[:, 1:-1] = words.values[
                words.offsets[new_rows, None] + np.arange(length)
            ]
            rows = np.concatenate([rows, new_rows])
            symbols = np.concatenate([symbols, new_symbols])
            agenda = np.concatenate(
                [agenda, self._find(new_symbols[:, :-1], new_symbols[:, 1:])]
            )

            merge_pos = self._rank[agenda].argmin(axis=1)
            rule = agenda[np.arange(len(rows)), merge_pos]
            can_merge = rule != _NO_RULE
            results.append((rows[~can_merge], symbols[~can_merge, 1:-1]))

            keep_mask = (np.arange(length + 2) != merge_pos[:, None]) & can_merge[
                :, None
            ]
            symbols = symbols[keep_mask].reshape(-1, length + 1)
            agenda = agenda[keep_mask[:, :-1]].reshape(-1, length)
            rows = rows[can_merge]
            merge_pos = merge_pos[can_merge]
            merged = self._merged[rule[can_merge]]
            row_idx = np.arange(len(rows))
            symbols[row_idx, merge_pos] = merged
            agenda[row_idx, merge_pos - 1] = self._find(
                symbols[row_idx, merge_pos - 1], merged
            )
            agenda[row_idx, merge_pos] = self._find(
                merged, symbols[row_idx, merge_pos + 1]
            )
        return results

    def _merge_long_word(self, word: np.ndarray) -> list[int]:
        """Merge one word using a heap over a linked list of symbols, skipping stale entries whose rule has changed."""
        padded = np.concatenate([[_BLANK], word, [_BLANK]])
        symbols = padded.tolist()
        rules = self._find(padded[:-1], padded[1:]).tolist()
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        agenda = [
            (self._rank.item(rule), pos, rule)
            for pos, rule in enumerate(rules)
            if rule != _NO_RULE
        ]
        heapq.heapify(agenda)
        while agenda:
            _, pos, rule = heapq.heappop(agenda)
            if rules[pos] != rule:
                continue
            right = next_pos[pos]
            symbols[pos], symbols[right], rules[right] = (
                self._merged.item(rule),
                _BLANK,
                _NO_RULE,
            )
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                pair = symbols[left] << _SYMBOL_BITS | symbols[next_pos[left]]
                rules[left] = (
                    self._pairs.get_loc(pair) if pair in self._pairs else _NO_RULE
                )
                if rules[left] != _NO_RULE:
                    heapq.heappush(
                        agenda, (self._rank.item(rules[left]), left, rules[left])
                    )
        return [symbol for symbol in symbols if symbol != _BLANK]
