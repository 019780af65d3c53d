"""Batch encoding with byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library.

Token ids match the library's output with ``add_special_tokens=False``. Merging each distinct word only once is several
times faster.
"""

import json
import re
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from roadrisk.llm.agenda import MergeRules
from roadrisk.llm.batches import Ragged, concat_ranges
from roadrisk.llm.memo import WordCache

# Suffixes that the byte-level pre-tokenizer keeps attached to a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)


class Vocabulary(NamedTuple):
    """The token id of each byte, the merge rules in rank order, and the special token ids."""

    byte_ids: np.ndarray
    rules: MergeRules
    specials: dict[bytes, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a tokenizer file. It is serialised with the tasks, so executors do not need the file.

    Raises ``ValueError`` unless the tokenizer is plain byte-level BPE in which each merge builds on earlier ones.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} does not describe a plain byte-level BPE tokenizer")
    vocab = config["model"]["vocab"]
    alphabet = set(ByteLevel.alphabet())
    remapped_chars = iter(sorted(char for char in alphabet if ord(char) > 255))
    byte_ids = [
        vocab[chr(byte) if chr(byte) in alphabet else next(remapped_chars)]
        for byte in range(256)
    ]

    rules, known_ids = [], set(byte_ids)
    for rank, pair in enumerate(config["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        if (
            vocab[left] not in known_ids
            or vocab[right] not in known_ids
            or vocab[left + right] in known_ids
        ):
            raise ValueError(
                f"Merge {rank} of {path} does not make a new token from earlier ones"
            )
        known_ids.add(vocab[left + right])
        rules.append((vocab[left], vocab[right], vocab[left + right], rank))
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    return Vocabulary(np.array(byte_ids, np.int32), MergeRules(rules), special_tokens)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    extras = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    extras += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    extras += (
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(extras)
    )


class SplitResult(NamedTuple):
    """Texts split into words (pre-tokens). Tokens never cross word boundaries.

    ``first_words`` holds each text's offset into ``words``. ``unsettled`` holds the byte positions where truncating a
    text would change how its last words are split; truncating anywhere else only shortens the last word.
    """

    words: Ragged
    first_words: np.ndarray
    unsettled: np.ndarray


class WordSplitter:
    """Vectorised byte-level pre-tokenizer. Splits text into special tokens, contractions, and runs of letters, numbers,
    symbols or whitespace. The last character of a whitespace run is split off and, if a space, prefixes the next run.
    """

    def __init__(self, special_tokens: dict[bytes, int]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._learn_kinds(np.arange(128))

    def __call__(self, texts: Ragged) -> SplitResult:
        data, size = texts.values, len(texts.values)
        special_starts, special_stops = self._find_specials(texts)
        is_boundary = np.zeros(size + 3, bool)
        is_boundary[texts.offsets] = is_boundary[special_starts] = is_boundary[
            special_stops
        ] = True

        char_classes = self._byte_kinds(data)
        is_word_start = is_boundary.copy()
        is_word_start[1:size] |= char_classes[1:] != char_classes[:-1]

        is_space = char_classes == _SPACE
        after_space = (
            np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:size]) + 1
        )
        last_space = after_space - 1
        while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation
        unstable = [after_space[~is_word_start[last_space]]]
        is_word_start[last_space] = True
        is_word_start[after_space[data[last_space] == ord(" ")]] = False

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:size])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
            unstable.append(matches + len(suffix))

        unstable.append(
            concat_ranges(special_starts + 1, special_stops - special_starts - 1)
        )
        is_word_start[unstable[-1]] = False
        offsets = np.flatnonzero(is_word_start)
        return SplitResult(
            Ragged(data, offsets),
            np.searchsorted(offsets, texts.offsets),
            np.concatenate(unstable),
        )

    def _find_specials(self, texts: Ragged) -> np.ndarray:
        data = texts.values.data
        bounds = pairwise(texts.offsets.tolist()) if self._special.search(data) else ()
        spans = [
            match.span()
            for start, stop in bounds
            for match in self._special.finditer(data, start, stop)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        char_classes = self._kinds[:256].take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = Ragged.of_characters([data[non_ascii].tobytes().decode()]).values
        self._learn_kinds(code_points)
        char_classes[non_ascii] = self._kinds[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def _learn_kinds(self, code_points: np.ndarray) -> None:
        """Classify unseen code points with the library's pre-tokenizer, so both use the same Unicode version."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            matches = (
                kind
                for kind, sample in samples.items()
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)


class Encoder:
    """Encodes UTF-8 texts as token ids. Encoded words are cached, so reuse one instance per task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._split = WordSplitter(vocabulary.specials)
        self._ids_of_words = WordCache(self._merge)

    def __call__(self, texts: Ragged) -> Ragged:
        split = self._split(texts)
        token_ids = self._ids_of_words(split.words)
        return Ragged(token_ids.values, token_ids.offsets[split.first_words])

    def _merge(self, words: Ragged) -> Ragged:
        byte_ids, rules, special_tokens = self._vocabulary
        symbols = byte_ids[words.values]
        lengths = words.lengths
        word_bytes = words.to_binary()
        for token, token_id in special_tokens.items():
            if (row := word_bytes.index(token).as_py()) >= 0:
                symbols[words.offsets[row]], lengths[row] = token_id, 1
        return rules.apply(
            Ragged.of_lengths(
                symbols[concat_ranges(words.offsets[:-1], lengths)], lengths
            )
        )
