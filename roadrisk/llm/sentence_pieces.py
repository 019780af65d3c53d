"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

Two adjacent symbols can merge if their concatenation is a vocabulary piece, and the highest-scoring merge is applied
first. Characters that are not adjacent in any piece never merge, so texts are split into words at those boundaries and
merges are computed once per distinct word. The ``sentencepiece`` library loads the model, normalizes texts, and
validates every batch.
"""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from roadrisk.llm.agenda import MergeRules
from roadrisk.llm.batches import (
    Batches,
    Ragged,
    select_id_and_text,
    concat_ranges,
    prefix_sums,
    slice_batches,
)
from roadrisk.llm.memo import WordCache

SPACE_MARK = "▁"

# Map each surrogate escape for an undecodable byte to one replacement character, matching the library.
_UNDECODABLE = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


class LibraryMismatchError(ValueError):
    """Results differ from the library's due to unsupported features, such as unigram scores or user-defined pieces."""


def encode_documents(
    docs: DataFrame, model_path: str, check: bool = True, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each document, without BOS or EOS ids. Null or empty text yields no ids.

    ``round_trip`` adds a ``decoded`` column with the ids decoded back to text. If ``check`` is set, every result is
    validated against the library, and a mismatch fails the job with ``LibraryMismatchError``.
    """
    model = PieceModel(model_path)

    def encode_batches(batches: Batches) -> Batches:
        word_cache = WordCache(model.merge)
        for batch in slice_batches(batches, max_bytes=1 << 21):
            ids = model.encode(batch["text"].to_pylist(), word_cache, check)
            decoded = (
                {"decoded": pa.array(model.decode(ids, check), pa.string())}
                if round_trip
                else {}
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids.to_lists(), **decoded}
            )

    return select_id_and_text(docs).mapInArrow(
        encode_batches,
        "doc_id bigint, ids array<int>" + ", decoded string" * round_trip,
    )


def decode_documents(
    encoded_df: DataFrame, model_path: str, check: bool = True
) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    A null array is treated as empty. Null and out-of-vocabulary ids map to the model's unknown piece.
    """
    model = PieceModel(model_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = model.decode(Ragged.of_lists(rows["ids"]), check)
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "text": pa.array(texts, pa.string())}
                )

    valid_ids_expr = f"transform(ids, id -> int(if(id >= 0 AND id < {model.size}, id, {model.library.unk_id()})))"
    sanitized_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", f"coalesce({valid_ids_expr}, array()) AS ids"
    )
    return sanitized_df.mapInArrow(decode_batches, "doc_id bigint, text string")


class PieceModel:
    """A BPE model with byte fallback. A symbol is a piece id, or ``size`` plus an unknown character's code point."""

    def __init__(self, path: str):
        self.library = processor = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        self.size = processor.get_piece_size()
        all_ids = list(range(self.size))
        pieces = processor.id_to_piece(all_ids)
        self._is_byte = np.array(processor.is_byte(all_ids))
        self._is_control = np.array(processor.is_control(all_ids))
        if self._is_byte.sum() != 256:
            raise ValueError(f"{path} has no byte fallback")
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        is_reserved = (
            self._is_byte | self._is_control | np.array(processor.is_unknown(all_ids))
        )
        piece_to_id = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(~is_reserved).tolist()
        }
        self._rules = self._merge_rules(piece_to_id, processor.get_score(all_ids))
        self._index_characters(piece_to_id)
        self._index_spellings(piece_to_id)

    def _merge_rules(
        self, piece_to_id: dict[str, int], scores: list[float]
    ) -> MergeRules:
        ranks = np.unique(np.negative(scores), return_inverse=True)[1]
        symbols = {
            char: self.size + ord(char) for piece in piece_to_id for char in piece
        } | piece_to_id
        return MergeRules(
            [
                (
                    symbols[piece[:split]],
                    symbols[piece[split:]],
                    piece_id,
                    ranks[piece_id],
                )
                for piece, piece_id in piece_to_id.items()
                for split in range(1, len(piece))
                if piece[:split] in symbols and piece[split:] in symbols
            ]
        )

    def _index_characters(self, piece_to_id: dict[str, int]) -> None:
        """Build the symbol lookup and the matrix of characters adjacent in any piece. Index 0 has no neighbours."""
        self._symbols = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for piece, piece_id in piece_to_id.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = piece_id
        bigrams = np.array(
            [pair for piece in piece_to_id for pair in pairwise(map(ord, piece))],
            np.int64,
        ).reshape(-1, 2)
        alphabet = np.unique(bigrams)
        self._letters = np.zeros(alphabet.max(initial=0) + 2, np.int32)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._joins = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        self._joins[tuple(self._letters[bigrams].T)] = True

    def _index_spellings(self, piece_to_id: dict[str, int]) -> None:
        """Build the id-to-bytes lookup and flag pieces whose leading space may be the normalizer's dummy prefix."""
        piece_bytes = [b""] * self.size
        piece_bytes[self.library.unk_id()] = self.library.decode(
            [self.library.unk_id()]
        ).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        adds_dummy_prefix = self.library.normalize("a").startswith(SPACE_MARK)
        self._added_blank = np.zeros(self.size, np.int64)
        for piece, piece_id in piece_to_id.items():
            piece_bytes[piece_id] = piece.replace(SPACE_MARK, " ").encode()
            self._added_blank[piece_id] = adds_dummy_prefix and piece.startswith(
                SPACE_MARK
            )
        self._spellings = Ragged.of_bytes(pa.array(piece_bytes))

    def encode(self, texts: list[str], word_cache: WordCache, check: bool) -> Ragged:
        """Encode each text as token ids. ``word_cache`` memoizes ``merge``."""
        normalized = [self.library.normalize(text) for text in texts]
        characters = Ragged.of_characters(normalized)
        alphabet_ids = self._letters.take(characters.values, mode="clip")
        is_word_start = np.ones(len(alphabet_ids) + 1, bool)
        is_word_start[1:-1] = ~self._joins.take(
            alphabet_ids[:-1] * len(self._joins) + alphabet_ids[1:]
        )
        is_word_start[characters.offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        data = np.frombuffer("".join(normalized).encode(), np.uint8)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        merged = word_cache(Ragged(data, byte_offsets[word_offsets]))
        ids = Ragged(
            merged.values,
            merged.offsets[np.searchsorted(word_offsets, characters.offsets)],
        )
        expected = (
            self.library.encode(texts, num_threads=1, return_type="numpy")
            if check
            else ()
        )
        if not all(map(np.array_equal, ids.rows(), expected)):
            raise LibraryMismatchError(
                "The agenda and the sentencepiece library encode a text differently"
            )
        return ids

    def merge(self, words: Ragged) -> Ragged:
        """Encode normalized UTF-8 words as token ids, using byte fallback for characters left without a piece."""
        code_points = Ragged.of_characters([words.values.tobytes().decode()]).values
        char_offsets = prefix_sums(words.values & 0xC0 != 0x80)[words.offsets]
        symbols, offsets = self._rules.apply(
            Ragged(self._symbols[code_points], char_offsets)
        )
        oov_indices = np.flatnonzero(symbols >= self.size)
        oov_bytes = Ragged.of_bytes(
            pa.array(
                [chr(code) for code in symbols[oov_indices] - self.size], pa.string()
            )
        )
        widths = np.ones(len(symbols), np.int64)
        widths[oov_indices] = oov_bytes.lengths
        ids = np.repeat(symbols, widths)
        starts = prefix_sums(widths)
        ids[concat_ranges(starts[oov_indices], oov_bytes.lengths)] = self._byte_ids[
            oov_bytes.values
        ]
        return Ragged(ids, starts[offsets])

    def decode(self, ids: Ragged, check: bool) -> list[str]:
        """Decode each row of ids to text. Control ids produce no output, but a multi-byte character cannot span one."""
        piece_bytes = self._spellings.take(ids.values)
        data, texts = piece_bytes.values.tobytes(), []
        for row_start, row_stop in pairwise(ids.offsets.tolist()):
            is_control = self._is_control[ids.values[row_start:row_stop]]
            if is_control.all():
                texts.append("")
                continue
            text_start = row_start + is_control.argmin()
            control_indices = row_start + np.flatnonzero(is_control)
            bounds = piece_bytes.offsets[
                [text_start, *control_indices[control_indices > text_start], row_stop]
            ]
            bounds[0] += self._added_blank[ids.values[text_start]]
            texts.append(
                "".join(
                    _decode_utf8(data[start:stop]) for start, stop in pairwise(bounds)
                )
            )
        if check and texts != self.library.decode(list(ids.rows()), num_threads=1):
            raise LibraryMismatchError(
                "This module and the sentencepiece library decode ids differently"
            )
        return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_UNDECODABLE)
