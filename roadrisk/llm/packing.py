"""Harmonic bin packing of documents into training sequences (Lee and Lee, JACM 1985).

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class ``k``, and a sequence of
that class holds exactly ``k`` pieces. Size classes and tasks are independent: each task packs the documents it has just
tokenized and keeps one open sequence per class. No tokens are shuffled, and a failed task can simply be retried.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from roadrisk.llm.batches import Batches, Ragged, select_id_and_text, slice_batches
from roadrisk.llm.byte_bpe import Encoder, load_vocabulary

ID_TYPE = np.dtype("<u4")

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

# Like monotonically_increasing_id, sequence ids store a counter in these low bits and the partition id above them.
_COUNTER_BITS = 33


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    eos_id: int = 0,
    slack: int = 8,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, split it into pieces and pack the pieces into sequences.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, the token ``ids`` as little-endian unsigned 32-bit integers, its ``sequence_id``, and its ``offset``
    in that sequence. Null or empty text is encoded as just ``eos_id``. Duplicate rows are each packed separately.

    A piece that would leave more than ``slack`` tokens of its slot in a sequence unused is split again, so ``slack``
    trades padding against splits. Sequence ids are unique but not consecutive, and which pieces share a sequence
    depends on how ``docs_df`` is partitioned.
    """
    if capacity < 1 or slack < 0:
        raise ValueError("The capacity must be positive and the slack not negative")
    vocabulary = load_vocabulary(tokenizer_path)

    def pack_partition(batches: Batches) -> Batches:
        encode = Encoder(vocabulary)
        bins = HarmonicBins(capacity)
        next_id = None
        for batch in slice_batches(batches):
            if next_id is None:
                next_id = _first_sequence_id(batch["row_id"][0].as_py())
            ids = encode(Ragged.of_bytes(batch["text"]))
            ids_with_eos = Ragged.of_lengths(
                np.insert(ids.values.astype(ID_TYPE), ids.offsets[1:], eos_id),
                ids.lengths + 1,
            )
            for doc_id, (doc_start, doc_end) in zip(
                batch["doc_id"].to_pylist(), pairwise(ids_with_eos.offsets.tolist())
            ):
                tokens = ids_with_eos.values[doc_start:doc_end]
                for start, length in split_into_pieces(len(tokens), capacity, slack):
                    bins.add(
                        Piece(
                            doc_id,
                            start,
                            length,
                            tokens[start : start + length].tobytes(),
                            len(tokens),
                        )
                    )
            if full_sequences := bins.take_full():
                yield _sequences_to_batch(full_sequences, next_id)
                next_id += len(full_sequences)
        if remaining_sequences := bins.take_rest():
            yield _sequences_to_batch(remaining_sequences, next_id)

    return (
        select_id_and_text(docs_df)
        .withColumn("row_id", monotonically_increasing_id())
        .mapInArrow(pack_partition, PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ordered ``piece_lengths`` and concatenated ``ids``.

    The ids keep their binary encoding and are padded to ``capacity`` unless the token count is a power of two.
    """
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("sort_array(collect_list(struct(offset, length, ids))) AS pieces"),
    )
    n_bytes_expr = (
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {capacity}) * {ID_TYPE.itemsize})"
    )
    ids_expr = f"rpad(aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)), {n_bytes_expr}, X'{pad_hex}')"
    return sequences_df.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.length AS piece_lengths",
        f"{ids_expr} AS ids",
    )


def split_into_pieces(
    n_tokens: int, capacity: int, slack: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, length)`` for a document's pieces. All but the last have their size class's maximum length."""
    start = 0
    while remaining := n_tokens - start:
        size_class = capacity // remaining
        fits = size_class > 0 and capacity // size_class - remaining <= slack
        length = remaining if fits else capacity // (size_class + 1)
        yield start, length
        start += length


class HarmonicBins:
    """Per-task packing state: one open sequence per size class, plus the full sequences waiting to be emitted."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open: dict[int, list[Piece]] = defaultdict(list)
        self._full: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        size_class = self._capacity // piece.length
        self._open[size_class].append(piece)
        if len(self._open[size_class]) == size_class:
            self._full.append(self._open.pop(size_class))

    def take_full(self) -> list[list[Piece]]:
        full_sequences, self._full = self._full, []
        return full_sequences

    def take_rest(self) -> list[list[Piece]]:
        """Flush the open sequences at the end of the input, repacking their pieces with first-fit decreasing."""
        sequences, free_space = [], []
        for piece in sorted(
            (piece for pieces in self._open.values() for piece in pieces),
            key=lambda p: -p.length,
        ):
            bin_index = next(
                (i for i, free in enumerate(free_space) if free >= piece.length),
                len(free_space),
            )
            if bin_index == len(free_space):
                sequences.append([])
                free_space.append(self._capacity)
            sequences[bin_index].append(piece)
            free_space[bin_index] -= piece.length
        self._open.clear()
        return sequences


def _first_sequence_id(first_row_id: int) -> int:
    """Derive a task's first sequence id from its partition id, or from its first row number for a local relation,
    whose rows Spark numbers as a single partition."""
    return sum(divmod(first_row_id, 1 << _COUNTER_BITS)) << _COUNTER_BITS


def _sequences_to_batch(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for piece in pieces:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    columns = zip((*Piece._fields, "sequence_id", "offset"), zip(*rows))
    return pa.record_batch(
        {
            name: pa.array(values, pa.binary() if name == "ids" else pa.int64())
            for name, values in columns
        }
    )
