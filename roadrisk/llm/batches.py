"""Utilities for converting data between Spark, Arrow and NumPy in batches of bounded size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20


class Ragged(NamedTuple):
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, prefix_sums(lengths))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes of a string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Create a ragged array from a numeric list array, which must not contain nulls."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def of_characters(cls, texts: Sequence[str]) -> "Ragged":
        """Create a ragged array with one row of Unicode code points per text."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return cls.of_lengths(code_points, [len(text) for text in texts])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets, data]
        )


def prefix_sums(values: Sequence[int]) -> np.ndarray:
    """Return the cumulative sums of ``values``, with a leading zero."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, dtype=np.int64, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), sanitize_text())


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` per slice, excluding the slice's last value."""
    for batch in batches:
        starts = Ragged.of_bytes(batch[column]).offsets[:-1]
        for start, stop in pairwise(run_offsets(starts // max_bytes)):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign batches sorted by integer ``keys`` to group boundaries, yielding each batch with its group offsets.

    Small groups are packed into batches of about ``max_bytes``. The caller must bound the size of a single group.
    """
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = run_offsets(*(combined[key].to_numpy() for key in keys))[:-1]
        rows_per_batch = max(1, max_bytes * combined.num_rows // combined.nbytes)
        for first, last in pairwise(run_offsets(offsets[:-1] // rows_per_batch)):
            bounds = offsets[first : last + 1]
            yield combined.slice(bounds[0], bounds[-1] - bounds[0]), bounds - bounds[0]
        pending = combined.slice(offsets[-1])
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])


def to_padded_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a numeric list array to a matrix, padding shorter rows with zeros."""
    rows = Ragged.of_lists(lists)
    mask = np.arange(rows.lengths.max(initial=0)) < rows.lengths[:, None]
    matrix = np.zeros(mask.shape, rows.values.dtype)
    matrix[mask] = rows.values
    return matrix
