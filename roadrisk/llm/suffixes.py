"""NumPy kernels for duplicate substring detection: minimizers, suffix sorting and longest previous factors."""

from typing import NamedTuple

import numpy as np

from roadrisk.llm.batches import Ragged

_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 63, size=256 + 64, dtype=np.uint64
) * np.uint64(2) + np.uint64(1)
_BYTE_HASHES = _HASH_MULTIPLIERS[:256]
_MULTIPLIERS = _HASH_MULTIPLIERS[256:]
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Ranges ``start..stop`` of window starts in text ``row`` that share an anchor. ``bucket`` is the anchor's hash.

    A window's column encodes the anchor's position: 0 when the anchor ends the window, plus one for each later start.
    """

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first_column: np.ndarray
    bucket: np.ndarray


def anchor_length(window_length: int) -> int:
    """Return the largest power of two up to a third of the window length, and at least 1.

    Anchors of this length rarely match by chance but are still shared by many windows.
    """
    return 1 << max(0, (window_length // 3).bit_length() - 1)


def column_count(window_length: int) -> int:
    return window_length - anchor_length(window_length) + 1


def find_anchored_segments(texts: Ragged, window_length: int) -> Segments:
    """Group adjacent windows by their anchor (minimizer), the leftmost substring with the smallest hash.

    The anchor depends only on the window's content, so identical windows get the same bucket and column. Every text
    must be at least ``window_length`` bytes long.
    """
    hashes = _BYTE_HASHES.take(texts.values)
    for level in range(anchor_length(window_length).bit_length() - 1):
        hashes = hashes[: -(1 << level)] * _MULTIPLIERS[level] + hashes[1 << level :]

    minimizers = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    width, n_columns = 1, column_count(window_length)
    while step := min(width, n_columns - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    text_starts = texts.offsets[:-1]
    start_limits = texts.offsets[1:] - window_length + 1
    bounds = np.unique(
        np.concatenate(
            [
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                text_starts,
                start_limits,
            ]
        )
    )
    row = np.searchsorted(text_starts, bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] < start_limits[row]
    row = row[in_bounds]
    start = bounds[:-1][in_bounds]
    stop = bounds[1:][in_bounds]
    anchor = (minimizers[start] & _LOW_32_BITS_MASK).astype(np.int64)
    first_column = n_columns - 1 - (anchor - start)
    return Segments(
        row,
        start - text_starts[row],
        stop - text_starts[row],
        first_column,
        hashes[anchor].view(np.int64),
    )


def find_novel_windows(
    contexts: Ragged, first_columns: np.ndarray, window_length: int, keep_first: bool
) -> np.ndarray:
    """Return a context-by-column mask of windows with no earlier duplicate, or none at all if ``keep_first`` is false.

    Contexts must be in corpus order and are aligned by column in a matrix. A stable right-to-left radix sort derives
    each column's suffix order from that of the next column.
    """
    ends = first_columns + contexts.lengths
    columns = np.arange(ends.max())
    byte_matrix = np.zeros((len(ends), len(columns)), np.uint8)
    byte_matrix[(first_columns[:, None] <= columns) & (columns < ends[:, None])] = (
        contexts.values
    )
    starts = columns[: len(columns) - window_length + 1, None]
    is_novel = (first_columns <= starts) & (starts + window_length <= ends)

    order = np.arange(len(ends))
    for column, column_bytes in zip(
        columns[::-1], np.ascontiguousarray(byte_matrix.T[::-1])
    ):
        order = order[np.argsort(column_bytes[order], kind="stable")]
        if (
            column < len(is_novel)
            and len(suffixes := order[is_novel[column, order]]) > 1
        ):
            lpf, match_rows = longest_previous_factors(
                byte_matrix[suffixes, column : column + window_length], suffixes
            )
            is_novel[column, suffixes[lpf == window_length]] = False
            if not keep_first:
                is_novel[column, match_rows[lpf == window_length]] = False
    return is_novel.T


def longest_previous_factors(
    suffixes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and position of the longest earlier match for each of the sorted, equal-length ``suffixes``.

    Common prefix length never increases with distance in suffix order, so the longest match is at the nearest smaller
    position on either side (Crochemore and Ilie, 2008).
    """
    last = len(positions) - 1
    neighbours = np.stack(
        [
            previous_smaller_indices(positions),
            last - previous_smaller_indices(positions[::-1])[::-1],
        ]
    )
    is_mismatch = np.ones((2, len(positions), suffixes.shape[1] + 1), bool)
    np.not_equal(
        suffixes.take(neighbours, axis=0, mode="clip"),
        suffixes,
        out=is_mismatch[..., :-1],
    )
    match_lengths = is_mismatch.argmax(axis=2) * (
        (neighbours >= 0) & (neighbours <= last)
    )
    best_neighbours = np.where(match_lengths[0] >= match_lengths[1], *neighbours)
    return match_lengths.max(axis=0), positions.take(best_neighbours, mode="clip")


def previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1. Values must be distinct and non-negative."""
    minima = [np.concatenate([[-1], values])]
    while (width := 1 << len(minima) - 1) * 2 < len(values):
        minima.append(
            np.concatenate(
                [
                    minima[-1][:width],
                    np.minimum(minima[-1][width:], minima[-1][:-width]),
                ]
            )
        )
    indices = np.arange(len(values))
    for level in reversed(range(len(minima))):
        indices -= (minima[level].take(indices) > values) << level
    return indices - 1
