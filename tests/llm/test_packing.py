"""Tests for sequence packing: every token is packed exactly once, with little padding."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadrisk.llm import packing, queries
from roadrisk.sources.literals import create_literal_df
from tests import brute_force
from tests.llm.support import documents, to_sorted_tuples
from tests.support import Row, collect_rows, read_source_rows

TOKENIZER_FILE = queries.tokenizer_file(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


def encode_with_eos(text: str | None) -> np.ndarray:
    return np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0],
        "<u4",
    )


def get_contiguous_lengths(
    pieces: list[Row], group_col: str, offset_col: str
) -> dict[int, int]:
    """Return each group's total length, asserting that its pieces are contiguous from offset 0."""
    totals = {}
    for key, rows in brute_force.group_rows(
        sorted(pieces, key=lambda row: row[offset_col]), group_col
    ).items():
        *offsets, totals[key] = accumulate((row["length"] for row in rows), initial=0)
        assert [row[offset_col] for row in rows] == offsets
    return totals


def test_packs_all_tokens_with_little_padding(spark, sample):
    tokens_by_doc = {
        row["doc_id"]: encode_with_eos(row["text"])
        for row in read_source_rows(sample, "documents")
    }
    pieces = collect_rows(queries.packed_pieces(spark, sample))
    for piece in pieces:
        ids = tokens_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(ids)
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["start"] : piece["start"] + piece["length"]].tobytes()
        )
    assert get_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()
    }
    sequence_lengths = get_contiguous_lengths(pieces, "sequence_id", "offset").values()
    assert max(sequence_lengths) == 1024 and sum(sequence_lengths) > 0.99 * 1024 * len(
        sequence_lengths
    )


@given(st.integers(1, 5000), st.integers(1, 1024), st.integers(0, 1024))
def test_pieces_cover_document_with_waste_bounded_by_slack(size, capacity, slack):
    starts, lengths = zip(*packing.split_into_pieces(size, capacity, slack))
    assert (*starts, size) == tuple(accumulate(lengths, initial=0))
    assert all(
        0 <= capacity // (capacity // length) - length <= slack for length in lengths
    )


def test_harmonic_bins_hold_fixed_piece_count_per_size_class():
    bins = packing.HarmonicBins(100)
    for length in (60, 34, 26, 50, 30, 33, 40, 1):
        bins.add(packing.Piece(1, 0, length, b"", length))
    assert [[piece.length for piece in full_bin] for full_bin in bins.take_full()] == [
        [60],
        [34, 50],
        [26, 30, 33],
    ]
    assert [
        [piece.length for piece in partial_bin] for partial_bin in bins.take_rest()
    ] == [[40, 1]]


def test_packs_every_edge_case_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "long é " * 200_000),
    ]
    pieces = collect_rows(
        packing.pack_documents(documents(spark, rows), TOKENIZER_FILE)
    )
    doc_sizes = [
        (piece["doc_id"], piece["doc_tokens"])
        for piece in pieces
        if piece["start"] == 0
    ]
    assert to_sorted_tuples(doc_sizes) == to_sorted_tuples(
        (doc_id, len(encode_with_eos(text))) for doc_id, text in rows
    )
    assert sum(get_contiguous_lengths(pieces, "sequence_id", "offset").values()) == sum(
        size for _, size in doc_sizes
    )
    assert packing.pack_documents(documents(spark, []), TOKENIZER_FILE).collect() == []


def test_sequence_ids_do_not_collide_after_coalesce(spark):
    docs_df = create_literal_df(
        spark,
        [(doc_id, "a few words") for doc_id in range(8)],
        "doc_id bigint, text string",
    )
    for input_df in (docs_df, docs_df.repartition(4)):
        pieces = collect_rows(
            packing.pack_documents(input_df, TOKENIZER_FILE).coalesce(1)
        )
        assert (
            sum(get_contiguous_lengths(pieces, "sequence_id", "offset").values())
            == 8 * 4
        )


@pytest.mark.parametrize(
    ("text", "padding"), [("one two three", 0), ("one two three four", 11)]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, text, padding):
    pieces_df = packing.pack_documents(
        documents(spark, [(1, text)]), TOKENIZER_FILE, capacity=16
    )
    (sequence,) = packing.assemble_sequences(pieces_df, capacity=16, pad_id=7).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *encode_with_eos(text),
        *[7] * padding,
    ]
