"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from roadrisk.llm import queries, repeats, suffixes
from tests.llm.support import (
    documents,
    apply_random_edits,
    to_sorted_tuples,
    generate_text,
)
from tests.support import read_source_rows


def by_hand(texts: list[str | None], length: int, keep_first: bool) -> list[tuple]:
    """Compute each text's index, byte length, removed spans and retained bytes by brute force."""
    encoded = [(text or "").encode() for text in texts]

    def hash_windows(data: bytes):
        return (
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        )

    counts = Counter(
        window_hash for data in encoded for window_hash in hash_windows(data)
    )
    seen = set()
    results = []
    for index, data in enumerate(encoded):
        removed_mask = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hash_windows(data)):
            if window_hash in seen if keep_first else counts[window_hash] > 1:
                removed_mask[start : start + length] = True
            seen.add(window_hash)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        retained = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (index, len(data), list(zip(boundaries[::2], boundaries[1::2])), retained)
        )
    return results


def make_repetitive_corpus() -> list[str | None]:
    """Build a corpus with a widely shared passage, near-duplicates, periodic texts and small-alphabet texts."""
    rng = random.Random(1)
    passage = generate_text(rng, 20)
    base = generate_text(rng, 150)
    texts = [
        *(
            f"{generate_text(rng, rng.randint(0, 15))} {passage[rng.randint(0, 40) :]} {generate_text(rng, 9)}"
            for _ in range(60)
        ),
        *(apply_random_edits(rng, base, rng.randint(0, 30)) for _ in range(12)),
        *("".join(rng.choices("ab\x00", [20, 1, 1], k=300)) for _ in range(6)),
        *(
            None,
            "",
            "a" * 500,
            "ab" * 200,
            "x" * 49,
            "y" * 50,
            "y" * 50,
            "z" * 51,
            base[:25],
            base[25:50],
        ),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("length", "keep_first", "max_bucket"),
    [(50, True, 1024), (50, True, 2), (50, False, 2), (7, False, 1024), (1, True, 9)],
)
def test_repeats_match_brute_force_across_bucket_sizes(
    spark, length, keep_first, max_bucket
):
    texts = make_repetitive_corpus()
    result_df = repeats.find_repeats(
        documents(spark, enumerate(texts)), length, keep_first, max_bucket
    )
    assert sorted(result_df.collect()) == by_hand(texts, length, keep_first)


def test_removes_all_occurrences_of_long_repeated_substrings(spark, sample):
    rows = read_source_rows(sample, "documents")
    expected = [
        (
            rows[index]["doc_id"],
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for index, size, spans, retained in by_hand(
            [row["text"] for row in rows], 400, keep_first=False
        )
    ]
    assert sorted(queries.repeated_strings(spark, sample).collect()) == sorted(expected)


def test_finds_repeats_across_chunk_boundaries(spark):
    long_text = generate_text(random.Random(2), 60_000)
    boundary_text = long_text.encode()[
        repeats.CHUNK_BYTES - 30 : repeats.CHUNK_BYTES + 130
    ].decode(errors="ignore")
    texts = [boundary_text, long_text + long_text[:1000], "-" * 300_000]
    assert sorted(
        repeats.find_repeats(documents(spark, enumerate(texts)), 100).collect()
    ) == by_hand(texts, 100, True)


def test_removal_preserves_rows_schema_and_utf8_boundaries(spark):
    # In UTF-8, the two accented letters share their first byte, and é and © share their last.
    rows = [
        (1, "é0123456789é"),
        (1, "é0123456789é"),
        (2, "©0123456789è"),
        (None, "0123456789"),
        (3, None),
        (4, ""),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(-1))
    result_df = repeats.remove_repeats(docs_df, 10, derived={"n_chars": F.length})
    assert result_df.dtypes == docs_df.dtypes
    expected = [
        (*rows[0], -1),
        (*rows[1], -1),
        (2, "©è", 2),
        (None, "", 0),
        (3, None, -1),
        (4, "", -1),
    ]
    assert to_sorted_tuples(
        result_df.select("doc_id", "text", "n_chars").collect()
    ) == to_sorted_tuples(expected)
    assert repeats.remove_repeats(documents(spark, []), 10).collect() == []


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=1, max_size=70))
def test_longest_previous_factors_match_definition(text):
    depth = 6
    windows = [
        text[start : start + depth].ljust(depth, chr(start)).encode()
        for start in range(len(text))
    ]

    def common_prefix_length(left: int, right: int) -> int:
        is_equal, run = next(
            groupby(a == b for a, b in zip(windows[left], windows[right]))
        )
        return is_equal * len(list(run))

    order = np.array(sorted(range(len(text)), key=windows.__getitem__))
    factors, sources = suffixes.longest_previous_factors(
        np.array([list(windows[start]) for start in order]), order
    )
    for start, factor, source in zip(order, factors, sources):
        assert factor == max(
            (common_prefix_length(start, prev_start) for prev_start in range(start)),
            default=0,
        )
        assert factor == 0 or (
            source < start and common_prefix_length(start, source) == factor
        )
