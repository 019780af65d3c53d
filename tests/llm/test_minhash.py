"""Tests for MinHash near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from roadrisk.llm import links, minhash, queries
from roadrisk.sources.literals import create_literal_df
from tests.llm.support import (
    documents,
    apply_random_edits,
    to_sorted_tuples,
    generate_text,
    find_connected_components,
    run_reference_sql,
)
from tests.support import assert_same_rows, collect_rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def compute_expected_clusters(
    texts: list[str | None], width: int, percent: int
) -> list[tuple]:
    sets = [shingles(text, width) for text in texts]
    component_ids = find_connected_components(
        range(len(sets)),
        lambda a, b: sets[a]
        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]),
    )
    return [
        (i, len(shingle_set), component_ids[i], component_ids[i] == i)
        for i, shingle_set in enumerate(sets)
    ]


def make_near_duplicate_corpus() -> list[str | None]:
    """Build near-duplicates above and below the threshold, an edit chain, a shared passage and very short texts."""
    rng = random.Random(1)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 100)
    chain = [generate_text(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(90)),
        *(f"{passage} {generate_text(rng, rng.randint(6, 30))}" for _ in range(60)),
        *chain,
        *(generate_text(rng, 30) for _ in range(20)),
        *(
            None,
            "",
            " \t\n",
            " ",
            "One",
            "one\x0b",
            "one two",
            "ONE  TWO",
            "one\xa0two",
            "É",
            "é",
            "a a a a",
            "a a a",
        ),
    ]
    return rng.sample(texts, len(texts))


def test_clusters_match_reference_sql(spark, sample):
    actual = collect_rows(queries.near_duplicate_documents(spark, sample))
    assert_same_rows(actual, run_reference_sql(sample, "near_duplicate_documents"))


@pytest.mark.parametrize(
    ("width", "percent", "block_bytes"), [(3, 85, 20_000), (5, 80, minhash.BLOCK_BYTES)]
)
def test_clusters_match_brute_force_across_block_sizes(
    spark, width, percent, block_bytes
):
    texts = make_near_duplicate_corpus()
    result_df = minhash.near_duplicates(
        documents(spark, enumerate(texts)), width, percent, block_bytes=block_bytes
    )
    assert sorted(result_df.collect()) == compute_expected_clusters(
        texts, width, percent
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(2)
    words = generate_text(rng, 22).split()
    prefix = generate_text(rng, 150_000)
    texts = [
        *map(" ".join, (words, words[:19], words[4:])),
        prefix,
        f"{prefix} {generate_text(rng, 50_000)}",
        prefix + "!",
    ]
    actual = minhash.near_duplicates(
        documents(spark, enumerate(texts)), 3, 85
    ).collect()
    assert [row.component_id for row in sorted(actual)] == [0, 0, 2, 3, 4, 3]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A b c"),
        (None, "a b c"),
        (8, None),
        (9, None),
        (10, "x"),
        (10, "y"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = minhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(
        row[:2] for row in deduped_df.collect()
    ) == to_sorted_tuples([rows[0], *rows[3:]])
    assert minhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_lsh_band_collision_rate_matches_independent_minhashes():
    rng = random.Random(3)
    word_lists = [generate_text(rng, 100).split() for _ in range(500)]
    texts = pa.array(
        [" ".join(part) for words in word_lists for part in (words, words[:85])]
    )
    keys = minhash.collection_keys(minhash.shingle_sets(texts, 1), 24)
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    probability = 0.85**minhash.HASHES_PER_COLLECTION
    assert collisions.mean() == pytest.approx(24 * probability, rel=0.05)
    assert collisions.var() == pytest.approx(
        24 * probability * (1 - probability), rel=0.25
    )


def test_tiles_cover_each_pair_with_an_active_member_exactly_once(spark):
    members = [(0, member_id, 1, member_id < 25) for member_id in range(60)]
    members_df = create_literal_df(
        spark, members, "home bigint, id bigint, weight int, active boolean"
    )
    tiles, pair_counts = {}, np.zeros((60, 60), int)
    for _, low, high, block, member_id in links.deal_to_tiles(members_df, 10).collect():
        tiles.setdefault((low, high), {low: [], high: []})[block].append(member_id)
    for (low, high), blocks in tiles.items():
        for left, right in {(low, high), (high, low)}:
            pair_counts[np.ix_(blocks[left], blocks[right])] += 1
    assert (pair_counts[:25] == 1).all() and (pair_counts[25:, 25:] == 0).all()
    assert (
        max(len(block) for blocks in tiles.values() for block in blocks.values()) < 20
    )


def test_large_cluster_is_merged_without_pairwise_block_comparison(spark, monkeypatch):
    monkeypatch.delattr(links, "deal_to_tiles")
    rng = random.Random(4)
    base = generate_text(rng, 200)
    docs_df = documents(
        spark, enumerate(apply_random_edits(rng, base, 1) for _ in range(600))
    )
    result_df = minhash.near_duplicates(docs_df, block_bytes=50_000)
    assert result_df.groupBy("component_id").count().collect() == [(0, 600)]


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    passage = generate_text(rng, 100)
    texts = [f"{passage} {generate_text(rng, rng.randint(3, 40))}" for _ in range(500)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:30]]
    tiling_spy = Mock(wraps=links.deal_to_tiles)
    monkeypatch.setattr(links, "deal_to_tiles", tiling_spy)
    result_df = minhash.near_duplicates(
        documents(spark, enumerate(texts)), 3, 85, block_bytes=10_000
    )
    assert sorted(result_df.collect()) == compute_expected_clusters(texts, 3, 85)
    assert all(
        call.args[0].where("active").count() < 100 for call in tiling_spy.call_args_list
    )
