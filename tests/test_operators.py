"""The distributed building blocks, on both sides of their size limits."""

import itertools
import random
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from roadrisk.operators.bitmaps import bitmap_semi_join, with_run_numbers
from roadrisk.operators.components import connected_components
from roadrisk.operators.itemsets import frequent_itemsets
from roadrisk.operators.running import with_running_aggregate
from roadrisk.sources.literals import create_literal_df
from tests import brute_force
from tests.support import collect_rows

POSITIONS = st.one_of(st.integers(-130, 130), st.integers(-(2**63), 2**63 - 1))


def generate_sparse_positions(rng: random.Random) -> list[int]:
    starts = [-(2**63), -70, 2**22 - 40, 2**40, 2**63 - 200]
    return [
        start + step for start in starts for step in range(200) if rng.random() < 0.7
    ]


def check_run_numbers(spark, opens_at: dict[int, bool | None]) -> None:
    expected, run, place = [], 0, 0
    for position, opens in sorted(opens_at.items()):
        run, place = (run + 1, 1) if opens else (run, place + 1)
        expected.append((position, opens, run, place))
    rows = create_literal_df(
        spark, opens_at.items(), "position bigint, opens boolean"
    ).repartition(3)
    assert (
        sorted(with_run_numbers(rows, "position", "opens", "run", "place").collect())
        == expected
    )


@settings(max_examples=12, deadline=None, database=None)
@example({position: position in (0, 63, 64) for position in range(-3, 300)})
@given(
    st.dictionaries(POSITIONS, st.sampled_from([True, False, False, None]), max_size=80)
)
def test_runs_are_numbered_as_by_one_pass_in_order(spark, opens_at):
    check_run_numbers(spark, opens_at)


def test_runs_span_words_blocks_and_huge_gaps(spark, any_join):
    rng = random.Random(1)
    check_run_numbers(
        spark,
        {position: rng.random() < 0.02 for position in generate_sparse_positions(rng)},
    )


def test_a_run_stays_if_its_opening_row_is_chosen(spark, any_join):
    rng = random.Random(5)
    rows = [
        (at, rng.random() < 0.04 or at == 63, rng.choice([True, False, None]))
        for at in generate_sparse_positions(rng)
    ]
    expected, stays = [], False
    for position, opens, is_chosen in rows:
        stays = is_chosen if opens else stays
        expected += [position] * bool(stays)
    table = create_literal_df(
        spark, rows, "position bigint, opens boolean, is_chosen boolean"
    )
    kept = with_run_numbers(
        table.drop("is_chosen"), "position", "opens", "run", chosen=table
    )
    assert sorted(row.position for row in kept.collect()) == expected


def test_membership_keeps_exactly_the_members_rows(spark, any_join):
    rng = random.Random(2)
    keys = generate_sparse_positions(rng) * 2
    members = rng.choices(keys, k=90)
    rows, wanted = (
        create_literal_df(spark, zip(values), "key bigint")
        for values in (keys, members)
    )
    assert sorted(
        row.key for row in bitmap_semi_join(rows, wanted, "key").collect()
    ) == sorted(k for k in keys if k in members)


@pytest.mark.parametrize("aggregate", [sum, max])
def test_running_aggregates_cover_the_earlier_rows_of_the_group(spark, aggregate):
    rng = random.Random(3)
    rows = [
        (rng.randrange(2), position, rng.choice([None, rng.randint(-9, 99)]))
        for position in generate_sparse_positions(rng)
    ]

    def preceding(group, position):
        earlier = [
            value
            for other, at, value in rows
            if other == group and at < position and value is not None
        ]
        return aggregate(earlier) if earlier else None

    table = create_literal_df(spark, rows, "part int, position bigint, value bigint")
    running = with_running_aggregate(
        table, "position", aggregate.__name__, by=["part"], before="value"
    )
    assert sorted(running.collect()) == sorted(
        (*row, preceding(*row[:2])) for row in rows
    )


@pytest.mark.parametrize("one_task_edges", [0, 40, 10**6])
def test_components_follow_long_chains_and_large_stars(spark, one_task_edges):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(150)] + [(1000, 1001 + n) for n in range(60)]
    edges += [tuple(rng.sample(range(2000, 2100), 2)) for _ in range(50)]
    found = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint"), one_task_edges
    )
    groups = brute_force.group_rows(collect_rows(found), "component").values()
    expected = brute_force.components(
        itertools.chain(*edges),
        lambda node: [sum(edge) - node for edge in edges if node in edge],
    )
    assert Counter(
        frozenset(row["node"] for row in group) for group in groups
    ) == Counter(expected)
    assert sum(map(len, groups)) == sum(map(len, expected))


def test_itemsets_grow_to_any_size_that_is_frequent(spark):
    baskets = [
        (list("abcde"), 3, 1),
        (list("af"), 2, 2),
        (list("bf"), 1, 0),
        ([], 9, 9),
    ]
    table = create_literal_df(
        spark, baskets, "items array<string>, weight bigint, marked bigint"
    )
    found = {
        "".join(row.itemset): row[1:]
        for row in frequent_itemsets(table, ["weight", "marked"], 3).collect()
    }
    assert len(found) == 2**5
    assert (found["abcde"], found["a"], found["f"]) == ((3, 1), (5, 3), (3, 2))
