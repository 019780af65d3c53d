"""Tests that compare hotspots, sketches and samples with exact computations."""

import itertools
import math
import random
import re
import unicodedata
from collections import Counter
from statistics import mean

import pytest

from roadrisk.places import maps, queries, sites
from roadrisk.sources.literals import create_literal_df
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, run_reference_sql


@pytest.fixture(scope="module")
def located(data_dir):
    return [
        row for row in run_reference_sql(data_dir, "accidents_table") if row["location"]
    ]


def test_hotspots_are_grouped_by_normalized_location_and_ranked(
    spark, data_dir, located
):
    def normalize_location(location: str) -> str:
        return re.sub(
            "[A-Z]",
            lambda match: match[0].lower(),
            "".join(unicodedata.normalize("NFKC", location).split()),
        )

    normalized_rows = [
        {**row, "site": normalize_location(row["location"])}
        for row in located
        if row["district"] is not None and normalize_location(row["location"])
    ]
    expected = []
    for district, accidents in brute_force.group_rows(
        normalized_rows, "district"
    ).items():
        ranked = sorted(
            brute_force.group_rows(accidents, "site").items(),
            key=lambda entry: (-len(entry[1]), entry[0]),
        )
        for rank, (site, rows) in enumerate(ranked[:20], 1):
            expected.append(
                (district, rank, site, len(rows), sum(row["is_fatal"] for row in rows))
            )
    assert sorted(queries.location_hotspots(spark, data_dir).collect()) == sorted(
        expected
    )


def test_adjacent_dense_cells_form_a_cluster(spark, data_dir):
    cell_counts = Counter(
        (int(row["x"]) // 1000, int(row["y"]) // 1000)
        for row in run_reference_sql(data_dir, "microdegree_points")
    )
    threshold = mean(cell_counts.values())
    clusters = brute_force.components(
        [cell for cell, count in cell_counts.items() if count >= threshold],
        lambda cell: itertools.product(
            *(range(coord - 1, coord + 2) for coord in cell)
        ),
    )
    expected = [
        (
            *cell,
            cell_counts[cell],
            *min(cluster),
            len(cluster),
            sum(map(cell_counts.get, cluster)),
        )
        for cluster in clusters
        for cell in cluster
    ]
    assert sorted(queries.hotspot_clusters(spark, data_dir).collect()) == sorted(
        expected
    )


def test_distinct_locations_are_estimated_for_every_grouping_set(
    spark, data_dir, located
):
    non_null_rows = [
        row
        for row in located
        if row["year"] is not None and row["district"] is not None
    ]
    cube_masks = (
        {},
        {"year": None},
        {"district": None},
        {"year": None, "district": None},
    )
    groups = brute_force.group_rows(
        ({**row, **mask} for row in non_null_rows for mask in cube_masks),
        "year",
        "district",
    )
    actual = queries.approx_distinct_locations(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for year, district, _, estimate in actual:
        assert estimate == pytest.approx(
            len({row["location"] for row in groups[year, district]}), rel=0.05
        )


def test_saturated_distinct_sketch_is_accurate_and_unaffected_by_duplicates_or_partitioning(
    spark,
):
    accidents_df = spark.range(200_000).selectExpr(
        "2024 AS year", "string(id & 1) AS district", "'site ' || id AS location"
    )
    estimates, estimates_with_duplicates = (
        {
            row[:2]: row.locations
            for row in sites.approx_distinct_locations(df).collect()
        }
        for df in (
            accidents_df.coalesce(1),
            accidents_df.union(accidents_df).repartition(7),
        )
    )
    assert estimates == estimates_with_duplicates
    assert estimates[None, None] == pytest.approx(200_000, rel=0.03)


def check_frequent_locations(actual, exact_counts: Counter) -> None:
    total = exact_counts.total()
    reported_locations = {row.location for row in actual}
    assert len(reported_locations) == len(actual)
    assert reported_locations >= {
        location for location, count in exact_counts.items() if count >= 0.002 * total
    }
    for location, estimate, reported_total in actual:
        assert (
            exact_counts[location]
            >= 0.001 * total
            >= abs(estimate - exact_counts[location])
        )
        assert reported_total == total


def test_frequent_locations_are_reported(spark, data_dir, located):
    check_frequent_locations(
        queries.frequent_locations(spark, data_dir).collect(),
        Counter(row["location"] for row in located),
    )


def test_frequent_locations_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(
        {
            "hot": 70_000,
            "just in": 400,
            "just out": 199,
            **{f"rare {n}": 1 for n in range(129_401)},
        }
    )
    locations = random.Random(5).sample(list(counts.elements()), counts.total())
    check_frequent_locations(
        sites.frequent_locations(
            create_literal_df(spark, zip(locations), "location string")
        ).collect(),
        counts,
    )


def test_point_sample_is_stratified_uniform_and_deterministic(spark, data_dir):
    is_fatal_by_id = {
        row["accident_id"]: row["is_fatal"]
        for row in run_reference_sql(data_dir, "accidents_table")
    }
    points = [
        {
            "row_pos": row["row_pos"],
            "district": row["district"],
            "is_fatal": is_fatal_by_id[row["accident_id"]],
        }
        | {"lon": row["lon"], "lat": row["lat"]}
        for row in run_reference_sql(data_dir, "clean_parties")
        if row["party_seq"] == 1
        and all(
            row[name] is not None and math.isfinite(row[name])
            for name in ("lon", "lat")
        )
    ]
    sample = collect_rows(queries.map_point_sample(spark, data_dir))
    assert_same_rows(collect_rows(queries.map_point_sample(spark, data_dir)), sample)

    sampled_positions = {row["row_pos"] for row in sample}
    in_lower_half = []
    expected = []
    for stratum in brute_force.group_rows(
        sorted(points, key=lambda row: row["row_pos"]), "district", "is_fatal"
    ).values():
        sampled_indices = [
            index
            for index, row in enumerate(stratum)
            if row["row_pos"] in sampled_positions
        ]
        assert len(sampled_indices) == min(len(stratum), 100)
        expected += [
            {**stratum[index], "weight": len(stratum) / len(sampled_indices)}
            for index in sampled_indices
        ]
        in_lower_half += [
            index < len(stratum) / 2 for index in sampled_indices if len(stratum) > 100
        ]
    assert_same_rows(sample, expected)
    assert abs(mean(in_lower_half) - 0.5) <= 2.5 / math.sqrt(len(in_lower_half))


def test_grid_cell_lower_bounds_are_inclusive(spark):
    points_df = create_literal_df(
        spark,
        [(121.52, 25.05), (121.529999, 25.059), (-0.01, -0.010001)],
        "lon double, lat double",
    )
    assert sorted(maps.density_grid(points_df).collect()) == [
        (-1, -2, 1),
        (12152, 2505, 2),
    ]


def test_distinct_locations_returns_zero_grand_total_for_empty_input(spark, empty):
    assert queries.approx_distinct_locations(spark, empty).collect() == [
        (None, None, 0, 0)
    ]


@pytest.mark.parametrize(
    "name",
    ["location_hotspots", "hotspot_clusters", "frequent_locations", "map_point_sample"],
)
def test_location_queries_return_no_rows_for_empty_input(spark, empty, name):
    assert getattr(queries, name)(spark, empty).collect() == []
