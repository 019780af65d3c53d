"""Tests for the physical plan properties that determine whether a job scales."""

import re
from collections import Counter

import pytest

from roadrisk.dashboard import queries as dashboard
from roadrisk.dataset import Dataset
from roadrisk.places.clusters import hotspot_clusters
from roadrisk.quality import queries as quality
from roadrisk.register.cleaning import assign_accident_id
from roadrisk.register.revisions import get_latest_revisions
from roadrisk.reports import queries as reports
from roadrisk.search import queries as search
from roadrisk.session import settings
from roadrisk.sources import scratch
from tests.support import (
    assert_same_rows,
    collect_rows,
    count_rows_read,
    read_source_rows,
    run_reference_sql,
)


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins and AQE to exercise the code paths for tables too large to broadcast."""
    monkeypatch.setattr(scratch, "BROADCAST_ROW_LIMIT", 0)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


def test_report_uses_one_column_pruned_scan_and_partial_aggregation(
    spark, sample, plan
):
    plan_text = plan(reports.district_report(spark, sample))
    assert re.findall("ReadSchema: (.*)", plan_text) == [
        "struct<party_seq:int,district:string,deaths_24h:int,injuries:int>"
    ]
    assert "EqualTo(party_seq,1)" in plan_text and "partial_count" in plan_text


def test_search_predicates_are_pushed_down_despite_global_accident_ids(
    spark, sample, plan
):
    search_plan = plan(search.search_accidents(spark, sample))
    filter_plan = plan(dashboard.filter_accidents(spark, sample))
    assert re.search(
        r"PushedFilters: .*EqualTo\(severity_code,2\), EqualTo\(hour,0\)", search_plan
    )
    assert re.search(r"PushedFilters: .*In\(severity_code", filter_plan)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (dashboard.top_vehicles, 2),
        (dashboard.top_cause_vehicles, 2),
        (dashboard.parties_of_accidents, 2),
        (reports.headline_findings, 3),
    ],
)
def test_query_scans_register_expected_number_of_times(spark, sample, query, scans):
    record_count = len(read_source_rows(sample, "party_rows"))
    assert (
        count_rows_read(spark, lambda: query(spark, sample).collect()) // record_count
        == scans
    )


def test_parties_of_filtered_accidents_are_shuffled_once(
    spark, sample, plan, nothing_is_small
):
    plan_text = plan(dashboard.top_vehicles(spark, sample))
    assert len(re.findall(r"Exchange\nInput \[\d+\]: \[row_pos", plan_text)) == 1


@pytest.mark.parametrize(
    ("rows", "join"),
    [(10, "BroadcastHashJoin"), (11, "ShuffledHashJoin"), (41, "SortMergeJoin")],
)
def test_join_strategy_depends_on_lookup_table_row_count(
    spark, plan, monkeypatch, rows, join
):
    monkeypatch.setattr(scratch, "BROADCAST_ROW_LIMIT", 10)
    assert join in plan(
        spark.range(1000).join(scratch.measure(spark.range(rows)).for_join(), "id")
    )


def test_latest_revisions_applies_window_group_limit_before_shuffle(
    spark, sample, plan
):
    plan_text = plan(
        get_latest_revisions(Dataset(spark, sample).source("party_revisions"))
    )
    assert re.search(r"row_number\(\), 1, Partial", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        dashboard.filter_kpis,
        dashboard.parties_of_accidents,
        dashboard.top_cause_vehicles,
        quality.accident_run_audit,
        quality.duplicate_accidents,
        reports.cause_vehicle_report,
        search.answer_search_requests,
    ],
)
def test_queries_use_equi_joins_and_match_reference_without_broadcasts(
    spark, awkward, plan, nothing_is_small, query
):
    result_df = query(spark, awkward)
    assert not re.search("CartesianProduct|Broadcast|EvalPython", plan(result_df))
    assert_same_rows(
        collect_rows(result_df), run_reference_sql(awkward, query.__name__)
    )


def test_skewed_accident_is_spread_across_partitions(spark, nothing_is_small):
    records_df = spark.range(300_000).selectExpr(
        "id AS row_pos", "IF(id BETWEEN 100001 AND 199999, 2, 1) AS party_seq"
    )
    skewed_df = assign_accident_id(records_df).where("accident_id = 100001")
    partition_sizes = [
        row[1]
        for row in skewed_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 30_000


def test_skewed_cluster_is_spread_across_partitions_without_broadcasts(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "BROADCAST_ROW_LIMIT", 0)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    points_df = spark.range(10_000).selectExpr(
        "id DIV 100 / 1000 AS lon", "id % 100 / 1000 AS lat"
    )
    with settings(spark, skew_join_conf):
        cells = (
            hotspot_clusters(points_df)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert {cell.cluster_cells for cell in cells} == {10_000}
    assert max(Counter(cell.task for cell in cells).values()) < 5_000
