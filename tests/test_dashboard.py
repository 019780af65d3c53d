"""Tests for dashboard filters and view refreshes."""

import pytest

from roadrisk.dashboard import queries, totals, views
from roadrisk.dashboard.filters import AccidentFilter
from roadrisk.dataset import Dataset
from roadrisk.plain_sql import plain_sql
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    run_reference_sql,
)


def run_focus_area_sql(data_dir: str, view_name: str):
    """Run a view's reference SQL on the focus-area accidents instead of the full year."""
    accidents_sql, filter_sql, whole_year_sql = map(
        plain_sql, ("accidents_table", "filter_accidents", "whole_year_accidents")
    )
    focus_area_sql = (
        f"SELECT * FROM ({accidents_sql}) SEMI JOIN ({filter_sql}) USING (accident_id)"
    )
    assert whole_year_sql in plain_sql(view_name)
    return run_duckdb_query(
        data_dir, plain_sql(view_name).replace(whole_year_sql, focus_area_sql)
    )


def test_refresh_swaps_reversed_month_range_and_filters_all_views_consistently(
    spark, data_dir
):
    view_dfs = views.refresh_views(
        Dataset(spark, data_dir, with_ids=True).tables,
        queries.FOCUS_AREA_CROSSED_MONTHS,
    )
    kpis = view_dfs.pop("filter_kpis").first()
    for name, view_df in view_dfs.items():
        assert_same_rows(collect_rows(view_df), run_focus_area_sql(data_dir, name))

    filtered_rows = run_focus_area_sql(data_dir, "whole_year_accidents")
    deaths = sum(
        (row["deaths_24h"] or 0) + (row["deaths_2_30d"] or 0) for row in filtered_rows
    )
    injuries = sum(row["injuries"] or 0 for row in filtered_rows)
    casualty_rate = pytest.approx((deaths + injuries) / len(filtered_rows), abs=0.005)
    assert kpis == (
        len(filtered_rows),
        deaths,
        injuries,
        casualty_rate,
        len(run_reference_sql(data_dir, "accidents_table")),
    )
    assert (
        totals.kpis_from_cube(
            queries.dashboard_cube(spark, data_dir), queries.FOCUS_AREA
        ).first()
        == kpis[:4]
    )


def test_long_format_table_contains_all_view_values_by_key(spark, sample):
    values = {
        row[:3]: row.amount for row in queries.dashboard_views(spark, sample).collect()
    }
    view_columns = {
        "monthly_series": ("month", None, "accidents"),
        "hourly_series": ("hour", None, "accidents"),
        "top_causes": ("cause_code", None, "accidents"),
        "top_vehicles": ("vehicle_label", None, "parties"),
        "top_cause_vehicles": ("cause_code", "vehicle_label", "parties"),
        "density_grid": ("cell_x", "cell_y", "accidents"),
        "fatal_points": ("accident_id", "caption", None),
        "detail_preview": ("accident_id", None, None),
    }
    for name, (key_col, subkey_col, value_col) in view_columns.items():
        for row in run_focus_area_sql(sample, name):
            assert values.pop(
                (name, str(row[key_col]), str(row.get(subkey_col, "")))
            ) == row.get(value_col, 1)
    for row in run_focus_area_sql(sample, "hour_weekday_matrix"):
        for day in views.WEEKDAY_COLUMNS:
            assert (
                values.pop(("hour_weekday_matrix", str(row["hour"]), day)) == row[day]
            )
    assert len(values) == 5
    assert values["filter_kpis", "accidents", ""] == len(
        run_reference_sql(sample, "filter_accidents")
    )


def test_refresh_zero_fills_when_no_rows_match_and_omits_disabled_fatal_layer(
    spark, sample
):
    tables = Dataset(spark, sample, with_ids=True).tables
    view_dfs = views.refresh_views(
        tables, AccidentFilter(districts=["it's nowhere"]), show_fatal=False
    )
    row_counts = {name: len(view_df.collect()) for name, view_df in view_dfs.items()}
    expected_counts = {
        "filter_kpis": 1,
        "monthly_series": 12,
        "hourly_series": 24,
        "hour_weekday_matrix": 24,
    }
    assert {
        name: count for name, count in row_counts.items() if count
    } == expected_counts
    assert view_dfs["filter_kpis"].first()[:4] == (0, 0, 0, 0)
    assert "fatal_points" not in view_dfs


def test_filter_ignores_empty_lists_but_always_applies_month_range(spark, awkward):
    filtered_df = queries.filter_accidents(
        spark,
        awkward,
        AccidentFilter(districts=[], periods=(), vehicle_categories=None),
    )
    assert filtered_df.count() == len(
        run_reference_sql(awkward, "whole_year_accidents")
    )


def test_filter_rejects_string_in_place_of_list(spark):
    with pytest.raises(TypeError, match="severities"):
        AccidentFilter(severities="A1").condition()
