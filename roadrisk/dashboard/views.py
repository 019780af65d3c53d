"""Dashboard views over filtered, labelled accidents. Unlike the reports, these count deaths within 30 days.

To compute a view for multiple filters at once, pass ``groups`` with one row per filter. Its columns are the grouping
keys in both the filtered input and the resulting view.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, struct

from roadrisk import codes
from roadrisk.dashboard import filters, totals
from roadrisk.functions.classes import IS_FIRST_PARTY
from roadrisk.functions.measures import build_aggregates
from roadrisk.operators.ranking import (
    count_by,
    sort_report,
    top_k,
    top_k_per_group,
    fill_missing_keys,
)
from roadrisk.places import maps
from roadrisk.register.tables import Tables, with_cause_label, with_vehicle_label
from roadrisk.reports.standard import get_top_vehicles_per_cause
from roadrisk.schema import Field
from roadrisk.sources.parquet import write_table
from roadrisk.sources.scratch import checkpoint, new_scratch_path
from roadrisk.sources.spreadsheets import ExportSpec

WEEKDAY_COLUMNS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Schema of the detail table, with its export headers.
DETAIL = ExportSpec(
    "accident_detail",
    Field("date", "date", "日期"),
    Field("hour", "int", "時"),
    Field("district", "string", "行政區"),
    Field("location", "string", "地點"),
    Field("severity", "string", "類別"),
    Field("deaths_24h", "int", "死亡(24h)"),
    Field("deaths_2_30d", "int", "死亡(2-30日)"),
    Field("injuries", "int", "受傷"),
    Field("cause_label", "string", "肇因（第一當事人）"),
    Field("vehicle_label", "string", "車種（第一當事人）"),
    Field("weather_code", "int", "天候代碼"),
)

# The (key_1, key_2, amount) expressions used to unpivot each view.
_VIEW_VALUES = {
    "filter_kpis": [
        (f"'{name}'", "''", name)
        for name in (
            "accidents",
            "deaths",
            "injuries",
            "casualties_per_accident",
            "all_accidents",
        )
    ],
    "monthly_series": [("month", "''", "accidents")],
    "hourly_series": [("hour", "''", "accidents")],
    "hour_weekday_matrix": [("hour", f"'{day}'", day) for day in WEEKDAY_COLUMNS],
    "top_causes": [("cause_code", "''", "accidents")],
    "top_vehicles": [("vehicle_label", "''", "parties")],
    "top_cause_vehicles": [("cause_code", "vehicle_label", "parties")],
    "density_grid": [("cell_x", "cell_y", "accidents")],
    "detail_preview": [("accident_id", "''", "1")],
    "fatal_points": [("accident_id", "caption", "1")],
}


def monthly_series(
    filtered_df: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Count accidents by calendar month across all years, zero-filling missing months so charts have no gaps."""
    return fill_missing_keys(
        count_by(filtered_df, *_keys(groups), "month", into="accidents"),
        "month",
        range(1, 13),
        groups,
    )


def hourly_series(filtered_df: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Count accidents for each of the 24 hours, excluding rows with a null or invalid hour."""
    return fill_missing_keys(
        count_by(filtered_df, *_keys(groups), "hour", into="accidents"),
        "hour",
        range(24),
        groups,
    )


def hour_weekday_matrix(
    filtered_df: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Pivot accident counts into 24 hour rows and 7 weekday columns, excluding rows without a date or valid hour."""
    weekday_aggs = {
        column: f"count_if(weekday_name = '{name}')"
        for column, name in zip(WEEKDAY_COLUMNS, codes.WEEKDAY_NAMES)
    }
    return fill_missing_keys(
        filtered_df.groupBy(*_keys(groups), "hour").agg(
            *build_aggregates(**weekday_aggs)
        ),
        "hour",
        range(24),
        groups,
    )


def count_parties(parties: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``parties`` and ``accidents`` (first parties) by ``cause_code`` and ``vehicle_code`` for the rankings.
    Labels are joined after aggregation rather than to individual party rows."""
    grouped = parties.groupBy(
        *group_cols, expr("cause_code_individual AS cause_code"), "vehicle_code"
    )
    return grouped.agg(
        *build_aggregates(parties="count(1)", accidents=f"count_if({IS_FIRST_PARTY})")
    )


def top_causes(
    counts: DataFrame,
    cause_codes: DataFrame,
    k: int = 10,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` labelled causes by total ``accidents``. Codes that share a label are ranked separately."""
    group_cols = _keys(groups)
    cause_counts = counts.groupBy(*group_cols, "cause_code").agg(
        *build_aggregates(accidents="sum(accidents)")
    )
    labelled_df = with_cause_label(cause_counts, cause_codes).where(
        "cause_label IS NOT NULL AND accidents > 0"
    )
    ranked_df = top_k(
        labelled_df, k, "accidents", tie="cause_code", rank="cause_rank", by=group_cols
    )
    return ranked_df.selectExpr(
        *group_cols, "cause_rank", "cause_code", "cause_label", "accidents"
    )


def top_vehicles(
    counts: DataFrame,
    vehicle_codes: DataFrame,
    k: int = 10,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` vehicle labels by party count from ``count_parties``, merging codes that share a label."""
    group_cols = _keys(groups)
    vehicle_counts = _sum_by_vehicle_label(counts, vehicle_codes, *group_cols).where(
        "vehicle_label IS NOT NULL"
    )
    ranked_df = top_k(
        vehicle_counts,
        k,
        "parties",
        tie="vehicle_label",
        rank="vehicle_rank",
        by=group_cols,
    )
    return ranked_df.selectExpr(*group_cols, "vehicle_rank", "vehicle_label", "parties")


def top_cause_vehicles(
    counts: DataFrame,
    cause_codes: DataFrame,
    vehicle_codes: DataFrame,
    num_causes: int = 5,
    num_vehicles: int = 3,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return the top vehicle labels among the parties assigned each top cause, from ``count_parties`` output."""
    group_cols = _keys(groups)
    pair_counts = _sum_by_vehicle_label(
        counts, vehicle_codes, *group_cols, "cause_code"
    )
    ranked_df = get_top_vehicles_per_cause(
        pair_counts,
        top_causes(counts, cause_codes, num_causes, groups),
        "vehicle_label",
        num_vehicles,
        group_cols,
    )
    return sort_report(ranked_df, *group_cols, "cause_rank", "vehicle_rank").selectExpr(
        *group_cols,
        "cause_rank",
        "cause_code",
        "cause_label",
        "vehicle_label",
        "parties",
        "share_pct",
    )


def get_detail_rows(filtered_df: DataFrame) -> DataFrame:
    """Return all filtered accidents for export, ordered by ``accident_id``."""
    return filtered_df.orderBy("accident_id").selectExpr(*DETAIL.columns)


def detail_preview(
    filtered_df: DataFrame, limit: int = 1000, groups: DataFrame | None = None
) -> DataFrame:
    """Return the first ``limit`` filtered accidents by ``accident_id``."""
    preview_df = filtered_df.selectExpr(
        *_keys(groups), "accident_id", *DETAIL.columns
    ).drop("weather_code")
    if groups is None:
        return preview_df.orderBy("accident_id").limit(limit)
    return top_k_per_group(
        preview_df, limit, groups.columns, "accident_id", rank="place"
    ).drop("place")


def refresh_views(
    tables: Tables, accident_filter: filters.AccidentFilter, show_fatal: bool = True
) -> dict[str, DataFrame]:
    """Build all views for a single filter, keyed by view name.

    The filtered accidents are materialized once, so every view sees the same rows and reads only the columns it needs.
    """
    labelled_df = filters.labelled_accidents(
        tables.accidents, tables.cause_codes, tables.vehicle_codes
    )
    filtered_df = _materialize_selection(
        accident_filter.with_ordered_months().apply(labelled_df)
    )
    counts = count_parties(
        filters.filter_parties_by_accidents(tables.parties, filtered_df)
    )
    views = {
        "filter_kpis": totals.kpis(filtered_df, tables.accidents),
        **_build_views(tables, filtered_df, counts),
    }
    return {
        name: view
        for name, view in views.items()
        if show_fatal or name != "fatal_points"
    }


def refresh_saved(tables: Tables, saved_filters: DataFrame) -> dict[str, DataFrame]:
    """Build all views for all saved filters, keyed by view name. Each view has a ``filter_id`` column.

    Each accident is materialized once with an array of matching filter ids, and parties are counted once per distinct
    array, so the number of scans and joins does not depend on the number of filters.
    """
    labelled_df = filters.labelled_accidents(
        tables.accidents, tables.cause_codes, tables.vehicle_codes
    )
    cell_key = struct(*filters.FILTER_COLUMNS).alias("cell")
    matches_by_cell = (
        totals.match_cells_to_filters(labelled_df, saved_filters)
        .where("accidents > 0")
        .groupBy(cell_key)
    )
    filter_ids_by_cell = checkpoint(
        matches_by_cell.agg(expr("sort_array(collect_list(filter_id)) AS filter_ids"))
    )
    filtered_df = _materialize_selection(
        labelled_df.select("*", cell_key).join(filter_ids_by_cell, "cell").drop("cell")
    )
    parties = tables.parties.join(
        filtered_df.select("accident_id", "filter_ids"), "accident_id"
    )
    counts = count_parties(parties, "filter_ids")

    filtered_df, counts = (
        df.withColumn("filter_id", explode("filter_ids"))
        for df in (filtered_df, counts)
    )
    views = _build_views(
        tables,
        filtered_df,
        counts.drop("filter_ids"),
        saved_filters.select("filter_id"),
    )
    return {
        "filter_kpis": totals.saved_filter_kpis(labelled_df, saved_filters),
        **views,
    }


def combine_view_values(views: dict[str, DataFrame], *group_cols: str) -> DataFrame:
    """Unpivot the views and union them into a single long-format DataFrame."""
    return reduce(
        DataFrame.union,
        (
            unpivot_view(view, name, _VIEW_VALUES[name], *group_cols)
            for name, view in views.items()
        ),
    )


def unpivot_view(
    df: DataFrame,
    view_name: str,
    value_exprs: list[tuple[str, str, str]],
    *group_cols: str,
) -> DataFrame:
    """Unpivot each row into one ``(view_name, key_1, key_2, amount)`` row per tuple in ``value_exprs``."""
    structs = ", ".join(
        f"struct(string({key_1}) AS key_1, string({key_2}) AS key_2, double({amount}) AS amount)"
        for key_1, key_2, amount in value_exprs
    )
    return df.selectExpr(
        *group_cols, f"'{view_name}' AS view_name", f"inline(array({structs}))"
    )


def _build_views(
    tables: Tables,
    filtered_df: DataFrame,
    counts: DataFrame,
    groups: DataFrame | None = None,
) -> dict[str, DataFrame]:
    counts = checkpoint(counts)
    return {
        "monthly_series": monthly_series(filtered_df, groups),
        "hourly_series": hourly_series(filtered_df, groups),
        "hour_weekday_matrix": hour_weekday_matrix(filtered_df, groups),
        "top_causes": top_causes(counts, tables.cause_codes, groups=groups),
        "top_vehicles": top_vehicles(counts, tables.vehicle_codes, groups=groups),
        "top_cause_vehicles": top_cause_vehicles(
            counts, tables.cause_codes, tables.vehicle_codes, groups=groups
        ),
        "density_grid": maps.density_grid(filtered_df, by=_keys(groups)),
        "detail_preview": detail_preview(filtered_df, groups=groups),
        "fatal_points": maps.fatal_points(filtered_df, by=_keys(groups)),
    }


def _sum_by_vehicle_label(
    counts: DataFrame, vehicle_codes: DataFrame, *group_cols: str
) -> DataFrame:
    labelled_df = with_vehicle_label(counts, vehicle_codes)
    return labelled_df.groupBy(*group_cols, "vehicle_label").agg(
        *build_aggregates(parties="sum(parties)")
    )


def _materialize_selection(filtered_df: DataFrame) -> DataFrame:
    return write_table(
        filtered_df,
        new_scratch_path(filtered_df.sparkSession, "dashboard"),
        "selection",
    )


def _keys(groups: DataFrame | None) -> list[str]:
    return [] if groups is None else groups.columns
