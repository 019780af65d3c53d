"""KPIs for a single filter or a table of saved filters, and a precomputed cube that supports any filter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from roadrisk.dashboard.filters import FILTER_COLUMNS, LIST_COLUMNS, AccidentFilter
from roadrisk.functions.measures import build_aggregates, rounded_ratio, total

_ACCIDENT_AGGREGATES = {
    "accidents": "count(1)",
    "deaths": total("deaths_24h", "deaths_2_30d"),
    "injuries": total("injuries"),
}
_CELL_AGGREGATES = {name: total(name) for name in _ACCIDENT_AGGREGATES}


def kpis(filtered_df: DataFrame, accidents: DataFrame) -> DataFrame:
    """Return one row with the filtered accident and casualty totals, plus the unfiltered accident count."""
    return _with_kpi_columns(
        filtered_df.agg(*build_aggregates(**_ACCIDENT_AGGREGATES)), accidents
    )


def saved_filter_kpis(labelled_df: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Compute ``kpis`` for each saved filter."""
    matched_cells = match_cells_to_filters(labelled_df, saved_filters)
    return _with_kpi_columns(
        matched_cells.groupBy("filter_id").agg(*build_aggregates(**_CELL_AGGREGATES)),
        labelled_df,
    )


def match_cells_to_filters(
    labelled_df: DataFrame, saved_filters: DataFrame
) -> DataFrame:
    """Left join each saved filter to its matching cells (totals per combination of filter values).

    Null month bounds default to 1 and 12, and reversed bounds are swapped. Month is the join key, so a filter is only
    compared with cells in its own range; unmatched rows have null totals. Invalid months below 1 or above 12 are
    clamped to the join keys 0 and 13.
    """

    def build_month_key(month: str) -> str:
        return f"least(greatest({month}, 0), 13)"

    bounds = "coalesce(month_from, 1), coalesce(month_to, 12)"
    filters_by_month = saved_filters.selectExpr(
        "filter_id",
        *LIST_COLUMNS,
        f"least({bounds}) AS first_month",
        f"greatest({bounds}) AS last_month",
    ).selectExpr(
        "*",
        f"explode(sequence({build_month_key('first_month')}, {build_month_key('last_month')})) AS month_key",
    )
    join_conditions = [
        f"month_key = {build_month_key('month')}",
        "month >= first_month",
        "month <= last_month",
    ] + [
        f"(coalesce(array_size({list_column}), 0) = 0 OR array_contains({list_column}, {column}))"
        for list_column, column in LIST_COLUMNS.items()
    ]
    return filters_by_month.join(
        _aggregate_cells(labelled_df), expr(" AND ".join(join_conditions)), "left"
    )


def dashboard_cube(labelled_df: DataFrame) -> DataFrame:
    """Build a cube of totals and subtotals over the five filter columns, for accidents with a valid month.

    ``rolled_up`` is the grouping id bitmask that distinguishes subtotals from null values: 16 for month, 8 for
    district, 4 for time period, 2 for severity and 1 for vehicle category. Accidents are pre-aggregated before the
    cube's 32x row expansion.
    """
    cube = _aggregate_cells(AccidentFilter().apply(labelled_df)).cube(*FILTER_COLUMNS)
    totals = cube.agg(
        *build_aggregates(rolled_up="int(grouping_id())", **_CELL_AGGREGATES)
    )
    return totals.selectExpr("rolled_up", *FILTER_COLUMNS, *_CELL_AGGREGATES)


def kpis_from_cube(cube: DataFrame, accident_filter: AccidentFilter) -> DataFrame:
    """Return one row with a filter's accident and casualty totals, using only a materialized ``dashboard_cube``."""
    return _with_casualty_rate(
        accident_filter.apply(cube.where("rolled_up = 0")).agg(
            *build_aggregates(**_CELL_AGGREGATES)
        )
    )


def _aggregate_cells(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.groupBy(*FILTER_COLUMNS).agg(
        *build_aggregates(**_ACCIDENT_AGGREGATES)
    )


def _with_casualty_rate(totals: DataFrame) -> DataFrame:
    rate = coalesce(rounded_ratio("deaths + injuries", "accidents"), lit(0.0))
    return totals.withColumn("casualties_per_accident", rate)


def _with_kpi_columns(totals: DataFrame, accidents: DataFrame) -> DataFrame:
    return _with_casualty_rate(totals).withColumn(
        "all_accidents", accidents.selectExpr("count(1)").scalar()
    )
