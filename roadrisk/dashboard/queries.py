"""Dashboard queries over a directory of source tables or a warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roadrisk import codes
from roadrisk.dashboard import filters, totals, views
from roadrisk.dashboard.filters import AccidentFilter
from roadrisk.dataset import Dataset, Source
from roadrisk.operators.ranking import count_by
from roadrisk.register.tables import with_vehicle_label
from roadrisk.sources.parquet import write_table
from roadrisk.sources.scratch import checkpoint, new_scratch_path

WHOLE_YEAR = AccidentFilter()

# Cars and motorcycles in four districts from March to October, excluding afternoons.
FOCUS_AREA = AccidentFilter(
    month_from=3,
    month_to=10,
    districts=("01青岫區", "03雲汀區", "05鷺嶼區", "07楓浦區"),
    periods=(codes.PREDAWN, codes.MORNING, codes.NIGHT),
    severities=("A1", "A2"),
    vehicle_categories=("小客車", "機車"),
)
FOCUS_AREA_CROSSED_MONTHS = replace(FOCUS_AREA, month_from=10, month_to=3)


def labelled_accidents(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each accident with its cause label and its first vehicle's label and category."""
    dataset = Dataset(spark, data_dir, with_ids=True)
    return filters.labelled_accidents(
        dataset.accidents, dataset.cause_codes, dataset.vehicle_codes
    )


def labelled_parties(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each party's accident id, individual cause code and vehicle label."""
    dataset = Dataset(spark, data_dir, with_ids=True)
    return filters.label_parties(dataset.parties, dataset.vehicle_codes)


def filter_options(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the districts and vehicle categories available as filter options."""
    return filters.filter_options(_get_filterable_accidents(Dataset(spark, data_dir)))


def filter_accidents(
    spark: SparkSession, data_dir: Source, chosen: AccidentFilter = FOCUS_AREA
) -> DataFrame:
    """Return the id and filter columns of each accident that matches the filter."""
    accidents = _get_filterable_accidents(Dataset(spark, data_dir, with_ids=True))
    return chosen.apply(accidents).selectExpr("accident_id", *filters.FILTER_COLUMNS)


def parties_of_accidents(
    spark: SparkSession, data_dir: Source, chosen: AccidentFilter = FOCUS_AREA
) -> DataFrame:
    """Return all parties involved in accidents that match the filter."""
    dataset = Dataset(spark, data_dir)
    return with_vehicle_label(
        _get_selected_parties(dataset, chosen), dataset.vehicle_codes
    ).selectExpr(
        "row_pos", "accident_id", "party_seq", "cause_code_individual", "vehicle_label"
    )


def detail_preview(
    spark: SparkSession, data_dir: Source, chosen: AccidentFilter = WHOLE_YEAR
) -> DataFrame:
    """Return the first 1,000 filtered accidents, labelled for display."""
    return views.detail_preview(chosen.apply(labelled_accidents(spark, data_dir)))


def filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each saved filter."""
    dataset = Dataset(spark, data_dir)
    return totals.saved_filter_kpis(
        _get_filterable_accidents(dataset), dataset.source("saved_filters")
    )


def dashboard_cube(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Materialize and return the cube of totals for every combination of filter values."""
    cube = totals.dashboard_cube(_get_filterable_accidents(Dataset(spark, data_dir)))
    return write_table(cube, new_scratch_path(spark, "dashboard"), "dashboard_cube")


def monthly_series(
    spark: SparkSession, data_dir: Source, chosen: AccidentFilter = WHOLE_YEAR
) -> DataFrame:
    """Count filtered accidents for each of the twelve months."""
    return views.monthly_series(selection(Dataset(spark, data_dir), chosen))


def hourly_series(
    spark: SparkSession, data_dir: Source, chosen: AccidentFilter = WHOLE_YEAR
) -> DataFrame:
    """Count filtered accidents for each of the 24 hours."""
    return views.hourly_series(selection(Dataset(spark, data_dir), chosen))


def hour_weekday_matrix(
    spark: SparkSession, data_dir: Source, chosen: AccidentFilter = WHOLE_YEAR
) -> DataFrame:
    """Count filtered accidents by hour and weekday."""
    return views.hour_weekday_matrix(selection(Dataset(spark, data_dir), chosen))


def top_causes(
    spark: SparkSession, data_dir: Source, chosen: AccidentFilter = WHOLE_YEAR
) -> DataFrame:
    """Return the ten most frequent causes among filtered accidents, excluding codes without a label."""
    dataset = Dataset(spark, data_dir)
    return views.top_causes(
        count_by(selection(dataset, chosen), "cause_code", into="accidents"),
        dataset.cause_codes,
    )


def top_vehicles(
    spark: SparkSession, data_dir: Source, chosen: AccidentFilter = WHOLE_YEAR
) -> DataFrame:
    """Return the ten most frequent vehicle labels among all parties in filtered accidents."""
    dataset = Dataset(spark, data_dir)
    counts = count_by(
        _get_selected_parties(dataset, chosen), "vehicle_code", into="parties"
    )
    return views.top_vehicles(counts, dataset.vehicle_codes)


def top_cause_vehicles(
    spark: SparkSession, data_dir: Source, chosen: AccidentFilter = WHOLE_YEAR
) -> DataFrame:
    """Return the top three vehicle labels for each of the top five causes of filtered accidents."""
    dataset = Dataset(spark, data_dir)
    counts = checkpoint(views.count_parties(_get_selected_parties(dataset, chosen)))
    return views.top_cause_vehicles(counts, dataset.cause_codes, dataset.vehicle_codes)


def dashboard_views(
    spark: SparkSession,
    data_dir: Source,
    chosen: AccidentFilter = FOCUS_AREA_CROSSED_MONTHS,
) -> DataFrame:
    """Refresh all dashboard views and return their values in a single long-format DataFrame."""
    return views.combine_view_values(
        views.refresh_views(Dataset(spark, data_dir, with_ids=True).tables, chosen)
    )


def _get_filterable_accidents(dataset: Dataset) -> DataFrame:
    return filters.with_first_vehicle(dataset.searchable, dataset.vehicle_codes)


def selection(dataset: Dataset, chosen: AccidentFilter) -> DataFrame:
    """Return accidents that match the filter. The vehicle dimension is read only when filtering by category."""
    return chosen.apply(
        _get_filterable_accidents(dataset)
        if chosen.vehicle_categories
        else dataset.searchable
    )


def _get_selected_parties(dataset: Dataset, chosen: AccidentFilter) -> DataFrame:
    if dataset.is_stored:
        return filters.filter_parties_by_accidents(
            dataset.parties, selection(dataset, chosen)
        ).withColumnRenamed("source_pos", "row_pos")
    return filters.filter_records(dataset.records, chosen, dataset.vehicle_codes)
