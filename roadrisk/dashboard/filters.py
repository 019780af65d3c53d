"""Labelled DataFrames for the dashboard, and the filter applied to them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from roadrisk.functions.classes import IS_FIRST_PARTY, is_one_of
from roadrisk.functions.dates import time_period
from roadrisk.operators.bitmaps import bitmap_semi_join, with_run_numbers
from roadrisk.register.tables import with_cause_label, with_vehicle_label

LABELLED_COLUMNS = (
    "accident_id",
    "month",
    "hour",
    "date",
    "weekday_name",
    "time_period",
    "district",
    "location",
    "severity",
    "deaths_24h",
    "deaths_2_30d",
    "injuries",
    "weather_code",
    "is_fatal",
    "lon",
    "lat",
    "cause_code",
    "vehicle_category",
    "vehicle_label",
    "cause_label",
)

# Maps each list field of AccidentFilter to the accident column it filters on.
LIST_COLUMNS = {
    "districts": "district",
    "periods": "time_period",
    "severities": "severity",
    "vehicle_categories": "vehicle_category",
}
FILTER_COLUMNS = ("month", *LIST_COLUMNS.values())


@dataclass(frozen=True)
class AccidentFilter:
    """Filter on an inclusive month range (always applied) and four lists of allowed values (ignored when empty)."""

    month_from: int = 1
    month_to: int = 12
    districts: Sequence[str] | None = None
    periods: Sequence[str] | None = None
    severities: Sequence[str] | None = None
    vehicle_categories: Sequence[str] | None = None

    def condition(self, columns: Sequence[str] = ()) -> Column:
        """Build the filter predicate for a DataFrame with the given columns."""
        condition = expr(f"month >= {self.month_from:d} AND month <= {self.month_to:d}")
        for name, column in LIST_COLUMNS.items():
            allowed_values = getattr(self, name)
            if isinstance(allowed_values, str):
                raise TypeError(
                    f"{name} takes a list of values, not the single text {allowed_values!r}"
                )
            if allowed_values:
                condition &= is_one_of(column, allowed_values, columns)
        return condition

    def apply(self, labelled_df: DataFrame) -> DataFrame:
        return labelled_df.where(self.condition(labelled_df.columns))

    def with_ordered_months(self) -> "AccidentFilter":
        """Return a copy with the month bounds swapped if they are reversed, e.g. when UI range sliders cross."""
        first, last = sorted((self.month_from, self.month_to))
        return replace(self, month_from=first, month_to=last)


def with_first_vehicle(accidents: DataFrame, vehicle_codes: DataFrame) -> DataFrame:
    """Add the first party's ``vehicle_category`` and ``vehicle_label``.

    Both come from the vehicle dimension, so an unmatched code gets a null category, unlike in the parties table.
    """
    vehicle_lookup = vehicle_codes.selectExpr(
        "code AS first_vehicle_code",
        "category AS vehicle_category",
        "label AS vehicle_label",
    )
    return accidents.join(vehicle_lookup, "first_vehicle_code", "left")


def labelled_accidents(
    accidents: DataFrame, cause_codes: DataFrame, vehicle_codes: DataFrame
) -> DataFrame:
    """Return all accidents with the columns and labels that the dashboard displays or filters on."""
    return with_cause_label(
        with_first_vehicle(accidents, vehicle_codes), cause_codes
    ).selectExpr(*LABELLED_COLUMNS)


def label_parties(parties: DataFrame, vehicle_codes: DataFrame) -> DataFrame:
    """Return each party's accident id, individual cause code and vehicle label."""
    return with_vehicle_label(parties, vehicle_codes).select(
        "accident_id", "cause_code_individual", "vehicle_label"
    )


def filter_parties_by_accidents(parties: DataFrame, accidents: DataFrame) -> DataFrame:
    """Return all parties involved in the given accidents."""
    return bitmap_semi_join(parties, accidents, "accident_id")


def filter_records(
    records: DataFrame, accident_filter: AccidentFilter, vehicle_codes: DataFrame
) -> DataFrame:
    """Filter raw records to the matching accidents and assign ``accident_id``, using one index for both steps."""
    flagged_df = records.withColumns(
        {"time_period": time_period(), "first_vehicle_code": col("vehicle_code")}
    )
    if accident_filter.vehicle_categories:
        flagged_df = with_first_vehicle(flagged_df, vehicle_codes)
    flagged_df = flagged_df.withColumn(
        "is_chosen", accident_filter.condition(flagged_df.columns)
    )
    return with_run_numbers(
        records, "row_pos", IS_FIRST_PARTY, "accident_id", chosen=flagged_df
    )


def filter_options(labelled_df: DataFrame) -> DataFrame:
    """Return the distinct districts and vehicle categories, numbered from 1 per option kind in code-point order."""
    return (
        labelled_df.select("district", "vehicle_category")
        .unpivot([], None, "option_kind", "option_value")
        .where("option_value IS NOT NULL")
        .distinct()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY option_kind ORDER BY option_value) AS option_no",
        )
    )
