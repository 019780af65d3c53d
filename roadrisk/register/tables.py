"""The data model: two fact tables, accidents and parties, and the cause and vehicle dimensions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadrisk.functions.classes import vehicle_category
from roadrisk.operators.ranking import count_by
from roadrisk.register.cleaning import first_parties

ACCIDENT_COLUMNS = (
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "weekday",
    "time_period",
    "district",
    "location",
    "deaths_24h",
    "deaths_2_30d",
    "injuries",
    "weather_code",
    "is_rain",
    "speed_limit",
    "cause_code",
    "first_vehicle_code",
    "lon",
    "lat",
    "severity",
    "date",
    "weekday_name",
    "is_fatal",
)
PARTY_COLUMNS = (
    "party_seq",
    "vehicle_code",
    "vehicle_category",
    "gender_code",
    "age",
    "injury_code",
    "cause_code_individual",
    "cause_code_main",
    "drinking_code",
    "license_code",
    "hit_and_run_code",
)


class Tables(NamedTuple):
    """The four tables that reports, dashboards and models read."""

    accidents: DataFrame
    parties: DataFrame
    cause_codes: DataFrame
    vehicle_codes: DataFrame

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name, table in self._asdict().items():
            table.createOrReplaceTempView(name)


def accidents_table(
    cleaned: DataFrame, keys: Sequence[str] = ("accident_id",)
) -> DataFrame:
    """Return one row per accident, taken from its first party. ``keys`` lists the key columns to include."""
    return first_parties(cleaned).selectExpr(*keys, *ACCIDENT_COLUMNS)


def parties_table(
    cleaned: DataFrame, keys: Sequence[str] = ("accident_id",)
) -> DataFrame:
    """Return one row per party record, including duplicates and orphan records with no accident."""
    return cleaned.selectExpr(*keys, *PARTY_COLUMNS)


def build_cause_dimension(cause_labels: DataFrame) -> DataFrame:
    return cause_labels.selectExpr("bigint(code) AS code", "label")


def build_vehicle_dimension(vehicle_labels: DataFrame) -> DataFrame:
    """Build the vehicle dimension, with a label and category for each code."""
    return vehicle_labels.select(
        "code", "label", vehicle_category("code").alias("category")
    )


def with_cause_label(
    rows: DataFrame, cause_codes: DataFrame, code: str = "cause_code"
) -> DataFrame:
    """Add ``cause_label``, which is null for unmatched codes.

    Dimension joins have no broadcast hint: Spark broadcasts the dimension automatically if it is small enough.
    """
    return rows.join(
        cause_codes.selectExpr(f"code AS {code}", "label AS cause_label"), code, "left"
    )


def with_vehicle_label(
    rows: DataFrame, vehicle_codes: DataFrame, code: str = "vehicle_code"
) -> DataFrame:
    """Add ``vehicle_label``, which is null for unmatched codes."""
    return rows.join(
        vehicle_codes.selectExpr(f"code AS {code}", "label AS vehicle_label"),
        code,
        "left",
    )


def with_party_count(accidents: DataFrame, parties: DataFrame) -> DataFrame:
    """Add each accident's ``party_count``, including the first party."""
    return accidents.join(
        count_by(parties, "accident_id", into="party_count"), "accident_id", "left"
    )
