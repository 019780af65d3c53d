"""Clean raw party records without dropping or merging any."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, weekday

from roadrisk.functions import classes, dates
from roadrisk.operators.bitmaps import with_run_numbers


def assign_accident_id(records: DataFrame, position: str = "row_pos") -> DataFrame:
    """Reconstruct ``accident_id`` as the running count of first parties up to and including each record.

    Records before the first accident get 0, and an accident missing its first party merges into the previous one.
    """
    return with_run_numbers(
        records, position, opens=classes.IS_FIRST_PARTY, run="accident_id"
    )


def clean_parties(records: DataFrame) -> DataFrame:
    """Null out unknown ages and impossible speed limits, and derive the calendar columns, category and rain flag."""
    cleaned_df = records.withColumns(
        {
            "age": classes.clean_age(),
            "speed_limit": classes.clean_speed_limit(),
            "year": dates.gregorian_year(),
            "date": dates.gregorian_date(),
        }
    )
    return cleaned_df.withColumns(
        {
            "weekday": weekday("date"),
            "time_period": dates.time_period(),
            "vehicle_category": classes.vehicle_category(),
            "is_rain": classes.rain_flag(),
        }
    )


def first_parties(cleaned_df: DataFrame) -> DataFrame:
    """Return the cleaned first-party record of each accident, with accident-level columns added.

    Casualties are read from this record alone, never summed over parties, and the accident's cause is the first
    party's individual cause.
    """
    return cleaned_df.where(classes.IS_FIRST_PARTY).withColumns(
        {
            "cause_code": col("cause_code_individual"),
            "first_vehicle_code": col("vehicle_code"),
            "severity": classes.severity_class(),
            "weekday_name": dates.weekday_name(),
            "is_fatal": classes.fatal_flag(),
        }
    )
