"""Flags, categories and validation rules for coded fields. Flags are 0 or 1 and never null."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from roadrisk import codes
from roadrisk.functions.lookups import lookup

IS_FIRST_PARTY = "party_seq = 1"
IS_KNOWN_PERSON = f"gender_code IN ({codes.MALE}, {codes.FEMALE})"


def clean_age(age: str = "age") -> Column:
    """Replace negative ages, which the form uses as a sentinel for unknown, with null."""
    return expr(f"IF({age} >= 0, {age}, NULL)")


def clean_speed_limit(speed_limit: str = "speed_limit") -> Column:
    """Replace speed limits above the legal maximum with null, as they are data entry errors."""
    return expr(f"IF({speed_limit} <= {codes.MAX_SPEED_LIMIT}, {speed_limit}, NULL)")


def rain_flag(weather_code: str = "weather_code") -> Column:
    """Return 1 for rain and 0 otherwise, including when the weather is unknown."""
    return expr(f"IF({weather_code} = {codes.RAIN}, 1, 0)")


def fatal_flag(
    deaths_24h: str = "deaths_24h", deaths_2_30d: str = "deaths_2_30d"
) -> Column:
    """Flag accidents with a death within 30 days, regardless of severity class. Returns 0 if either count is null."""
    return expr(f"IF(bigint({deaths_24h}) + {deaths_2_30d} > 0, 1, 0)")


def severity_class(severity_code: str = "severity_code") -> Column:
    """Map a severity code to A1 or A2, or null for any other code."""
    return lookup(severity_code, codes.SEVERITY_CLASSES)


def is_one_of(
    column: str, values: Collection, available_columns: Collection[str] = ()
) -> Column:
    """Build an IN predicate on ``column``. A ``severity`` filter uses ``severity_code`` instead if it is in
    ``available_columns``, because Parquet predicate pushdown works on the raw code but not on a lookup expression.
    """
    if column == "severity" and "severity_code" in available_columns:
        column, values = "severity_code", [
            code for code, name in codes.SEVERITY_CLASSES.items() if name in values
        ]
    return col(column).isin(list(values))


def vehicle_category(vehicle_code: str = "vehicle_code") -> Column:
    """Map a code's two-character prefix to a category, even for codes not in the dimension. Shorter codes give null."""
    category = lookup(
        f"left({vehicle_code}, 2)",
        codes.VEHICLE_CATEGORIES,
        default=codes.OTHER_VEHICLE,
    )
    return when(expr(f"length({vehicle_code}) >= 2"), category)


def vehicle_group(category: str = "vehicle_category") -> Column:
    """Map a vehicle category to the coarser group used by the fatality models."""
    return lookup(
        category,
        {
            member: group
            for group, members in codes.VEHICLE_GROUPS.items()
            for member in members
        },
    )


def age_band_start(age: str = "age") -> Column:
    """Return the lower bound of the band containing ``age`` (a key of ``codes.AGE_BANDS``), or null."""
    branches = " ".join(
        f"WHEN {age} >= {start} THEN {start}"
        for start in sorted(codes.AGE_BANDS, reverse=True)
    )
    return expr(f"CASE {branches} END")
