"""Date and time expressions. Missing or invalid components produce null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from roadrisk import codes
from roadrisk.functions.lookups import lookup

SATURDAY = 5


def gregorian_year(roc_year: str = "roc_year") -> Column:
    return expr(f"try_add({roc_year}, {codes.MINGUO_OFFSET})")


def gregorian_date(
    roc_year: str = "roc_year", month: str = "month", day: str = "day"
) -> Column:
    """Convert Minguo date components to a Gregorian date, or null if invalid or outside the years 1 to 9999."""
    min_roc_year = 1 - codes.MINGUO_OFFSET
    max_roc_year = 9999 - codes.MINGUO_OFFSET
    year = f"{roc_year} + {codes.MINGUO_OFFSET}"
    # Nest the CASEs because make_date raises on an invalid month, and Spark may not short-circuit an AND.
    return expr(f"""
        CASE WHEN {roc_year} >= {min_roc_year} AND {roc_year} <= {max_roc_year} AND {month} >= 1 AND {month} <= 12 THEN
            CASE WHEN {day} >= 1 AND ({day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1))))
                THEN make_date({year}, {month}, {day})
            END
        END""")


def weekday_name(weekday: str = "weekday") -> Column:
    """Map a weekday number (Monday = 0) to its name."""
    return lookup(weekday, dict(enumerate(codes.WEEKDAY_NAMES)))


def weekend_flag(weekday: str = "weekday") -> Column:
    """Return 1 for Saturday and Sunday and 0 otherwise, including when the weekday is null."""
    return expr(f"IF({weekday} >= {SATURDAY}, 1, 0)")


def time_period(hour: str = "hour") -> Column:
    """Bucket an hour into a six-hour period of the day. Null or invalid hours default to night."""
    return expr(f"""
        CASE WHEN {hour} BETWEEN 0 AND 5 THEN '{codes.PREDAWN}'
             WHEN {hour} BETWEEN 6 AND 11 THEN '{codes.MORNING}'
             WHEN {hour} BETWEEN 12 AND 17 THEN '{codes.AFTERNOON}'
             ELSE '{codes.NIGHT}'
        END""")


def utc_time(date: str = "date", hour: str = "hour", minute: str = "minute") -> Column:
    """Build a timestamp from a valid date, hour and minute, interpreted as UTC regardless of the session time zone."""
    return expr(f"""
        CASE WHEN {hour} BETWEEN 0 AND 23 AND {minute} BETWEEN 0 AND 59
            THEN timestamp_seconds(((unix_date({date}) * 24L + {hour}) * 60 + {minute}) * 60)
        END""")
