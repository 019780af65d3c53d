"""The ten published reports and the overall totals.

Each report is a single map-side aggregation over a few columns, with shares, ranks and labels added afterwards. Reports
count deaths within 24 hours, combine each month across years, and intentionally use different share denominators.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from roadrisk import codes
from roadrisk.functions.classes import age_band_start
from roadrisk.functions.lookups import lookup
from roadrisk.functions.measures import (
    build_aggregates,
    percentage,
    rounded_ratio,
    total,
)
from roadrisk.operators.ranking import (
    count_by,
    sort_report,
    top_k,
    top_k_per_group,
    with_share,
)
from roadrisk.register.tables import with_cause_label, with_vehicle_label

CASUALTY_TOTALS = {
    "accidents": "count(1)",
    "deaths": "sum(deaths_24h)",
    "injuries": "sum(injuries)",
}


def summary_totals(accidents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate total and per-severity accident counts, both death counts and injuries, overall or per group."""
    return accidents.groupBy(*by).agg(
        *build_aggregates(
            total_accidents="count(1)",
            a1_accidents="count_if(severity = 'A1')",
            a2_accidents="count_if(severity = 'A2')",
            deaths_24h=total("deaths_24h"),
            deaths_2_30d=total("deaths_2_30d"),
            injuries=total("injuries"),
        )
    )


def with_casualty_rate(totals: DataFrame) -> DataFrame:
    """Add ``casualties`` and ``casualties_per_accident`` to ``CASUALTY_TOTALS``; both are null if either sum is null."""
    return totals.selectExpr("*", "deaths + injuries AS casualties").withColumn(
        "casualties_per_accident", rounded_ratio("casualties", "accidents")
    )


def monthly_report(accidents: DataFrame) -> DataFrame:
    """Aggregate accidents and casualties for each month value in the data."""
    return sort_report(
        with_casualty_rate(
            accidents.groupBy("month").agg(*build_aggregates(**CASUALTY_TOTALS))
        ),
        "month",
    )


def rain_report(accidents: DataFrame) -> DataFrame:
    """Compute the percentage of each month's accidents that occurred in rain."""
    monthly_counts = accidents.groupBy("month").agg(
        *build_aggregates(accidents="count(1)", rain_accidents="sum(is_rain)")
    )
    return sort_report(
        monthly_counts.withColumn(
            "rain_pct", percentage("rain_accidents", "accidents")
        ),
        "month",
    )


def rain_chart(accidents: DataFrame) -> DataFrame:
    """Return the rain report with ``is_peak`` flagging the month with the most rain accidents (earliest on ties)."""
    is_peak_expr = (
        "row_number() OVER (ORDER BY rain_accidents DESC, month) = 1 AS is_peak"
    )
    return rain_report(accidents).selectExpr("*", is_peak_expr).orderBy("month")


def period_report(accidents: DataFrame) -> DataFrame:
    """Count accidents per period of the day, sorted by descending count."""
    period_counts = with_share(
        count_by(accidents, "time_period", into="accidents"), "accidents"
    )
    return period_counts.orderBy(desc("accidents"), "time_period")


def hourly_report(accidents: DataFrame) -> DataFrame:
    """Count accidents for each hour value in the data, including out-of-range values."""
    return with_share(
        count_by(accidents, "hour", into="accidents"), "accidents"
    ).orderBy("hour")


def district_report(accidents: DataFrame) -> DataFrame:
    """Rank districts by accident count, with their casualties and cumulative share of all accidents."""
    district_totals = accidents.groupBy("district").agg(
        *build_aggregates(**CASUALTY_TOTALS)
    )
    district_shares = with_share(
        district_totals,
        "accidents",
        cumulative_order="accidents DESC, district NULLS LAST",
    )
    return district_shares.orderBy(desc("accidents"), asc_nulls_last("district"))


def get_top_causes(accidents: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` first-party causes. The share denominator includes accidents with a null cause."""
    cause_counts = count_by(accidents, "cause_code", into="accidents")
    cause_shares = with_share(
        cause_counts,
        "accidents",
        cumulative_order="cause_code IS NULL, accidents DESC, cause_code",
    )
    return top_k(
        cause_shares.where("cause_code IS NOT NULL"),
        k,
        "accidents",
        tie="cause_code",
        rank="cause_rank",
    )


def cause_report(
    accidents: DataFrame, cause_codes: DataFrame, k: int = 15
) -> DataFrame:
    """Add labels to ``get_top_causes``. Codes missing from the lookup table are kept with a null label."""
    return (
        with_cause_label(get_top_causes(accidents, k), cause_codes)
        .orderBy("cause_rank")
        .selectExpr(
            "cause_code", "cause_label", "accidents", "share_pct", "cumulative_pct"
        )
    )


def vehicle_report(parties: DataFrame, vehicle_codes: DataFrame) -> DataFrame:
    """Count parties per vehicle code. The share denominator excludes parties with a null code."""
    vehicle_counts = count_by(
        parties.where("vehicle_code IS NOT NULL"), "vehicle_code", into="parties"
    )
    vehicle_shares = with_share(
        with_vehicle_label(vehicle_counts, vehicle_codes), "parties"
    )
    return vehicle_shares.orderBy(desc("parties"), "vehicle_code").selectExpr(
        "vehicle_code", "vehicle_label", "parties", "share_pct"
    )


def cause_vehicle_report(
    accidents: DataFrame,
    parties: DataFrame,
    cause_codes: DataFrame,
    vehicle_codes: DataFrame,
    num_causes: int = 5,
    num_vehicles: int = 5,
) -> DataFrame:
    """Return the most frequent vehicle codes for each of the top accident causes.

    Every party with the cause is counted, regardless of accident. The share denominator includes null vehicle codes.
    """
    top_causes = get_top_causes(accidents, num_causes).select(
        "cause_rank", "cause_code"
    )
    ranked = get_top_vehicles_per_cause(
        count_cause_vehicle_pairs(parties), top_causes, "vehicle_code", num_vehicles
    )
    labelled = with_vehicle_label(with_cause_label(ranked, cause_codes), vehicle_codes)
    return sort_report(labelled, "cause_rank", "vehicle_rank").selectExpr(
        "cause_code",
        "cause_label",
        "vehicle_rank",
        "vehicle_code",
        "vehicle_label",
        "parties",
        "share_pct",
    )


def count_cause_vehicle_pairs(parties: DataFrame) -> DataFrame:
    """Count ``parties`` by individual ``cause_code`` and ``vehicle_code``."""
    return count_by(
        parties,
        expr("cause_code_individual AS cause_code"),
        "vehicle_code",
        into="parties",
    )


def get_top_vehicles_per_cause(
    pair_counts: DataFrame,
    top_causes: DataFrame,
    vehicle_col: str,
    k: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """For each row of ``top_causes``, return the top ``k`` non-null ``vehicle_col`` values by party count."""
    cause_keys = [*by, "cause_code"]
    pair_shares = pair_counts.join(top_causes, cause_keys).withColumn(
        "share_pct",
        percentage(
            "parties", f"sum(parties) OVER (PARTITION BY {', '.join(cause_keys)})"
        ),
    )
    known_vehicles = pair_shares.where(f"{vehicle_col} IS NOT NULL")
    return top_k_per_group(
        known_vehicles,
        k,
        cause_keys,
        f"parties DESC, {vehicle_col}",
        rank="vehicle_rank",
    )


def gender_report(parties: DataFrame) -> DataFrame:
    """Count parties per gender code. The share denominator includes parties with a null code."""
    gender_counts = with_share(
        count_by(parties, "gender_code", into="parties"), "parties"
    ).where("gender_code IS NOT NULL")
    return gender_counts.orderBy(desc("parties"), "gender_code").select(
        "gender_code",
        lookup("gender_code", codes.GENDER_LABELS).alias("gender_label"),
        "parties",
        "share_pct",
    )


def age_report(parties: DataFrame) -> DataFrame:
    """Count parties per age band, youngest first. The share denominator includes parties of unknown age."""
    band_counts = with_share(
        count_by(parties, age_band_start().alias("start"), into="parties"), "parties"
    )
    return (
        band_counts.where("start IS NOT NULL")
        .orderBy("start")
        .select(
            lookup("start", codes.AGE_BANDS).alias("age_band"), "parties", "share_pct"
        )
    )
