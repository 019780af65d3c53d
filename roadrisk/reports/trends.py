"""Year-over-year trends and daily anomaly detection by district."""

from pyspark.sql import DataFrame

from roadrisk.functions.measures import build_aggregates


def compute_yearly_district_trend(accidents: DataFrame) -> DataFrame:
    """Compute each district's yearly accident count, rank within the year and change from the previous calendar year."""
    previous_year_window = "PARTITION BY district ORDER BY bigint(year) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return (
        accidents.where("year IS NOT NULL AND district IS NOT NULL")
        .groupBy("year", "district")
        .agg(*build_aggregates(accidents="count(1)", fatal_accidents="sum(is_fatal)"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY year ORDER BY accidents DESC, district) AS district_rank",
            f"coalesce(sum(accidents) OVER ({previous_year_window}), 0) AS previous_accidents",
        )
        .selectExpr(
            "*",
            "try_divide(100D * (accidents - previous_accidents), previous_accidents) AS change_pct",
        )
    )


def detect_anomalous_days(
    accidents: DataFrame,
    baseline_weeks: int = 8,
    min_score: float = 3.0,
    min_accidents: int = 5,
) -> DataFrame:
    """Find days when a district's accident count far exceeds ``usual``, its trailing mean for the same weekday.

    ``score`` is a Poisson z-score, adjusted for the uncertainty of the mean. Days without accidents in the district
    count as 0. A day is evaluated only if the register covers its full baseline: every baseline day has at least one
    accident anywhere, and the district first appears on or before the first baseline day.
    """
    baseline_window = f"ORDER BY day_no RANGE BETWEEN {7 * baseline_weeks:d} PRECEDING AND 1 PRECEDING"
    baseline_sum_expr = (
        f"sum(accidents) OVER (PARTITION BY district, weekday {baseline_window})"
    )
    return (
        accidents.where("date IS NOT NULL")
        .groupBy("district", "date")
        .agg(*build_aggregates(accidents="count(1)", rain_accidents="sum(is_rain)"))
        .selectExpr("*", "unix_date(date) AS day_no", "weekday(date) AS weekday")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY date ORDER BY district) = 1 AS stands_for_day",
        )
        .selectExpr(
            "*",
            f"count_if(stands_for_day) OVER (PARTITION BY weekday {baseline_window}) AS covered_days",
        )
        .where("district IS NOT NULL")
        .selectExpr(
            "*", "day_no - min(day_no) OVER (PARTITION BY district) AS days_on_record"
        )
        .selectExpr(
            "*", f"coalesce({baseline_sum_expr}, 0) / {baseline_weeks:d} AS usual"
        )
        .selectExpr(
            "*",
            f"(accidents - usual) / sqrt(usual + accidents / {baseline_weeks:d}) AS score",
        )
        .where(
            f"covered_days = {baseline_weeks:d} AND days_on_record >= {7 * baseline_weeks:d}"
        )
        .where(f"accidents >= {min_accidents:d} AND score >= {float(min_score)}D")
        .select("district", "date", "accidents", "rain_accidents", "usual", "score")
    )
