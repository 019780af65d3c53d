"""Junction and address statistics. Locations can be heavily skewed, so each job pre-aggregates before shuffling."""

import math

from pyspark.sql import DataFrame

from roadrisk.functions.geo import HAS_LOCATION, site_name
from roadrisk.functions.measures import build_aggregates
from roadrisk.operators.ranking import top_k_per_group
from roadrisk.sources.literals import create_literal_df

# 2^14 hashes per sketch: exact below that many distinct locations, with a standard error of 0.8% above it.
DISTINCT_SKETCH_BITS = 14
# Per-partition frequency sketches are merged into this many groups, which bounds the input to the final aggregation.
SKETCH_MERGE_GROUPS = 128


def location_hotspots(accidents: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` sites by accident count in each district, merging spelling variants of a location."""
    location_counts = (
        accidents.where(f"district IS NOT NULL AND {HAS_LOCATION}")
        .groupBy("district", "location")
        .agg(*build_aggregates(accidents="count(1)", fatal_accidents="sum(is_fatal)"))
    )
    site_counts = (
        location_counts.withColumn("site", site_name())
        .where("site != ''")
        .groupBy("district", "site")
        .agg(
            *build_aggregates(
                accidents="sum(accidents)", fatal_accidents="sum(fatal_accidents)"
            )
        )
    )
    ranked = top_k_per_group(
        site_counts, k, ["district"], "accidents DESC, site", rank="site_rank"
    )
    return ranked.select(
        "district", "site_rank", "site", "accidents", "fatal_accidents"
    )


def fatal_site_history(accidents: DataFrame, days: int = 365) -> DataFrame:
    """For each fatal accident, count accidents at its location in the preceding ``days`` and days since the last one.

    The windows run over daily totals, so a location has at most one row per date. Each count is the difference of two
    running sums, because Spark would recompute a sliding frame for every row.
    """
    valid_df = accidents.where(f"date IS NOT NULL AND {HAS_LOCATION}")
    fatal_df = valid_df.where("is_fatal = 1").select("accident_id", "date", "location")

    def window_sql(days_before: int) -> str:
        return (
            "OVER (PARTITION BY location ORDER BY day_no "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {days_before:d} PRECEDING)"
        )

    def prior_count_sql(col: str) -> str:
        return f"coalesce(sum({col}) {window_sql(1)}, 0) - coalesce(sum({col}) {window_sql(days + 1)}, 0) AS prior_{col}"

    days_since_previous = f"day_no - max(day_no) {window_sql(1)} AS days_since_previous"
    history_df = (
        valid_df.groupBy("location", "date")
        .agg(
            *build_aggregates(
                accidents="count(1)", fatal="sum(is_fatal)", day_no="unix_date(date)"
            )
        )
        .selectExpr(
            "*",
            prior_count_sql("accidents"),
            prior_count_sql("fatal"),
            days_since_previous,
        )
        .where("fatal > 0")
    )
    return fatal_df.join(history_df, ["location", "date"]).select(
        *fatal_df.columns, "prior_accidents", "prior_fatal", "days_since_previous"
    )


def approx_distinct_locations(accidents: DataFrame) -> DataFrame:
    """Estimate distinct location counts per year and district, per year, per district and overall.

    Subtotals are unions of the finest-grained sketches. A theta sketch retains the smallest hashes, so its estimate is
    unaffected by duplicates or input order.
    """
    sketches = (
        accidents.where(f"year IS NOT NULL AND district IS NOT NULL AND {HAS_LOCATION}")
        .groupBy("year", "district")
        .agg(
            *build_aggregates(
                accidents="count(1)",
                sketch=f"theta_sketch_agg(location, {DISTINCT_SKETCH_BITS})",
            )
        )
    )
    estimate_expr = (
        f"theta_sketch_estimate(theta_union_agg(sketch, {DISTINCT_SKETCH_BITS}))"
    )
    subtotals = sketches.cube("year", "district").agg(
        *build_aggregates(accidents="sum(accidents)", locations=estimate_expr)
    )
    # cube() produces no grand total for empty input, so add a zero row as a fallback.
    zero_total = create_literal_df(
        accidents.sparkSession, [(None, None, 0, 0)], subtotals.schema.toDDL()
    )
    return (
        subtotals.union(zero_total)
        .groupBy("year", "district")
        .max("accidents", "locations")
        .toDF(*subtotals.columns)
    )


def frequent_locations(accidents: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every location with at least ``min_share`` of the accidents that have a location.

    The result is approximate, but never includes a location with less than half of that share.

    A single pass builds a fixed-size frequent-items sketch per partition, and only the sketches are shuffled. They are
    merged in groups, and the top entries of each group are then summed. A sketch with m counters has an error of at
    most 4 / m of its rows, and an entry outside the top k accounts for at most 1 / k of them. Each error is limited to
    ``min_share / 8``.
    """
    num_counters = math.ceil(32 / min_share)
    num_top_items = math.ceil(8 / min_share)
    return (
        accidents.where(HAS_LOCATION)
        .selectExpr(
            "location",
            f"pmod(spark_partition_id(), {SKETCH_MERGE_GROUPS}) AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            *build_aggregates(
                located="count(1)",
                entries=f"approx_top_k(location, {num_top_items}, {num_counters})",
            )
        )
        .selectExpr("entries", "sum(located) OVER () AS total")
        .selectExpr("inline(entries) AS (location, accidents)", "total")
        .groupBy("location")
        .agg(*build_aggregates(accidents="sum(accidents)", total="max(total)"))
        .where(f"accidents >= {0.75 * min_share}D * total")
    )
