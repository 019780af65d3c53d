"""Imputation of missing or invalid coordinates from other accidents at the same site."""

from pyspark.sql import DataFrame

from roadrisk.functions.geo import HAS_LOCATION, site_name
from roadrisk.functions.measures import build_aggregates
from roadrisk.operators.ranking import count_by
from roadrisk.operators.running import weighted_lower_medians


def has_valid_coordinates(lon: str = "lon", lat: str = "lat") -> str:
    """Return a SQL predicate that checks that both coordinates are in range and neither is null, NaN or 0."""
    return f"coalesce(abs({lon}) <= 180 AND abs({lat}) <= 90 AND {lon} != 0 AND {lat} != 0, false)"


def gazetteer(accidents: DataFrame) -> DataFrame:
    """Build a coordinate lookup table with one row per ``site`` that has valid points.

    ``lon`` and ``lat`` are lower medians computed independently, and ``site_points`` is the number of valid points.
    """
    points = count_by(
        accidents.where(f"{has_valid_coordinates()} AND {HAS_LOCATION}"),
        "location",
        "lon",
        "lat",
        into="points",
    )
    points_with_site = points.withColumn("site", site_name()).where("site != ''")
    coordinates = points_with_site.unpivot(
        ["site", "points"], ["lon", "lat"], "axis", "degrees"
    )
    medians = weighted_lower_medians(
        coordinates, ["site", "axis"], "degrees", weight="points"
    )
    pivot_exprs = {
        axis: f"max(IF(axis = '{axis}', degrees, NULL))" for axis in ("lon", "lat")
    }
    return medians.groupBy("site").agg(
        *build_aggregates(**pivot_exprs, site_points="max(points)")
    )


def repair_coordinates(accidents: DataFrame, site_lookup: DataFrame) -> DataFrame:
    """Return the best available coordinates for each accident, with their origin in ``point_source``.

    In priority order: ``recorded`` (original values), ``swapped`` (longitude and latitude exchanged), ``site`` (from
    the gazetteer ``site_lookup``) and ``none`` (unavailable). Only rows in the last two categories go through the join.
    """
    is_valid = has_valid_coordinates()
    is_valid_swapped = has_valid_coordinates("lat", "lon")
    valid_df = accidents.where(f"{is_valid} OR {is_valid_swapped}").selectExpr(
        "accident_id",
        f"IF({is_valid}, lon, lat) AS lon",
        f"IF({is_valid}, lat, lon) AS lat",
        f"IF({is_valid}, 'recorded', 'swapped') AS point_source",
        "bigint(NULL) AS site_points",
    )
    invalid_df = accidents.where(f"NOT ({is_valid} OR {is_valid_swapped})").select(
        "accident_id", site_name().alias("site")
    )
    imputed_df = invalid_df.join(site_lookup, "site", "left").selectExpr(
        "accident_id",
        "lon",
        "lat",
        "IF(site_points IS NULL, 'none', 'site')",
        "site_points",
    )
    return valid_df.union(imputed_df)
