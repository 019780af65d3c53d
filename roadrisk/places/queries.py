"""Map layers and site statistics, computed from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from roadrisk.dashboard.filters import AccidentFilter
from roadrisk.dashboard.queries import WHOLE_YEAR, selection
from roadrisk.dataset import Dataset
from roadrisk.places import clusters, gazetteer, maps, sites
from roadrisk.sources.parquet import write_table
from roadrisk.sources.scratch import new_scratch_path


def geo_points(
    spark: SparkSession, data_dir: str, chosen: AccidentFilter = WHOLE_YEAR
) -> DataFrame:
    """Return the map's point layer."""
    return maps.geo_points(selection(Dataset(spark, data_dir, with_ids=True), chosen))


def fatal_points(
    spark: SparkSession, data_dir: str, chosen: AccidentFilter = WHOLE_YEAR
) -> DataFrame:
    """Return captioned map markers for fatal accidents."""
    return maps.fatal_points(selection(Dataset(spark, data_dir, with_ids=True), chosen))


def density_grid(
    spark: SparkSession, data_dir: str, chosen: AccidentFilter = WHOLE_YEAR
) -> DataFrame:
    """Count the filtered accidents per 0.01-degree grid cell."""
    return maps.density_grid(selection(Dataset(spark, data_dir), chosen))


def density_surface(
    spark: SparkSession, data_dir: str, chosen: AccidentFilter = WHOLE_YEAR
) -> DataFrame:
    """Build a smoothed heat map of the filtered accidents on a 0.001-degree grid."""
    return maps.density_surface(selection(Dataset(spark, data_dir), chosen))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted point sample for browser maps, stratified to represent fatal accidents and small districts."""
    return maps.map_point_sample(Dataset(spark, data_dir).first_parties, key="row_pos")


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dense grid cells into connected areas."""
    return clusters.hotspot_clusters(Dataset(spark, data_dir).accidents)


def location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sites by accident count in each district."""
    return sites.location_hotspots(Dataset(spark, data_dir).accidents)


def fatal_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the preceding 365 days of accidents at each fatal accident's location."""
    return sites.fatal_site_history(Dataset(spark, data_dir, with_ids=True).accidents)


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accident locations per district and year, with subtotals and a grand total."""
    return sites.approx_distinct_locations(Dataset(spark, data_dir).accidents)


def frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations that account for a large share of all accidents (heavy hitters)."""
    return sites.frequent_locations(Dataset(spark, data_dir).accidents)


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the site gazetteer and return the best available coordinates for each accident."""
    medians = gazetteer.gazetteer(Dataset(spark, data_dir).accidents)
    site_lookup = write_table(medians, new_scratch_path(spark, "places"), "gazetteer")
    return gazetteer.repair_coordinates(
        Dataset(spark, data_dir, with_ids=True).accidents, site_lookup
    )
