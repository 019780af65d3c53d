"""Data quality checks that run on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from roadrisk.dataset import Dataset
from roadrisk.quality import delays, fields, runs


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and suspect values in every raw field, per year."""
    dataset = Dataset(spark, data_dir)
    return fields.profile_field_quality(
        dataset.records, dataset.cause_codes, dataset.vehicle_codes
    )


def accident_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accidents whose reconstructed key is unreliable."""
    return runs.audit_accident_runs(Dataset(spark, data_dir).records)


def duplicate_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accidents that were filed more than once."""
    return runs.find_duplicate_accidents(Dataset(spark, data_dir).records)


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how long each district's accidents take to reach the live feed."""
    return delays.compute_filing_delays(Dataset(spark, data_dir).source("party_feed"))
