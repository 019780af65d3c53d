"""Checkpointing and Arrow batch settings for jobs with multiple shuffle stages."""

from pyspark.sql import DataFrame, SparkSession

from roadrisk.session import settings
from roadrisk.sources.scratch import ObservedCheckpoint, measure

# Limit memory use: Spark's default batches of up to 64 MB are held in several copies, both off-heap and in Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    _BATCH_SETTING: _BATCH_BYTES,
}


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session unless one is already configured. Results are unaffected."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def checkpoint_and_measure(df: DataFrame, **metrics: str) -> ObservedCheckpoint:
    """Checkpoint ``df`` to the shared directory, collect ``metrics``, and let Spark clean up upstream shuffle files."""
    with settings(df.sparkSession, _STEP_SETTINGS):
        return measure(df, **metrics)
