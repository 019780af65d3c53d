"""Base class and shared helpers for streaming jobs: checkpoint and output paths, query startup and feed parsing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadrisk.register.cleaning import clean_parties, first_parties
from roadrisk.schema import SOURCE_SCHEMAS
from roadrisk.session import settings
from roadrisk.sources.files import Folder

# Raise maxFileAge: by default, Spark's file source ignores files more than a week older than the newest.
LANDING_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Without a watermark, deduplication state is never evicted, so store it on disk with RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that stream files from a landing folder and store checkpoints and output under ``path``."""

    source_table = "party_feed"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def arrivals(self, landing_path: str, **options: str) -> DataFrame:
        return (
            self.spark.readStream.schema(SOURCE_SCHEMAS[self.source_table])
            .options(**options)
            .parquet(landing_path)
        )

    def start(
        self,
        landing_path: str,
        every: str | None = None,
        state_partitions: int | None = None,
        **source_options: str,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted.

        ``state_partitions`` is fixed on the job's first start and defaults to the session's shuffle partition
        count. ``source_options``, such as ``maxFilesPerTrigger``, are passed to Spark's file source.
        """
        if not Folder(self.spark, landing_path).exists():
            raise FileNotFoundError(f"There is no folder {landing_path} to watch")
        writer = self.writer(
            self.arrivals(landing_path, **{**LANDING_OPTIONS, **source_options})
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        num_partitions = state_partitions or self.spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        with settings(
            self.spark,
            {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            return writer.option(
                "checkpointLocation", f"{self.path}/checkpoint"
            ).start()

    def catch_up(self, landing_path: str, **options) -> None:
        """Process all available files and block until the query terminates."""
        self.start(landing_path, **options).awaitTermination()


def extract_feed_accidents(feed_df: DataFrame) -> DataFrame:
    """Return the feed's cleaned first-party records. Duplicates are not removed; see ``deduplicate_feed``."""
    return first_parties(clean_parties(feed_df))


def deduplicate_feed(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``feed_pos``, keeping ``columns`` from the first record received. Only the key is held in state."""
    return df.selectExpr("feed_pos", *columns).dropDuplicates(["feed_pos"])
