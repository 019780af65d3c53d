"""Sessionize accidents by location to detect bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from roadrisk.functions.dates import utc_time
from roadrisk.functions.geo import HAS_LOCATION
from roadrisk.functions.measures import build_aggregates, total
from roadrisk.session import settings
from roadrisk.sources.key_blocks import KeyRangePartitioner, compute_covering_ranges
from roadrisk.sources.scratch import measure
from roadrisk.sources.upsert_table import UpsertTable
from roadrisk.streaming.job import StreamJob, extract_feed_accidents, deduplicate_feed

# Sessions are partitioned by the time of their last accident, with about three days per partition.
TIME_PARTITIONER = KeyRangePartitioner("unix_seconds(last_at)", 18)


class LocationBurstsJob(StreamJob):
    """Detects bursts: sessions of two or more accidents at a location, each within ``gap_minutes`` of the previous one.

    Without a watermark, Spark's session windows must emit all sessions in every batch. This job instead merges each
    batch with only the nearby sessions stored in ``chains``. Single-accident sessions are stored too, since a late
    accident may extend them.
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 60):
        super().__init__(spark, path)
        self.gap_seconds = 60 * gap_minutes
        self.gap = f"INTERVAL {gap_minutes:d} MINUTES"
        schema = (
            "location string, first_at timestamp, last_at timestamp, accidents bigint, injuries bigint, "
            "is_absorbed boolean"
        )
        self.chains = UpsertTable(
            spark,
            f"{path}/chains",
            schema,
            keys=["location", "first_at"],
            blocks=TIME_PARTITIONER,
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        accidents_df = (
            extract_feed_accidents(stream_df)
            .withColumn("at", utc_time())
            .where(f"at IS NOT NULL AND {HAS_LOCATION}")
        )
        return deduplicate_feed(
            accidents_df, "location", "at", "injuries"
        ).writeStream.foreachBatch(self.merge_batch)

    def result(self) -> DataFrame:
        return (
            self.chains.read()
            .where("NOT is_absorbed AND accidents >= 2")
            .drop("is_absorbed")
        )

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the sessions that the batch creates, extends or merges, and tombstone the ones they replace."""
        # Pre-aggregate to at most one row per location and minute, however many accidents the location has.
        minute_totals = measure(
            batch_df.groupBy("location", "at")
            .agg(*build_aggregates(accidents="count(1)", injuries=total("injuries")))
            .selectExpr(
                "location", "at AS first_at", "at AS last_at", "accidents", "injuries"
            )
        )
        bounds_df = minute_totals.rows.groupBy(expr("location AS reached")).agg(
            *build_aggregates(
                since=f"min(first_at) - {self.gap}", until=f"max(last_at) + {self.gap}"
            )
        )
        # Sessions only grow, so if one version of a session overlaps the bounds, all later versions do too.
        overlaps = expr("location = reached AND last_at >= since AND first_at <= until")
        bounds_df, time_filter = minute_totals.for_join(bounds_df), self._around(
            minute_totals.rows
        )
        stored_df = self.chains.read(
            batch_id - 1,
            lambda df: df.where(time_filter).join(bounds_df, overlaps, "left_semi"),
        )
        intervals_df = (
            stored_df.where("NOT is_absorbed")
            .selectExpr("*", "true AS is_stored")
            .union(
                minute_totals.rows.selectExpr(
                    "*", "false AS is_absorbed", "false AS is_stored"
                )
            )
        )
        # Sessionize per day first to limit skew: a hot location then has only a few sessions per day to merge in one task.
        daily_df = self._chained(
            intervals_df, within="unix_seconds(first_at) DIV 86400"
        )
        sessions_df = self._chained(daily_df, within="IF(is_absorbed, first_at, NULL)")
        # Spark's default Parquet timestamp type has no statistics for data skipping.
        with settings(
            self.spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
        ):
            self.chains.write_changes(sessions_df.drop("is_stored"), batch_id)

    def _around(self, minute_totals_df: DataFrame) -> str:
        """Build a literal predicate for stored sessions near any of the batch's timestamps, so Spark can skip the rest."""
        conditions = []
        for start, end in compute_covering_ranges(
            minute_totals_df, TIME_PARTITIONER.key
        ):
            lower_bound = start - self.gap_seconds
            upper_bound = end + self.gap_seconds
            conditions.append(
                f"block >= {lower_bound >> TIME_PARTITIONER.bits} "
                f"AND last_at >= timestamp_seconds({lower_bound}) AND first_at <= timestamp_seconds({upper_bound})"
            )
        return " OR ".join(conditions) or "false"

    def _chained(self, intervals_df: DataFrame, within: str) -> DataFrame:
        """Merge intervals into sessions, grouped by location and the ``within`` expression.

        A session's first interval holds its totals. The others become tombstones (``is_absorbed``) if they are already
        stored, and are dropped otherwise.
        """
        window_prefix = "PARTITION BY location, scope ORDER BY first_at, is_stored DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
        over_session = "OVER (PARTITION BY location, scope, chain_start)"
        return (
            intervals_df.selectExpr("*", f"{within} AS scope")
            .selectExpr(
                "*", f"max(last_at) OVER ({window_prefix} 1 PRECEDING) AS latest_before"
            )
            .selectExpr(
                "*",
                f"latest_before IS NULL OR first_at > latest_before + {self.gap} AS opens",
            )
            .selectExpr(
                "*",
                f"max(IF(opens, first_at, NULL)) OVER ({window_prefix} CURRENT ROW) AS chain_start",
            )
            .selectExpr(
                "location",
                "first_at",
                f"max(last_at) {over_session} AS last_at",
                f"sum(accidents) {over_session} AS accidents",
                f"sum(injuries) {over_session} AS injuries",
                "is_absorbed OR NOT opens AS is_absorbed",
                "is_stored",
            )
            .where("is_stored OR NOT is_absorbed")
        )
