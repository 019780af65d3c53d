"""Streaming aggregations over the live feed. Each micro-batch upserts the groups it changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from roadrisk.functions.dates import utc_time
from roadrisk.functions.measures import build_aggregates, total
from roadrisk.reports.standard import CASUALTY_TOTALS, with_casualty_rate
from roadrisk.sources.upsert_table import UpsertTable
from roadrisk.streaming.job import StreamJob, extract_feed_accidents, deduplicate_feed


class MonthlyReportJob(StreamJob):
    """Maintains the feed's monthly report, including the number of accidents in rain."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "month int, accidents bigint, rain_accidents bigint, deaths bigint, injuries bigint, "
            "casualties bigint, casualties_per_accident double"
        )
        self.months = UpsertTable(spark, f"{path}/months", schema, keys=["month"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        accidents_df = deduplicate_feed(
            extract_feed_accidents(stream_df),
            "month",
            "is_rain",
            "deaths_24h",
            "injuries",
        )
        totals_df = accidents_df.groupBy("month").agg(
            *build_aggregates(rain_accidents="sum(is_rain)", **CASUALTY_TOTALS)
        )
        return (
            with_casualty_rate(totals_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.months.write_changes)
        )

    def result(self) -> DataFrame:
        return self.months.read()


class DistrictWindowsJob(StreamJob):
    """Aggregates accidents by district over event-time windows that slide hourly. Late events update their windows."""

    def __init__(self, spark: SparkSession, path: str, hours: int = 3):
        super().__init__(spark, path)
        self.hours = hours
        schema = "window_start timestamp, district string, accidents bigint, rain_accidents bigint, injuries bigint"
        self.windows = UpsertTable(
            spark, f"{path}/windows", schema, keys=["window_start", "district"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        events_df = (
            extract_feed_accidents(stream_df)
            .withColumn("at", utc_time(minute="0"))
            .where("at IS NOT NULL")
        )
        windowed_df = (
            deduplicate_feed(events_df, "at", "district", "is_rain", "injuries")
            .groupBy(window("at", f"{self.hours} hours", "1 hour"), "district")
            .agg(
                *build_aggregates(
                    accidents="count(1)",
                    rain_accidents="sum(is_rain)",
                    injuries=total("injuries"),
                )
            )
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        )
        return windowed_df.writeStream.outputMode("update").foreachBatch(
            self.windows.write_changes
        )

    def result(self) -> DataFrame:
        return self.windows.read()
