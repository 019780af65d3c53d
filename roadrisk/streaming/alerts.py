"""Append-only jobs that write one row per matching accident. Spark's file sink commits each batch exactly once."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roadrisk.models.frame import complete_cases, model_frame
from roadrisk.models.severity import FatalityModel
from roadrisk.register.tables import with_cause_label, with_vehicle_label
from roadrisk.sources.files import Folder
from roadrisk.streaming.job import StreamJob, extract_feed_accidents, deduplicate_feed


class AppendOnlyJob(StreamJob):
    """Base class for jobs that append rows with the given ``schema`` and never update them."""

    schema: str

    @abstractmethod
    def new_rows(self, accidents_df: DataFrame) -> DataFrame:
        """Transform a stream of feed accidents into the rows to append."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.new_rows(extract_feed_accidents(stream_df))
            .writeStream.format("parquet")
            .option("path", f"{self.path}/rows")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/rows")


class FatalAlertsJob(AppendOnlyJob):
    """Emits an alert with cause and vehicle labels for each fatal accident, even if some details are missing."""

    schema = (
        "feed_pos bigint, sent_at timestamp, date date, district string, location string, lon double, lat double, "
        "deaths bigint, cause_label string, vehicle_label string"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cause_codes: DataFrame,
        vehicle_codes: DataFrame,
    ):
        super().__init__(spark, path)
        self.cause_codes = cause_codes
        self.vehicle_codes = vehicle_codes

    def new_rows(self, accidents_df: DataFrame) -> DataFrame:
        deaths_expr = "bigint(deaths_24h) + deaths_2_30d AS deaths"
        detail_cols = (
            "sent_at",
            "date",
            "district",
            "location",
            "lon",
            "lat",
            deaths_expr,
        )
        fatal_df = deduplicate_feed(
            accidents_df.where("is_fatal = 1"),
            *detail_cols,
            "cause_code",
            "vehicle_code",
        )
        labelled_df = with_vehicle_label(
            with_cause_label(fatal_df, self.cause_codes), self.vehicle_codes
        )
        return labelled_df.drop("cause_code", "vehicle_code")


class FatalityScoresJob(AppendOnlyJob):
    """Predicts the fatality probability of each complete case using the model saved in ``model_folder``."""

    schema = "feed_pos bigint, district string, risk_score double"

    def __init__(self, spark: SparkSession, path: str, model_folder: Folder):
        super().__init__(spark, path)
        self.model = FatalityModel.load(model_folder)

    def new_rows(self, accidents_df: DataFrame) -> DataFrame:
        features_df = complete_cases(
            model_frame(accidents_df, keep=["feed_pos", "district"])
        )
        return deduplicate_feed(
            features_df,
            "district",
            f"1 / (1 + exp(-({self.model.log_odds()}))) AS risk_score",
        )
