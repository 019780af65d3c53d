"""Assemble accidents from party records that arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from roadrisk.functions.classes import IS_FIRST_PARTY, fatal_flag
from roadrisk.functions.dates import gregorian_date
from roadrisk.functions.measures import build_aggregates
from roadrisk.operators.bitmaps import bitmap_semi_join
from roadrisk.operators.running import FULL_SPAN, with_running_aggregate
from roadrisk.sources.key_blocks import KeyRangePartitioner
from roadrisk.sources.scratch import measure
from roadrisk.sources.upsert_table import UpsertTable
from roadrisk.streaming.job import StreamJob

_ACCIDENT_SCHEMA = (
    "feed_pos bigint, delivery_id bigint, date date, district string, is_fatal int"
)

# A delivery typically contains a few accidents, so each partition holds a few million records.
DELIVERY_PARTITIONER = KeyRangePartitioner("delivery_id", 19)


class AssembleAccidentsJob(StreamJob):
    """Incrementally updates an accidents table as party records arrive.

    Each record belongs to the nearest preceding first party in its delivery. A late first party can pick up unmatched
    records or split an existing accident, so all records are stored and each batch recomputes the affected deliveries.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        record_schema = f"{_ACCIDENT_SCHEMA}, party_seq int, vehicle_code string"
        self.records = UpsertTable(
            spark,
            f"{path}/records",
            record_schema,
            ["feed_pos"],
            blocks=DELIVERY_PARTITIONER,
        )
        totals_schema = "party_count bigint, last_feed_pos bigint, vehicle_kinds bigint"
        self.accidents = UpsertTable(
            spark,
            f"{path}/accidents",
            f"{_ACCIDENT_SCHEMA}, {totals_schema}",
            ["feed_pos"],
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        records_df = stream_df.withColumns(
            {"date": gregorian_date(), "is_fatal": fatal_flag()}
        ).selectExpr(
            "feed_pos",
            "delivery_id",
            "date",
            "district",
            "is_fatal",
            "party_seq",
            "vehicle_code",
        )
        return records_df.writeStream.foreachBatch(self.merge_batch)

    def result(self) -> DataFrame:
        return self.accidents.read()

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.records.write_changes(batch_df.distinct(), batch_id)
        changes_df = self.records.changes(batch_id)
        affected = measure(
            self.records.read(
                batch_id,
                lambda df: bitmap_semi_join(df, changes_df, "delivery_id"),
                near=changes_df,
            ),
            span="try_subtract(max(feed_pos), min(feed_pos))",
        )
        span = affected.figures["span"]
        self.accidents.write_changes(
            assemble_accidents(affected.rows, FULL_SPAN if span is None else span),
            batch_id,
        )


def assemble_accidents(records_df: DataFrame, span: int = FULL_SPAN) -> DataFrame:
    """Group deduplicated feed records, at most ``span`` positions apart, into accidents. Deliveries can be any size."""
    first_party_pos = f"IF({IS_FIRST_PARTY}, feed_pos, NULL)"
    parties_df = records_df.select(
        "feed_pos", "delivery_id", "party_seq", "vehicle_code"
    )
    totals_df = (
        with_running_aggregate(
            parties_df,
            "feed_pos",
            "max",
            by=["delivery_id"],
            span=span,
            last_opening=first_party_pos,
        )
        .groupBy(expr(f"coalesce({first_party_pos}, last_opening) AS opening"))
        .agg(
            *build_aggregates(
                party_count="count(1)",
                last_feed_pos="max(feed_pos)",
                vehicle_kinds="count(DISTINCT vehicle_code)",
            )
        )
    )
    first_parties_df = records_df.where(IS_FIRST_PARTY).drop(
        "party_seq", "vehicle_code"
    )
    return first_parties_df.join(
        totals_df.withColumnRenamed("opening", "feed_pos"), "feed_pos"
    )
