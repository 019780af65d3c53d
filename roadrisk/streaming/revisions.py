"""Streaming job that applies revisions to the stored register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roadrisk.functions.classes import IS_FIRST_PARTY, fatal_flag
from roadrisk.functions.measures import build_aggregates, total
from roadrisk.register.revisions import StoredRegister
from roadrisk.sources.upsert_table import UpsertTable
from roadrisk.streaming.job import StreamJob

# Maps each district metric to the SQL expression for one accident's contribution.
_METRIC_EXPRS = {
    "accidents": "1",
    "fatal_accidents": "is_fatal",
    "deaths_24h": "deaths_24h",
    "deaths_2_30d": "deaths_2_30d",
    "injuries": "injuries",
}


class ApplyRevisionsJob(StreamJob):
    """Merges each micro-batch into a register and maintains its district totals incrementally.

    Totals are computed in full once, then updated for each register version by subtracting removed rows and adding
    new ones. If the job stops between writing the register and the totals, the next micro-batch catches up.
    """

    source_table = "party_revisions"

    def __init__(self, spark: SparkSession, path: str, register: StoredRegister):
        super().__init__(spark, path)
        self.register = register
        schema = ", ".join(
            ["district string", *(f"{name} bigint" for name in _METRIC_EXPRS)]
        )
        self.districts = UpsertTable(
            spark, f"{path}/districts", schema, keys=["district"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.merge_batch)

    def result(self) -> DataFrame:
        return self.districts.read()

    def catch_up(self, landing_path: str, **options) -> None:
        super().catch_up(landing_path, **options)
        self.update_totals()

    def merge_batch(self, revisions_df: DataFrame, _batch_id: int) -> None:
        self.register.apply(revisions_df)
        self.update_totals()

    def update_totals(self) -> None:
        """Update the stored totals to the register's current version."""
        register_version = self.register.version
        totals_version = self.districts.last_version()
        if totals_version is None:
            self._store(
                _compute_signed_metrics(self.register.records(register_version), +1),
                register_version,
            )
            return
        for version in range(totals_version + 1, register_version + 1):
            removed_df, added_df = self.register.changed_by(version)
            deltas_df = _compute_signed_metrics(removed_df, -1).union(
                _compute_signed_metrics(added_df, +1)
            )
            self._store(self.districts.read().union(deltas_df), version)

    def _store(self, metrics_df: DataFrame, version: int) -> None:
        totals_df = metrics_df.groupBy("district").agg(
            *build_aggregates(**{name: total(name) for name in _METRIC_EXPRS})
        )
        self.districts.write_snapshot(totals_df.where("accidents > 0"), version)


def _compute_signed_metrics(records_df: DataFrame, sign: int) -> DataFrame:
    accidents_df = records_df.where(IS_FIRST_PARTY).withColumn("is_fatal", fatal_flag())
    return accidents_df.selectExpr(
        "district",
        *(f"{sign}L * {expr} AS {name}" for name, expr in _METRIC_EXPRS.items()),
    )
