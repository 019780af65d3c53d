"""SCD Type 2 history of the party records, so that earlier statistics can be reproduced."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from roadrisk.operators.bitmaps import bitmap_semi_join
from roadrisk.operators.ranking import top_k_per_group
from roadrisk.operators.running import with_running_aggregate
from roadrisk.register.revisions import POSITION_PARTITIONER
from roadrisk.schema import PARTY_FIELD_NAMES, PARTY_RECORD_SCHEMA
from roadrisk.sources.scratch import measure
from roadrisk.sources.upsert_table import UpsertTable

_VERSION_METADATA_SCHEMA = "row_pos bigint, revision_id bigint, valid_from timestamp, valid_to timestamp, is_deleted boolean"


class RegisterHistory:
    """Record versions, each valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means unbounded.

    Deletes are stored as tombstone versions so that late-arriving revisions are ordered correctly. A batch reads only
    the versions of its own positions, and writes only new versions and those whose validity period it shortens.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_VERSION_METADATA_SCHEMA}, {PARTY_RECORD_SCHEMA}"
        self.table = UpsertTable(
            spark,
            path,
            schema,
            keys=["row_pos", "valid_from"],
            blocks=POSITION_PARTITIONER,
        )

    def create(self, party_rows: DataFrame) -> None:
        if self.table.last_version() is not None:
            raise FileExistsError(
                f"There already is a history in {self.table.folder.path}"
            )
        self.table.write_snapshot(
            _with_version_metadata(
                party_rows, "bigint(NULL)", "timestamp(NULL)", "false"
            ),
            version=0,
        )

    def add(self, revisions: DataFrame) -> None:
        """Merge a batch of revisions. If a record has several with the same timestamp, keep the highest revision id."""
        table_version = self._batches()
        existing_df = self.table.read(
            table_version,
            lambda df: bitmap_semi_join(df, revisions, "row_pos"),
            near=revisions,
        )
        incoming_df = _with_version_metadata(
            revisions, "revision_id", "revised_at", "is_deleted"
        )
        combined_df = existing_df.selectExpr("*", "true AS is_stored").union(
            incoming_df.selectExpr("*", "false")
        )
        deduped_df = top_k_per_group(
            combined_df,
            1,
            self.table.keys,
            "revision_id DESC, is_stored DESC",
            rank="place",
        )
        versions = measure(
            deduped_df,
            first="min(unix_micros(valid_from))",
            last="max(unix_micros(valid_from))",
        )

        # Negating timestamps makes the next version a running maximum, which spreads a skewed key across partitions.
        start_micros = (versions.figures["first"] or 0) - 1
        end_micros = versions.figures["last"] or 0
        keyed_df = versions.rows.selectExpr(
            "*", f"-coalesce(unix_micros(valid_from), {start_micros}L) AS countdown"
        )
        with_next_df = with_running_aggregate(
            keyed_df,
            "countdown",
            "max",
            ["row_pos"],
            end_micros - start_micros,
            next="countdown",
        )
        changed_df = with_next_df.where(
            "NOT (is_stored AND unix_micros(valid_to) <=> -next)"
        )
        upserts_df = changed_df.withColumn("valid_to", expr("timestamp_micros(-next)"))
        self.table.write_changes(
            upserts_df.selectExpr(*existing_df.columns), table_version + 1
        )

    def versions(self) -> DataFrame:
        """Return all versions except tombstones, so deletes appear as gaps between validity periods."""
        return (
            self.table.read(self._batches()).where("NOT is_deleted").drop("is_deleted")
        )

    def records_at(self, as_of: datetime) -> DataFrame:
        """Return a snapshot of the register as of the given timestamp."""
        has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
        not_expired = col("valid_to").isNull() | (col("valid_to") > as_of)
        return (
            self.versions()
            .where(has_started & not_expired)
            .selectExpr("row_pos", *PARTY_FIELD_NAMES, "revision_id")
        )

    def _batches(self) -> int:
        table_version = self.table.last_version()
        if table_version is None:
            raise FileNotFoundError(
                f"There is no history in {self.table.folder.path}; create it first"
            )
        return table_version


def _with_version_metadata(
    records: DataFrame, revision_id: str, valid_from: str, is_deleted: str
) -> DataFrame:
    metadata_exprs = (
        f"{revision_id} AS revision_id",
        f"{valid_from} AS valid_from",
        "timestamp(NULL) AS valid_to",
    )
    return records.selectExpr(
        "row_pos", *metadata_exprs, f"{is_deleted} AS is_deleted", *PARTY_FIELD_NAMES
    )
