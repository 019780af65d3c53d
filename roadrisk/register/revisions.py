"""Revisions to the register: delayed deaths, corrections, deletions and late-arriving records.

Each revision contains the full record. For each ``row_pos``, the latest ``revised_at`` wins, with ties broken by the
highest ``revision_id``. Applying revisions is therefore idempotent and independent of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions.classes import IS_FIRST_PARTY
from roadrisk.functions.dates import gregorian_year
from roadrisk.functions.measures import build_aggregates
from roadrisk.operators.bitmaps import bitmap_semi_join
from roadrisk.operators.ranking import top_k_per_group
from roadrisk.schema import PARTY_FIELD_NAMES, SOURCE_SCHEMAS
from roadrisk.sources.key_blocks import KeyRangePartitioner
from roadrisk.sources.scratch import checkpoint
from roadrisk.sources.upsert_table import UpsertTable

# About four million records, or roughly 100 MB, per partition.
POSITION_PARTITIONER = KeyRangePartitioner("row_pos", 22)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each ``row_pos``."""
    return top_k_per_group(
        revisions, 1, ["row_pos"], "revised_at DESC, revision_id DESC", rank="_age"
    ).drop("_age")


class StoredRegister:
    """A versioned table of party records, updated by batches of revisions.

    Each record stores its latest revision, and deleted records remain as tombstones, so a stale revision cannot
    overwrite a newer one. A batch reads only the affected key ranges and writes only changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        blocks: KeyRangePartitioner = POSITION_PARTITIONER,
    ):
        self.table = UpsertTable(
            spark,
            path,
            SOURCE_SCHEMAS["party_revisions"],
            keys=["row_pos"],
            blocks=blocks,
        )

    @property
    def version(self) -> int:
        """The number of batches applied."""
        version = self.table.last_version()
        if version is None:
            raise FileNotFoundError(
                f"There is no register in {self.table.folder.path}; create it first"
            )
        return version

    def create(self, party_rows: DataFrame) -> None:
        if self.table.last_version() is not None:
            raise FileExistsError(
                f"There already is a register in {self.table.folder.path}"
            )
        metadata_exprs = (
            "bigint(NULL) AS revision_id",
            "row_pos",
            "timestamp(NULL) AS revised_at",
            "false AS is_deleted",
        )
        self.table.write_snapshot(
            party_rows.selectExpr(*metadata_exprs, *PARTY_FIELD_NAMES), version=0
        )

    def apply(self, revisions: DataFrame) -> None:
        """Upsert a batch of revisions, ignoring any that are no newer than the stored revision."""
        version = self.version
        stored_revisions = self.table.read(
            version, lambda df: df.where("revision_id IS NOT NULL"), near=revisions
        )
        is_stale = F.expr(
            "offered.row_pos = held.row_pos "
            "AND (offered.revised_at, offered.revision_id) <= (held.revised_at, held.revision_id)"
        )
        changes = (
            get_latest_revisions(revisions)
            .alias("offered")
            .join(stored_revisions.alias("held"), is_stale, "left_anti")
        )
        self.table.write_changes(changes, version + 1)

    def records(self, as_of: int | None = None) -> DataFrame:
        """Return the active records, each with the ``revision_id`` that last changed it, if any."""
        return _get_active_records(
            self.table.read(self.version if as_of is None else as_of)
        )

    def changed_by(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of the records changed by one batch, excluding tombstones."""
        return self._exchanged(version - 1, self.table.changes(version))

    def changed_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of the net changes since ``version``, excluding tombstones."""
        previous, current = (
            self.table.read(
                as_of, select=lambda df: df.where("revision_id IS NOT NULL")
            )
            for as_of in (version, self.version)
        )
        return self._exchanged(
            version, checkpoint(current.join(previous, "revision_id", "left_anti"))
        )

    def _exchanged(
        self, version: int, changes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        before_images = self.table.read(
            version, lambda df: bitmap_semi_join(df, changes, "row_pos"), near=changes
        )
        return _get_active_records(before_images), _get_active_records(changes)


def _get_active_records(df: DataFrame) -> DataFrame:
    return df.where("NOT is_deleted").selectExpr(
        "row_pos", *PARTY_FIELD_NAMES, "revision_id"
    )


def compute_monthly_restatements(
    party_rows: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Compute monthly accidents, 30-day deaths and injuries before and after the revisions.

    The register is scanned once: an original record also counts in the "after" totals if its position has no revision.
    """
    latest_revisions = get_latest_revisions(revisions)
    columns = ("roc_year", "month", "deaths_24h", "deaths_2_30d", "injuries")
    original = (
        party_rows.where(IS_FIRST_PARTY)
        .join(
            revisions.selectExpr("row_pos", "true AS is_revised").distinct(),
            "row_pos",
            "left",
        )
        .selectExpr(
            *columns, "true AS counts_before", "is_revised IS NULL AS counts_after"
        )
    )
    revised = latest_revisions.where(f"NOT is_deleted AND {IS_FIRST_PARTY}").selectExpr(
        *columns, "false", "true"
    )
    metric_exprs = {
        "accidents": "1",
        "deaths": "coalesce(bigint(deaths_24h), 0) + coalesce(deaths_2_30d, 0)",
        "injuries": "coalesce(injuries, 0)",
    }
    agg_exprs = {
        f"{name}_{suffix}": f"sum(IF(counts_{suffix}, {expr}, 0))"
        for name, expr in metric_exprs.items()
        for suffix in ("before", "after")
    }
    return (
        original.union(revised)
        .groupBy(gregorian_year().alias("year"), "month")
        .agg(*build_aggregates(**agg_exprs))
        .selectExpr(
            "*",
            " OR ".join(f"{name}_before != {name}_after" for name in metric_exprs)
            + " AS is_changed",
        )
        .orderBy("year", "month")
    )
