"""Register jobs that run on a folder of source tables."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadrisk.dataset import Dataset
from roadrisk.functions.measures import build_aggregates
from roadrisk.register import propagation, publication, revisions, tables
from roadrisk.register.history import RegisterHistory
from roadrisk.register.loads import Load
from roadrisk.register.warehouse import Warehouse
from roadrisk.schema import PARTY_FIELD_NAMES
from roadrisk.sources import party_csv
from roadrisk.sources.parquet import write_table
from roadrisk.sources.scratch import new_scratch_path


def read_party_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published files as typed records, each with its file name and record number."""
    accepted_df = party_csv.validate_files(
        spark, Dataset(spark, data_dir).raw_files
    ).accepted
    return accepted_df.selectExpr("file_name", "record_no", *PARTY_FIELD_NAMES)


def validate_party_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the published records that cannot be loaded, and return them with their rejection reasons."""
    rejected_df = party_csv.validate_files(
        spark, Dataset(spark, data_dir).raw_files
    ).rejected
    return write_table(
        rejected_df, new_scratch_path(spark, "validation"), "quarantine"
    ).drop("line_bytes")


def assign_accident_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconstructed accident key of every record."""
    return Dataset(spark, data_dir, with_ids=True).records.select(
        "row_pos", "party_seq", "accident_id"
    )


def clean_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned records with their derived columns."""
    return Dataset(spark, data_dir, with_ids=True).cleaned


def accidents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accident fact table and read it back."""
    return write_table(
        Dataset(spark, data_dir, with_ids=True).accidents,
        new_scratch_path(spark, "tables"),
        "accidents",
    )


def parties_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the party fact table and read it back."""
    return write_table(
        Dataset(spark, data_dir, with_ids=True).parties,
        new_scratch_path(spark, "tables"),
        "parties",
    )


def code_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cause and vehicle dimension tables and return their union."""
    dataset = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "tables")
    causes = write_table(dataset.cause_codes, folder, "cause_codes")
    vehicles = write_table(dataset.vehicle_codes, folder, "vehicle_codes")
    return causes.selectExpr(
        "'cause_codes' AS dimension", "string(code) AS code", "label"
    ).unionByName(
        vehicles.selectExpr("'vehicle_codes' AS dimension", "*"),
        allowMissingColumns=True,
    )


def build_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published files into the four warehouse tables and return accidents with party counts and labels."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "tables"))
    warehouse.build(
        dataset.raw_files,
        cause_codes=dataset.cause_codes,
        vehicle_codes=dataset.vehicle_codes,
    )
    stored_tables = warehouse.open()
    return (
        tables.with_party_count(stored_tables.accidents, stored_tables.parties)
        .transform(tables.with_cause_label, stored_tables.cause_codes)
        .transform(
            tables.with_vehicle_label, stored_tables.vehicle_codes, "first_vehicle_code"
        )
        .selectExpr(
            "accident_id",
            *tables.ACCIDENT_COLUMNS,
            "party_count",
            "cause_label",
            "vehicle_label",
        )
    )


def append_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the register, append the feed in two consecutive loads, and return the stored accidents."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "tables"))
    warehouse.replace(Load.of_register(dataset.records))
    for load in _split_feed_into_loads(dataset, 2):
        warehouse.append(load)
    return tables.with_party_count(
        warehouse.table("accidents"), warehouse.table("parties")
    ).selectExpr(
        "accident_id",
        "source AS source_table",
        "source_pos",
        "date",
        "district",
        "party_count",
    )


def compact_tables(spark: SparkSession, data_dir: str, num_loads: int = 5) -> DataFrame:
    """Load the register, append the feed in several loads, and count accidents by the storage layout columns.

    Before the last load, the tables are compacted and the first load is replayed.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "tables"))
    warehouse.replace(Load.of_register(dataset.records))
    *earlier_loads, last_load = _split_feed_into_loads(dataset, num_loads)
    for load in earlier_loads:
        warehouse.append(load)
    warehouse.compact()
    for load in (*earlier_loads[:1], last_load):
        warehouse.append(load)
    aggregates = build_aggregates(
        accidents="count(1)",
        parties="sum(party_count)",
        first_accident_id="min(accident_id)",
        last_accident_id="max(accident_id)",
    )
    accidents = tables.with_party_count(
        warehouse.table("accidents"), warehouse.table("parties")
    )
    return accidents.groupBy("year", "month", "district", "severity").agg(*aggregates)


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the register, upsert all revisions into it and read it back."""
    dataset = Dataset(spark, data_dir)
    register = revisions.StoredRegister(spark, new_scratch_path(spark, "register"))
    register.create(dataset.records)
    register.apply(dataset.source("party_revisions"))
    return register.records()


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the revisions change each month's published statistics."""
    dataset = Dataset(spark, data_dir)
    return revisions.compute_monthly_restatements(
        dataset.records, dataset.source("party_revisions")
    )


def propagate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the register and its tables, propagate all revisions to them, and map old accident ids to new ones."""
    dataset = Dataset(spark, data_dir)
    register = revisions.StoredRegister(spark, new_scratch_path(spark, "register"))
    warehouse = Warehouse(spark, new_scratch_path(spark, "tables"))
    register.create(dataset.records)
    warehouse.replace(Load.of_register(dataset.records))
    register.apply(dataset.source("party_revisions"))
    return propagation.propagate_revisions(register, warehouse)


def register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each record with its validity period, and read them back."""
    dataset = Dataset(spark, data_dir)
    history = RegisterHistory(spark, new_scratch_path(spark, "history"))
    history.create(dataset.records)
    history.add(dataset.source("party_revisions"))
    return history.versions()


def republish_party_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the register as party files, reload them, quarantine rejected records and return the accepted ones."""
    published = publication.Publication(spark, new_scratch_path(spark, "publication"))
    published.write(Dataset(spark, data_dir).records)
    validated = published.load()
    write_table(validated.rejected, new_scratch_path(spark, "validation"), "quarantine")
    return publication.with_global_record_numbers(validated)


def _split_feed_into_loads(dataset: Dataset, num_loads: int) -> list[Load]:
    """Split the feed into consecutive loads of roughly equal size."""
    feed = dataset.source("party_feed")
    quantiles = ", ".join(str(i / num_loads) for i in range(1, num_loads))
    bounds = feed.selectExpr(
        f"approx_percentile(feed_pos, array({quantiles}), 100)"
    ).first()[0] or [0] * (num_loads - 1)
    position = col("feed_pos")
    bound_conditions = [lit(True), *(position > bound for bound in bounds), lit(False)]
    return [
        Load.of_feed(feed.where(after_start & ~after_end))
        for after_start, after_end in pairwise(bound_conditions)
    ]
