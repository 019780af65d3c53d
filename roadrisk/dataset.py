"""Access to the data model, derived on demand from a directory of source tables or read from a warehouse."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadrisk.models.frame import join_first_parties
from roadrisk.register import cleaning, tables
from roadrisk.register.warehouse import Warehouse
from roadrisk.schema import SOURCE_SCHEMAS
from roadrisk.sources.files import Folder
from roadrisk.sources.party_csv import restore_files
from roadrisk.sources.scratch import new_scratch_path

Source = str | Warehouse


class Dataset:
    """Lazy loader for a directory of the Parquet tables in ``schema.SOURCE_SCHEMAS``. Only queried tables must exist.

    Rebuilding the accident key requires a scan of the register, and most aggregates do not need it, so derived tables
    include ``accident_id`` only if ``with_ids`` is set. If ``folder`` is a warehouse, the four tables are read
    directly from it instead of being recomputed.
    """

    def __init__(self, spark: SparkSession, folder: Source, with_ids: bool = False):
        self.spark = spark
        self.folder = folder
        self.is_stored = isinstance(folder, Warehouse)
        self._keys = ("accident_id",) if with_ids else ()

    def source(self, name: str) -> DataFrame:
        if self.is_stored:
            raise ValueError(
                f"This job reads the source table {name}, which a warehouse does not hold"
            )
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def raw_files(self) -> str:
        """Path to a scratch directory containing the published CSV files, restored from the ``csv_lines`` table."""
        folder = Folder(self.spark, new_scratch_path(self.spark, "raw"))
        restore_files(self.source("csv_lines"), folder)
        return folder.path

    @cached_property
    def records(self) -> DataFrame:
        """Raw party records from the register."""
        records = self.source("party_rows")
        return cleaning.assign_accident_id(records) if self._keys else records

    @cached_property
    def cleaned(self) -> DataFrame:
        return cleaning.clean_parties(self.records)

    @cached_property
    def first_parties(self) -> DataFrame:
        """Accidents with their first party's attributes."""
        if self.is_stored:
            return join_first_parties(self.accidents, self.parties)
        return cleaning.first_parties(self.cleaned)

    @cached_property
    def accidents(self) -> DataFrame:
        return (
            self.folder.table("accidents")
            if self.is_stored
            else tables.accidents_table(self.cleaned, self._keys)
        )

    @cached_property
    def searchable(self) -> DataFrame:
        """Accidents for filtering. When derived from source, they keep ``severity_code`` for predicate pushdown."""
        if self.is_stored:
            return self.accidents
        return tables.accidents_table(self.cleaned, [*self._keys, "severity_code"])

    @cached_property
    def parties(self) -> DataFrame:
        return (
            self.folder.table("parties")
            if self.is_stored
            else tables.parties_table(self.cleaned, self._keys)
        )

    @cached_property
    def cause_codes(self) -> DataFrame:
        if self.is_stored:
            return self.folder.table("cause_codes")
        return tables.build_cause_dimension(self.source("cause_labels"))

    @cached_property
    def vehicle_codes(self) -> DataFrame:
        if self.is_stored:
            return self.folder.table("vehicle_codes")
        return tables.build_vehicle_dimension(self.source("vehicle_labels"))

    @property
    def tables(self) -> tables.Tables:
        return tables.Tables(
            self.accidents, self.parties, self.cause_codes, self.vehicle_codes
        )
