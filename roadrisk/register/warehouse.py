"""Parquet warehouse: full and incremental loads of party records, and table access for queries."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from roadrisk.register.cleaning import clean_parties
from roadrisk.register.loads import REGISTER_CHANNEL, Load, SourcePosition
from roadrisk.register.tables import Tables, accidents_table, parties_table
from roadrisk.session import run_concurrently
from roadrisk.sources.files import Folder
from roadrisk.sources.party_csv import validate_files
from roadrisk.sources.scratch import temporary_folder

log = logging.getLogger(__name__)

MANIFEST_FILE = "manifest.json"

# When a table exceeds this many folders, an append compacts the most recent ones.
MAX_FOLDERS = 8


class TableLayout(NamedTuple):
    """A table's partition columns, and the sort order across and within each partition's files."""

    partitions: tuple[str, ...]
    order: tuple[str, ...]


TABLE_LAYOUTS = {
    "accidents": TableLayout(
        ("year", "month"), ("district", "severity", "accident_id")
    ),
    "parties": TableLayout((), ("accident_id", "source_pos")),
    "quarantine": TableLayout((), SourcePosition._fields),
}


class TablesNotBuiltError(FileNotFoundError):
    """Raised when a table is read before any load has committed it."""


class OutOfOrderLoadError(ValueError):
    """Raised when new records precede stored ones, so appending them would change existing ids."""


@dataclass
class _Manifest:
    accidents: int = 0
    # High-water mark per channel: the source position of the last record loaded.
    last_loaded: dict[str, SourcePosition] = field(default_factory=dict)
    # Schemas and data folders, keyed by table name.
    schemas: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    # Number of revision batches applied to the register when its records were loaded.
    register_version: int = 0


class Warehouse:
    """Parquet tables under one root folder. Supports a single writer at a time.

    Each load writes to its own folder, then commits by replacing a small manifest that lists each table's folders.
    Readers therefore never see a partial load, and a failed rebuild leaves the previous tables intact. Every folder
    uses the table's layout, so filters on month, district, severity or accident id benefit from data skipping.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def table(self, name: str) -> DataFrame:
        """Read one of the four fact and dimension tables, or ``quarantine``."""
        return self._open(self._manifest(), name)

    def open(self) -> Tables:
        manifest = self._manifest()
        return Tables(*(self._open(manifest, name) for name in Tables._fields))

    @property
    def table_names(self) -> set[str]:
        return set(self._manifest().folders)

    @property
    def register_version(self) -> int:
        return self._manifest().register_version

    def build(
        self,
        raw_files: str,
        strict: bool = False,
        multiline: bool = False,
        **dimensions: DataFrame,
    ) -> None:
        """Start over from raw party files. Unreadable records go to the quarantine or, if ``strict``, are an error."""
        with temporary_folder(self.spark) as staging_folder:
            validated = validate_files(
                self.spark, raw_files, strict, staging_folder, multiline
            )
            self.replace(Load.of_files(validated), **dimensions)

    def replace(self, load: Load, **dimensions: DataFrame) -> None:
        """Rebuild the tables from ``load`` and the given ``cause_codes`` and ``vehicle_codes``."""
        self._store(_Manifest(), load, dimensions)

    def append(self, load: Load, **dimensions: DataFrame) -> None:
        """Append the records of ``load`` after the last stored record, skipping those already loaded.

        Accident ids continue in sequence, so leading records without a first party are assigned to the last stored
        accident. Dimensions, if given, replace the stored ones.
        """
        manifest = self._manifest()
        self._store(manifest, load, dimensions)
        to_compact = {
            name: folders
            for name, folders in manifest.folders.items()
            if len(folders) > MAX_FOLDERS
        }
        self._merge(
            manifest,
            {
                name: self._folders_to_keep(folders)
                for name, folders in to_compact.items()
            },
        )

    def restate(
        self, records: DataFrame, register_version: int, **tables: DataFrame
    ) -> None:
        """Rebuild the fact tables from a revised register and write any extra ``tables`` in the same commit."""
        manifest = self._manifest()
        if other_channels := sorted(manifest.last_loaded.keys() - {REGISTER_CHANNEL}):
            raise ValueError(
                f"The tables also hold records of {', '.join(other_channels)}, which the register lacks"
            )
        dimensions = {
            name: folders
            for name, folders in manifest.folders.items()
            if name not in TABLE_LAYOUTS
        }
        new_manifest = _Manifest(
            schemas=manifest.schemas,
            folders=dimensions,
            register_version=register_version,
        )
        self._store(new_manifest, Load.of_register(records), tables)

    def compact(self) -> None:
        """Compact each table's load folders into one, so the file count depends only on data volume."""
        manifest = self._manifest()
        self._merge(
            manifest,
            {name: 0 for name, folders in manifest.folders.items() if len(folders) > 1},
        )

    def superseded_folders(self) -> list[str]:
        """List folders of replaced, compacted or uncommitted loads, safe to delete once no job is using them."""
        in_use = {
            folder
            for folders in self._manifest().folders.values()
            for folder in folders
        }
        return [
            self.folder / folder
            for folder in self.folder.glob("*/load=*")
            if folder not in in_use
        ]

    def _manifest(self) -> _Manifest:
        manifest = _Manifest(**self.folder.read_json(MANIFEST_FILE) or {})
        manifest.last_loaded = {
            channel: SourcePosition(*pos)
            for channel, pos in manifest.last_loaded.items()
        }
        return manifest

    def _open(
        self, manifest: _Manifest, name: str, folder_offset: int = 0
    ) -> DataFrame:
        if name not in manifest.folders:
            raise TablesNotBuiltError(
                f"There is no table {name} in {self.folder.path}; run the db step first"
            )
        schema = StructType.fromJson(manifest.schemas[name])
        paths = (
            self.folder / folder for folder in manifest.folders[name][folder_offset:]
        )
        reader = self.spark.read.schema(
            StructType(schema.fields[:]).add("load", "string")
        )
        return (
            reader.option("basePath", self.folder / name)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )

    def _store(
        self, manifest: _Manifest, load: Load, dimensions: Mapping[str, DataFrame]
    ) -> None:
        records, extent = load.numbered()
        high_water_mark = manifest.last_loaded.get(load.channel)
        if extent and high_water_mark and extent.first <= high_water_mark:
            self._require_stored(
                manifest, load.where(~high_water_mark.has_passed()), extent.first
            )
            load = load.where(high_water_mark.has_passed())
            records, extent = load.numbered()

        # An empty load adds no files, unless it is the initial load and must create the tables.
        should_write_facts = extent or "parties" not in manifest.folders
        facts = (
            _build_fact_tables(records, load.quarantine, manifest.accidents)
            if should_write_facts
            else {}
        )
        if extent:
            manifest.accidents += extent.accidents
            manifest.last_loaded[load.channel] = extent.last
        manifest.folders |= {name: [] for name in dimensions}
        self._commit(manifest, {**facts, **dimensions})
        log.info(
            "The tables in %s now hold %d accidents",
            self.folder.path,
            manifest.accidents,
        )

    def _require_stored(
        self, manifest: _Manifest, replayed_load: Load, start_position: SourcePosition
    ) -> None:
        missing = replayed_load.rows.select(*SourcePosition._fields)
        for name in manifest.folders.keys() & {"parties", "quarantine"}:
            stored = self._open(manifest, name).where(start_position.is_reached())
            missing = missing.join(stored, list(SourcePosition._fields), "left_anti")
        if late_row := missing.first():
            raise OutOfOrderLoadError(
                f"Record {late_row.source_pos} of {late_row.source} belongs before records that are already stored; "
                "rebuild the tables to include it"
            )

    def _folders_to_keep(self, folders: list[str]) -> int:
        """Return the number of leading folders to exclude from compaction.

        Skipping those larger than all later folders combined limits write amplification.
        """
        sizes = [self.folder.size(folder) for folder in folders]
        candidate_offsets = (
            index
            for index in range(MAX_FOLDERS)
            if sizes[index] <= sum(sizes[index + 1 :])
        )
        return next(candidate_offsets, MAX_FOLDERS - 1)

    def _merge(self, manifest: _Manifest, folder_offsets: Mapping[str, int]) -> None:
        merged = {
            name: self._open(manifest, name, offset)
            for name, offset in folder_offsets.items()
        }
        manifest.folders |= {
            name: manifest.folders[name][:offset]
            for name, offset in folder_offsets.items()
        }
        if merged:
            self._commit(manifest, merged)

    def _commit(self, manifest: _Manifest, new_data: Mapping[str, DataFrame]) -> None:
        """Write a new folder for each table, then commit by writing the manifest."""
        load_id, write_tasks = uuid.uuid4().hex, []
        for name, rows in new_data.items():
            folder = f"{name}/load={load_id}"
            manifest.folders[name] = [*manifest.folders.get(name, []), folder]
            manifest.schemas[name] = rows.schema.jsonValue()
            write_tasks.append(
                partial(_write, rows, TABLE_LAYOUTS.get(name), self.folder / folder)
            )
        run_concurrently(self.spark, write_tasks)
        self.folder.write_json(MANIFEST_FILE, asdict(manifest))


def _write(rows: DataFrame, layout: TableLayout | None, path: str) -> None:
    if layout is None:
        rows.write.parquet(path)
    else:
        order = [*layout.partitions, *layout.order]
        rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(
            *layout.partitions
        ).parquet(path)


def _build_fact_tables(
    records: DataFrame, quarantine: DataFrame | None, id_offset: int
) -> dict[str, DataFrame]:
    cleaned = clean_parties(
        records.withColumn("accident_id", expr(f"accident_id + {id_offset}"))
    )
    keys = ["accident_id", *SourcePosition._fields]
    facts = {
        "accidents": accidents_table(cleaned, keys),
        "parties": parties_table(cleaned, keys),
    }
    return facts if quarantine is None else facts | {"quarantine": quarantine}
