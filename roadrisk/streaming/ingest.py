"""Incrementally ingest published CSV files from a landing folder into the warehouse."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roadrisk.register import code_lists
from roadrisk.register.loads import Load
from roadrisk.register.tables import PARTY_COLUMNS
from roadrisk.register.warehouse import Warehouse
from roadrisk.sources import party_csv
from roadrisk.sources.scratch import temporary_folder
from roadrisk.streaming.job import StreamJob

_DIMENSIONS = {
    "cause_codes": code_lists.official_causes,
    "vehicle_codes": code_lists.official_vehicles,
}


class IngestCsvJob(StreamJob):
    """Appends each new file to a warehouse, quarantining rejected records and continuing the accident id sequence.

    Files must arrive in name order. The stream is only used to discover new paths; each path's source file is loaded
    in full, in name order. The warehouse skips records that it already contains, which handles both replayed batches
    and files loaded by an earlier full build. Missing dimension tables are populated from the official code lists.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        warehouse: Warehouse,
        multiline: bool = False,
    ):
        super().__init__(spark, path)
        self.warehouse = warehouse
        self.multiline = multiline
        self._max_files = self._max_bytes = math.inf

    def arrivals(self, landing_path: str, **options: str) -> DataFrame:
        """Stream new file paths. The per-trigger limits apply per load instead, as Spark batches by modification time."""
        options = {name.lower(): value for name, value in options.items()}
        self._max_files = float(options.pop("maxfilespertrigger", math.inf))
        self._max_bytes = float(options.pop("maxbytespertrigger", math.inf))
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return self.spark.readStream.load(
            landing_path, "binaryFile", schema, **options
        ).select("path", "length")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.load_batch)

    def result(self) -> DataFrame:
        """Return the stored parties with their source file name and record number."""
        parties_df = self.warehouse.table("parties")
        return parties_df.selectExpr(
            "source AS file_name",
            "source_pos AS record_no",
            "accident_id",
            *PARTY_COLUMNS
        )

    def load_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        for paths in self._loads(batch_df.collect()):
            missing_dims = {
                name: _DIMENSIONS[name](self.spark)
                for name in _DIMENSIONS.keys() - self.warehouse.table_names
            }
            with temporary_folder(self.spark) as work_folder:
                validated = party_csv.validate_files(
                    self.spark, paths, work_folder=work_folder, multiline=self.multiline
                )
                self.warehouse.append(Load.of_files(validated), **missing_dims)

    def _loads(self, new_files: Iterable[tuple[str, int]]) -> Iterator[list[str]]:
        """Yield source file paths in name order, grouped by the file and byte limits, with at least one file per group."""
        file_sizes = Counter()
        for path, size in new_files:
            file_sizes[party_csv.resolve_source_file(path)] += size
        paths, total_bytes, prev_name = [], 0, None
        for (name, path), size in sorted(file_sizes.items()):
            # Keep files with duplicate names in the same load, so that the loader rejects them.
            if (
                paths
                and name != prev_name
                and (
                    len(paths) >= self._max_files
                    or total_bytes + size > self._max_bytes
                )
            ):
                yield paths
                paths, total_bytes = [], 0
            paths.append(path)
            total_bytes, prev_name = total_bytes + size, name
        if paths:
            yield paths
