"""Publish the register as party CSV files in code page 950, and read them back."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators.ranking import count_by
from roadrisk.schema import PARTY_FIELD_NAMES, PARTY_FIELDS
from roadrisk.sources.csv_batches import ENCODING, format_lines
from roadrisk.sources.files import Folder
from roadrisk.sources.party_csv import ValidatedRecords, validate_files
from roadrisk.sources.scratch import measure

CURRENT_EDITION_FILE = "edition.json"


class Publication:
    """A folder of editions. A new edition atomically replaces the current one once all its files are written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @property
    def files(self) -> Folder:
        """The folder with the files of the current edition."""
        edition = self.folder.read_json(CURRENT_EDITION_FILE)
        if edition is None:
            raise FileNotFoundError(f"Nothing has been published in {self.folder.path}")
        return Folder(self.spark, self.folder / edition)

    def write(self, party_rows: DataFrame) -> None:
        """Write the raw records in ``row_pos`` order to sequentially numbered CSV files, each with a header."""
        edition = f"edition-{uuid.uuid4().hex}"
        edition_dir = Folder(self.spark, self.folder / edition)
        partitioned_df = party_rows.repartitionByRange("row_pos")
        sorted_df = partitioned_df.sortWithinPartitions("row_pos").selectExpr(
            *PARTY_FIELD_NAMES
        )
        sorted_df.mapInArrow(_format_csv_batches, "text binary").selectExpr(
            "string(text)"
        ).write.text(edition_dir.path, lineSep="\r\n")
        for file_no, part_file in enumerate(
            sorted(edition_dir.glob("part-*"), key=lambda name: (len(name), name)), 1
        ):
            edition_dir.move(part_file, edition_dir / f"parties-{file_no:08d}.csv")
        self.folder.write_json(CURRENT_EDITION_FILE, edition)

    def load(self) -> ValidatedRecords:
        """Parse and validate the current edition, allowing multiline quoted fields."""
        return validate_files(self.spark, self.files.path, multiline=True)


def with_global_record_numbers(validated: ValidatedRecords) -> DataFrame:
    """Return the accepted records with a ``record_no`` that continues across files and also counts rejected records."""
    offset_expr = "sum(records) OVER (ORDER BY file_name ROWS UNBOUNDED PRECEDING) - records AS earlier"
    file_offsets = measure(
        count_by(validated.rows, "file_name", into="records").selectExpr(
            "file_name", offset_expr
        )
    )
    joined_df = validated.accepted.join(file_offsets.for_join(), "file_name")
    return joined_df.selectExpr("earlier + record_no AS record_no", *PARTY_FIELD_NAMES)


def _format_csv_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {"text": [",".join(field.header for field in PARTY_FIELDS).encode(ENCODING)]}
    )
    for batch in batches:
        yield pa.record_batch({"text": [format_lines(batch)]})
