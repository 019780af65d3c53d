"""Spreadsheet-compatible CSV exports: UTF-8 with a byte-order mark (BOM), and nulls as empty fields."""

from pyspark.sql import DataFrame

from roadrisk.operators.ranking import sort_report, with_record_numbers
from roadrisk.schema import Field
from roadrisk.sources.files import Folder

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class ExportSpec:
    """An export's name and schema: the column name, type and published header of each field."""

    def __init__(self, name: str, *fields: Field):
        self.name = name
        self.fields = fields
        self.columns = [field.name for field in fields]

    def file_name(self, folder: Folder) -> str:
        return folder.storable(f"{self.name}.csv")

    def exists(self, folder: Folder) -> bool:
        return folder.exists(self.file_name(folder))

    def write(self, report_df: DataFrame, folder: Folder) -> None:
        """Write a small sorted DataFrame to a single file, replacing any existing file only after the write completes."""
        with folder.staging() as staging:
            self._write_csv(
                sort_report(with_record_numbers(report_df), "record_no"),
                folder / staging,
            )
            (part_file,) = folder.glob(f"{staging}/part-*")
            folder.move(part_file, folder / self.file_name(folder))

    def write_parts(self, df: DataFrame, folder: Folder) -> None:
        """Write a sorted DataFrame of any size as a folder of part files ordered by name, each with a BOM and header."""
        self._write_csv(df, folder / self.file_name(folder))

    def read(self, folder: Folder) -> DataFrame:
        """Read the export using its internal column names. Empty fields are read as null."""
        return self._read_csv(
            folder,
            ", ".join(f"{field.name} {field.type}" for field in self.fields),
            header=True,
        )

    def read_cells(self, folder: Folder) -> DataFrame:
        """Read a single-file export as strings, adding a ``record_no`` that starts at 0 for the header row."""
        cells_df = self._read_csv(
            folder,
            ", ".join(f"{column} string" for column in self.columns),
            header=False,
        )
        return cells_df.selectExpr(
            "*", "int(monotonically_increasing_id()) AS record_no"
        )

    def _write_csv(self, df: DataFrame, path: str) -> None:
        first_header, *other_headers = (field.header for field in self.fields)
        # Spark has no charset that writes a UTF-8 BOM, so prepend it to the first column name.
        export_df = df.selectExpr(*self.columns).toDF(
            BYTE_ORDER_MARK + first_header, *other_headers
        )
        export_df.write.mode("overwrite").options(
            header=True, emptyValue="", **_CSV_OPTIONS
        ).csv(path)

    def _read_csv(self, folder: Folder, schema: str, header: bool) -> DataFrame:
        if not self.exists(folder):
            raise FileNotFoundError(
                f"{self.name} has not been exported to {folder.path} yet"
            )
        reader = folder.spark.read.schema(schema).options(
            header=header, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
        )
        return reader.csv(folder / self.file_name(folder))
