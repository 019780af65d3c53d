"""Reader for the published party files: CP950-encoded CSV with CRLF or LF line endings and a header per file.

Files are ordered by name. A source file is either a plain file or, as written by ``restore_files``, a
``file_name=<name>`` folder of part files that are also ordered by name. Large files are read in parallel splits.
"""

import codecs
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from roadrisk.functions.classes import IS_FIRST_PARTY
from roadrisk.functions.measures import build_aggregates
from roadrisk.schema import PARTY_RECORD_SCHEMA
from roadrisk.session import settings
from roadrisk.sources.csv_batches import merge_multiline_records, parse_lines
from roadrisk.sources.files import Folder
from roadrisk.sources.parquet import write_table
from roadrisk.sources.scratch import ObservedCheckpoint, measure, new_scratch_path

_FILE_PARTITION_PREFIX = "file_name="
# The partition value that Spark writes for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SCAN_PARALLELISM_KEY = "spark.sql.files.minPartitionNum"
_ONE_TASK_PER_FILE_SETTINGS = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), "1t"
)
_BOM_SQL_LITERAL = f"X'{codecs.BOM_UTF8.hex()}'"
_PARSED_SCHEMA = (
    "file_name string, record_no bigint, split_no int, opened_in_task bigint, line_bytes binary, reason string, "
    + PARTY_RECORD_SCHEMA
)


class RejectedRecordsError(ValueError):
    """Raised when a strict load encounters invalid records."""


class ValidatedRecords(NamedTuple):
    """All records from a set of files, parsed once and marked as accepted or rejected.

    ``record_no`` is the 1-based position within a file, including rejected records. ``split_no`` and
    ``opened_in_task`` are used by ``with_accident_ids``.
    """

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.where("reason IS NULL").drop("reason", "line_bytes")

    @property
    def rejected(self) -> DataFrame:
        """The records to quarantine, with their original bytes and the first matching rejection reason.

        ``header``: the file's header cannot be decoded or is missing a column. ``encoding``: the bytes are not valid
        CP950. ``shape``: too many fields or an unclosed quote. ``number``: a numeric field is not a plain decimal, or
        does not fit its integer type. ``date``: year, month and day are all present but are not a valid date.
        """
        return self.rows.where("reason IS NOT NULL").selectExpr(
            "file_name", "record_no", "reason", "line_bytes"
        )

    def require_all_accepted(self) -> None:
        aggregates = build_aggregates(
            records="count(1)", first="min(struct(file_name, record_no))"
        )
        errors = [
            f"{count} for {reason}, starting at record {first.record_no} of {first.file_name}"
            for reason, count, first in sorted(
                self.rejected.groupBy("reason").agg(*aggregates).collect()
            )
        ]
        if errors:
            raise RejectedRecordsError("Rejected records: " + "; ".join(errors))


def validate_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    strict: bool = False,
    work_folder: str | None = None,
    multiline: bool = False,
) -> ValidatedRecords:
    """Parse and validate the files or folders at ``paths``. With ``strict``, raise if any record is rejected.

    The parsed records are written to ``work_folder`` (a new scratch folder by default) and are only readable while it
    exists. ``multiline`` allows quoted fields to span lines. Record boundaries then cannot be detected mid-file, so
    each plain file or part file is read by a single task.
    """
    paths = [paths] if isinstance(paths, str) else paths
    reader = spark.read.options(recursiveFileLookup=True, lineSep="\n")
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    text_df = reader.text(escaped_paths) if Folder(spark, paths[0]).exists() else None
    if text_df is None or not text_df.inputFiles():
        raise FileNotFoundError(f"No raw party files at {', '.join(paths)}")
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size",
        "_metadata.file_block_start AS split_start",
        "binary(value) AS raw",
    )
    # The files are scanned twice. Pin the parallelism so both scans get the same splits even if the cluster resizes.
    scan_conf = {
        _SCAN_PARALLELISM_KEY: spark.conf.get(_SCAN_PARALLELISM_KEY, None)
        or str(spark.sparkContext.defaultParallelism)
    }
    if multiline:
        lines_df = lines_df.mapInArrow(_merge_multiline_batches, lines_df.schema)
        scan_conf = _ONE_TASK_PER_FILE_SETTINGS
    with settings(spark, scan_conf):
        records_df, headers = _number(lines_df)
        parsed_df = records_df.mapInArrow(
            partial(_parse_batches, headers), _PARSED_SCHEMA
        )
        validated = ValidatedRecords(
            write_table(
                parsed_df, work_folder or new_scratch_path(spark, "csv"), "records"
            )
        )
    if strict:
        validated.require_all_accepted()
    return validated


def resolve_source_file(path: str) -> tuple[str, str]:
    """Return the name and path of the source file for a plain file or part file."""
    folder, _, name = path.rpartition("/")
    folder_name = folder.rpartition("/")[2]
    if folder_name.startswith(_FILE_PARTITION_PREFIX):
        return (
            unquote(
                folder_name.removeprefix(_FILE_PARTITION_PREFIX).removesuffix(
                    _HIVE_DEFAULT_PARTITION
                )
            ),
            folder,
        )
    return name, path


def restore_files(archive_df: DataFrame, folder: Folder) -> list[str]:
    """Restore an archive of raw lines (``line_id``, ``file_name``, ``line_bytes``) to files in a new folder.

    Each file is split into ordered part files, so no single task has to write an entire file. Returns the new
    partition folders, sorted by source file name.
    """
    (
        archive_df.repartitionByRange("file_name", "line_id")
        .sortWithinPartitions("file_name", "line_id")
        .selectExpr("file_name", "string(line_bytes) AS value")
        .write.partitionBy("file_name")
        .text(folder.path, lineSep="\r\n")
    )
    return sorted(
        folder.glob(f"{_FILE_PARTITION_PREFIX}*"),
        key=lambda entry: resolve_source_file(f"{entry}/"),
    )


def compute_split_totals(records_df: DataFrame) -> ObservedCheckpoint:
    """Aggregate validated records to one row per split, with the split's accident id ``offset``.

    The input may omit leading records. Each parsing task has already computed a running count of first parties, and the
    offset makes that count continue from the previous split. The observed metrics are the ``first`` and ``last`` record
    and the number of new ``accidents``.
    """
    aggregates = build_aggregates(
        opened=f"count_if(reason IS NULL AND {IS_FIRST_PARTY})",
        counted_to="max(opened_in_task)",
        low="min(record_no)",
        high="max(record_no)",
    )
    offset_expr = "sum(opened) OVER (ORDER BY split_no ROWS UNBOUNDED PRECEDING) - counted_to AS offset"
    splits_df = (
        records_df.groupBy("split_no", "file_name")
        .agg(*aggregates)
        .selectExpr("*", offset_expr)
    )
    return measure(
        splits_df,
        first="min(struct(file_name, low))",
        last="max(struct(file_name, high))",
        accidents="sum(opened)",
    )


def with_accident_ids(accepted_df: DataFrame, splits: ObservedCheckpoint) -> DataFrame:
    """Add ``accident_id`` to accepted records using the ``compute_split_totals`` offsets, without shuffling the records."""
    joined_df = accepted_df.join(
        splits.for_join(splits.rows.select("split_no", "offset")), "split_no"
    )
    return joined_df.selectExpr(
        *accepted_df.columns, "offset + opened_in_task AS accident_id"
    )


def _number(lines_df: DataFrame) -> tuple[DataFrame, list[bytes]]:
    """Return the records with their file name, record number, split number and ``layout``, plus each layout's header.
    Line ids are consecutive within a split, so one row of offsets per split is enough to number every record.
    """
    trimmed_df = lines_df.selectExpr(
        "*", "IF(endswith(raw, X'0D'), substr(raw, 1, length(raw) - 1), raw) AS line"
    )
    indexed_df = trimmed_df.selectExpr(
        "*",
        "monotonically_increasing_id() AS line_no",
        "IF(length(line) > 0, monotonically_increasing_id(), NULL) AS filled_no",
    )
    splits = measure(
        _compute_split_offsets(indexed_df),
        namesake="min(IF(is_namesake, file_name, NULL))",
        headers="sort_array(collect_set(struct(layout, hex(header))))",
    )
    if duplicate_name := splits.figures["namesake"]:
        raise ValueError(
            f"Two raw files are called {duplicate_name}; names must differ, since they give the files' order"
        )
    headers = [bytes.fromhex(header) for _, header in splits.figures["headers"]]
    if any(b"\r" in header for header in headers):
        raise ValueError(
            "A raw file has a bare CR in its header; lines must end in CR LF or LF"
        )
    records_df = (
        indexed_df.join(
            splits.for_join(splits.rows.drop("header")), ["path", "split_start"]
        )
        .selectExpr(
            "file_name",
            "IF(line_no = marked_line_no, lines_before, filled_no + shift) AS record_no",
            "split_no",
            f"IF(line_no = marked_line_no, concat({_BOM_SQL_LITERAL}, line), line) AS line_bytes",
            "layout",
        )
        .where("record_no > 0")
    )
    # A broadcast join preserves the read order. A shuffle join co-locates a split's lines but loses their order.
    return (
        records_df
        if splits.is_small
        else records_df.sortWithinPartitions("split_no", "record_no")
    ), headers


def _compute_split_offsets(indexed_df: DataFrame) -> DataFrame:
    """Compute each split's number, file name, header and count of preceding non-empty lines in the file.

    Spark's text source strips the three-byte UTF-8 byte-order mark (BOM) from each plain file or part file. Those bytes
    are data here, so they are restored to the first line when the bytes read fall that much short of the file size.
    """
    aggregates = build_aggregates(
        bytes_read="sum(length(raw) + 1)",
        filled="count(filled_no)",
        first_line_no="min(line_no)",
        first_filled_no="min(filled_no)",
        starts_empty="NOT min(line_no) <=> min_by(line_no, filled_no)",
        first_filled="min_by(line, filled_no)",
    )
    has_bom = "split_start = 0 AND file_size - sum(bytes_read) OVER (PARTITION BY path) IN (2, 3)"
    file_window = "PARTITION BY file_name ORDER BY split_no ROWS UNBOUNDED PRECEDING"
    return (
        indexed_df.groupBy("path", "file_size", "split_start")
        .agg(*aggregates)
        .selectExpr(
            "*",
            f"{_file_name_expr('path')} AS file_name",
            "regexp_replace(path, '[^/]*$', '') AS folder",
        )
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY file_name, length(path), path, split_start) AS split_no",
        )
        .selectExpr("*", f"{has_bom} AS is_marked")
        .selectExpr(
            "*",
            "filled + int(is_marked AND starts_empty) AS lines",
            f"IF(is_marked, concat({_BOM_SQL_LITERAL}, IF(starts_empty, X'', first_filled)), first_filled) AS first_line",
        )
        .selectExpr("*", f"sum(lines) OVER ({file_window}) AS lines_so_far")
        .selectExpr(
            *(
                "path",
                "split_start",
                "split_no",
                "file_name",
                "lines_so_far - lines AS lines_before",
            ),
            "lines_so_far - filled - first_filled_no AS shift",
            "IF(is_marked, first_line_no, NULL) AS marked_line_no",
            f"coalesce(first(first_line, true) OVER ({file_window}), X'') AS header",
            f"folder != first(folder) OVER ({file_window}) AS is_namesake",
        )
        .selectExpr("*", "dense_rank() OVER (ORDER BY header) - 1 AS layout")
    )


def _file_name_expr(path_col: str) -> str:
    """Build SQL that extracts the source file name from a URL. Names in partition folders are encoded twice."""

    def url_decode_expr(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    folder_name = url_decode_expr(f"split_part({path_col}, '/', -2)")
    base_name = url_decode_expr(f"split_part({path_col}, '/', -1)")
    partition_value = url_decode_expr(
        f"regexp_replace({folder_name}, '^file_name=({_HIVE_DEFAULT_PARTITION}$)?', '')"
    )
    return (
        f"IF(startswith({folder_name}, 'file_name='), {partition_value}, {base_name})"
    )


def _merge_multiline_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge a task's lines into records, buffering each batch's last record in case the next batch continues it."""
    pending = None
    for batch in batches:
        lines = batch if pending is None else pa.concat_batches([pending, batch])
        is_file_start = np.append(
            True, pc.not_equal(lines["path"][1:], lines["path"][:-1])
        )
        start_indices, merged = merge_multiline_records(lines["raw"], is_file_start)
        records = lines.take(start_indices).set_column(
            lines.schema.get_field_index("raw"), lines.field("raw"), merged
        )
        pending = records[-1:]
        yield records[:-1]
    if pending is not None:
        yield pending


def _parse_batches(
    headers: list[bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse a task's lines, keeping the raw bytes of rejected records and a running count of accepted first parties."""
    accident_count = 0
    for batch in batches:
        parsed = parse_lines(
            batch["line_bytes"],
            pa.DictionaryArray.from_arrays(batch["layout"], headers),
        )
        is_accepted = parsed["reason"].is_null()
        starts_accident = np.array(
            pc.and_(is_accepted, pc.equal(parsed["party_seq"], 1)).fill_null(False)
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name] for name in ("file_name", "record_no", "split_no")
                },
                "opened_in_task": accident_count + np.cumsum(starts_accident),
                "line_bytes": pc.if_else(is_accepted, None, batch["line_bytes"]),
                **parsed,
            }
        )
        accident_count += starts_accident.sum()
