"""Exact substring deduplication of a corpus using longest previous factor (LPF) arrays.

A window of ``min_length`` bytes duplicates an earlier one if and only if the LPF at its start is at least that long. A
global suffix array would be many times the corpus size, so suffixes are sorted within buckets that hold all
occurrences of a window, and only where duplicates are possible:

1. Assign each window a content-defined anchor (minimizer). Windows whose anchor occurs once in the corpus are novel.
2. Shuffle the remaining windows with their bytes, grouping adjacent windows that share an anchor into a context.
   Identical contexts are deduplicated to their first occurrence, so even a very common passage becomes one row.
3. Split buckets that still have too many contexts by hashing progressively longer substrings.
4. Sort the suffixes in each bucket and use their LPFs to identify the novel windows.

Any window not proved novel is a duplicate. Hashes are only used for partitioning and matches are compared byte by byte,
so the result is exact.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    first,
    flatten,
    get,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadrisk.llm import suffixes
from roadrisk.llm.batches import Batches, Ragged, slice_batches, rebatch_by_group
from roadrisk.llm.steps import checkpoint_and_measure

MAX_BUCKET_SIZE = 1024
SPLIT_FAN_OUT = 8

# Long texts are anchored in overlapping chunks of this many windows, sized to fit the CPU cache.
CHUNK_BYTES = 1 << 17

_DOCUMENT_KEYS = ["id", "version"]
_NOVEL_SCHEMA = "id bigint, version bigint, start bigint, stop bigint"
_CONTEXT_SCHEMA = "id bigint, version bigint, start bigint, bucket bigint, column bigint, context binary, copies bigint"


def find_repeats(
    docs: DataFrame,
    min_length: int,
    keep_first: bool = True,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans (``start``, ``stop``) and the ``kept`` bytes
    for each document.

    A byte of the UTF-8 text is removed if it is covered by a substring of ``min_length`` bytes that also occurs
    earlier, or anywhere else when ``keep_first`` is false. Matches may overlap or fall within one document, but never
    cross document boundaries. Occurrences are ordered by ``doc_id`` (nulls last), then by offset. Different texts with
    the same id are ordered by hash. Duplicate rows count as copies of each other, but none is considered earlier.
    """
    repeats_df = _with_repeats(
        docs.select("doc_id", "text"), min_length, keep_first, max_bucket_size
    )
    kept_bytes = _concat_spans(col("bytes"), col("kept")).cast("binary")
    return repeats_df.select(
        "row.doc_id", "n_bytes", "removed", kept_bytes.alias("kept")
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int,
    keep_first: bool = True,
    derived: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Remove the spans identified by ``find_repeats`` from ``text``, preserving all rows and columns of ``docs``.

    A character is removed only if all of its bytes are, so texts remain valid UTF-8. Rows with nothing to remove,
    including those with null text, are unchanged. In the other rows, each ``derived`` column is recomputed by applying
    its function to the new text.
    """

    def align_spans_to_characters(text: Column) -> Column:
        def find_boundary(offset: Column, step: int) -> Column:
            positions = transform(
                sequence(lit(0), lit(3)), lambda distance: offset + step * distance
            )
            char_starts = F.filter(
                positions,
                lambda pos: ~substring(text, pos + 1, 1).between(b"\x80", b"\xbf"),
            )
            return coalesce(get(char_starts, 0), offset)

        aligned = transform(
            "removed",
            lambda span: _span(
                find_boundary(span.start, 1), find_boundary(span.stop, -1)
            ),
        )
        return F.filter(aligned, lambda span: span.start < span.stop)

    df = _with_repeats(docs, min_length, keep_first, MAX_BUCKET_SIZE)
    df = df.withColumn(
        "removed", _evaluate_once(col("bytes"), align_spans_to_characters)
    )
    df = df.withColumn(
        "rest",
        _concat_spans(col("bytes"), _complement_spans(col("removed"), col("n_bytes"))),
    )
    updated_row = col("row").withField("text", col("rest"))
    for name, func in (derived or {}).items():
        updated_row = updated_row.withField(
            name, func(col("rest")).cast(docs.schema[name].dataType)
        )
    return df.select(
        when(F.size("removed") > 0, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def _with_repeats(
    docs: DataFrame, length: int, keep_first: bool, max_bucket_size: int
) -> DataFrame:
    """Return each input ``row`` with its ``bytes``, ``n_bytes``, and ``removed`` and ``kept`` spans."""
    if length < 1:
        raise ValueError("A repeat must be at least one byte long")
    keyed_df = docs.select(
        struct("*").alias("row"),
        coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("id"),
        xxhash64("text").alias("version"),
    )
    all_windows_df = _with_candidate_windows(
        keyed_df.withColumn("novel", lit(None)), length
    )
    segments_df = _split_into_chunks(all_windows_df, length).mapInArrow(
        partial(_compute_anchors, length), f"{_NOVEL_SCHEMA}, bucket bigint"
    )
    location_aggs = (
        first(name).alias(name) for name in (*_DOCUMENT_KEYS, "start", "stop")
    )
    singletons_df = (
        segments_df.groupBy("bucket")
        .agg(count("*").alias("n_segments"), *location_aggs)
        .where("n_segments = 1")
    )
    unique_df = checkpoint_and_measure(_merge_spans_per_document(singletons_df)).rows

    candidates_df = _with_candidate_windows(
        keyed_df.join(unique_df, _DOCUMENT_KEYS, "left"), length
    )
    contexts_df = _split_into_chunks(candidates_df, length).mapInArrow(
        partial(_extract_contexts, length), _CONTEXT_SCHEMA
    )
    bucketed_df = (
        _split_oversized_buckets(contexts_df, length, max_bucket_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    lpf_novel_df = bucketed_df.mapInArrow(
        partial(_sort_suffixes, length, keep_first), _NOVEL_SCHEMA
    )
    novel_df = checkpoint_and_measure(
        _merge_spans_per_document(
            unique_df.select(*_DOCUMENT_KEYS, inline("novel")).unionByName(lpf_novel_df)
        )
    ).rows

    repeats_df = _with_candidate_windows(
        keyed_df.join(novel_df, _DOCUMENT_KEYS, "left"), length
    )
    covered_spans = transform(
        "open", lambda span: _span(span.start, span.stop + length - 1)
    )
    spans_df = repeats_df.withColumn("covered", covered_spans).withColumn(
        "kept", _complement_spans(col("covered"), col("n_bytes"))
    )
    return spans_df.withColumn(
        "removed", _complement_spans(col("kept"), col("n_bytes"))
    )


def _merge_spans_per_document(novel_df: DataFrame) -> DataFrame:
    """Merge each document's ``novel`` window starts into a sorted array of maximal spans."""
    sorted_spans = sort_array(collect_list(_span(col("start"), col("stop"))))
    spans_df = novel_df.groupBy(*_DOCUMENT_KEYS).agg(
        sorted_spans.alias("spans"), F.max("stop").alias("end")
    )
    gaps_df = spans_df.withColumn("spans", _complement_spans(col("spans"), col("end")))
    return gaps_df.select(
        *_DOCUMENT_KEYS, _complement_spans(col("spans"), col("end")).alias("novel")
    )


def _with_candidate_windows(df: DataFrame, length: int) -> DataFrame:
    """Add ``bytes``, ``n_bytes`` and ``open``, the spans of window starts not marked as ``novel``."""
    sized_df = df.withColumns(
        {
            "bytes": coalesce(col("row.text").cast("binary"), lit(b"")),
            "n_bytes": coalesce(octet_length("row.text"), lit(0)).cast("bigint"),
            "novel": coalesce(
                "novel", array().cast("array<struct<start: int, stop: int>>")
            ),
        }
    )
    return sized_df.withColumn(
        "open", _complement_spans(col("novel"), col("n_bytes") - length + 1)
    )


def _split_into_chunks(df: DataFrame, length: int) -> DataFrame:
    """Explode the text covered by candidate windows into chunks, each with its ``start`` offset and ``bytes``."""

    def chunk_text(text: Column) -> Column:
        def chunk_span(span: Column) -> Column:
            def build_chunk(start: Column) -> Column:
                size = least(span.stop - start, lit(CHUNK_BYTES)) + length - 1
                return struct(
                    start.alias("start"),
                    substring(text, start + 1, size).alias("bytes"),
                )

            return transform(
                sequence(span.start, span.stop - 1, lit(CHUNK_BYTES)), build_chunk
            )

        return flatten(transform("open", chunk_span))

    return df.select(*_DOCUMENT_KEYS, inline(_evaluate_once(col("bytes"), chunk_text)))


def _split_oversized_buckets(
    contexts_df: DataFrame, length: int, max_bucket_size: int
) -> DataFrame:
    """Deduplicate contexts, summing their ``copies``, and split buckets larger than ``max_bucket_size``.

    The first occurrence of each context is kept. All windows in a band of columns share a core substring, which grows
    as the band narrows. Oversized buckets are split into bands and rekeyed by the hash of each core. In a single-column
    band, the core is the window itself.
    """
    completed_dfs = []
    band_width = suffixes.column_count(length)
    while True:
        first_occurrence = F.min(struct(*_DOCUMENT_KEYS, "start")).alias("first")
        grouped_df = contexts_df.groupBy("bucket", "column", "context").agg(
            first_occurrence, F.sum("copies").alias("copies")
        )
        distinct_df = checkpoint_and_measure(
            grouped_df.select("first.*", "bucket", "column", "context", "copies")
        ).rows
        oversized = checkpoint_and_measure(
            distinct_df.groupBy("bucket")
            .count()
            .where(f"count > {max_bucket_size}")
            .select("bucket")
        )
        if band_width == 1 or not oversized.size:
            return reduce(DataFrame.union, completed_dfs, distinct_df)
        completed_dfs.append(
            distinct_df.join(oversized.for_join(), "bucket", "left_anti").select(
                distinct_df.columns
            )
        )
        band_width = -(-band_width // SPLIT_FAN_OUT)
        contexts_df = _split_into_bands(
            distinct_df.join(oversized.for_join(), "bucket", "left_semi"),
            length,
            band_width,
        )


def _split_into_bands(
    contexts_df: DataFrame, length: int, band_width: int
) -> DataFrame:
    ranges_df = contexts_df.selectExpr(
        "*", f"column + length(context) - {length} AS last"
    )
    bands_df = ranges_df.selectExpr(
        "*",
        f"explode(sequence(column - column % {band_width}, last, {band_width}L)) AS low",
    )
    skip_expr = "greatest(low - column, 0) AS skip"
    upto_expr = f"least(low + {band_width - 1}, last) - column AS upto"
    slices_df = bands_df.selectExpr("*", skip_expr, upto_expr)
    core_expr = f"substring(context, int(low + {band_width} - column), {length - band_width + 1})"
    return slices_df.selectExpr(
        *_DOCUMENT_KEYS,
        "start + skip AS start",
        f"xxhash64(bucket, low, {core_expr}) AS bucket",
        "column + skip AS column",
        f"substring(context, int(skip + 1), int(upto - skip + {length})) AS context",
        "copies",
    )


def _locate_segments(
    chunks: pa.RecordBatch, length: int
) -> tuple[suffixes.Segments, dict]:
    """Return the anchored segments of ``chunks`` and their location columns (document keys and start offset)."""
    segments = suffixes.find_anchored_segments(Ragged.of_bytes(chunks["bytes"]), length)
    locations = {
        name: chunks[name].to_numpy()[segments.row]
        for name in (*_DOCUMENT_KEYS, "start")
    }
    return segments, locations | {"start": locations["start"] + segments.start}


def _compute_anchors(length: int, batches: Batches) -> Batches:
    for chunks in slice_batches(batches, "bytes", CHUNK_BYTES):
        segments, locations = _locate_segments(chunks, length)
        stop = locations["start"] + segments.stop - segments.start
        yield pa.record_batch(locations | {"stop": stop, "bucket": segments.bucket})


def _extract_contexts(length: int, batches: Batches) -> Batches:
    """Yield each chunk's contexts, pre-aggregating duplicates since short-period text has an anchor every few bytes."""
    for chunks in slice_batches(batches, "bytes", CHUNK_BYTES):
        segments, locations = _locate_segments(chunks, length)
        texts, first_indices, counts = chunks["bytes"].to_pylist(), {}, Counter()
        for index, (row, start, stop, column, _) in enumerate(
            zip(*(field.tolist() for field in segments))
        ):
            counts[
                first_indices.setdefault(
                    (row, column, texts[row][start : stop + length - 1]), index
                )
            ] += 1
        segment_batch = pa.record_batch(
            locations | {"bucket": segments.bucket, "column": segments.first_column}
        )
        contexts = segment_batch.take(list(counts)).append_column(
            "context", pa.array([context for _, _, context in first_indices])
        )
        yield contexts.append_column("copies", pa.array(counts.values()))


def _sort_suffixes(length: int, keep_first: bool, batches: Batches) -> Batches:
    """Yield the spans of novel window starts. Buckets with a single context need no sorting."""
    for batch, offsets in rebatch_by_group(batches, ["bucket"], max_bytes=1 << 22):
        ids, versions, starts, columns, copies = (
            batch[name].to_numpy()
            for name in (*_DOCUMENT_KEYS, "start", "column", "copies")
        )
        contexts = Ragged.of_bytes(batch["context"])
        base_offsets = starts - columns
        all_columns = np.arange(suffixes.column_count(length))
        is_novel = (columns[:, None] <= all_columns) & (
            all_columns + length <= (columns + contexts.lengths)[:, None]
        )

        rows_to_sort = np.flatnonzero(np.repeat(np.diff(offsets) > 1, np.diff(offsets)))
        if len(rows_to_sort):
            rows_to_sort = rows_to_sort[
                np.lexsort(
                    (
                        base_offsets[rows_to_sort],
                        versions[rows_to_sort],
                        ids[rows_to_sort],
                    )
                )
            ]
            novel_mask = suffixes.find_novel_windows(
                contexts.take(rows_to_sort), columns[rows_to_sort], length, keep_first
            )
            is_novel[rows_to_sort, : novel_mask.shape[1]] = novel_mask
        if not keep_first:
            is_novel[copies > 1] = False

        rows, edges = np.nonzero(np.diff(is_novel, axis=1, prepend=False, append=False))
        bounds = base_offsets[rows] + edges
        rows = rows[::2]
        yield pa.record_batch(
            {
                "id": ids[rows],
                "version": versions[rows],
                "start": bounds[::2],
                "stop": bounds[1::2],
            }
        )


def _span(start: Column, stop: Column) -> Column:
    return struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def _complement_spans(spans: Column, end: Column) -> Column:
    """Return the gaps in ``0..end`` not covered by ``spans``, which must be sorted and not nested."""
    gaps = zip_with(
        array_prepend(spans["stop"], 0),
        array_append(spans["start"], end.cast("int")),
        _span,
    )
    return F.filter(gaps, lambda gap: gap.start < gap.stop)


def _concat_spans(text: Column, spans: Column) -> Column:
    """Concatenate the given byte spans of ``text`` into a string."""

    def extract_substrings(value: Column) -> Column:
        substrings = transform(
            spans, lambda span: substring(value, span.start + 1, span.stop - span.start)
        )
        return substrings.cast("array<string>")

    return array_join(_evaluate_once(text, extract_substrings), "")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func``. A binary column referenced in a lambda is copied per element."""
    return transform(array(value), func)[0]
