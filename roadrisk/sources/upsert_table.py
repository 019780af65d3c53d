"""A keyed Parquet table for jobs that upsert a few rows at a time into a large result."""

import math
import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadrisk.operators.ranking import top_k_per_group
from roadrisk.sources.files import Folder
from roadrisk.sources.key_blocks import KeyRangePartitioner
from roadrisk.sources.literals import create_literal_df

Selection = Callable[[DataFrame], DataFrame]

# Sentinel spans for base segments: a full table snapshot, and a snapshot of selected blocks (a fold).
_SNAPSHOT, _FOLD = 0, -1

# Once a table's deltas exceed FOLD_BYTES, they are compacted into the base wherever they exceed FOLD_SHARE of its size.
FOLD_SHARE, FOLD_BYTES = 0.1, 1 << 26


class _Segment(NamedTuple):
    """A folder of the rows changed in the ``span`` versions up to ``version``, or one ``block`` partition of it."""

    version: int
    span: int
    block: str = ""

    @property
    def name(self) -> str:
        return f"version={self.version}/span={self.span}/{self.block}".rstrip("/")

    @property
    def is_whole(self) -> bool:
        return self.span in (_SNAPSHOT, _FOLD)

    @property
    def builds_on(self) -> float:
        return -math.inf if self.is_whole else self.version - self.span


class UpsertTable:
    """A merge-on-read table of versioned deltas on top of an optional snapshot. Reads return the latest row per key.

    Each version writes only its changed rows. It is committed once Spark writes its ``_SUCCESS`` marker, and rewriting
    it overwrites it, so replaying a batch after a restart is idempotent. To keep reads cheap, compaction is tiered:
    every ``compact_every`` versions are merged into one segment, every ``compact_every`` of those into one, and so on.
    Large deltas are compacted into a new snapshot. Nothing is ever deleted.

    With ``blocks``, every segment is range-partitioned and sorted, so reads can prune partitions. If the partition key
    is one of ``keys``, heavily updated blocks are compacted individually and unchanged blocks are read without a join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
        blocks: KeyRangePartitioner | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.keys = keys
        self.compact_every = compact_every
        self.blocks = blocks

    def last_version(self) -> int | None:
        return max((seg.version for seg in self._parts()), default=None)

    def write_snapshot(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as a full snapshot of the table at ``version``."""
        self._write(df, _Segment(version, _SNAPSHOT))

    def write_changes(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have one row per key."""
        self._write(df, _Segment(version, 1))
        span = 1
        while version > 0 and version % (span * self.compact_every) == 0:
            span *= self.compact_every
        if span > 1:
            self._compact(version, span)

    def changes(self, version: int) -> DataFrame:
        return self._latest([_Segment(version, 1)])

    def read(
        self,
        as_of: float = math.inf,
        select: Selection = lambda df: df,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table at its latest version, or at version ``as_of``.

        ``select`` filters the stored rows before their versions are resolved, which lets Spark skip files. If it keeps
        one version of a key, it must keep all later ones. ``near`` restricts the read to the partition key values in the
        given DataFrame, with a few false positives, and files in other blocks are not even listed.
        """
        segments = self._needed(as_of)
        if near is not None:
            block_ids = self.blocks.touched_by(near)
            key_filter = self.blocks.near(near)
            return self._resolve(
                self._by_block(segments, block_ids),
                lambda df: select(df.where(key_filter)),
            )
        if self._has_blocks_of_a_key and len(segments) > 1 and segments[-1].is_whole:
            return self._resolve(self._by_block(segments), select)
        return self._resolve([segments] if segments else [], select)

    def superseded_folders(self) -> list[str]:
        """List the folders that are safe to delete: neither the latest version nor a replay of its batch needs them."""
        last_version = self.last_version() or 0
        required = self._needed(last_version - 1)
        live_versions = {
            latest.version
            for (latest,) in self._by_block(
                seg for seg in required if seg.span == _FOLD
            )
        }
        required = [
            seg for seg in required if seg.span != _FOLD or seg.version in live_versions
        ]
        return [
            self.folder / seg.name
            for seg in self._parts()
            if seg.version < last_version and seg not in required
        ]

    @property
    def _has_blocks_of_a_key(self) -> bool:
        """Whether the table is partitioned by a key column, so that all versions of a row are in the same block."""
        return self.blocks is not None and self.blocks.key in self.keys

    def _compact(self, version: int, span: int) -> None:
        segments = self._needed(version)
        delta_bytes, base_bytes = self._sizes(segments)
        has_large_deltas = segments[-1].is_whole and delta_bytes > FOLD_BYTES
        if has_large_deltas and delta_bytes > FOLD_SHARE * base_bytes:
            self.write_snapshot(self.read(version), version)
            return
        deltas = [
            seg for seg in segments if not seg.is_whole and seg.version > version - span
        ]
        if len(deltas) > 1:
            self._merge(
                deltas,
                [seg for seg in segments if seg.span == _FOLD],
                _Segment(version, span),
            )
        if (
            has_large_deltas
            and self._has_blocks_of_a_key
            and _Segment(version, _FOLD) not in segments
        ):
            self._fold_blocks(version)

    def _merge(
        self,
        deltas: Sequence[_Segment],
        block_snapshots: Sequence[_Segment],
        target: _Segment,
    ) -> None:
        """Merge ``deltas`` into one segment, skipping those already compacted into ``block_snapshots``."""
        if block_snapshots:
            by_block = self._by_block(_sort_latest_first([*deltas, *block_snapshots]))
            deltas = [
                seg for segments in by_block for seg in segments if not seg.is_whole
            ]
        self._write(self._latest(deltas), target)

    def _fold_blocks(self, version: int) -> None:
        sizes = (
            (segments, *self._sizes(segments))
            for segments in self._by_block(self._needed(version))
            if _has_deltas(segments)
        )
        if to_compact := [
            segments
            for segments, delta_bytes, base_bytes in sizes
            if delta_bytes > FOLD_SHARE * base_bytes
        ]:
            self._write(self._resolve(to_compact), _Segment(version, _FOLD))

    def _sizes(self, segments: Sequence[_Segment]) -> tuple[int, int]:
        """Return the total size in bytes of the delta segments and of the base segments."""
        delta_bytes = sum(
            self.folder.size(seg.name) for seg in segments if not seg.is_whole
        )
        return delta_bytes, sum(
            self.folder.size(seg.name) for seg in segments if seg.is_whole
        )

    def _parts(self) -> list[_Segment]:
        markers = self.folder.glob("version=*/span=*/_SUCCESS")
        return sorted(
            _Segment(*map(int, re.findall(r"-?\d+", marker))) for marker in markers
        )

    def _needed(self, as_of: float) -> list[_Segment]:
        """Return the fewest segments covering ``as_of``, plus block snapshots since the full snapshot, latest first."""
        required, max_uncovered_version = [], as_of
        for seg in _sort_latest_first(
            seg for seg in self._parts() if seg.version <= as_of
        ):
            if seg.span == _FOLD and max_uncovered_version > -math.inf:
                required.append(seg)
            elif seg.version <= max_uncovered_version:
                required.append(seg)
                max_uncovered_version = seg.builds_on
        return required

    def _by_block(
        self, segments: Iterable[_Segment], blocks: Sequence[int] | None = None
    ) -> list[list[_Segment]]:
        """Group segments by block, optionally only for ``blocks``, from the latest back to each block's base segment."""
        pattern = "*" if blocks is None else f"{{{','.join(map(str, blocks))}}}"
        by_block = {}
        for seg in segments:
            for path in self.folder.glob(f"{seg.name}/block={pattern}"):
                block = path.rpartition("/")[2]
                block_segments = by_block.setdefault(block, [])
                if not block_segments or not block_segments[-1].is_whole:
                    block_segments.append(seg._replace(block=block))
        return list(by_block.values())

    def _resolve(
        self, by_block: Sequence[Sequence[_Segment]], select: Selection = lambda df: df
    ) -> DataFrame:
        """Merge delta and base segments into the current rows, given one segment list per block or one for the table."""
        deltas = [seg for segments in by_block for seg in segments if not seg.is_whole]
        changed_bases, unchanged_bases = [], []
        for segments in by_block:
            if segments[-1].is_whole:
                needs_merge = (
                    _has_deltas(segments) if self._has_blocks_of_a_key else bool(deltas)
                )
                (changed_bases if needs_merge else unchanged_bases).append(segments[-1])
        if not deltas:
            return self._latest(unchanged_bases, select)
        df = self._latest(deltas, select)
        if changed_bases:
            # An anti-join avoids shuffling the snapshot as long as the changed keys are small enough to broadcast.
            join_condition = expr(
                " AND ".join(f"old.{key} <=> new.{key}" for key in self.keys)
            )
            unmatched_df = (
                self._latest(changed_bases, select)
                .alias("old")
                .join(df.alias("new"), join_condition, "left_anti")
            )
            df = unmatched_df.unionByName(df)
        return (
            self._latest(unchanged_bases, select).unionByName(df)
            if unchanged_bases
            else df
        )

    def _latest(
        self, segments: Sequence[_Segment], select: Selection = lambda df: df
    ) -> DataFrame:
        if not segments:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, version bigint, span bigint, block bigint"
        )
        df = select(
            reader.option("basePath", self.folder.path).parquet(
                *(self.folder / seg.name for seg in segments)
            )
        )
        if len({seg.version for seg in segments if not seg.is_whole}) > 1:
            df = top_k_per_group(df, 1, self.keys, "version DESC", rank="_age")
        return df.drop("version", "span", "block", "_age")

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        writer = self.blocks.writer(df) if self.blocks else df.write
        writer = writer.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self.folder / segment.name)


def _sort_latest_first(segments: Iterable[_Segment]) -> list[_Segment]:
    """Sort by version, descending. Within a version, the segment covering the most history comes first."""
    return sorted(segments, key=lambda seg: (-seg.version, seg.builds_on, -seg.span))


def _has_deltas(segments: Sequence[_Segment]) -> bool:
    return not segments[0].is_whole
