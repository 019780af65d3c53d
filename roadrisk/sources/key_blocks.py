"""Range partitioning on an integer key, so that a few keys can be looked up without a full table scan."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import expr, lit

# Maximum number of ranges in a filter, and rows per Parquet page, which sets the granularity of data skipping.
MAX_RANGES = 32
PAGE_ROWS = 4096

_MAX_COLLECTED_ROWS = 4096


class KeyRangePartitioner(NamedTuple):
    """Assigns one ``block`` partition per ``2 ** bits`` consecutive values of the SQL expression ``key``, sorted by key."""

    key: str
    bits: int

    @property
    def _block(self) -> str:
        return f"shiftright({self.key}, {self.bits:d}) AS block"

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer partitioned by ``block``. Adaptive execution splits skewed blocks across several tasks."""
        rebalanced_df = df.selectExpr("*", self._block).hint("rebalance", "block")
        writer = rebalanced_df.sortWithinPartitions(
            "block", expr(self.key)
        ).write.partitionBy("block")
        return writer.option("parquet.page.row.count.limit", PAGE_ROWS)

    def touched_by(self, keys_df: DataFrame) -> list[int]:
        """Return the distinct blocks that contain the keys in ``keys_df``."""
        return [
            block
            for (block,) in keys_df.selectExpr(self._block)
            .dropna()
            .distinct()
            .collect()
        ]

    def near(self, keys_df: DataFrame) -> Column:
        """Build a literal range predicate on stored rows that matches every key in ``keys_df``, with few false positives."""
        range_predicates = (
            expr(self.key).between(low, high)
            for low, high in compute_covering_ranges(keys_df, self.key)
        )
        return reduce(or_, range_predicates, lit(False))


def compute_covering_ranges(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` inclusive ranges that cover all values of ``key`` and exclude the widest gaps."""
    for bits in range(10, 64, 10):
        bucket_bounds = df.groupBy(expr(f"shiftright({key}, {bits})")).agg(
            expr(f"min({key})"), expr(f"max({key})")
        )
        ranges = sorted(
            row[1:]
            for row in bucket_bounds.dropna().limit(_MAX_COLLECTED_ROWS).collect()
        )
        if len(ranges) < _MAX_COLLECTED_ROWS:
            break
    indices_by_gap_desc = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = sorted({0, *indices_by_gap_desc[: MAX_RANGES - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in zip(split_points, split_points[1:])
    ]
