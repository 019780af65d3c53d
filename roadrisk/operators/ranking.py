"""Top-k rankings, percentage shares and zero-filled series over grouped counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, desc, expr

from roadrisk.functions.measures import percentage


def count_by(df: DataFrame, *keys: str | Column, into: str) -> DataFrame:
    return df.groupBy(*keys).agg(expr(f"count(1) AS {into}"))


def sort_report(df: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Sort a low-cardinality aggregate in a single partition, which avoids the sampling job of a global sort."""
    return df.repartition(1).sortWithinPartitions(*sort_cols)


def top_k(
    df: DataFrame, k: int, count_col: str, tie: str, rank: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``count_col``, breaking ties by ascending ``tie``, with a 1-based ``rank`` column.

    Each partition keeps its local top ``k``, which avoids a global sort. Pass ``by`` to rank within each group.
    """
    if by:
        return top_k_per_group(df, k, by, f"{count_col} DESC, {tie} NULLS LAST", rank)
    top_df = df.orderBy(desc(count_col), asc_nulls_last(tie)).limit(k)
    return top_df.selectExpr(
        "*",
        f"row_number() OVER (ORDER BY {count_col} DESC, {tie} NULLS LAST) AS {rank}",
    )


def top_k_per_group(
    df: DataFrame, k: int, by: Sequence[str], order_by: str, rank: str
) -> DataFrame:
    """Return the first ``k`` rows per group in the SQL ordering ``order_by``, with a 1-based ``rank`` column.

    Spark also applies rank limits of up to 1,000 before the shuffle, so a skewed group shuffles ``k`` rows per task.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {order_by}) AS {rank}",
    )
    return ranked.where(f"{rank} <= {k:d}")


def with_share(
    df: DataFrame, count_col: str, cumulative_order: str | None = None
) -> DataFrame:
    """Add each group's ``share_pct`` of the total, plus ``cumulative_pct`` if ``cumulative_order`` is given.

    Intended for low-cardinality aggregates, because the window moves all rows to a single partition.
    """
    grand_total = f"sum({count_col}) OVER ()"
    share_cols = {"share_pct": percentage(count_col, grand_total)}
    if cumulative_order:
        running_total = f"sum({count_col}) OVER (ORDER BY {cumulative_order} ROWS UNBOUNDED PRECEDING)"
        share_cols["cumulative_pct"] = percentage(running_total, grand_total)
    return df.withColumns(share_cols)


def fill_missing_keys(
    counts_df: DataFrame, key: str, key_range: range, groups: DataFrame | None = None
) -> DataFrame:
    """Return exactly one row per key in ``key_range``, filling missing counts with 0.

    If ``groups`` is given, the range is filled for each group. Otherwise the result is sorted by key.
    """
    in_range = counts_df.where(
        f"{key} >= {key_range.start} AND {key} < {key_range.stop}"
    )
    if groups is None:
        # Safe to broadcast: the filter leaves at most one row per key in the range.
        groups = counts_df.sparkSession.range(1, numPartitions=1).select()
        in_range = broadcast(in_range)
    spine = groups.selectExpr(
        "*", f"explode(sequence({key_range.start}, {key_range.stop - 1})) AS {key}"
    )
    measures = (
        f"coalesce({name}, 0) AS {name}"
        for name in counts_df.columns
        if name not in spine.columns
    )
    filled = spine.join(in_range, spine.columns, "left").selectExpr(
        *spine.columns, *measures
    )
    return filled.sortWithinPartitions(*spine.columns)


def with_record_numbers(report: DataFrame) -> DataFrame:
    """Add a 1-based ``record_no`` column to a small, sorted DataFrame."""
    indexed = report.selectExpr("*", "monotonically_increasing_id() AS _place")
    return indexed.selectExpr(
        "*", "row_number() OVER (ORDER BY _place) AS record_no"
    ).drop("_place")
