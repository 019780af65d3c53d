"""Scalable running aggregates that avoid a global window.

Positions are unique integers, so a block of 2^16 consecutive positions holds at most that many rows regardless of
skew. The window is partitioned by block. The carry-over from preceding blocks is itself a running aggregate over one
row per block, and is computed recursively until the remaining positions fit in one block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roadrisk.sources.scratch import checkpoint

BLOCK_BITS = 16
FULL_SPAN = 2**64 - 1

# SQL templates that combine the result within a block with the carry-over from all preceding blocks.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
}


def with_running_aggregate(
    df: DataFrame,
    position_col: str,
    agg_func: str,
    by: Sequence[str] = (),
    span: int = FULL_SPAN,
    **values: str,
) -> DataFrame:
    """Add a running ``"sum"`` or ``"max"`` of each of ``values`` within each group, excluding the current row.

    The result is null if there is no preceding row. ``position_col`` orders the rows and must be unique within a ``by``
    group. ``span`` is an upper bound on the distance between any two positions; a tighter bound needs fewer stages but
    does not change the result.
    """
    if span >> BLOCK_BITS == 0:
        return df.selectExpr("*", *_window_columns(position_col, agg_func, by, values))

    block_col = f"{position_col}_block"
    keys = [*by, block_col]
    blocked_df = df.selectExpr(
        "*", f"shiftright({position_col}, {BLOCK_BITS}) AS {block_col}"
    )
    block_aggs = (
        expr(f"{agg_func}({value}) AS {name}_own") for name, value in values.items()
    )
    block_totals = blocked_df.groupBy(*keys).agg(*block_aggs)
    carry_cols = {f"{name}_carried": f"{name}_own" for name in values}
    carry_df = with_running_aggregate(
        block_totals, block_col, agg_func, by, span >> BLOCK_BITS, **carry_cols
    ).select(*keys, *carry_cols)
    combined_exprs = (
        f"{_COMBINE_TEMPLATES[agg_func].format(name, f'{name}_carried')} AS {name}"
        for name in values
    )
    return (
        blocked_df.selectExpr(
            "*", *_window_columns(position_col, agg_func, keys, values)
        )
        .join(carry_df, keys)
        .selectExpr(*df.columns, *combined_exprs)
    )


def weighted_lower_medians(
    df: DataFrame, by: Sequence[str], value_col: str, weight: str
) -> DataFrame:
    """Return each group's total ``weight`` and the exact weighted lower median of ``value_col``.

    Values must be non-null, non-NaN doubles. Their bit patterns, flipped for negative values, serve as
    order-preserving integer positions.
    """
    weight_sum = F.sum(weight).alias(weight)
    bits_expr = (
        f"bigint(reflect('java.lang.Double', 'doubleToLongBits', {value_col})) AS _bits"
    )
    distinct_values = (
        df.groupBy(*by, value_col).agg(weight_sum).selectExpr("*", bits_expr)
    )
    counts_df = checkpoint(
        distinct_values.selectExpr(
            "*", f"IF(_bits < 0, _bits ^ {2**63 - 1}, _bits) AS _place"
        )
    )
    totals_df = checkpoint(counts_df.groupBy(*by).agg(F.sum(weight).alias("_total")))
    ranked = with_running_aggregate(counts_df, "_place", "sum", by, _below=weight).join(
        totals_df, list(by)
    )
    is_median = f"(_total + 1) DIV 2 - coalesce(_below, 0) BETWEEN 1 AND {weight}"
    return ranked.where(is_median).selectExpr(*by, value_col, f"_total AS {weight}")


def _window_columns(
    position_col: str, agg_func: str, keys: Sequence[str], values: dict[str, str]
) -> list[str]:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window_spec = f"{partition_clause} ORDER BY {position_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return [
        f"{agg_func}({value}) OVER ({window_spec}) AS {name}"
        for name, value in values.items()
    ]
