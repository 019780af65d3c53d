"""Frequent itemset mining over weighted baskets.

MLlib's FP-growth supports neither weights nor a second count. Weights let identical baskets be aggregated into one row
before mining, so the cost scales with the number of distinct baskets rather than the total.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from roadrisk.functions.measures import build_aggregates
from roadrisk.sources.scratch import checkpoint, measure


def frequent_itemsets(
    baskets: DataFrame, weight_cols: Sequence[str], min_support: int
) -> DataFrame:
    """Return every frequent ``itemset``, sorted, with each of ``weight_cols`` summed over the baskets that contain it.

    An itemset is frequent if the sum of the first weight is at least ``min_support``. A basket's ``items`` must be
    distinct and sorted. Each pass generates candidates by extending only the frequent itemsets by one item.
    """
    sum_exprs = build_aggregates(**{weight: f"sum({weight})" for weight in weight_cols})
    prefixes = checkpoint(baskets).selectExpr(
        "slice(items, 1, 0) AS itemset", "items AS rest", *weight_cols
    )
    frequent_by_level = []
    while True:
        candidates = prefixes.selectExpr(
            "*", "posexplode(rest) AS (place, item)"
        ).selectExpr(
            "concat(itemset, array(item)) AS itemset",
            "slice(rest, place + 2, size(rest)) AS rest",
            *weight_cols,
        )
        frequent = measure(
            candidates.groupBy("itemset")
            .agg(*sum_exprs)
            .where(f"{weight_cols[0]} >= {min_support:d}")
        )
        frequent_by_level.append(frequent.rows)
        # Apriori property: an itemset of size n + 1 can only be frequent if all n + 1 of its size-n subsets are.
        if frequent.size <= len(frequent_by_level):
            return reduce(DataFrame.union, frequent_by_level)
        prefixes = candidates.join(frequent.for_join(), "itemset", "left_semi")
