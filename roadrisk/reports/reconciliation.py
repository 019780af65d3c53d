"""Reconciliation of the register against the totals in the authority's annual reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roadrisk.reports.standard import summary_totals


def compute_annual_totals(accidents: DataFrame) -> DataFrame:
    """Compute annual summary totals, unpivoted to one ``amount`` per ``year`` and ``item``."""
    return summary_totals(accidents, by=["year"]).unpivot(
        "year", None, "item", "amount"
    )


def reconcile(
    accidents: DataFrame, published: DataFrame, tolerance_pct: float = 0.0
) -> DataFrame:
    """Compare the register with ``published`` figures (``year``, ``item``, ``amount``), item by item.

    Items are matched to the columns of ``summary_totals``, ignoring case and surrounding spaces. Published rows with
    the same year and item are summed to account for partial submissions and corrections. ``status`` is ``equal``,
    ``within_tolerance``, ``differs``, ``not_published`` or ``not_in_register``. Rows with a null year never match.
    """
    computed_totals = compute_annual_totals(accidents).withColumnRenamed(
        "amount", "computed"
    )
    normalized = published.selectExpr("year", "lower(trim(item)) AS item", "amount")
    published_totals = normalized.groupBy("year", "item").agg(
        F.sum("amount").alias("published")
    )
    status_expr = f"""
        CASE WHEN published IS NULL THEN 'not_published'
             WHEN computed IS NULL THEN 'not_in_register'
             WHEN difference = 0 THEN 'equal'
             WHEN abs(difference_pct) <= {float(tolerance_pct)}D THEN 'within_tolerance'
             ELSE 'differs'
        END"""
    return (
        computed_totals.join(published_totals, ["year", "item"], "full")
        .selectExpr("*", "computed - published AS difference")
        .selectExpr("*", "try_divide(100D * difference, published) AS difference_pct")
        .withColumn("status", expr(status_expr))
    )
