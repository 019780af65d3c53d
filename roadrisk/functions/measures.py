"""Aggregate and ratio expressions shared by the reports and views."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def build_aggregates(**expressions: str) -> list[Column]:
    """Build aliased aggregate columns from SQL expressions, for use in ``agg(*...)``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def total(*columns: str) -> str:
    """Return SQL that sums the columns over a group, ignoring nulls and defaulting to 0 if there are no values."""
    return " + ".join(f"coalesce(sum({column}), 0)" for column in columns)


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two integers and round half away from zero to two decimals. Return null if the denominator is 0.

    Rounding uses integer arithmetic: as a float, 201 / 200 is just below 1.005 and would be rounded down.
    """
    num = f"CAST({numerator} AS DECIMAL(30, 0))"
    denom = f"nullif({denominator}, 0)"
    return expr(
        f"(200 * {num} + IF({num} < 0, -{denom}, {denom})) DIV (2 * {denom}) / 100D"
    )


def percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio as a percentage, with the same rounding as ``rounded_ratio``."""
    return rounded_ratio(f"100 * ({numerator})", denominator)
