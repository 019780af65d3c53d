"""Tail probabilities, computed with the Commons Math library bundled with Spark."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def chi_square_tail(statistic: str, dof: str) -> Column:
    """Return the upper-tail p-value of a chi-square statistic, or 1 if there are zero degrees of freedom."""
    upper_gamma = "'org.apache.commons.math3.special.Gamma', 'regularizedGammaQ'"
    return expr(f"""
        CASE WHEN {dof} = 0 THEN 1D
             WHEN ({statistic}) IS NOT NULL THEN double(reflect({upper_gamma}, {dof} / 2D, ({statistic}) / 2D))
        END""")


def two_sided_normal_tail(z: str) -> Column:
    """Return the two-sided p-value of a z-score under the standard normal distribution."""
    return chi_square_tail(f"pow({z}, 2)", "1")
