"""Chi-square tests of whether a fatal outcome is independent of rain, time period and vehicle group."""

from pyspark.sql import DataFrame

from roadrisk.functions.distributions import chi_square_tail
from roadrisk.functions.measures import build_aggregates
from roadrisk.operators.ranking import sort_report
from roadrisk.sources.literals import create_literal_df

SIGNIFICANCE_LEVEL = 0.05

# Maps each tested feature to its published test name.
TESTS = {
    "is_rain": "雨天 × 是否死亡事故",
    "time_period": "時段 × 是否死亡事故",
    "vehicle_group": "第一當事人車種大類 × 是否死亡事故",
}


def contingency_tables(cells: DataFrame) -> DataFrame:
    """Count fatal and non-fatal accidents per tested factor and level, from the output of ``aggregate_risk_cells``.

    Includes all accidents, not only complete cases. An accident with a null level is excluded from that factor only.
    """
    levels = ", ".join(f"'{factor}', string({factor})" for factor in TESTS)
    return (
        cells.selectExpr(
            f"stack({len(TESTS)}, {levels}) AS (factor, level)", "accidents", "fatal"
        )
        .where("level IS NOT NULL")
        .groupBy("factor", "level")
        .agg(*build_aggregates(non_fatal="sum(accidents - fatal)", fatal="sum(fatal)"))
    )


def chi_square_tests(cells: DataFrame) -> DataFrame:
    """Run Pearson's test per factor, with Yates' correction for 2 × 2 tables and Cramér's V as the effect size.

    With two outcomes, both cells of a level deviate from their expected counts by the same amount, so each level
    contributes its squared deviation divided by n·p·(1 − p), where p is the overall fatal rate.
    """
    factor_window = "OVER (PARTITION BY factor)"
    statistics = (
        contingency_tables(cells)
        .selectExpr("factor", "fatal", "fatal + non_fatal AS n")
        .selectExpr(
            "*",
            f"sum(fatal) {factor_window} / sum(n) {factor_window} AS rate",
            f"count(1) {factor_window} AS levels",
        )
        .selectExpr("*", "IF(rate > 0 AND rate < 1, int(levels) - 1, 0) AS dof")
        .selectExpr(
            "*", "greatest(abs(fatal - n * rate) - IF(dof = 1, 0.5D, 0D), 0D) AS miss"
        )
        .groupBy("factor")
        .agg(
            *build_aggregates(
                chi2="sum(try_divide(miss * miss, n * rate * (1 - rate)))",
                dof="max(dof)",
                n="sum(n)",
            )
        )
    )
    indexed_tests = [(index, *test) for index, test in enumerate(TESTS.items())]
    tests = (
        create_literal_df(
            cells.sparkSession, indexed_tests, "test_no int, factor string, test string"
        )
        .join(statistics, "factor", "left")
        .fillna(0, ["chi2", "dof"])
        .withColumn("p", chi_square_tail("chi2", "dof"))
    )
    return sort_report(tests, "test_no").selectExpr(
        "test",
        "round(chi2, 3) AS chi2",
        "dof",
        "round(p, 5) AS p_value",
        "IF(dof > 0, round(sqrt(chi2 / n), 4), NULL) AS cramers_v",
        f"p < {SIGNIFICANCE_LEVEL} AS significant",
    )
