"""Leave-one-year-out cross-validation of the fatality model."""

from pyspark.sql import DataFrame

from roadrisk.functions.measures import build_aggregates
from roadrisk.models.frame import (
    SEVERITY_FACTORS,
    FEATURE_COLUMNS,
    complete_cases,
    build_predictors,
    aggregate_risk_cells,
)
from roadrisk.models.severity import FatalityModel, fit_per_group
from roadrisk.sources.literals import create_literal_df
from roadrisk.sources.scratch import checkpoint

_COUNTS = {"accidents": "sum(accidents)", "fatal": "sum(fatal)"}
BANDS_PER_LOG_ODDS = 64


def validate_by_year(model_df: DataFrame) -> DataFrame:
    """Score each year with a model fitted on all other years. ``model_df`` must include ``year``.

    Compare ``expected_fatal`` with ``fatal_rows`` for calibration; ``log_loss`` measures overall fit and ``auc``
    ranking quality. All three metrics are null for a year whose training data has no unique finite fit.
    """
    cells = checkpoint(
        aggregate_risk_cells(
            complete_cases(model_df).where("year IS NOT NULL"),
            ["year", *FEATURE_COLUMNS],
        )
    )
    scores = _score_held_out_years(cells, fit_per_group(_build_training_cells(cells)))
    softplus = "greatest(log_odds, 0D) + log1p(exp(-abs(log_odds)))"
    yearly_metrics = (
        _with_cumulative_negatives(scores)
        .groupBy("year")
        .agg(
            *build_aggregates(
                test_rows="sum(accidents)",
                fatal_rows="sum(fatal)",
                expected_fatal="sum(accidents / (1 + exp(-log_odds)))",
                log_loss=f"sum(accidents * ({softplus}) - fatal * log_odds) / sum(accidents)",
                won_pairs="sum(fatal * (lower_scored + (accidents - fatal) / 2D)) FILTER (WHERE log_odds IS NOT NULL)",
            )
        )
    )
    return yearly_metrics.selectExpr(
        "year",
        "sum(test_rows) OVER () - test_rows AS train_rows",
        "test_rows",
        "fatal_rows",
        "expected_fatal",
        "log_loss",
        "try_divide(won_pairs, double(fatal_rows) * (test_rows - fatal_rows)) AS auc",
    )


def _build_training_cells(cells: DataFrame) -> DataFrame:
    """Build each fold's training cells by subtracting the held-out year's counts from the overall totals."""
    overall_totals = (
        cells.groupBy(*FEATURE_COLUMNS)
        .agg(*build_aggregates(**_COUNTS))
        .withColumn("years", cells.selectExpr("collect_set(year)").scalar())
        .selectExpr("explode(years) AS year", *FEATURE_COLUMNS, *_COUNTS)
    )
    return (
        overall_totals.union(
            cells.selectExpr("year", *FEATURE_COLUMNS, "-accidents", "-fatal")
        )
        .groupBy("year", *FEATURE_COLUMNS)
        .agg(*build_aggregates(model="string(year)", **_COUNTS))
        .where("accidents > 0")
    )


def _score_held_out_years(
    cells: DataFrame, models: dict[str, FatalityModel]
) -> DataFrame:
    """Score each year with the model that held it out, and aggregate the counts by year and ``log_odds``."""
    weights = create_literal_df(
        cells.sparkSession,
        [
            (int(year), {term.column: term.coefficient for term in model.terms})
            for year, model in models.items()
            if model.converged
        ],
        "year int, weights map<string, double>",
    )
    log_odds = " + ".join(
        f"coalesce(weights['{predictor.column}'], 0D) * ({predictor.expression})"
        for predictor in build_predictors(SEVERITY_FACTORS)
    )
    scored = cells.join(weights, "year", "left").selectExpr(
        "*", f"IF(weights IS NULL, NULL, {log_odds}) AS log_odds"
    )
    return scored.groupBy("year", "log_odds").agg(*build_aggregates(**_COUNTS))


def _with_cumulative_negatives(scores: DataFrame) -> DataFrame:
    """Add the count of lower-scoring non-fatal accidents in the same year, accumulated over narrow score bands."""
    band_expr = f"coalesce(floor(log_odds * {BANDS_PER_LOG_ODDS}), 0)"
    banded_scores = scores.selectExpr(
        "*", f"{band_expr} AS band", "accidents - fatal AS others"
    )
    band_offsets = (
        banded_scores.groupBy("year", "band")
        .agg(*build_aggregates(others="sum(others)"))
        .selectExpr(
            "year",
            "band",
            "sum(others) OVER (PARTITION BY year ORDER BY band) - others AS in_lower_bands",
        )
    )
    within_band_count = (
        "sum(others) OVER (PARTITION BY year, band ORDER BY log_odds) - others"
    )
    return banded_scores.join(band_offsets, ["year", "band"]).selectExpr(
        "*", f"in_lower_bands + {within_band_count} AS lower_scored"
    )
