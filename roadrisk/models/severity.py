"""Logistic regression of a fatal outcome on weather, time, speed limit and first-party features.

Deaths are rare, so the model estimates the direction and relative strength of risk factors and is not suited to
predicting individual outcomes. If the likelihood has no unique finite maximum, terms are listed with null estimates.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadrisk.functions.distributions import two_sided_normal_tail
from roadrisk.functions.measures import build_aggregates, total
from roadrisk.models import frame
from roadrisk.models.independence import SIGNIFICANCE_LEVEL
from roadrisk.operators import glm, likelihood
from roadrisk.operators.ranking import with_record_numbers
from roadrisk.sources.files import Folder
from roadrisk.sources.literals import create_literal_df

log = logging.getLogger(__name__)

# The 0.975 quantile of the standard normal distribution, for 95% confidence intervals.
Z_95 = 1.959963984540054
MODEL_FILE = "fatality_model.json"
SUMMARY_COLUMNS = {
    "accidents": "bigint",
    "fatal_accidents": "bigint",
    "fatal_rate": "double",
    "fitted_rows": "bigint",
    "terms": "int",
    "log_likelihood": "double",
    "null_log_likelihood": "double",
    "mcfadden_r2": "double",
    "converged": "boolean",
}


class MissingBaselineError(ValueError):
    """Raised when a factor's baseline level does not occur in any complete case."""


class Term(NamedTuple):
    column: str
    name: str
    coefficient: float | None
    std_error: float | None


@dataclass(frozen=True)
class FatalityModel:
    """A fitted model, small enough to keep in memory, serialize as JSON and apply as a SQL expression."""

    terms: tuple[Term, ...]
    fitted_rows: int
    fatal_rows: int
    log_likelihood: float | None
    absent_baselines: tuple[str, ...]

    @property
    def converged(self) -> bool:
        return self.log_likelihood is not None

    @property
    def null_log_likelihood(self) -> float:
        """The log-likelihood of an intercept-only model on the same rows."""
        outcome_counts = (self.fatal_rows, self.fitted_rows - self.fatal_rows)
        return math.fsum(
            count * math.log(count / self.fitted_rows)
            for count in outcome_counts
            if count
        )

    def require_baselines(self) -> "FatalityModel":
        if self.absent_baselines:
            raise MissingBaselineError(
                f"No complete case has the baseline level {' or '.join(self.absent_baselines)}"
            )
        return self

    def log_odds(self) -> str:
        """Return SQL for the linear predictor over the model frame. Levels without a term contribute zero."""
        if not self.converged:
            return "double(NULL)"
        all_predictors = frame.build_predictors(
            [*frame.SEVERITY_FACTORS, frame.VEHICLE_CATEGORY]
        )
        expressions = {
            predictor.column: predictor.expression for predictor in all_predictors
        }
        return " + ".join(
            f"{float(term.coefficient)!r}D * ({expressions[term.column]})"
            for term in self.terms
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = [
            (index, term.name, term.coefficient, term.std_error)
            for index, term in enumerate(self.terms)
        ]
        return create_literal_df(
            spark,
            rows,
            "term_no int, term string, coefficient double, std_error double",
        )

    def save(self, folder: Folder) -> None:
        folder.write_json(MODEL_FILE, asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> "FatalityModel":
        payload = folder.read_json(MODEL_FILE)
        if payload is None:
            raise FileNotFoundError(f"There is no fitted model in {folder.path}")
        terms = tuple(Term(*term) for term in payload["terms"])
        return cls(
            **{
                **payload,
                "terms": terms,
                "absent_baselines": tuple(payload["absent_baselines"]),
            }
        )


def fit_per_group(
    cells: DataFrame,
    factors: Sequence[frame.Factor] = frame.SEVERITY_FACTORS,
    family: str = likelihood.LOGISTIC,
) -> dict[str, FatalityModel]:
    """Fit one model per value of the string column ``model``, given risk cells of complete cases."""
    predictors = frame.build_predictors(factors)
    design = cells.selectExpr(
        "model",
        "accidents AS trials",
        "fatal AS events",
        *frame.predictor_columns(predictors),
    )
    indicators = [
        indicator.column for factor in factors for indicator in factor.indicators
    ]
    fits = glm.fit_models(
        design,
        [predictor.column for predictor in predictors],
        family,
        optional=indicators,
    )
    return {name: _build_fatality_model(fit, factors) for name, fit in fits.items()}


def fit_severity(
    cells: DataFrame,
    factors: Sequence[frame.Factor] = frame.SEVERITY_FACTORS,
    family: str = likelihood.LOGISTIC,
) -> FatalityModel:
    """Fit the fatality model on the complete cases from ``aggregate_risk_cells``. Only observed levels get a term."""
    models = fit_per_group(
        frame.complete_cases(cells).selectExpr("*", "'all' AS model"), factors, family
    )
    model = models.get("all") or _build_fatality_model(
        glm.Fit.of_nothing(len(frame.build_predictors(factors))), factors
    )
    if model.converged:
        log.info("The fatality model converged on %d accidents", model.fitted_rows)
    else:
        log.warning(
            "The fatality model did not converge: its likelihood has no unique finite maximum"
        )
    return model


def fit_rare_events(cells: DataFrame) -> FatalityModel:
    """Fit the model with individual vehicle categories. ``cells`` must also be grouped by ``vehicle_category``.

    Firth's correction (Biometrika, 1993) keeps the estimates finite even for a category with no deaths.
    """
    return fit_severity(
        cells, (frame.PERIOD, frame.VEHICLE_CATEGORY), likelihood.FIRTH_LOGISTIC
    )


def _build_fatality_model(
    fit: glm.Fit, factors: Sequence[frame.Factor]
) -> FatalityModel:
    support = dict(zip(frame.build_predictors(factors), fit.support))
    terms = tuple(
        Term(predictor.column, predictor.term, *term_stats)
        for predictor, term_stats in zip(support, fit.numbers())
        if predictor in frame.NUMERIC_PREDICTORS or support[predictor]
    )
    absent_baselines = tuple(
        factor.baseline
        for factor in factors
        if sum(map(support.get, factor.indicators)) == fit.trials
    )
    return FatalityModel(
        terms,
        fit.trials,
        fit.events,
        fit.estimate and fit.estimate.log_likelihood,
        absent_baselines,
    )


def odds_ratios(spark: SparkSession, model: FatalityModel) -> DataFrame:
    """Return each risk factor's odds ratio, 95% Wald interval and p-value, rounded for publication."""
    return (
        model.coefficients(spark)
        .where(f"term != '{frame.INTERCEPT.term}'")
        .withColumn("p", two_sided_normal_tail("coefficient / std_error"))
        .selectExpr(
            "term",
            "round(coefficient, 4) AS coefficient",
            "round(exp(coefficient), 3) AS odds_ratio",
            f"round(exp(coefficient - {Z_95}D * std_error), 3) AS ci_low",
            f"round(exp(coefficient + {Z_95}D * std_error), 3) AS ci_high",
            "round(p, 5) AS p_value",
        )
    )


def risk_factor_table(odds_df: DataFrame) -> DataFrame:
    """Build forest-plot data from the published odds ratios, numbering terms bottom-up and starring significant ones."""
    return with_record_numbers(odds_df).selectExpr(
        "row_number() OVER (ORDER BY record_no DESC) AS plot_no",
        "term",
        f"IF(p_value < {SIGNIFICANCE_LEVEL}, concat(term, ' *'), term) AS label",
        "odds_ratio",
        "ci_high - odds_ratio AS arm_plus",
        "odds_ratio - ci_low AS arm_minus",
        "p_value",
    )


def model_summary(cells: DataFrame, model: FatalityModel) -> DataFrame:
    """Return one row with goodness-of-fit metrics and the fatal rate of all accidents in ``cells``, fitted or not."""
    accidents, fatal = cells.agg(
        *build_aggregates(accidents=total("accidents"), fatal=total("fatal"))
    ).first()
    summary = (
        accidents,
        fatal,
        fatal / accidents if accidents else None,
        model.fitted_rows,
        len(model.terms),
        model.log_likelihood,
        model.null_log_likelihood,
        (
            1 - model.log_likelihood / model.null_log_likelihood
            if model.converged
            else None
        ),
        model.converged,
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SUMMARY_COLUMNS.items()
    )
    return create_literal_df(cells.sparkSession, [summary], schema)
