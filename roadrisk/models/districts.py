"""Reduced per-district fatality models for comparing risk factors across districts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from roadrisk.functions.measures import build_aggregates
from roadrisk.models.frame import (
    NUMERIC_PREDICTORS,
    complete_cases,
    aggregate_risk_cells,
)
from roadrisk.models.severity import fit_per_group
from roadrisk.sources.literals import create_literal_df
from roadrisk.sources.scratch import checkpoint

_FEATURE_COLUMNS = ("is_rain", "is_weekend", "age", "gender_code", "speed_limit")


def district_logits(
    model_df: DataFrame, min_outcomes: int = 5, cells_per_task: int = 50_000
) -> DataFrame:
    """Fit a logistic regression per district and return one row per district and numeric predictor.

    ``model_df`` must include ``district``. Estimates are null for a district with fewer than ``min_outcomes`` fatal or
    non-fatal complete cases, or without a unique finite fit. A district with up to ``cells_per_task`` feature
    combinations is fitted by a single task in the first pass; larger districts are partitioned across several tasks.
    """
    cases = complete_cases(model_df).where("district IS NOT NULL")
    cells = checkpoint(aggregate_risk_cells(cases, ["district", *_FEATURE_COLUMNS]))
    districts = cells.groupBy("district").agg(
        *build_aggregates(
            fitted_rows="sum(accidents)",
            fatal_rows="sum(fatal)",
            tasks=f"ceil(count(1) / {cells_per_task:d})",
        )
    )
    eligible = districts.where(
        f"least(fatal_rows, fitted_rows - fatal_rows) >= {min_outcomes:d}"
    )
    partitioned_cells = cells.join(eligible, "district").repartition(
        "district", pmod(F.hash(*_FEATURE_COLUMNS), "tasks")
    )
    models = fit_per_group(
        partitioned_cells.withColumnRenamed("district", "model"), factors=()
    )

    estimates = create_literal_df(
        model_df.sparkSession,
        (
            (district, term.column, term.coefficient, term.std_error)
            for district, model in models.items()
            for term in model.terms
        ),
        "district string, term string, coefficient double, std_error double",
    )
    terms = ", ".join(f"'{predictor.column}'" for predictor in NUMERIC_PREDICTORS)
    district_terms = districts.selectExpr(
        "district", f"explode(array({terms})) AS term", "fitted_rows", "fatal_rows"
    )
    return district_terms.join(estimates, ["district", "term"], "left")
