"""Batched maximum-likelihood fitting of many logistic or Poisson regressions.

The input is pre-aggregated to one row of counts per model and distinct combination of predictor values, which gives
exactly the same fit as the raw observations. Each Newton iteration is one Spark job that computes per-partition sums
for all unfinished models, so a model's rows never have to be shuffled into a single partition.

MLlib runs a separate series of jobs per model, has no Firth correction and does not report when no finite MLE exists.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from roadrisk.operators.likelihood import (
    Block,
    Estimate,
    EvaluationPoint,
    Search,
    LikelihoodSums,
    block_sums,
    maximise,
    newton,
)
from roadrisk.sources.scratch import checkpoint


class Fit(NamedTuple):
    """The result of fitting one model. ``estimate`` is None if its likelihood has no unique finite maximum."""

    trials: int
    events: int
    # Number of observations in which each predictor is non-zero.
    support: np.ndarray
    estimate: Estimate | None

    @classmethod
    def of_nothing(cls, num_predictors: int) -> "Fit":
        return cls(0, 0, np.zeros(num_predictors), None)

    def numbers(self) -> list[tuple[float | None, float | None]]:
        """Return each predictor's coefficient and standard error, both None if there is no estimate."""
        if self.estimate is None:
            return [(None, None)] * len(self.support)
        return list(
            zip(self.estimate.coefficients.tolist(), self.estimate.std_errors.tolist())
        )


def fit_models(
    counts_df: DataFrame,
    predictors: Sequence[str],
    family: str,
    optional: Sequence[str] = (),
) -> dict[str, Fit]:
    """Fit one regression per value of the string column ``model``, using the ``trials`` and ``events`` counts.

    A predictor in ``optional`` that is 0 in all of a model's rows is excluded from it and gets a coefficient of 0.

    Each partition is first fitted locally. That fit is final for a model whose rows are all in one partition. For the
    others, the mean of the local fits is a warm start within a few iterations of the maximum.
    """
    cast_exprs = (
        f"double({column}) AS {column}" for column in ("trials", "events", *predictors)
    )
    counts_df = checkpoint(counts_df.selectExpr("model", *cast_exprs))
    required = np.array([predictor not in optional for predictor in predictors])

    first_pass = _sum_over_tasks(counts_df, partial(_fit_block, family, required))
    estimates, searches = {}, {}
    for model, totals in first_pass.items():
        num_blocks = totals["blocks"].item()
        num_converged = totals["solved"].item()
        if num_blocks > 1:
            start = (
                totals["coefficients"] / num_converged
                if num_converged
                else np.zeros(len(predictors))
            )
            searches[model] = newton(
                family, start, free=required | (totals["support"] > 0)
            )
        elif num_converged:
            estimates[model] = Estimate(
                totals["coefficients"],
                totals["std_errors"],
                totals["log_likelihood"].item(),
            )
    estimates |= _run_batched_searches(counts_df, family, searches)
    return {
        model: Fit(
            int(totals["trials"].item()),
            int(totals["events"].item()),
            totals["support"],
            estimates.get(model),
        )
        for model, totals in first_pass.items()
    }


def _fit_block(
    family: str, required: np.ndarray, _model: str, block: Block
) -> dict[str, ArrayLike]:
    support = block.trials @ (block.x != 0)
    estimate = maximise(family, block, free=required | (support > 0))
    counts = {
        "blocks": 1,
        "trials": block.trials.sum(),
        "events": block.events.sum(),
        "support": support,
    }
    return (
        {**counts, "solved": 1, **estimate._asdict()}
        if estimate
        else {**counts, "solved": 0}
    )


def _run_batched_searches(
    counts_df: DataFrame, family: str, searches: Mapping[str, Search]
) -> dict[str, Estimate | None]:
    """Run all Newton searches together, evaluating each round of requested points in one pass over the data."""
    estimates = {}
    points = {model: next(search) for model, search in searches.items()}
    while points:
        for model, totals in _sum_over_tasks(
            counts_df, partial(_evaluate_block, family, points)
        ).items():
            score = totals["score"]
            sums = LikelihoodSums(
                totals["log_likelihood"].item(),
                score,
                totals["information"].reshape(len(score), -1),
            )
            try:
                points[model] = searches[model].send(sums)
            except StopIteration as stop:
                estimates[model] = stop.value
                del points[model]
    return estimates


def _evaluate_block(
    family: str, points: Mapping[str, EvaluationPoint], model: str, block: Block
) -> dict[str, ArrayLike]:
    return block_sums(family, block, points[model])._asdict() if model in points else {}


def _sum_over_tasks(
    counts_df: DataFrame, block_fn: Callable[[str, Block], Mapping[str, ArrayLike]]
) -> dict[str, dict[str, np.ndarray]]:
    """Apply ``block_fn`` to each model's rows in each partition and sum its named results as flat arrays."""

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches, records = list(batches), []
        for model, model_pdf in pd.concat(batches).groupby("model") if batches else ():
            matrix = model_pdf.drop(columns="model").to_numpy()
            results = block_fn(
                model, Block(trials=matrix[:, 0], events=matrix[:, 1], x=matrix[:, 2:])
            )
            records += [
                (model, name, *entry)
                for name in results
                for entry in enumerate(np.ravel(results[name]))
            ]
        if records:
            yield pd.DataFrame(records)

    partials_df = counts_df.mapInPandas(
        process_partition, "model string, name string, slot bigint, value double"
    )
    totals = (
        partials_df.groupBy("model", "name", "slot")
        .sum("value")
        .toDF(*partials_df.columns)
        .toArrow()
        .to_pandas()
    )
    return {
        model: {
            name: elements["value"].to_numpy()
            for name, elements in results.groupby("name")
        }
        for model, results in totals.sort_values("slot").groupby("model")
    }
