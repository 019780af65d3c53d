"""Numerical routines for regression fitting: per-block likelihood terms and Newton-Raphson optimisation."""

from collections.abc import Generator
from typing import NamedTuple

import numpy as np

LOGISTIC = "logistic"
FIRTH_LOGISTIC = "firth_logistic"
POISSON = "poisson"

# Firth-corrected steps use an approximate Hessian, so they converge more slowly on sparse data.
MAX_STEPS = {LOGISTIC: 100, POISSON: 100, FIRTH_LOGISTIC: 2000}
STEP_TOLERANCE = 1e-10
MAX_STEP_SIZE = 5.0
# The information matrix is treated as singular if the square root of a diagonal entry is below the first tolerance,
# or if an eigenvalue of the matrix scaled by those roots is below the second.
VANISHING_TOLERANCE = 1e-8
SINGULARITY_TOLERANCE = 1e-11


class Block(NamedTuple):
    """Grouped data: each row represents ``trials`` observations with predictors ``x`` and ``events`` total events."""

    x: np.ndarray
    trials: np.ndarray
    events: np.ndarray


class EvaluationPoint(NamedTuple):
    """Coefficients at which to evaluate the likelihood. Setting ``covariance`` adds Firth pseudo-counts to each row."""

    coefficients: np.ndarray
    covariance: np.ndarray | None = None


class LikelihoodSums(NamedTuple):
    """The log-likelihood, score vector and information matrix, all of which are additive across blocks."""

    log_likelihood: float
    score: np.ndarray
    information: np.ndarray


class Estimate(NamedTuple):
    """A maximum-likelihood estimate, with standard errors from the inverse information matrix."""

    coefficients: np.ndarray
    std_errors: np.ndarray
    log_likelihood: float


Search = Generator[EvaluationPoint, LikelihoodSums, Estimate | None]


def block_sums(family: str, block: Block, point: EvaluationPoint) -> LikelihoodSums:
    """Compute a block's contribution to the log-likelihood and its derivatives at ``point``."""
    x, trials, events = block
    eta = x @ point.coefficients
    if family == POISSON:
        expected = trials * np.exp(eta)
        return LikelihoodSums(
            np.sum(events * eta - expected),
            x.T @ (events - expected),
            (x.T * expected) @ x,
        )
    # Compute both probabilities in log space so that neither loses precision when the other is close to 1.
    log_p = -np.logaddexp(0, -eta)
    log_q = -np.logaddexp(0, eta)
    p, q = np.exp(log_p), np.exp(log_q)
    if point.covariance is not None:
        leverage = trials * p * q * np.sum((x @ point.covariance) * x, axis=1)
        trials = trials + leverage
        events = events + leverage / 2
    non_events = trials - events
    return LikelihoodSums(
        events @ log_p + non_events @ log_q,
        x.T @ (events * q - non_events * p),
        (x.T * (trials * p * q)) @ x,
    )


def newton(family: str, start: np.ndarray, free: np.ndarray) -> Search:
    """Maximise the likelihood over the ``free`` coefficients, yielding evaluation points and receiving their sums.

    Returns None if there is no unique finite maximum: collinear predictors make the information matrix singular, and
    separation either does the same or prevents convergence.
    """
    coefficients = np.where(free, start, 0.0)
    step = np.zeros(len(start))
    best_objective = -np.inf
    for _ in range(MAX_STEPS[family]):
        sums = yield EvaluationPoint(coefficients + step)
        objective = sums.log_likelihood
        if family == FIRTH_LOGISTIC:
            objective += np.linalg.slogdet(sums.information[np.ix_(free, free)])[1] / 2
        if not objective >= best_objective - 1e-10 * abs(best_objective):
            step /= 2
            continue
        coefficients = coefficients + step
        best_objective = objective
        covariance = _invert_information(sums.information, free)
        if covariance is None:
            return None
        step_sums = (
            (yield EvaluationPoint(coefficients, covariance))
            if family == FIRTH_LOGISTIC
            else sums
        )
        step[free] = np.linalg.solve(
            step_sums.information[np.ix_(free, free)], step_sums.score[free]
        )
        std_errors = np.sqrt(np.diag(covariance))
        if np.all(np.abs(step) <= STEP_TOLERANCE * np.clip(std_errors, 1, 1e3)):
            return Estimate(coefficients + step, std_errors, float(sums.log_likelihood))
        step *= min(1.0, MAX_STEP_SIZE / np.abs(step).max())
    return None


def maximise(family: str, block: Block, free: np.ndarray) -> Estimate | None:
    """Fit a model locally to a single block."""
    search = newton(family, np.zeros(len(free)), free)
    point = next(search)
    try:
        while True:
            point = search.send(block_sums(family, block, point))
    except StopIteration as stop:
        return stop.value


def _invert_information(information: np.ndarray, free: np.ndarray) -> np.ndarray | None:
    """Invert the information matrix over the free coefficients, with zeros elsewhere. Return None if singular."""
    free_idx = np.ix_(free, free)
    scale = np.sqrt(np.diag(information[free_idx]))
    if not np.all(scale > VANISHING_TOLERANCE):
        return None
    scale_matrix = np.outer(scale, scale)
    if (
        np.linalg.eigvalsh(information[free_idx] / scale_matrix)[0]
        < SINGULARITY_TOLERANCE
    ):
        return None
    inverse = np.zeros_like(information)
    inverse[free_idx] = (
        np.linalg.inv(information[free_idx] / scale_matrix) / scale_matrix
    )
    return inverse
