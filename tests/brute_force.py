"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import date
from decimal import Decimal

import numpy as np

from roadrisk.schema import PARTY_FIELDS
from tests.support import Row


def group_rows(rows: Iterable[Row], *keys: str) -> dict[object, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def split_line(text: str) -> list[str] | None:
    """Parse a CSV line into fields character by character. Return None if a quote is unterminated."""
    fields, state = [""], "start"
    for char in text:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == ",":
            state = "start"
            fields.append("")
        elif char == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + (
                '"' if state == "closed" else ""
            )
        else:
            state, fields[-1] = "plain", fields[-1] + char
    return None if state == "quoted" else fields


def validate_line(header: bytes, line: bytes) -> Row | str:
    """Return the typed record, or the rejection reason if the line is invalid."""
    try:
        columns = split_line(header.decode("cp950")) or []
    except UnicodeDecodeError:
        columns = []
    if not {field.header for field in PARTY_FIELDS} <= set(columns):
        return "header"
    try:
        raw_values = split_line(line.decode("cp950"))
    except UnicodeDecodeError:
        return "encoding"
    if raw_values is None or len(raw_values) > len(columns):
        return "shape"

    values = {}
    for name, dtype, source_column in PARTY_FIELDS:
        raw_value = (raw_values + [""] * len(columns))[columns.index(source_column)]
        if dtype == "string" or not raw_value:
            values[name] = raw_value or None
            continue
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", raw_value.strip(" ")):
            return "number"
        number = Decimal(raw_value)
        bound = 2**31 if dtype == "int" else 2**63
        if dtype != "double" and (
            number != int(number) or not -bound <= number < bound
        ):
            return "number"
        values[name] = float(number) if dtype == "double" else int(number)
    try:
        if None not in (values["roc_year"], values["month"], values["day"]):
            date(values["roc_year"] + 1911, values["month"], values["day"])
    except (ValueError, OverflowError):
        return "date"
    return values


def validate_archive(archived_lines: list[Row]) -> tuple[list[Row], list[Row]]:
    """Return the accepted and rejected records, ordered by file name and line."""
    accepted, rejected = [], []
    for file_name, rows in sorted(group_rows(archived_lines, "file_name").items()):
        lines = [
            row["line_bytes"]
            for row in sorted(rows, key=lambda row: row["line_id"])
            if row["line_bytes"]
        ]
        for record_no, line in enumerate(lines[1:], 1):
            record_key = {"file_name": file_name, "record_no": record_no}
            result = validate_line(lines[0], line)
            if isinstance(result, str):
                rejected.append({**record_key, "reason": result})
            else:
                accepted.append({**record_key, **result})
    return accepted, rejected


def fit_logit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit a logistic regression to unaggregated rows using IRLS and return coefficients and standard errors.

    Return None if the predictors are collinear or a fitted probability tends to 0 or 1 (separation).
    """
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        p = predict_probabilities(x, beta)
        sqrt_weights = np.sqrt(p * (1 - p))
        beta, _, rank, _ = np.linalg.lstsq(
            x * sqrt_weights[:, None], x @ beta * sqrt_weights + (y - p) / sqrt_weights
        )
        if rank < len(beta) or np.abs(x @ beta).max() > 30:
            return None
    return beta, np.sqrt(np.diag(np.linalg.inv(information(x, beta))))


def predict_probabilities(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(x * beta).sum(axis=1)))


def information(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    p = predict_probabilities(x, beta)
    return x.T @ (x * (p * (1 - p))[:, None])


def log_likelihood(y: np.ndarray, p: np.ndarray) -> float:
    return float(np.log(np.where(y == 1, p, 1 - p)).sum())


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail probability, using the closed form for integer degrees of freedom."""
    if dof == 0 or statistic == 0:
        return 1.0
    half = statistic / 2
    series = (
        math.exp((k / 2) * math.log(half) - half - math.lgamma(k / 2 + 1))
        for k in range(dof % 2, dof, 2)
    )
    return sum(series) + (math.erfc(math.sqrt(half)) if dof % 2 else 0)


def components(
    nodes: Iterable[Hashable], neighbours: Callable[[Hashable], Iterable[Hashable]]
) -> set[frozenset]:
    unvisited, result = set(nodes), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(neighbours(node))
            unvisited -= discovered
            component += discovered
        result.add(frozenset(component))
    return result
