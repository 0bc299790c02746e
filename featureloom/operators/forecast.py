"""A logistic model of the training label, fitted by Newton's method with one aggregate for each step."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PENALTY = 0.005
STEPS = 100
CONVERGED = 1e-14


@dataclass(frozen=True)
class LabelModel:
    """``probability = 1 / (1 + exp(-(intercept + sum(weights * inputs))))``."""

    intercept: float
    weights: tuple[float, ...]
    n_rows: int

    def probability(self, inputs: list[Column]) -> Column:
        return 1 / (1 + F.exp(-_score([self.intercept, *self.weights], inputs)))


def _score(coefficients, inputs: list[Column]) -> Column:
    score = F.lit(float(coefficients[0]))
    for weight, value in zip(coefficients[1:], inputs, strict=True):
        score += float(weight) * value
    return score


def _measured(rows: DataFrame, label: str, inputs: list[str], at: np.ndarray, penalty: float) -> tuple[float, np.ndarray, np.ndarray]:
    """The objective at the coefficients ``at`` with its gradient and curvature, from one pass over the rows."""
    columns = [F.lit(1.0), *map(F.col, inputs)]
    score, size = _score(at, columns[1:]), len(at)
    # ln(1 + exp(-m)) for the margin m, written so that exp cannot overflow.
    margin = F.when(F.col(label), score).otherwise(-score)
    loss = F.ln(1 + F.exp(-F.abs(margin))) + F.greatest(-margin, F.lit(0.0))
    p = F.col("p")
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.withColumn("loss", loss).withColumn("p", 1 / (1 + F.exp(-score))).agg(
        F.avg("loss"),
        *[F.avg((p - F.col(label).cast("double")) * c) for c in columns],
        *[F.avg(p * (1 - p) * columns[i] * columns[j]) for i, j in upper],
    ).first()
    ridge = np.array([0.0] + [penalty] * (size - 1))
    curvature = np.diag(2 * ridge)
    for (i, j), value in zip(upper, sums[1 + size :], strict=True):
        curvature[i, j] += value
        curvature[j, i] = curvature[i, j]
    return sums[0] + float(ridge @ at**2), np.array(sums[1 : 1 + size]) + 2 * ridge * at, curvature


def fit_label(rows: DataFrame, label: str, inputs: list[str], penalty: float = PENALTY) -> LabelModel | None:
    """Minimises the mean log loss plus ``penalty`` times the squared weights (the intercept is free).

    ``rows`` has no NULLs in these columns and is read once for each step, so it should be a stored table. Only sums
    reach the driver. Steps that do not lower the objective are halved. If all labels are equal, the probability is
    that label for any input; without rows there is no model.
    """
    n_rows, n_true = rows.agg(F.count("*"), F.count_if(label)).first()
    if not n_rows:
        return None
    if n_true in (0, n_rows):
        return LabelModel(math.inf if n_true else -math.inf, (0.0,) * len(inputs), n_rows)
    at = np.zeros(len(inputs) + 1)
    at[0] = math.log(n_true / (n_rows - n_true))
    value, slope, curvature = _measured(rows, label, inputs, at, penalty)
    for _ in range(STEPS):
        step = np.linalg.solve(curvature, slope)
        gain = float(slope @ step)
        if gain < CONVERGED:
            break
        while True:
            tried = _measured(rows, label, inputs, at - step, penalty)
            if tried[0] < value or np.abs(step).max() < CONVERGED:
                break
            step /= 2
        at = at - step
        value, slope, curvature = tried
    return LabelModel(float(at[0]), tuple(map(float, at[1:])), n_rows)
