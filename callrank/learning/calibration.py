"""Calibrate a model's margins to log-odds using the training rows."""

import numpy as np
from pyspark.sql import Column, DataFrame

from callrank.functions.sql import named_columns

# Margins are aggregated into buckets of roughly this relative width, which bounds the bucket count.
_STEP = 1e-3
_NEWTON_STEPS = 100
# Weak regularisation towards the identity mapping keeps the fit finite for separable classes.
_RIDGE = 1e-3


def fit_platt_scaling(
    examples: DataFrame, margin: Column, with_slope: bool
) -> tuple[float, float]:
    """Return the offset and slope minimising weighted logistic loss for `offset + slope * margin`.

    Fits Platt scaling from a single aggregation. The slope is fixed at 1 unless `with_slope` is set.
    """
    buckets = (
        examples.withColumn("margin", margin)
        .groupBy(*named_columns(step=f"rint(asinh(margin) / {_STEP}D)"))
        .agg(
            *named_columns(
                margin="avg(margin)", weight="sum(weight)", won="sum(weight * label)"
            )
        )
    )
    _, margins, weights, positive_weights = np.array(sorted(buckets.collect())).T
    design_matrix = np.column_stack([np.ones_like(margins), margins * with_slope])
    delta = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        p = 0.5 + 0.5 * np.tanh((margins + design_matrix @ delta) / 2)
        gradient = design_matrix.T @ (weights * p - positive_weights) + _RIDGE * delta
        hessian = design_matrix.T * (
            weights * p * (1 - p)
        ) @ design_matrix + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        delta -= step / max(1, np.abs(step).sum())
    return float(delta[0]), float(1 + delta[1])
