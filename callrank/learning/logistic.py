"""Ridge-penalised logistic regression, solved to convergence with Newton's method."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from callrank.frames import cached, create_local_table
from callrank.functions.sql import literal, named_columns
from callrank.learning.blocks import Block, sum_over_partitions
from callrank.learning.fitted import AdditiveFit, linear_terms
from callrank.learning.preparation import Encoding
from callrank.learning.training_set import Balance, TrainingSet

INTERCEPT = "intercept"
_MAX_ITERATIONS = 50
# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-4
# A relative increase in loss below this threshold is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticFit(AdditiveFit):
    """A logistic regression model, with coefficients keyed by term name."""

    coefficients: dict[str, float]


def _loss_and_derivatives(
    blocks: Iterator[Block],
    coefficients: np.ndarray,
    class_weights: tuple[float, float],
) -> np.ndarray:
    """Return the weighted loss, gradient and Hessian as one flat vector. The intercept is last."""
    size = len(coefficients)
    loss = 0.0
    gradient = np.zeros(size)
    hessian = np.zeros((size, size))
    for inputs, labels, _ in blocks:
        inputs = np.column_stack([inputs, np.ones(len(inputs))])
        margins = inputs @ coefficients
        weights = np.take(class_weights, labels.astype(int))
        p = 0.5 + 0.5 * np.tanh(margins / 2)
        loss += weights @ np.logaddexp(0, (1 - 2 * labels) * margins)
        gradient += (weights * (p - labels)) @ inputs
        inputs *= np.sqrt(weights * p * (1 - p))[:, None]
        hessian += inputs.T @ inputs
    return np.concatenate([[loss], gradient, hessian.ravel()])


def _minimise(
    objective: Callable[[np.ndarray], np.ndarray], ridge: np.ndarray
) -> np.ndarray:
    """Minimise `objective` plus the ridge penalty by Newton's method, halving steps that overshoot."""
    size, best_loss = len(ridge), np.inf
    coefficients = step = np.zeros(size)
    for _ in range(_MAX_ITERATIONS):
        candidate = coefficients - step
        (loss,), gradient, hessian = np.split(objective(candidate), [1, 1 + size])
        loss += ridge @ candidate**2 / 2
        if loss > best_loss * (1 + _ROUNDING_TOLERANCE):
            step = step / 2
            continue
        coefficients, best_loss = candidate, loss
        penalised_hessian = hessian.reshape(size, size) + np.diag(ridge)
        step = np.linalg.lstsq(penalised_hessian, gradient + ridge * coefficients)[0]
        if np.abs(step).max() < _STEP_TOLERANCE:
            return coefficients - step
    return coefficients


def fit_logistic(
    training: TrainingSet, encoding: Encoding, balance: Balance, *, penalty: float
) -> LogisticFit:
    """Minimise the weighted sum of logistic losses plus `penalty / 2` times the squared slopes."""
    preparation = training.preparation
    numeric_exprs = preparation.numbers(encoding)
    slots = preparation.slots
    weights = (
        tuple(map(preparation.class_weight, (0, 1)))
        if balance is Balance.WEIGHTS
        else (1, 1)
    )

    with cached(training.blocks(encoding, balance)) as blocks:

        def evaluate_objective(candidate: np.ndarray) -> np.ndarray:
            kernel = partial(
                _loss_and_derivatives, coefficients=candidate, class_weights=weights
            )
            return sum_over_partitions(blocks, preparation.width, kernel)

        ridge = np.append(np.full(preparation.width, penalty), 0.0)
        *slopes, intercept = _minimise(evaluate_objective, ridge).tolist()

    names = [*numeric_exprs, *(f"{name}_{level}" for name, level in slots), INTERCEPT]
    terms = linear_terms(training, encoding, slopes)
    return LogisticFit(
        training, intercept, terms, dict(zip(names, [*slopes, intercept]))
    )


def coefficient_table(spark: SparkSession, coefficients: dict[str, float]) -> DataFrame:
    """Return coefficients and odds ratios, ranked by magnitude. The intercept's rank is null."""
    is_intercept = f"term = {literal(INTERCEPT)}"
    rank = (
        f"row_number() OVER (PARTITION BY {is_intercept} ORDER BY abs(coef) DESC, term)"
    )
    return create_local_table(
        spark, coefficients.items(), "term string, coef double"
    ).select(
        "*",
        *named_columns(
            odds_ratio="exp(coef)", magnitude_rank=f"if({is_intercept}, NULL, {rank})"
        ),
    )
