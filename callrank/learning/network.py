"""Distributed neural network training by parameter averaging (McDonald, Hall and Mann, 2010).

In each epoch, every partition runs mini-batch Adam on its rows from the shared weights, and Spark
averages the results. This gives many updates per pass, where a full-batch solver makes only one.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from callrank.frames import cached
from callrank.functions.sql import array, named_columns
from callrank.learning.blocks import Block, sum_over_partitions
from callrank.learning.preparation import Encoding
from callrank.learning.training_set import Balance, TrainingSet
from callrank.models.network import Network, sigmoid
from callrank.models.scoring import probability_sql

_BATCH_ROWS = 256
# The sigmoid's slope is at most 1/4. Smaller initial weights leave the network almost linear.
_SIGMOID_GAIN = 4
_INITIAL_LEARNING_RATE = 0.01
_MOMENTUM, _SQUARES_MOMENTUM = 0.9, 0.999
# Stop early after _PATIENCE epochs in a row that improve validation loss by less than _LEAST_GAIN.
_PATIENCE, _LEAST_GAIN = 5, 1e-4
# Multiples of this step sum exactly, so task completion order doesn't affect the model.
_QUANTISATION_STEP = 2.0**-32


@dataclass(frozen=True)
class NetworkFit:
    """A fitted multilayer perceptron."""

    model: Network

    def score(self, leads: DataFrame) -> DataFrame:
        """Add the predicted probability as a `score` column."""
        return leads.withColumn("_margin", self.model.margin()).select(
            *leads.columns, *named_columns(score=probability_sql(self.model, "_margin"))
        )

    def export(self) -> Network:
        """Return the model in the format that scoring jobs load."""
        return self.model


@dataclass(frozen=True)
class _Weights:
    """Weights and biases for layers of the given `sizes`, flattened into one array."""

    sizes: Sequence[int]
    values: np.ndarray

    def layers(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        offset = 0
        for fan_in, fan_out in pairwise(self.sizes):
            layer = self.values[offset : (offset := offset + (fan_in + 1) * fan_out)]
            yield layer[:-fan_out].reshape(fan_in, fan_out), layer[-fan_out:]

    def forward(self, inputs: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each layer's input activations and the output margins."""
        (*hidden, (output_weights, output_bias)), activations = self.layers(), [
            inputs.astype(self.values.dtype)
        ]
        for weights, biases in hidden:
            activations.append(sigmoid(activations[-1] @ weights + biases))
        return activations, (activations[-1] @ output_weights + output_bias).ravel()

    def gradient(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the batch's summed logistic loss by backpropagation."""
        (activations, margins), grads = self.forward(inputs), []
        errors = (sigmoid(margins) - labels).astype(margins.dtype)[:, None]
        for activation, (weights, _) in reversed(list(zip(activations, self.layers()))):
            grads[:0] = (activation.T @ errors).ravel(), errors.sum(axis=0)
            if activation is not activations[0]:
                errors = errors @ weights.T * activation * (1 - activation)
        return np.concatenate(grads)


def _init_weights(sizes: Sequence[int], base_rate: float, seed: int) -> _Weights:
    """Initialise Glorot weights, with biases that centre each unit and start at the base rate."""
    rng, params = np.random.default_rng(seed), []
    for depth, shape in enumerate(pairwise(sizes)):
        weights = rng.uniform(-_SIGMOID_GAIN, _SIGMOID_GAIN, shape) * math.sqrt(
            6 / sum(shape)
        )
        params += [weights.ravel(), -weights.sum(axis=0) / 2 * bool(depth)]
    params[-1] += math.log(base_rate / (1 - base_rate))
    return _Weights(sizes, np.concatenate(params, dtype=np.float32))


def _compute_input_stats(
    blocks: Iterator[Block], width: int, watched: float
) -> np.ndarray:
    """Return the total, validation and positive row counts, followed by the sum of each input."""
    totals = np.zeros(3 + width)
    for inputs, labels, draws in blocks:
        totals += [
            len(labels),
            (draws < watched).sum(),
            labels.sum(),
            *inputs.sum(axis=0),
        ]
    return totals


def _train_partition(
    blocks: Iterator[Block],
    start: _Weights,
    number: int,
    watched: float,
    fitted_rows: float,
) -> np.ndarray:
    """Train one epoch; return the validation loss at `start` and this partition's weighted parameters."""
    local_weights = replace(start, values=start.values.copy())
    rng = np.random.default_rng(number)
    avg_weights, first_moment, second_moment = np.zeros(
        (3, len(local_weights.values)), np.float32
    )
    val_loss = 0.0
    n_rows = 0
    step = 0
    learning_rate = _INITIAL_LEARNING_RATE / math.sqrt(number)
    for inputs, labels, draws in blocks:
        val_mask = draws < watched
        val_loss += np.logaddexp(
            0, (1 - 2 * labels[val_mask]) * start.forward(inputs[val_mask])[1]
        ).sum()
        train_indices = rng.permutation(np.flatnonzero(~val_mask))
        for offset in range(0, len(train_indices), _BATCH_ROWS):
            batch = train_indices[offset : offset + _BATCH_ROWS]
            step = step + 1
            gradient = local_weights.gradient(inputs[batch], labels[batch])
            first_moment += (gradient - first_moment) * (
                (1 - _MOMENTUM) / (1 - _MOMENTUM**step)
            )
            update_rate = (1 - _SQUARES_MOMENTUM) / (1 - _SQUARES_MOMENTUM**step)
            second_moment += (gradient**2 - second_moment) * update_rate
            local_weights.values[:] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
            # Average the weights, favouring later steps, to smooth out noise from the last batches.
            avg_weights += (local_weights.values - avg_weights) * (3 / (step + 2))
        n_rows += len(train_indices)
    return (
        np.rint(
            np.append(val_loss, avg_weights.astype(float) * n_rows / fitted_rows)
            / _QUANTISATION_STEP
        )
        * _QUANTISATION_STEP
    )


def fit_network(
    training: TrainingSet,
    encoding: Encoding,
    balance: Balance,
    *,
    hidden: tuple[int, ...],
    iterations: int,
    stopping_share: float,
) -> NetworkFit:
    """Train with early stopping on a `stopping_share` holdout, then run one epoch on all rows."""
    preparation = training.preparation
    width = training.preparation.width
    with cached(training.shuffled_blocks(encoding, balance)) as blocks:

        def aggregate(kernel, **kwargs) -> np.ndarray:
            return sum_over_partitions(blocks, width, partial(kernel, **kwargs))

        n_rows, n_val, n_pos, *input_sums = aggregate(
            _compute_input_stats, width=width, watched=stopping_share
        )
        early_stopping = 0 < n_val < n_rows
        full_data_kwargs = {"watched": 0, "fitted_rows": n_rows}
        train_kwargs = (
            {"watched": stopping_share, "fitted_rows": n_rows - n_val}
            if early_stopping
            else full_data_kwargs
        )
        best_weights = weights = _init_weights(
            [width, *hidden, 1], n_pos / n_rows, training.seed
        )
        best_loss, last_improved_epoch = math.inf, 0
        for epoch in range(1, iterations):
            result = aggregate(
                _train_partition, start=weights, number=epoch, **train_kwargs
            )
            if result[0] < best_loss - _LEAST_GAIN * n_val or not early_stopping:
                last_improved_epoch = epoch
            if result[0] < best_loss:
                best_weights, best_loss = weights, result[0]
            weights = replace(weights, values=result[1:].astype(np.float32))
            if epoch - last_improved_epoch >= _PATIENCE:
                break
        start = best_weights if early_stopping else weights
        result = aggregate(
            _train_partition,
            start=start,
            number=last_improved_epoch + 1,
            **full_data_kwargs,
        )

    numeric_exprs = preparation.numbers(encoding)
    model = Network(
        preparation.features,
        f"concat({array(numeric_exprs.values())}, {preparation.one_hot()})",
        [*numeric_exprs, *(feature for feature, _ in preparation.slots)],
        (np.array(input_sums) / n_rows).tolist(),
        [
            (w.tolist(), b.tolist())
            for w, b in replace(start, values=result[1:]).layers()
        ],
    )
    return NetworkFit(model)
