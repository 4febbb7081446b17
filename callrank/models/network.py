"""Scoring and feature attribution for a small neural network on standardised features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from callrank.functions.features import FeatureSet


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class Network:
    """Fully connected network with sigmoid activations and a single log-odds output.

    Attributes:
        features: The features that the network inputs are derived from.
        inputs: SQL expression that builds the first layer's input array from the raw inputs.
        owners: Source feature name for each network input.
        typical: Mean of each input over the training rows, used as the attribution baseline.
        layers: Each layer's weights (one row per input) and biases.
    """

    features: FeatureSet
    inputs: str
    owners: Sequence[str]
    typical: Sequence[float]
    layers: Sequence[tuple[Sequence[Sequence[float]], Sequence[float]]]
    gives_log_odds: ClassVar[bool] = True

    def _sums(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return each layer's pre-activations."""
        pre_activations = []
        for weights, biases in self.layers:
            # Unlike matmul, einsum rounds a row the same way regardless of its batch position.
            pre_activations.append(
                np.einsum("ri,io->ro", inputs, np.array(weights)) + biases
            )
            inputs = sigmoid(pre_activations[-1])
        return pre_activations

    def _matrix(self, vectors: pa.Array) -> np.ndarray:
        return (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(self.owners))
        )

    @property
    def base_value(self) -> float:
        """The margin at the baseline (mean) input."""
        return self._sums(np.array([self.typical]))[-1].item()

    def margin(self) -> Column:
        """Return a column that computes the margin from the raw input columns."""

        @arrow_udf("double")
        def network_margin(vectors: pa.Array) -> pa.Array:
            return pa.array(self._sums(self._matrix(vectors))[-1].ravel())

        return network_margin(expr(self.inputs))

    def contributions(self) -> Column:
        """Return each feature's contribution to the difference from the baseline margin.

        Uses the DeepLIFT rescale rule (Shrikumar et al., 2017), so the contributions sum exactly
        to that difference.
        """

        @arrow_udf("array<double>")
        def network_contributions(vectors: pa.Array) -> pa.Array:
            inputs = self._matrix(vectors)
            baseline = np.array([self.typical])
            hidden_layers = zip(
                self.layers[:-1], self._sums(inputs), self._sums(baseline)
            )
            multipliers = np.array(self.layers[-1][0]).T
            for (weights, _), z, z_baseline in reversed(list(hidden_layers)):
                derivative = sigmoid((z + z_baseline) / 2) * sigmoid(
                    -(z + z_baseline) / 2
                )
                delta_out = sigmoid(z) - sigmoid(z_baseline)
                delta_in = z - z_baseline
                slopes = np.divide(
                    delta_out, delta_in, out=derivative, where=np.abs(delta_in) > 1e-6
                )
                multipliers = (multipliers * slopes) @ np.array(weights).T
            feature_mask = np.array(self.owners)[:, None] == np.array(
                self.features.names
            )
            return pa.array(
                list((multipliers * (inputs - baseline)) @ feature_mask),
                pa.list_(pa.float64()),
            )

        return network_contributions(expr(self.inputs))
