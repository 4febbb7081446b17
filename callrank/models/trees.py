"""Margins and exact Shapley values for tree ensembles.

Spark derives the features, and NumPy traverses the trees one Arrow batch at a time. Expressed as
SQL, an ensemble of hundreds of trees would exceed the JVM's code size limits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from callrank.functions.features import FeatureSet
from callrank.functions.sql import literal_array
from callrank.schema import FEATURE_LEVELS

# An ensemble is broadcast to every executor, at about 40 bytes per node.
MAX_NODES = 4_000_000


def require_broadcastable(nodes: int) -> None:
    """Raise ValueError if a model is too large to broadcast. Call this before fetching it."""
    if nodes > MAX_NODES:
        raise ValueError(
            f"a model of {nodes} nodes is too large; the limit is {MAX_NODES}"
        )


class Node(NamedTuple):
    """A split node, or a leaf if `feature` is None. `cover` is the node's training row count.

    A lead goes left if its feature is at most `split_at`, is one of `levels`, or is null while
    `null_left` is set. Children are indices into the tree, with the root at index 0.
    """

    feature: str | None = None
    split_at: float | None = None
    levels: Sequence[str] | None = None
    null_left: bool | None = None
    left_child: int | None = None
    right_child: int | None = None
    leaf_value: float | None = None
    cover: int = 0


Tree = Sequence[Node]
# A batch of leads, keyed by feature name. Numeric features use NaN for null. Categorical features
# are 1-based indices into FEATURE_LEVELS, with 0 for unknown values and -1 for null.
Batch = Mapping[str, np.ndarray]


def _goes_left(node: Node, values: np.ndarray) -> np.ndarray:
    if node.levels is not None:
        level_mask = [level in node.levels for level in FEATURE_LEVELS[node.feature]]
        return np.array([False, *level_mask, bool(node.null_left)])[values]
    return ~(values > node.split_at) if node.null_left else values <= node.split_at


def _child_cover_fractions(tree: Tree, node: Node) -> tuple[float, float]:
    left = tree[node.left_child].cover
    right = tree[node.right_child].cover
    return (
        (left / (left + right), right / (left + right)) if left + right else (0.5, 0.5)
    )


def _expected_value(tree: Tree, position: int = 0) -> float:
    node = tree[position]
    if node.feature is None:
        return node.leaf_value
    left, right = _child_cover_fractions(tree, node)
    return left * _expected_value(tree, node.left_child) + right * _expected_value(
        tree, node.right_child
    )


def _add_leaf_values(tree: Tree, batch: Batch, margins: np.ndarray) -> None:
    stack = [(tree[0], np.arange(len(margins)))]
    while stack:
        node, rows = stack.pop()
        if node.feature is None:
            margins[rows] += node.leaf_value
        elif len(rows):
            left_mask = _goes_left(node, batch[node.feature][rows])
            stack += [
                (tree[node.left_child], rows[left_mask]),
                (tree[node.right_child], rows[~left_mask]),
            ]


def _iter_leaf_paths(tree: Tree, batch: Batch) -> Iterator[tuple[float, dict]]:
    """Yield each leaf's value and its path as {feature: (cover fraction, mask of matching leads)}."""
    stack = [(tree[0], {})]
    while stack:
        node, path = stack.pop()
        if node.feature is None:
            yield node.leaf_value, path
            continue
        path_fraction, path_mask = path.get(node.feature, (1.0, True))
        left_mask = _goes_left(node, batch[node.feature])
        children = (node.left_child, node.right_child)
        for child, fraction, mask in zip(
            children, _child_cover_fractions(tree, node), (left_mask, ~left_mask)
        ):
            stack.append(
                (
                    tree[child],
                    {
                        **path,
                        node.feature: (path_fraction * fraction, path_mask & mask),
                    },
                )
            )


def _compute_path_weights(
    cover_fractions: np.ndarray, path_masks: np.ndarray, quadrature: tuple
) -> np.ndarray:
    """Compute the Shapley values of reaching one leaf, per path feature (row) and lead (column).

    The leaf's weight is a product with one factor per feature: `path_masks` if the feature is
    known, `cover_fractions` otherwise. The Shapley values of a product are integrals of a
    polynomial along the diagonal (Owen 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    deltas = path_masks - cover_fractions[:, None]
    integral = np.zeros(deltas.shape)
    for point, weight in zip(*quadrature):
        factors = cover_fractions[:, None] + (point + 1) / 2 * deltas
        integral += (
            weight / 2 * factors.prod(axis=0) / np.where(factors == 0, 1, factors)
        )
    return deltas * integral


def _compute_shapley_values(
    trees: Sequence[Tree], batch: Batch, size: int
) -> np.ndarray:
    totals = {feature: np.zeros(size) for feature in batch}
    quadratures = {}
    for leaf_value, path in (
        leaf for tree in trees for leaf in _iter_leaf_paths(tree, batch)
    ):
        depth = len(path)
        if depth == 0:
            continue
        if depth not in quadratures:
            quadratures[depth] = np.polynomial.legendre.leggauss((depth + 1) // 2)
        cover_fractions, path_masks = map(np.array, zip(*path.values()))
        if 1 << depth < size:
            # There are fewer possible mask patterns than leads, so precompute a lookup table.
            bits = np.arange(depth, dtype=np.int32)[:, None]
            patterns = np.arange(1 << depth) >> bits & 1
            lookup = leaf_value * _compute_path_weights(
                cover_fractions, patterns, quadratures[depth]
            )
            contributions = lookup.take((path_masks << bits).sum(axis=0), axis=1)
        else:
            contributions = leaf_value * _compute_path_weights(
                cover_fractions, path_masks, quadratures[depth]
            )
        for feature, contribution in zip(path, contributions):
            totals[feature] += contribution
    return np.column_stack(list(totals.values()))


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble whose margin is `base_margin` plus the lead's leaf value from each tree."""

    features: FeatureSet
    base_margin: float
    trees: Sequence[Tree]
    gives_log_odds: bool = True

    @property
    def base_value(self) -> float:
        """The expected margin when no feature is known."""
        return self.base_margin + sum(_expected_value(tree) for tree in self.trees)

    def _inputs(self) -> list[Column]:
        def encode_feature(name: str, sql: str) -> str:
            if name in FEATURE_LEVELS:
                return f"coalesce(array_position({literal_array(FEATURE_LEVELS[name])}, {sql}), -1)"
            return f"double({sql})"

        return [
            expr(encode_feature(name, sql))
            for name, sql in self.features.formulas().items()
        ]

    def _batch(self, columns: Sequence[pa.Array]) -> Batch:
        arrays = (column.to_numpy(zero_copy_only=False) for column in columns)
        return dict(zip(self.features.names, arrays))

    def margin(self) -> Column:
        """Return a column that computes the margin from the raw input columns."""

        @arrow_udf("double")
        def tree_margin(*columns: pa.Array) -> pa.Array:
            batch = self._batch(columns)
            margins = np.full(len(columns[0]), float(self.base_margin))
            for tree in self.trees:
                _add_leaf_values(tree, batch, margins)
            return pa.array(margins)

        return tree_margin(*self._inputs())

    def contributions(self) -> Column:
        """Return each feature's exact Shapley value, marginalising absent features by node cover."""

        @arrow_udf("array<double>")
        def tree_contributions(*columns: pa.Array) -> pa.Array:
            values = _compute_shapley_values(
                self.trees, self._batch(columns), len(columns[0])
            )
            offsets = np.arange(0, values.size + 1, len(columns), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, values.ravel())

        return tree_contributions(*self._inputs())
