"""Preprocessing statistics fitted on training data: caps, medians, scales, levels and bins."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from enum import StrEnum
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from callrank import schema
from callrank.functions.arithmetic import divide_up
from callrank.functions.features import FeatureSet, feature_expressions
from callrank.functions.sql import (
    array,
    literal,
    literal_array,
    map_lookup,
    named_columns,
    position_in,
    struct,
)
from callrank.operators.ordering import with_running_totals
from callrank.operators.quantiles import (
    quantile,
    rank_integer_counts,
    value_at_position_sql,
)
from callrank.session import run_concurrently

CAP_PERCENTILE = 99
QUANTILE_BINS = 5
# A standard deviation this small is only rounding error, so the feature is treated as constant.
_CONSTANT_STDDEV_THRESHOLD = 1e-12
# Tolerances for merging nearby bin edges, and for treating a value just below an edge as on it.
_MIN_EDGE_GAP = 1e-8
_EDGE_TOLERANCE = 1e-9
# Features capped or imputed with a quantile, mapped to the integer expression it is computed from.
_BOUNDED_FEATURES = {
    "campaign_w": "campaign",
    "previous_w": "previous",
    "pdays_clean": "nullif(pdays, -1)",
}


class Encoding(StrEnum):
    """How features are encoded as a vector."""

    # Numeric features median-imputed and scaled, categories one-hot: for linear and distance models.
    STANDARDISED = "standardised"
    # Numeric features unscaled with null as -1, categories one-hot.
    ONE_HOT = "one_hot"
    # Numeric features unscaled with null as -1, categories indexed for categorical tree splits.
    NATIVE = "native"


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing statistics, and the SQL that applies them to raw inputs."""

    features: FeatureSet = FeatureSet()
    rows: int = 0
    conversions: int = 0
    pdays_median: float | None = None
    means: Mapping[str, float] = field(default_factory=dict)
    deviations: Mapping[str, float] = field(default_factory=dict)
    levels: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: dict.fromkeys(schema.CATEGORICAL_FEATURES, ())
    )

    @classmethod
    def from_document(cls, document: Mapping) -> Preparation:
        """Deserialise the output of `to_document`."""
        return cls(**{**document, "features": FeatureSet(**document["features"])})

    def to_document(self) -> dict:
        """Return the fitted values as a JSON-serialisable dict."""
        return asdict(self)

    def seeing_duration(self, with_duration: bool = True) -> Preparation:
        """Return a copy whose feature set includes or excludes call duration."""
        return replace(
            self, features=replace(self.features, with_duration=with_duration)
        )

    @property
    def conversion_rate(self) -> float | None:
        """The fraction of training rows that converted."""
        return self.conversions / self.rows if self.rows else None

    @property
    def has_both_classes(self) -> bool:
        """Whether the training data has both positive and negative labels."""
        return 0 < self.conversions < self.rows

    def class_weight(self, label: int) -> float | None:
        """Return the row weight that gives this class half of the total weight."""
        count = self.conversions if label else self.rows - self.conversions
        return self.rows / (2 * count) if count else None

    @property
    def slots(self) -> list[tuple[str, str]]:
        """The (feature, level) of each one-hot slot."""
        return [
            (name, level) for name, levels in self.levels.items() for level in levels
        ]

    @property
    def width(self) -> int:
        """The length of the feature vector with one-hot encoding."""
        return len(self.features.numeric) + len(self.slots)

    def numbers(self, encoding: Encoding) -> dict[str, str]:
        """Return SQL for the numeric features in the given encoding."""
        exprs = self.features.formulas()
        names = self.features.numeric
        if encoding is Encoding.STANDARDISED:
            return {name: self._standardised(name, exprs[name]) for name in names}
        # Values for symmetric days differ in the last bit. Round them so trees can't split on that.
        for name in ("day_sin", "day_cos"):
            exprs[name] = f"rint({exprs[name]} * 1e12D) / 1e12D"
        return {name: f"coalesce(double({exprs[name]}), -1D)" for name in names}

    def _standardised(self, name: str, sql: str) -> str:
        if name == "pdays_clean":
            sql = f"coalesce({sql}, {literal(self.pdays_median or 0.0)})"
        mean = self.means.get(name, 0.0)
        stddev = self.deviations.get(name, 0.0)
        return f"(({sql} - {literal(mean)}) / {literal(stddev or 1.0)})"

    def per_level(
        self, value_fn: Callable[[str, str], str], otherwise: str | None
    ) -> dict[str, str]:
        """Return SQL mapping each category to `value_fn(feature, level)`, or `otherwise` if unseen."""
        exprs = self.features.formulas()
        return {
            name: map_lookup(
                exprs[name],
                {level: value_fn(name, level) for level in levels},
                otherwise,
            )
            for name, levels in self.levels.items()
        }

    def codes(self) -> dict[str, str]:
        """Return SQL for each category's index in the training levels, or null if unseen."""
        exprs = self.features.formulas()
        return {
            name: position_in(exprs[name], levels)
            for name, levels in self.levels.items()
        }

    def hot_slots(self) -> str:
        """Return SQL for the ascending array of a row's active one-hot indices."""
        indices = self.per_level(
            lambda *slot: str(self.slots.index(slot)), otherwise="-1"
        )
        return f"array_remove({array(indices.values())}, -1)"

    def flags(self) -> str:
        """Return SQL packing the one-hot slots into a bigint bitmask. Valid rows need at most 55 bits."""
        bits = self.per_level(
            lambda *slot: f"{1 << self.slots.index(slot)}L", otherwise="0L"
        )
        return " | ".join(bits.values())

    def one_hot(self) -> str:
        """Return SQL for the dense one-hot array of all categorical features."""

        def encode_level(name: str, level: str | None) -> str:
            return literal_array(float(level == other) for other in self.levels[name])

        encoded = self.per_level(encode_level, otherwise=None)
        return f"concat({', '.join(f'nvl({encoded[n]}, {encode_level(n, None)})' for n in encoded)})"


def _aggregate_bounded_features(
    df: DataFrame, split_filters: Sequence[str]
) -> dict[tuple[int, str], Row]:
    """Aggregate statistics for each split and each feature in `_BOUNDED_FEATURES`.

    `quantile` is the feature's cap or imputation value. `power_sums` holds the count, sum and sum
    of squares of the values that are neither capped nor imputed.
    """
    counts_df = (
        df.selectExpr(
            _membership_bitmask(split_filters),
            f"posexplode({array(_BOUNDED_FEATURES.values())}) AS (i, value)",
        )
        .filter("value IS NOT NULL")
        .groupBy("i", "value")
        .agg(
            *named_columns(
                counts=array(
                    f"sum(getbit(membership, {split_idx}))"
                    for split_idx in range(len(split_filters))
                )
            )
        )
        .selectExpr("i", "value", "posexplode(counts) AS (side, n)")
        .filter("n > 0")
    )
    is_imputed = "feature = 'pdays_clean'"
    is_uncapped = (
        f"{is_imputed} OR cum_n - n <= {CAP_PERCENTILE} * (total_n - 1) div 100"
    )
    power_sums = (
        f"sum(if({is_uncapped}, CAST({power} AS DECIMAL(19, 0)) * n, 0))"
        for power in ("1", "value", "bigint(value) * value")
    )
    stats_df = (
        rank_integer_counts(counts_df, ["side", "i"])
        .select("*", *named_columns(feature=f"{literal_array(_BOUNDED_FEATURES)}[i]"))
        .groupBy("side", "feature")
        .agg(
            *named_columns(
                quantile=f"if({is_imputed}, {quantile(1, 2)}, {quantile(CAP_PERCENTILE, 100)})",
                power_sums=array(power_sums),
            )
        )
    )
    return {(row.side, row.feature): row for row in stats_df.collect()}


def _membership_bitmask(split_filters: Sequence[str]) -> str:
    bits = (
        f"if({condition}, {1 << split_idx}L, 0L)"
        for split_idx, condition in enumerate(split_filters)
    )
    return f"{' | '.join(bits)} AS membership"


def _observed_levels_bitmask() -> str:
    """Return a SQL aggregate with a bitmask of the observed levels of each categorical feature."""
    exprs = feature_expressions()
    masks = {
        name: f"coalesce(bit_or(shiftleft(1, {position_in(exprs[name], levels)})), 0)"
        for name, levels in schema.FEATURE_LEVELS.items()
    }
    return struct(**masks)


def _decode_levels(masks: Sequence[Row]) -> dict[str, list[str]]:
    return {
        name: sorted(
            level
            for i, level in enumerate(levels)
            if any(mask[name] >> i & 1 for mask in masks)
        )
        for name, levels in schema.FEATURE_LEVELS.items()
    }


def learn_levels(df: DataFrame) -> dict[str, list[str]]:
    """Return each categorical feature's distinct levels in valid rows, sorted by code point."""
    return _decode_levels(
        [df.agg(*named_columns(seen=_observed_levels_bitmask())).first().seen]
    )


def _aggregate_by_membership(df: DataFrame, split_filters: Sequence[str]) -> list[Row]:
    """Aggregate counts, levels and moments of unbounded features, grouped by split membership."""
    exprs = feature_expressions()
    unbounded = [
        name
        for name in FeatureSet(with_duration=True).numeric
        if name not in _BOUNDED_FEATURES
    ]
    return (
        df.select(
            "*",
            *named_columns(
                **{f"_{name}": f"double({exprs[name]})" for name in unbounded}
            ),
        )
        .groupBy(expr(_membership_bitmask(split_filters)))
        .agg(
            *named_columns(
                rows="count(*)",
                conversions="sum(label)",
                means=struct(**{name: f"avg(_{name})" for name in unbounded}),
                variances=struct(**{name: f"var_pop(_{name})" for name in unbounded}),
                seen=_observed_levels_bitmask(),
            )
        )
        .collect()
    )


def _pooled_moments(
    groups: Sequence[Row], name: str, n_rows: int
) -> tuple[float, float]:
    mean = math.fsum(group.rows * group.means[name] for group in groups) / n_rows
    squared_deviations = (
        g.rows * (g.variances[name] + (g.means[name] - mean) ** 2) for g in groups
    )
    return mean, math.fsum(squared_deviations) / n_rows


def _bounded_moments(stats: Row | None, n_rows: int) -> tuple[float, float]:
    if stats is None:
        return 0.0, 0.0
    n_unchanged, total, sum_squares = map(int, stats.power_sums)
    replacement = Fraction(stats.quantile)
    mean = (total + (n_rows - n_unchanged) * replacement) / n_rows
    return float(mean), float(
        (sum_squares + (n_rows - n_unchanged) * replacement**2) / n_rows - mean**2
    )


def _build_preparation(
    groups: Sequence[Row], bounded_stats: Mapping[str, Row | None]
) -> Preparation:
    if not groups:
        return Preparation()
    n_rows = sum(group.rows for group in groups)
    moments = {
        name: _pooled_moments(groups, name, n_rows) for name in groups[0].means.asDict()
    }
    moments |= {
        name: _bounded_moments(stats, n_rows) for name, stats in bounded_stats.items()
    }
    stddevs = {name: math.sqrt(variance) for name, (_, variance) in moments.items()}
    return Preparation(
        FeatureSet(
            bounded_stats["campaign_w"].quantile, bounded_stats["previous_w"].quantile
        ),
        n_rows,
        sum(group.conversions for group in groups),
        bounded_stats["pdays_clean"].quantile if bounded_stats["pdays_clean"] else None,
        {name: mean for name, (mean, _) in moments.items()},
        {
            name: stddev if stddev > _CONSTANT_STDDEV_THRESHOLD else 0.0
            for name, stddev in stddevs.items()
        },
        _decode_levels([group.seen for group in groups]),
    )


def learn_preparations(
    df: DataFrame, split_filters: Sequence[str]
) -> list[Preparation]:
    """Fit one `Preparation` on the valid rows matching each filter, using two scans in total."""
    groups, bounded_stats = run_concurrently(
        df.sparkSession,
        lambda: _aggregate_by_membership(df, split_filters),
        lambda: _aggregate_bounded_features(df, split_filters),
    )
    return [
        _build_preparation(
            [group for group in groups if group.membership >> split_idx & 1],
            {name: bounded_stats.get((split_idx, name)) for name in _BOUNDED_FEATURES},
        )
        for split_idx in range(len(split_filters))
    ]


def learn_preparation(df: DataFrame) -> Preparation:
    """Fit a `Preparation` on an entire DataFrame of valid rows."""
    return learn_preparations(df, ["true"])[0]


def learn_caps(df: DataFrame, with_duration: bool = False) -> FeatureSet:
    """Fit only the caps that a `FeatureSet` needs, in one scan."""
    caps = {
        name: stats.quantile
        for (_, name), stats in _aggregate_bounded_features(df, ["true"]).items()
    }
    return FeatureSet(caps.get("campaign_w"), caps.get("previous_w"), with_duration)


def learn_bin_edges(df: DataFrame, features: FeatureSet) -> dict[str, list[float]]:
    """Compute the inner quintile edges of each continuous feature, treating null as -1.

    Quantiles use the averaged inverted CDF method, and duplicate edges are merged.
    """
    names = schema.CONTINUOUS_FEATURES + (
        (schema.LEAKAGE,) if features.with_duration else ()
    )
    exprs = features.formulas()
    values = array(f"coalesce({exprs[name]}, -1D)" for name in names)
    counts_df = (
        df.selectExpr(f"posexplode({values}) AS (feature_no, value)")
        .groupBy("feature_no", "value")
        .agg(*named_columns(n="count(*)"))
    )
    # Slice width grows with the value, which keeps both slice count and slice size moderate.
    ranked_df = with_running_totals(
        counts_df,
        ["feature_no"],
        ["value"],
        {"n": "n"},
        slices="floor(256 * asinh(value))",
    )
    inner_edges = [
        f"({value_at_position_sql(divide_up(f'{j} * total_n', QUANTILE_BINS) + ' - 1')}"
        f" + {value_at_position_sql(f'{j} * total_n div {QUANTILE_BINS}')}) / 2"
        for j in range(1, QUANTILE_BINS)
    ]
    edges_df = ranked_df.groupBy("feature_no").agg(
        *named_columns(e=array(["min(value)", *inner_edges, "max(value)"]))
    )
    result = {name: [] for name in names}
    for feature_idx, edges in edges_df.collect():
        distinct_edges = [
            edge
            for prev_edge, edge in pairwise(edges)
            if edge - prev_edge > _MIN_EDGE_GAP
        ]
        result[names[feature_idx]] = distinct_edges[:-1]
    return result


def bin_index_expressions(
    features: FeatureSet, edges: Mapping[str, Sequence[float]]
) -> dict[str, str]:
    """Return SQL for each continuous feature's bin index: the count of inner edges <= its value."""
    exprs = features.formulas()

    def bin_index_sql(name: str) -> str:
        value = f"coalesce({exprs[name]}, -1D) + {literal(_EDGE_TOLERANCE)}"
        return (
            "(0"
            + "".join(f" + int({literal(edge)} <= {value})" for edge in edges[name])
            + ")"
        )

    return {name: bin_index_sql(name) for name in edges}
