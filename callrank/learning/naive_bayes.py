"""Categorical naive Bayes, fitted with a single aggregation."""

import math
from collections import defaultdict

from callrank.functions.sql import array, literal, literal_array, named_columns
from callrank.learning.fitted import AdditiveFit
from callrank.learning.preparation import (
    Encoding,
    bin_index_expressions,
    learn_bin_edges,
)
from callrank.learning.training_set import Balance, TrainingSet


def _discrete_codes(training: TrainingSet) -> dict[str, str]:
    """Return SQL encoding each feature as a bin index, count or level index (0 if unseen)."""
    features = training.preparation.features
    levels = {
        name: f"coalesce({code}, 0)"
        for name, code in training.preparation.codes().items()
    }
    bins = bin_index_expressions(features, learn_bin_edges(training.rows, features))
    return features.formulas() | bins | levels


def fit_naive_bayes(
    training: TrainingSet, encoding: Encoding, balance: Balance, *, smoothing: float
) -> AdditiveFit:
    """Count each feature's codes by class, and convert the smoothed counts to log-odds terms."""
    codes = _discrete_codes(training)
    counts_df = (
        training.rows.select("label", *named_columns(**codes))
        .selectExpr("label", f"posexplode({array(codes)}) AS (number, code)")
        .groupBy("number", "code")
        .agg(*named_columns(yes="count_if(label = 1)", no="count_if(label = 0)"))
    )
    counts = defaultdict(dict)
    for feature_idx, code, n_pos, n_neg in counts_df.collect():
        counts[feature_idx][code] = (n_pos, n_neg)
    total_pos = training.preparation.conversions
    total_neg = training.preparation.rows - total_pos

    def log_likelihood_ratio(n_pos: int, n_neg: int, n_codes: int) -> float:
        pos_likelihood = (n_pos + smoothing) / (total_pos + smoothing * n_codes)
        neg_likelihood = (n_neg + smoothing) / (total_neg + smoothing * n_codes)
        return math.log(pos_likelihood / neg_likelihood)

    terms = {}
    for feature_idx, (name, code) in enumerate(codes.items()):
        n_codes = max(counts[feature_idx]) + 1
        log_ratios = literal_array(
            log_likelihood_ratio(*counts[feature_idx].get(i, (0, 0)), n_codes)
            for i in range(n_codes)
        )
        terms[name] = (
            f"coalesce(get({log_ratios}, {code}), {literal(log_likelihood_ratio(0, 0, n_codes))})"
        )
    return AdditiveFit(training, math.log(total_pos / total_neg), terms)
