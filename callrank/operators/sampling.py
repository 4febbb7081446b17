"""Fold assignment and exact-size sampling. Results depend on the ids and seed, not on row order."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame

from callrank.config import FOLD_COUNT, SEED
from callrank.functions.arithmetic import random_key, safe_divide
from callrank.functions.sql import named_columns, explode_structs, struct
from callrank.operators.ordering import with_running_totals, with_position


def assign_stratified_folds(
    df: DataFrame, fold_count: int = FOLD_COUNT, seed: int = SEED
) -> DataFrame:
    """Add a random `fold`. Fold sizes differ by at most one, per `label` and overall.

    Rows are ordered by class, then by a random key, and assigned to folds round-robin.
    """
    order_by = ["label", random_key("lead_id", seed, "fold"), "lead_id"]
    numbered = with_running_totals(df, [], order_by, {"dealt": "1"})
    return numbered.selectExpr(
        *df.columns, f"int((cum_dealt - 1) % {fold_count}) AS fold"
    )


def assign_round_robin_folds(df: DataFrame, fold_count: int = FOLD_COUNT) -> DataFrame:
    """Add a `fold`, assigned round-robin within each class in file order."""
    numbered = with_position(df, by=["label"])
    return numbered.selectExpr(*df.columns, f"int(position % {fold_count}) AS fold")


def assign_contiguous_folds(df: DataFrame, fold_count: int = FOLD_COUNT) -> DataFrame:
    """Add a `fold` by splitting the file into contiguous blocks of equal size."""
    numbered = with_position(df)
    return numbered.selectExpr(
        *df.columns, f"int({fold_count} * position div total_n) AS fold"
    )


def audit_folds(df: DataFrame, fold_count: int = FOLD_COUNT) -> DataFrame:
    """Return the size and conversion rate of each fold's training and validation sets."""
    count_exprs = {"n": "count(*)", "yes": "count_if(label = 1)"}
    for fold in range(fold_count):
        count_exprs[f"n_{fold}"] = f"count_if(fold = {fold})"
        count_exprs[f"yes_{fold}"] = f"count_if(fold = {fold} AND label = 1)"
    fold_stats = (
        struct(
            fold=str(fold),
            n_train=f"n - n_{fold}",
            n_valid=f"n_{fold}",
            rate_train=safe_divide(f"yes - yes_{fold}", f"n - n_{fold}"),
            rate_valid=safe_divide(f"yes_{fold}", f"n_{fold}"),
        )
        for fold in range(fold_count)
    )
    return df.agg(*named_columns(**count_exprs)).select(explode_structs(fold_stats))


def _with_random_draw(df: DataFrame, seed: int) -> DataFrame:
    """Add a random key `_draw` and its log2 bucket `_magnitude`, which is non-decreasing in it."""
    draw = random_key("lead_id", seed, "sample")
    return df.select(
        "*", *named_columns(_draw=draw, _magnitude="int(log2(_draw + 1D))")
    )


def _take_lowest_draws(
    keyed: DataFrame, bucket_counts: Mapping[int, int], size: int
) -> DataFrame:
    """Return the `size` rows with the lowest `_draw`, given the row count per `_magnitude` bucket.

    The counts determine which buckets are needed, so only about `2 * size` rows are sorted.
    """
    buckets = sorted(bucket_counts)
    cumulative_counts = accumulate(bucket_counts[bucket] for bucket in buckets)
    cutoffs = [bucket for bucket, n in zip(buckets, cumulative_counts) if n >= size]
    candidates = keyed.filter(f"_magnitude <= {cutoffs[0]}") if cutoffs else keyed
    return (
        candidates.orderBy("_draw", "lead_id").limit(size).drop("_draw", "_magnitude")
    )


def random_sample(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Return a uniform random sample of exactly `size` rows, or all rows if there are fewer."""
    keyed = _with_random_draw(df, seed)
    return _take_lowest_draws(
        keyed, dict(keyed.groupBy("_magnitude").count().collect()), size
    )


def stratified_sample(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly `size` rows, preserving class proportions, or all rows if there are fewer."""
    keyed = _with_random_draw(df, seed)
    bucket_counts = {0: {}, 1: {}}
    for label, bucket, n in keyed.groupBy("label", "_magnitude").count().collect():
        bucket_counts[label][bucket] = n
    conversions = sum(bucket_counts[1].values())
    total = conversions + sum(bucket_counts[0].values())
    if total <= size:
        return df
    positive_size = (2 * size * conversions + total) // (2 * total)
    return _take_lowest_draws(
        keyed.filter("label = 1"), bucket_counts[1], positive_size
    ).unionByName(
        _take_lowest_draws(
            keyed.filter("label = 0"), bucket_counts[0], size - positive_size
        )
    )
