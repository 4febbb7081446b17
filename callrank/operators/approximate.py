"""Approximate statistics with bounded error, using mergeable sketches to avoid sorting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from callrank.functions.arithmetic import divide_up, safe_divide
from callrank.functions.sql import (
    literal,
    literal_array,
    named_columns,
    explode_structs,
    struct,
)
from callrank.operators.joins import balanced_join
from callrank.operators.ordering import with_bucket_index
from callrank.operators.ranking import PR_AUC_SQL, ROC_AUC_SQL

# The quantile sketch's relative rank error is about 1 / accuracy.
_SKETCH_ACCURACY = 10_000
# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8 percent.
_REGISTER_BITS = 14
_CUT_BITS = 11


def sketch_profile(
    df: DataFrame, fields: Sequence[str], numeric_fields: Sequence[str]
) -> DataFrame:
    """Compute each field's exact non-null count, approximate distinct count and, if numeric, quantiles."""
    percentiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

    def build_profile_sql(field: str) -> str:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hash_sql = f"if({field} IS NULL, NULL, xxhash64({field}))"
        quantiles_sql = f"percentile_approx({field}, {literal_array(percentiles.values())}, {_SKETCH_ACCURACY})"
        return struct(
            field=literal(field),
            n_values=f"count({field})",
            approx_distinct=f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {_REGISTER_BITS}))",
            quantiles=quantiles_sql if field in numeric_fields else "NULL",
        )

    return (
        df.agg(
            *named_columns(
                **{f"_{field}": build_profile_sql(field) for field in fields}
            )
        )
        .select(explode_structs(f"_{field}" for field in fields))
        .select(
            "*",
            *named_columns(
                **{name: f"quantiles[{i}]" for i, name in enumerate(percentiles)}
            ),
        )
        .drop("quantiles")
    )


def sketch_decile_cuts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return nine rows per group, each with an observed score approximating a decile boundary."""
    deciles = literal_array(step / 10 for step in range(1, 10))
    return (
        scores.groupBy(*by)
        .agg(
            *named_columns(
                n="count(*)",
                cuts=f"percentile_approx(score, {deciles}, {_SKETCH_ACCURACY})",
            )
        )
        .selectExpr(*by, "n", "posexplode(cuts) AS (position, cut)")
        .selectExpr(*by, "position + 1 AS cut_no", "n", "cut")
    )


def sketch_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate roc_auc, pr_auc and gain_20 for each group from about 4,000 bins.

    Bin boundaries are approximate quantiles of the positive-class scores, and each boundary value
    gets its own bin. Every other bin holds only about 1/2048 of the conversions, which bounds
    the error regardless of score distribution or ties.
    """
    num_quantiles = 1 << _CUT_BITS
    percentiles = literal_array(
        step / num_quantiles for step in range(1, num_quantiles)
    )
    cuts_sql = (
        f"array_distinct(percentile_approx(score, {percentiles}, {_SKETCH_ACCURACY}))"
    )
    cuts = scores.filter("label = 1").groupBy(*by).agg(*named_columns(cuts=cuts_sql))
    scores_with_cuts = balanced_join(scores, cuts, by, row_id="lead_id", how="left")
    bins = (
        with_bucket_index(scores_with_cuts, "passed", "score", col("cuts"), _CUT_BITS)
        .groupBy(
            *by,
            *named_columns(bin_no="2 * passed - int(get(cuts, passed - 1) <=> score)"),
        )
        .agg(*named_columns(n="count(*)", conversions="sum(label)"))
    )
    partition_clause = f"PARTITION BY {', '.join(by)}"
    ranked_bins = bins.select(
        "*",
        *named_columns(
            cum_n=f"sum(n) OVER ({partition_clause} ORDER BY bin_no DESC)",
            cum_conversions=f"sum(conversions) OVER ({partition_clause} ORDER BY bin_no DESC)",
            total_n=f"sum(n) OVER ({partition_clause})",
        ),
    )
    top_fraction_sql = (
        f"greatest(0, least(n, {divide_up('20 * total_n', 100)} - (cum_n - n))) / n"
    )
    return ranked_bins.groupBy(*by).agg(
        *named_columns(
            n="sum(n)",
            conversions="sum(conversions)",
            roc_auc=ROC_AUC_SQL,
            pr_auc=PR_AUC_SQL,
            gain_20=safe_divide(
                f"sum(conversions * ({top_fraction_sql}))", "sum(conversions)"
            ),
        )
    )
