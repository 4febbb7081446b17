"""Lead ranking and its evaluation: ranks, curves, deciles, calibration and summary metrics.

A *scores* table has the columns `lead_id`, `score` and `label`, plus any grouping columns, such as
the model. Each group is ranked by descending score, with ties broken by ascending id.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from callrank.config import DEFAULT_ECONOMICS, TOP_PERCENTAGES, Economics
from callrank.frames import checkpoint, union_tables
from callrank.functions.arithmetic import (
    divide_up,
    leading_bits,
    lift,
    percent,
    safe_divide,
    sign_of_sum,
)
from callrank.functions.sql import literal, named_columns, explode_structs, struct
from callrank.operators.histograms import densities
from callrank.operators.joins import balanced_join
from callrank.operators.ordering import with_running_totals
from callrank.operators.quantiles import (
    compute_inner_quantiles,
    count_quantiles_below_sql,
)

RANKING_METRICS = (
    "roc_auc",
    "pr_auc",
    "brier",
    *(f"lift_{pct}" for pct in TOP_PERCENTAGES),
    *(f"gain_{pct}" for pct in TOP_PERCENTAGES),
)

# SQL expressions over the columns tp, fp and fn.
PRECISION_SQL = "if(tp = 0, 0D, tp / (tp + fp))"
RECALL_SQL = safe_divide("tp", "tp + fn")
F1_SQL = "if(tp = 0, 0D, 2 * tp / (2 * tp + fp + fn))"

# SQL aggregates over one row per score, with running totals in descending score order.
ROC_AUC_SQL = safe_divide(
    "sum((n - conversions) * (cum_conversions - conversions / 2))",
    "double(sum(conversions)) * sum(n - conversions)",
)
PR_AUC_SQL = safe_divide(
    "sum(conversions * (cum_conversions / cum_n))", "sum(conversions)"
)


def materialise_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Checkpoint the scores without extra columns, for operators that scan them repeatedly."""
    return checkpoint(scores.select(*by, "lead_id", "score", "label"))


def rank_leads(
    scores: DataFrame,
    by: Sequence[str],
    sums: Mapping[str, str] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Add running totals of `n`, `conversions` and any `sums`; `cum_n` is the lead's rank."""
    all_sums = {"n": "1", "conversions": "label", **(sums or {})}
    return with_running_totals(
        materialise_scores(scores, by), by, ["-score", "lead_id"], all_sums, parts=parts
    )


def _count_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate `n` and `conversions` by group and score (as `value`) and checkpoint the result."""
    grouped = scores.groupBy(*by, *named_columns(value="score"))
    return checkpoint(
        grouped.agg(*named_columns(n="count(*)", conversions="sum(label)"))
    )


def build_lead_ranking(
    scores: DataFrame, by: Sequence[str], economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Return each lead with its rank and the cumulative expected conversions and profit."""
    # Sum the leading and trailing bits separately to avoid rounding error at any group size.
    score_parts = {
        "leading": leading_bits("score"),
        "trailing": f"score - {leading_bits('score')}",
    }
    return rank_leads(scores, by, score_parts).select(
        *by,
        "lead_id",
        "score",
        *named_columns(
            lead_rank="cum_n",
            expected_value=economics.profit("score", "1"),
            above_break_even=f"score >= {literal(economics.break_even)}",
            cum_conversions="cum_conversions",
            expected_conversions="cum_leading + cum_trailing",
            expected_profit=economics.profit("expected_conversions", "cum_n"),
        ),
    )


def _aggregate_metrics(
    per_score: DataFrame,
    by: Sequence[str],
    threshold: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate group metrics from per-score rows with running totals in descending score order."""
    squared_error = (
        "conversions * pow(1 - score, 2) + (n - conversions) * pow(score, 2)"
    )
    per_group = per_score.groupBy(*by, "total_n").agg(
        *named_columns(
            conversions="sum(conversions)",
            mean_score="sum(score * n) / total_n",
            roc_auc=ROC_AUC_SQL,
            pr_auc=PR_AUC_SQL,
            brier=f"sum({squared_error}) / total_n",
            tp=f"sum(if(score >= {threshold}, conversions, 0))",
            fp=f"sum(if(score >= {threshold}, n - conversions, 0))",
            **{name: f"sum({name})" for name in sum_cols},
        )
    )
    return per_group.withColumnRenamed("total_n", "n").select(
        "*",
        *named_columns(fn="conversions - tp", tn="n - conversions - fp"),
        *named_columns(
            precision=PRECISION_SQL,
            recall=RECALL_SQL,
            f1=F1_SQL,
            contacted_pct=percent("tp + fp", "n"),
        ),
    )


def compute_curve_metrics(
    scores: DataFrame, by: Sequence[str], threshold: str = "NULL"
) -> DataFrame:
    """Compute the metrics that do not depend on tie-breaking.

    Matches `compute_score_metrics` without lift and gain. Leads are counted by score in one scan,
    and only those counts are checkpointed and sorted.
    """
    sums = {"n": "n", "conversions": "conversions"}
    per_score = with_running_totals(_count_scores(scores, by), by, ["-value"], sums)
    return _aggregate_metrics(
        per_score.withColumnRenamed("value", "score"), by, threshold
    )


def compute_score_metrics(
    scores: DataFrame, by: Sequence[str], threshold: str = "NULL"
) -> DataFrame:
    """Compute each group's size, ranking metrics and classification metrics at `threshold`.

    `threshold` is a SQL expression over the `by` columns. Metrics that need an absent class are null.
    """
    top_sizes = {pct: divide_up(f"{pct} * total_n", 100) for pct in TOP_PERCENTAGES}
    top_conversions = {
        f"top_{pct}": f"sum(if(cum_n <= {k}, label, 0))" for pct, k in top_sizes.items()
    }
    per_score = (
        rank_leads(scores, by)
        .groupBy(*by, "total_n", "score")
        .agg(
            *named_columns(
                n="count(*)",
                conversions="sum(label)",
                cum_n="max(cum_n)",
                cum_conversions="max(cum_conversions)",
                **top_conversions,
            )
        )
    )
    lifts = {
        f"lift_{p}": lift(f"top_{p}", k, "conversions", "n")
        for p, k in top_sizes.items()
    }
    gains = {f"gain_{p}": safe_divide(f"top_{p}", "conversions") for p in top_sizes}
    per_group = _aggregate_metrics(per_score, by, threshold, list(top_conversions))
    return per_group.select("*", *named_columns(total_n="n", **lifts, **gains)).drop(
        "total_n", *top_conversions
    )


def build_decile_table(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's conversions, gain and lift by decile. Extra rows go to the first deciles."""
    base_size = "(total_n div 10)"
    remainder = "(total_n % 10)"
    in_larger_decile = f"cum_n <= {remainder} * ({base_size} + 1)"
    decile_index = f"if({in_larger_decile}, (cum_n - 1) div ({base_size} + 1), (cum_n - 1 - {remainder}) div {base_size})"
    total_cols = ("total_conversions", "total_n")
    # A decile's totals can be derived from its first and last rows alone.
    n = "max(cum_n) - min(cum_n - 1)"
    conversions = "max(cum_conversions) - min(cum_conversions - label)"
    return (
        rank_leads(scores, by, parts=10)
        .groupBy(*by, *total_cols, *named_columns(decile=f"int(1 + {decile_index})"))
        .agg(
            *named_columns(
                n=n,
                conversions=conversions,
                conversion_rate=safe_divide(conversions, n),
                lift=lift(conversions, n, *total_cols),
                score_min="min(score)",
                score_max="max(score)",
                cum_n="max(cum_n)",
                cum_conversions="max(cum_conversions)",
            )
        )
        .select(
            "*",
            *named_columns(
                cum_contacted_pct=percent("cum_n", "total_n"),
                cum_gain_pct=percent("cum_conversions", "total_conversions"),
                cum_lift=lift("cum_conversions", "cum_n", *total_cols),
            ),
        )
        .drop(*total_cols)
    )


def get_totals_at_percentages(
    ranked: DataFrame, rounding: Callable[[str, int], str], sums: Sequence[str]
) -> DataFrame:
    """Return the running totals of a ranking at each integer `pct` from 0 to 100.

    `contacts` is the row count for that percentage, rounded by `rounding`. Each name in `sums`
    gets a column `reached_<name>` with the total over those rows.
    """
    first_pct = f"if(cum_n = 1, 0, {divide_up('100 * cum_n - 50', 'total_n')})"
    last_pct = "least(100, (100 * cum_n + 50) div total_n)"
    candidate_pcts = f"if({first_pct} <= {last_pct}, sequence(int({first_pct}), int({last_pct})), NULL)"
    return (
        ranked.selectExpr("*", f"explode({candidate_pcts}) AS pct")
        .select("*", *named_columns(contacts=rounding("pct * total_n", 100)))
        .filter("cum_n = greatest(contacts, 1)")
        .select(
            "*",
            *named_columns(
                **{f"reached_{s}": f"if(contacts = 0, 0, cum_{s})" for s in sums}
            ),
        )
    )


def compute_curve_points(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curve points, one per distinct score, highest first."""
    sums = {"points": "1", "tp": "conversions", "fp": "n - conversions"}
    return with_running_totals(_count_scores(scores, by), by, ["-value"], sums).select(
        *by,
        *named_columns(
            point_no="cum_points",
            threshold="value",
            tp="cum_tp",
            fp="cum_fp",
            recall=safe_divide("tp", "total_tp"),
            fpr=safe_divide("fp", "total_fp"),
            precision=PRECISION_SQL,
        ),
    )


def calibration(scores: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute the mean score and conversion rate per quantile bin. Equal scores share a bin."""
    return (
        with_running_totals(_count_scores(scores, by), by, ["value"], {"n": "n"})
        .groupBy(*by, *named_columns(bin_no=f"1 + {count_quantiles_below_sql(bins)}"))
        .agg(
            *named_columns(
                n="sum(n)",
                mean_score="sum(value * n) / sum(n)",
                conversion_rate="sum(conversions) / sum(n)",
            )
        )
    )


def build_comparison_curves(
    points: DataFrame, calibration_bins: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Combine `compute_curve_points` and `calibration` output into three curves per group.

    Points are numbered. The `roc` and `pr` curves start at point 0, where no leads are called.
    """

    def point_sql(
        curve: str, point_no: str, threshold: str, n: str, x: str, y: str
    ) -> str:
        point_fields = {
            "point_no": f"bigint({point_no})",
            "threshold": f"double({threshold})",
            "n": n,
        }
        return struct(curve=literal(curve), **point_fields, x_value=x, y_value=y)

    curve_exprs = [
        point_sql("roc", "point_no", "threshold", "tp + fp", "fpr", "recall"),
        point_sql("pr", "point_no", "threshold", "tp + fp", "recall", "precision"),
    ]
    start_exprs = [
        point_sql(c, "0", "NULL", "0L", "0D", y)
        for c, y in (("roc", "0D"), ("pr", "1D"))
    ]
    bin_exprs = [
        point_sql("calibration", "bin_no", "NULL", "n", "mean_score", "conversion_rate")
    ]
    sources = (
        (points, curve_exprs),
        (points.filter("point_no = 1"), start_exprs),
        (calibration_bins, bin_exprs),
    )
    return union_tables(df.select(*by, explode_structs(exprs)) for df, exprs in sources)


def compute_score_densities(
    scores: DataFrame, by: Sequence[str], bins: int = 40
) -> DataFrame:
    """Compute an equal-width density histogram over each group's own score range."""
    margin = "if(min(score) = max(score), 0.5D, 0D)"
    score_ranges = scores.groupBy(*by).agg(
        *named_columns(low=f"min(score) - {margin}", high=f"max(score) + {margin}")
    )
    # The epsilon stops rounding error from moving a score on a bin edge into the bin below.
    bin_index = f"floor({bins} * (score - low) / (high - low) + 1e-9D)"
    counts = (
        balanced_join(scores, score_ranges, by, row_id="lead_id")
        .groupBy(
            *by,
            "low",
            "high",
            *named_columns(bin_no=f"int(1 + least({bins - 1}, {bin_index}))"),
        )
        .agg(*named_columns(n="count(*)"))
    )
    return densities(counts, by, str(bins))


def decile_cuts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with its nine exact score decile boundaries in `cuts`, ascending."""
    cut_struct = "struct(step, quantile, lower, upper, remainder)"
    checkpointed = checkpoint(scores.select(*by, "lead_id", "score"))
    deciles = compute_inner_quantiles(checkpointed, by, "score", "lead_id", 10)
    return deciles.groupBy(*by).agg(
        *named_columns(cuts=f"sort_array(collect_list({cut_struct}))")
    )


def assign_deciles(scores: DataFrame, cuts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each score's `decile` (1 is best) and `lower_cut`, using the output of `decile_cuts`."""
    difference_sign = sign_of_sum(
        [
            ("10", "score"),
            ("cut.remainder - 10", "cut.lower"),
            ("-cut.remainder", "cut.upper"),
        ]
    )
    at_or_above_cut = (
        f"score >= cut.upper OR (score > cut.lower AND {difference_sign} >= 0)"
    )
    return (
        balanced_join(scores, cuts, by, row_id="lead_id")
        .select(
            "*",
            *named_columns(decile=f"10 - size(filter(cuts, cut -> {at_or_above_cut}))"),
        )
        .select("*", *named_columns(lower_cut="get(cuts, 9 - decile).quantile"))
        .drop("cuts")
    )
