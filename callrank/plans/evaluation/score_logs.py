"""Evaluate models from their logged scores. Duplicate log records are counted once."""

from pyspark.sql import DataFrame, SparkSession

from callrank.config import DEFAULT_ECONOMICS, Economics
from callrank.functions.sql import literal
from callrank.operators import approximate, diagnostics, ranking, thresholds
from callrank.operators.validation import clean_score_log, get_labelled_scores
from callrank.sources.contacts import union_datasets, read_valid_holdout
from callrank.sources.tables import read_table
from callrank.sources.workspace import Workspace

BREAK_EVEN = DEFAULT_ECONOMICS.break_even
_MODEL_KEYS = ["model"]
_DATASET_MODEL_KEYS = ["dataset", "model"]


def _read_train_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_scores(read_table(spark, data_dir, "train_scores"))


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_scores(read_table(spark, data_dir, "holdout_scores"))


def _read_all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_datasets(
        _read_train_scores(spark, data_dir), _read_holdout_scores(spark, data_dir)
    )


def _read_holdout_scores_with_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_holdout_scores(spark, data_dir).join(
        read_valid_holdout(spark, data_dir).drop("label"), "lead_id"
    )


def _compute_train_threshold_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.threshold_outcomes(
        _read_train_scores(spark, data_dir), _MODEL_KEYS
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC-AUC, average precision, Brier score, lift and gain per dataset."""
    metrics = ranking.compute_score_metrics(
        _read_all_scores(spark, data_dir), _DATASET_MODEL_KEYS
    )
    return metrics.select(
        *_DATASET_MODEL_KEYS, "n", "conversions", *ranking.RANKING_METRICS
    )


def approximate_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ranking quality without sorting its scores, for routine monitoring."""
    return approximate.sketch_metrics(_read_train_scores(spark, data_dir), _MODEL_KEYS)


def global_lead_ranking(
    spark: SparkSession, data_dir: str, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Rank all leads per model, with cumulative conversions and expected profit."""
    return ranking.build_lead_ranking(
        _read_train_scores(spark, data_dir), _MODEL_KEYS, economics
    )


def decile_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversions and lift by score decile for each dataset and model."""
    return ranking.build_decile_table(
        _read_all_scores(spark, data_dir), _DATASET_MODEL_KEYS
    )


def stored_cut_deciles(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write each model's decile `cuts` from training scores, and use them to bin hold-out leads."""
    train, holdout = (
        clean_score_log(read_table(spark, data_dir, name))
        for name in ("train_scores", "holdout_scores")
    )
    with Workspace(spark, workspace).run("stored_cut_deciles") as out:
        cuts = out.write("cuts", ranking.decile_cuts(train, _MODEL_KEYS))
    binned = ranking.assign_deciles(holdout, cuts, _MODEL_KEYS)
    return binned.select("model", "lead_id", "score", "decile", "lower_cut")


def approximate_decile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's nine decile cuts from a sketch."""
    scores = clean_score_log(read_table(spark, data_dir, "train_scores"))
    return approximate.sketch_decile_cuts(scores, _MODEL_KEYS)


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every point of each model's ROC and precision-recall curves."""
    return ranking.compute_curve_points(
        _read_train_scores(spark, data_dir), _MODEL_KEYS
    ).drop("point_no")


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with the observed conversion rate in ten quantile bins."""
    return ranking.calibration(_read_all_scores(spark, data_dir), _DATASET_MODEL_KEYS)


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's hold-out score distribution for converters and non-converters."""
    scores = _read_holdout_scores(spark, data_dir).selectExpr(
        "*", "if(label = 1, 'yes', 'no') AS y"
    )
    return ranking.compute_score_densities(scores, ["model", "y"])


def segment_metrics(
    spark: SparkSession, data_dir: str, threshold: float = BREAK_EVEN
) -> DataFrame:
    """Compute each model's performance by occupation, age group and channel."""
    scored = _read_holdout_scores_with_contacts(spark, data_dir)
    return diagnostics.segment_quality(scored, _MODEL_KEYS, literal(threshold))


def error_group_profiles(
    spark: SparkSession, data_dir: str, threshold: float = BREAK_EVEN
) -> DataFrame:
    """Compute each model's confusion matrix, with mean client attributes per cell."""
    scored = _read_holdout_scores_with_contacts(spark, data_dir)
    return diagnostics.error_profiles(scored, _MODEL_KEYS, literal(threshold))


def error_category_mix(
    spark: SparkSession, data_dir: str, threshold: float = BREAK_EVEN
) -> DataFrame:
    """Compare category distributions across the cells of each model's confusion matrix."""
    scored = _read_holdout_scores_with_contacts(spark, data_dir)
    return diagnostics.error_mix(scored, _MODEL_KEYS, literal(threshold))


def threshold_curve(
    spark: SparkSession, data_dir: str, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Tabulate calls, errors and profit over a grid of decision thresholds."""
    return thresholds.profit_by_threshold(
        _compute_train_threshold_outcomes(spark, data_dir), _MODEL_KEYS, economics
    )


def operating_thresholds(
    spark: SparkSession, data_dir: str, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Select each model's most profitable threshold, with best-F1 and call-everyone baselines."""
    return thresholds.best_thresholds(
        _compute_train_threshold_outcomes(spark, data_dir), _MODEL_KEYS, economics
    )


def value_cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the optimal threshold and its profit vary with the value-to-cost ratio."""
    return thresholds.ratio_sensitivity(
        _compute_train_threshold_outcomes(spark, data_dir), _MODEL_KEYS
    )


def holdout_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the thresholds chosen on training scores to the hold-out, per value-to-cost ratio."""
    train_thresholds = value_cost_sensitivity(spark, data_dir)
    return thresholds.apply_sensitivity(
        train_thresholds, _read_holdout_scores(spark, data_dir), _MODEL_KEYS
    )


def contact_strategies(
    spark: SparkSession, data_dir: str, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Compare calling strategies: top-ranked leads, leads above break-even, everyone and no one."""
    scores = _read_holdout_scores(spark, data_dir)
    return thresholds.strategy_table(
        scores, _MODEL_KEYS, economics.break_even, economics
    )


def profit_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised gain and profit by the fraction of ranked leads called."""
    return thresholds.profit_by_share(
        _read_holdout_scores(spark, data_dir), _MODEL_KEYS
    )
