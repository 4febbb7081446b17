"""Model-specific feature preparation, always fitted on training rows only."""

from pyspark.sql import DataFrame, SparkSession

from callrank.config import FOLD_COUNT, SEED
from callrank.frames import scratch_table, create_local_table
from callrank.functions.sql import named_columns
from callrank.learning import similarity
from callrank.learning.preparation import (
    Encoding,
    Preparation,
    bin_index_expressions,
    learn_bin_edges,
    learn_caps,
    learn_levels,
    learn_preparation,
    learn_preparations,
)
from callrank.operators import sampling
from callrank.sources.contacts import (
    union_datasets,
    read_clean_train,
    read_labelled_train,
    read_raw_contacts,
    read_valid_holdout,
    read_valid_train,
)
from callrank.sources.workspace import Workspace

SUBSAMPLE_ROWS = 10_000


def linear_design_matrix(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build standardised numeric features and one-hot indices for linear and distance-based models.

    Writes `preparation.json`; load it with `Preparation.from_document` to transform new rows.
    """
    train = scratch_table(read_clean_train(spark, data_dir))
    preparation = learn_preparation(train)
    with Workspace(spark, workspace).run("linear_design_matrix") as out:
        out.write_json("preparation.json", preparation.to_document())
    numeric_exprs = preparation.numbers(Encoding.STANDARDISED)
    return union_datasets(train, read_valid_holdout(spark, data_dir)).select(
        "dataset",
        "lead_id",
        *named_columns(**{f"z_{name}": sql for name, sql in numeric_exprs.items()}),
        *named_columns(
            n_slots=str(len(preparation.slots)), hot_slots=preparation.hot_slots()
        ),
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categorical features for tree models. Values unseen in training become null."""
    code_exprs = Preparation(
        levels=learn_levels(read_clean_train(spark, data_dir))
    ).codes()
    return union_datasets(*read_raw_contacts(spark, data_dir)).select(
        "dataset",
        "lead_id",
        *named_columns(**{f"{name}_code": sql for name, sql in code_exprs.items()}),
        *named_columns(pdays_filled="coalesce(pdays, -1)"),
    )


def quintile_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise continuous features into up to five ordered bins for discrete-input models."""
    train = scratch_table(read_clean_train(spark, data_dir))
    features = learn_caps(train)
    bin_exprs = bin_index_expressions(features, learn_bin_edges(train, features))
    return union_datasets(train, read_valid_holdout(spark, data_dir)).select(
        "dataset",
        "lead_id",
        *named_columns(**{f"{name}_bin": sql for name, sql in bin_exprs.items()}),
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, workspace: str | None = None, seed: int = SEED
) -> DataFrame:
    """Assign the labelled training rows to five shuffled, stratified folds.

    Writes the `assignment` for reuse, and an `audit` of each fold's training and validation splits.
    """
    labels = read_labelled_train(spark, data_dir).select("lead_id", "label")
    with Workspace(spark, workspace).run("stratified_folds") as out:
        assignment = out.write(
            "assignment", sampling.assign_stratified_folds(labels, seed=seed)
        )
        out.write("audit", sampling.audit_folds(assignment))
    return assignment


def stratified_subsample(
    spark: SparkSession, data_dir: str, size: int = SUBSAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Draw a stratified sample of exactly `size` training rows for expensive models."""
    labels = read_labelled_train(spark, data_dir).select("lead_id", "label")
    return sampling.stratified_sample(labels, size, seed)


def fold_fitted_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parameters fitted on each fold's training split, to check stability and leakage."""
    train = scratch_table(
        sampling.assign_round_robin_folds(read_valid_train(spark, data_dir))
    )
    train_filters = [*(f"fold != {fold}" for fold in range(FOLD_COUNT)), "true"]
    *fold_preps, full_prep = learn_preparations(train, train_filters)

    def summarise_fold(fold: int, prep: Preparation) -> tuple:
        n_valid = full_prep.rows - prep.rows
        valid_conversions = full_prep.conversions - prep.conversions
        return (
            fold,
            prep.rows,
            n_valid,
            prep.conversion_rate,
            valid_conversions / n_valid if n_valid else None,
            prep.class_weight(0),
            prep.class_weight(1),
            (
                (prep.rows - prep.conversions) / prep.conversions
                if prep.conversions
                else None
            ),
            prep.features.campaign_cap,
            prep.features.previous_cap,
            prep.pdays_median,
            prep.means.get("campaign_w"),
            prep.deviations.get("campaign_w"),
        )

    return create_local_table(
        spark,
        [summarise_fold(fold, prep) for fold, prep in enumerate(fold_preps)],
        "fold int, n_train bigint, n_valid bigint, rate_train double, rate_valid double, "
        "weight_no double, weight_yes double, pos_weight double, campaign_cap double, "
        "previous_cap double, pdays_median double, campaign_mean double, campaign_std double",
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each converter's five nearest minority-class neighbours in the clean training data."""
    train = scratch_table(read_clean_train(spark, data_dir))
    return similarity.find_nearest_converters(train, learn_preparation(train))


def minority_oversampling(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate the SMOTE samples needed to balance the clean training data."""
    train = scratch_table(read_clean_train(spark, data_dir))
    return similarity.generate_smote_samples(
        train, learn_preparation(train), Encoding.ONE_HOT, seed
    )
