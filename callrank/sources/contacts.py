"""Shared readers for the contact and request tables."""

from pyspark.sql import DataFrame, SparkSession

from callrank import schema
from callrank.frames import checkpoint, repartition_if_small
from callrank.operators.overlap import clean_training_rows
from callrank.operators.requests import validate_requests
from callrank.operators.validation import filter_labelled_rows, filter_valid_rows
from callrank.sources.tables import read_table
from callrank.sources.text_files import read_contacts


def read_raw_contacts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the unfiltered training and hold-out tables."""
    return read_raw_train(spark, data_dir), read_contacts(
        spark, data_dir, "holdout_contacts"
    )


def read_raw_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unfiltered training table."""
    return read_contacts(spark, data_dir, "train_contacts")


def read_labelled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training rows with a known outcome, without validating their other fields."""
    return filter_labelled_rows(read_raw_train(spark, data_dir))


def read_valid_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid training rows, including those that also appear in the hold-out."""
    return filter_valid_rows(read_raw_train(spark, data_dir))


def read_clean_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid training rows for model fitting, excluding any that appear in the hold-out."""
    train, holdout = read_raw_contacts(spark, data_dir)
    return clean_training_rows(repartition_if_small(train, "lead_id"), holdout)


def read_valid_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid hold-out rows for model evaluation."""
    return filter_valid_rows(read_contacts(spark, data_dir, "holdout_contacts"))


def read_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, deduplicated requests with their id, timestamp and 15 typed inputs.

    Checkpointing stops the optimizer from propagating the validation checks into downstream joins.
    """
    request_log = read_table(spark, data_dir, "lead_requests").select(
        "request_id", "requested_at", "body"
    )
    validated = validate_requests(
        repartition_if_small(request_log, "request_id").distinct()
    )
    accepted = validated.filter("accepted").select(
        "request_id", "requested_at", *schema.INPUTS
    )
    return checkpoint(accepted)


def union_datasets(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Union the training and hold-out rows, adding a `dataset` column to identify the source."""
    return train.selectExpr("'train' AS dataset", "*").unionByName(
        holdout.selectExpr("'holdout' AS dataset", "*")
    )
