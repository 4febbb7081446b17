"""Batch scoring of leads that are already in a typed table."""

from pyspark.sql import DataFrame, SparkSession

from callrank.sources.contacts import (
    union_datasets,
    read_valid_holdout,
    read_valid_train,
)
from callrank.sources.model_store import load_final_model


def score_contacts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Score every valid contact with the final model, in one scan and without a shuffle."""
    contacts = union_datasets(
        read_valid_train(spark, data_dir), read_valid_holdout(spark, data_dir)
    )
    scored = load_final_model(spark, data_dir, workspace).score(contacts)
    return scored.select(
        "dataset", "lead_id", "probability", "decile", "contact_recommended"
    )
