"""Standalone data quality queries on the contact tables."""

from pyspark.sql import DataFrame, SparkSession

from callrank import schema
from callrank.config import SEED
from callrank.frames import checkpoint
from callrank.operators import overlap
from callrank.operators.approximate import sketch_profile
from callrank.operators.sampling import random_sample
from callrank.operators.validation import filter_invalid_rows, find_rule_violations
from callrank.sources.contacts import (
    union_datasets,
    read_raw_contacts,
    read_raw_train,
    read_valid_holdout,
)
from callrank.sources.workspace import Workspace

DEMO_ROWS = 400


def contact_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, level, range and consistency violations per dataset and field."""
    return find_rule_violations(
        union_datasets(*read_raw_contacts(spark, data_dir)), ["dataset"]
    )


def quarantined_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid contacts excluded from modelling, with reasons so they can be fixed."""
    invalid = filter_invalid_rows(union_datasets(*read_raw_contacts(spark, data_dir)))
    return invalid.select("dataset", "lead_id", "reasons")


def approximate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training table's distinct counts and quantiles in one scan, using sketches."""
    return sketch_profile(
        read_raw_train(spark, data_dir), schema.FIELDS, schema.NUMERIC
    )


def distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the training rows, keeping the first occurrence and counting its copies."""
    return overlap.deduplicate_contacts(read_raw_train(spark, data_dir))


def flag_holdout_overlap(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Flag training rows found in the hold-out. Writes the rest as `remaining` and verifies it."""
    train, holdout = read_raw_contacts(spark, data_dir)
    flagged = checkpoint(overlap.flag_overlap(train, holdout))
    with Workspace(spark, workspace).run("flag_holdout_overlap") as out:
        remaining = out.write(
            "remaining", flagged.filter("NOT in_holdout").drop("in_holdout")
        )
        overlap.require_no_overlap(remaining, holdout)
    return flagged.select("lead_id", "in_holdout")


def overlap_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each hold-out row to identical training rows and their positions in the file."""
    return overlap.trace_overlap(*read_raw_contacts(spark, data_dir))


def holdout_position_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the hold-out is a random sample of the training file or a time-based split."""
    return overlap.run_position_uniformity_test(*read_raw_contacts(spark, data_dir))


def holdout_homogeneity_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test month, channel, previous outcome and label for homogeneity across the two datasets."""
    return overlap.run_homogeneity_tests(
        overlap.tally_contacts(*read_raw_contacts(spark, data_dir))
    )


def sample_demo_leads(
    holdout: DataFrame, size: int = DEMO_ROWS, seed: int = SEED
) -> DataFrame:
    """Return a reproducible sample of hold-out leads with their pre-call inputs and outcomes."""
    return random_sample(
        holdout.select("lead_id", *schema.INPUTS, schema.OUTCOME), size, seed
    )


def holdout_demo_sample(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    size: int = DEMO_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Sample hold-out leads for a scoring demo, and write them as `example_upload`."""
    sample = checkpoint(
        sample_demo_leads(read_valid_holdout(spark, data_dir), size, seed)
    )
    with Workspace(spark, workspace).run("holdout_demo_sample") as out:
        out.write_csv("example_upload", sample)
    return sample
