"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from callrank import schema

CONTACT_SCHEMA = "lead_id bigint, " + ", ".join(
    f"{field} {'int' if field in schema.NUMERIC else 'string'}"
    for field in schema.FIELDS
)
SCORE_SCHEMA = "lead_id bigint, model string, score double, y string"

SCHEMAS = {
    "train_contacts": CONTACT_SCHEMA,
    "holdout_contacts": CONTACT_SCHEMA,
    "train_scores": SCORE_SCHEMA,
    "holdout_scores": SCORE_SCHEMA,
    "uploads": "upload_id bigint, file_name string, received_at timestamp_ntz, header string",
    "upload_lines": "line_id bigint, upload_id bigint, line string",
    "lead_requests": (
        "request_id bigint, prospect_id bigint, requested_at timestamp_ntz, "
        "logged_at timestamp_ntz, body string"
    ),
    "call_events": (
        "event_id bigint, request_id bigint, called_at timestamp_ntz, logged_at timestamp_ntz, "
        "contact string, poutcome string, y string"
    ),
    "model_cards": (
        "model string, threshold double, base_margin double, campaign_cap double, "
        "previous_cap double, base_rate double, decile_cuts array<double>, "
        "cv_metrics array<struct<metric string, cv_mean double, cv_std double>>"
    ),
    "model_trees": (
        "tree_id bigint, model string, nodes array<struct<feature string, split_at double, "
        "levels array<string>, null_left boolean, left_child int, right_child int, "
        "leaf_value double, cover bigint>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory; a glob pattern also matches a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
