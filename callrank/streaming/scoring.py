"""Streaming jobs that score requests and upload lines."""

from pyspark.sql import DataFrame, SparkSession

from callrank.frames import cached
from callrank.functions.sql import named_columns
from callrank.models.scoring import PUBLISHED_PROBABILITY_SQL
from callrank.operators.campaigns import score_rows
from callrank.operators.explanation import top_features
from callrank.operators.requests import validate_requests
from callrank.operators.uploads import validate_rows, parse_layouts
from callrank.sources.model_store import load_final_model
from callrank.sources.tables import read_table, stream_table
from callrank.sources.workspace import Workspace
from callrank.streaming.running import deduplicate_stream, run_available_now
from callrank.streaming.tables import BatchTable, KeyedTable

_RESPONSE_SCHEMA = "probability double, decile int, contact_recommended boolean"


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate, validate, score and explain incoming requests.

    Writes responses to the `scored` table, and rejected requests with their body and reasons to
    `refused`. Returns the union of both, with one row per request.
    """
    folder = Workspace(spark, workspace).root / "stream_score_requests"
    model = load_final_model(spark, data_dir, workspace)
    status_schema = "request_id bigint, accepted boolean"
    scored_table = BatchTable(
        folder / "scored",
        f"{status_schema}, {_RESPONSE_SCHEMA}, top_factors array<string>",
    )
    rejected_table = BatchTable(
        folder / "refused", f"{status_schema}, body string, reasons array<string>"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(validate_requests(batch_df)) as validated_df:
            responses_df = model.explain(validated_df.filter("accepted")).select(
                *("request_id", "accepted", "decile", "contact_recommended"),
                *named_columns(
                    probability=PUBLISHED_PROBABILITY_SQL,
                    top_factors=top_features(model.scorer),
                ),
            )
            scored_table.append(batch_id, responses_df)
            rejected_table.append(batch_id, validated_df.filter("NOT accepted"))

    requests_df = stream_table(spark, data_dir, "lead_requests", files_per_batch)
    run_available_now(
        deduplicate_stream(requests_df.select("request_id", "body"), "request_id"),
        folder,
        process_batch,
    )
    rejected_df = rejected_table.read().select("request_id", "accepted")
    return scored_table.read().unionByName(rejected_df, allowMissingColumns=True)


def stream_score_upload_lines(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming upload lines. An invalid row doesn't block the rest of its file.

    Writes scores to the `scored` table, and all other rows with their raw text to `quarantine`.
    Returns the union of both, with one row per data row.
    """
    folder = Workspace(spark, workspace).root / "stream_score_upload_lines"
    model = load_final_model(spark, data_dir, workspace)
    status_schema = "line_id bigint, upload_id bigint, status string"
    scored_table = BatchTable(folder / "scored", f"{status_schema}, {_RESPONSE_SCHEMA}")
    quarantine_table = BatchTable(
        folder / "quarantine", f"{status_schema}, line string"
    )
    layouts_df = parse_layouts(read_table(spark, data_dir, "uploads"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        results_df = score_rows(validate_rows(layouts_df, batch_df), model).select(
            *("line_id", "upload_id", "probability", "decile", "contact_recommended"),
            *named_columns(
                line="if(status = 'sound', NULL, line)",
                status="if(status = 'sound', 'scored', status)",
            ),
        )
        with cached(results_df) as cached_df:
            scored_table.append(batch_id, cached_df.filter("status = 'scored'"))
            quarantine_table.append(batch_id, cached_df.filter("status != 'scored'"))

    run_available_now(
        stream_table(spark, data_dir, "upload_lines", files_per_batch),
        folder,
        process_batch,
    )
    return scored_table.read().unionByName(
        quarantine_table.read().drop("line"), allowMissingColumns=True
    )


def stream_latest_scores(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the score of each prospect's latest valid request into the `prospects` table."""
    folder = Workspace(spark, workspace).root / "stream_latest_scores"
    model = load_final_model(spark, data_dir, workspace)
    prospects_table = KeyedTable(
        folder / "prospects",
        f"prospect_id bigint, n_requests bigint, request_id bigint, {_RESPONSE_SCHEMA}",
        key="prospect_id",
    )
    requests_df = (
        stream_table(spark, data_dir, "lead_requests", files_per_batch)
        .filter("prospect_id IS NOT NULL")
        .drop("logged_at")
    )
    accepted_df = validate_requests(
        deduplicate_stream(requests_df, "request_id")
    ).filter("accepted")
    response_sql = (
        f"{PUBLISHED_PROBABILITY_SQL} AS probability, decile, contact_recommended"
    )
    latest_response_sql = f"max(struct(requested_at, request_id, {response_sql}))"
    latest_scores_df = (
        model.score(accepted_df)
        .groupBy("prospect_id")
        .agg(*named_columns(n_requests="count(*)", newest=latest_response_sql))
        .select("prospect_id", "n_requests", "newest.*")
    )
    run_available_now(
        latest_scores_df,
        folder,
        lambda updates_df, batch_id: prospects_table.upsert(batch_id, updates_df),
    )
    return prospects_table.read()
