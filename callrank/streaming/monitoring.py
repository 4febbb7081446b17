"""Monitor drift in the dialler feed and the realised lift of the production model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from callrank.config import DEFAULT_ECONOMICS, Economics
from callrank.functions.arithmetic import lift, percent, safe_divide
from callrank.functions.sql import named_columns
from callrank.operators.requests import validate_requests
from callrank.operators.validation import IS_LABELLED_SQL, filter_labelled_rows
from callrank.sources.model_store import load_final_model
from callrank.sources.tables import stream_table
from callrank.sources.workspace import Workspace
from callrank.streaming.pairing import join_scores_with_calls
from callrank.streaming.running import deduplicate_stream, run_available_now
from callrank.streaming.tables import BatchTable, KeyedTable

DRIFT_WINDOW = "3 days"


def conversion_by_window(events_df: DataFrame) -> DataFrame:
    """Compute conversion and unknown-value rates of deduplicated events per call-time window."""
    conversions_sql = "count_if(y = 'yes')"
    labelled_count_sql = f"count_if({IS_LABELLED_SQL})"
    return (
        events_df.groupBy(window("called_at", DRIFT_WINDOW))
        .agg(
            *named_columns(
                window_start="date(window.start)",
                n="count(*)",
                n_labelled=labelled_count_sql,
                conversions=conversions_sql,
                conversion_rate=safe_divide(conversions_sql, labelled_count_sql),
                pct_contact_unknown=percent(
                    "count_if(contact = 'unknown')", "count(*)"
                ),
                pct_poutcome_unknown=percent(
                    "count_if(poutcome = 'unknown')", "count(*)"
                ),
            )
        )
        .drop("window")
    )


def stream_conversion_drift(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert three-day conversion metrics into the `windows` table.

    No watermark is set, so late events always update their window.
    """
    folder = Workspace(spark, workspace).root / "stream_conversion_drift"
    windows_table = KeyedTable(
        folder / "windows",
        "window_start date, n bigint, n_labelled bigint, conversions bigint, "
        "conversion_rate double, pct_contact_unknown double, pct_poutcome_unknown double",
        key="window_start",
    )
    events_df = (
        stream_table(spark, data_dir, "call_events", files_per_batch)
        .filter("called_at IS NOT NULL")
        .drop("request_id", "logged_at")
    )
    metrics_df = conversion_by_window(deduplicate_stream(events_df, "event_id"))
    run_available_now(
        metrics_df,
        folder,
        lambda updates_df, batch_id: windows_table.upsert(batch_id, updates_df),
    )
    return windows_table.read()


def _lift_by_decile(partial_totals_df: DataFrame, economics: Economics) -> DataFrame:
    aggregations = {
        name: f"sum({name})"
        for name in ("calls", "conversions", "expected_conversions")
    }
    return (
        partial_totals_df.groupBy("decile")
        .agg(*named_columns(**aggregations))
        .select(
            "*",
            *named_columns(
                conversion_rate="conversions / calls",
                mean_probability="expected_conversions / calls",
                lift=lift(
                    "conversions",
                    "calls",
                    "sum(conversions) OVER ()",
                    "sum(calls) OVER ()",
                ),
                profit=economics.profit("conversions", "calls"),
            ),
        )
    )


def stream_realised_lift(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
    economics: Economics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Join scored requests with their calls and incrementally update the `deciles` table.

    Each batch adds only new matches to the running totals, so its cost doesn't grow with history.
    """
    folder = Workspace(spark, workspace).root / "stream_realised_lift"
    model = load_final_model(spark, data_dir, workspace)
    deciles_table = BatchTable(
        folder / "deciles",
        "decile int, calls bigint, conversions bigint, expected_conversions double, "
        "conversion_rate double, mean_probability double, lift double, profit double",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_totals_df = deciles_table.read_last(before=batch_id).select(
            *batch_df.columns
        )
        deciles_table.append(
            batch_id,
            _lift_by_decile(batch_df.unionByName(previous_totals_df), economics),
        )

    requests_df = stream_table(spark, data_dir, "lead_requests", files_per_batch)
    scores_df = model.score(validate_requests(requests_df).filter("accepted"))
    events_df = filter_labelled_rows(
        stream_table(spark, data_dir, "call_events", files_per_batch)
    )
    calls_df = deduplicate_stream(
        events_df.filter("request_id IS NOT NULL").select(
            "event_id", "request_id", "label"
        ),
        "event_id",
    )
    run_available_now(
        join_scores_with_calls(scores_df, calls_df), folder, process_batch
    )
    return deciles_table.read_last().drop("expected_conversions")
