"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

from collections import defaultdict

import pytest

from callrank.frames import create_local_table
from callrank.plans.statements import load_duckdb_statements
from callrank.sources.workspace import Folder
from callrank.streaming.tables import BatchTable, KeyedTable
from tests import by_hand, made_up
from tests.support import (
    assert_same_rows,
    query_duckdb,
    read_rows,
    run_jobs,
    write_parquet_file,
    write_parquet_tables,
)

STREAMING_JOBS = (
    "stream_score_requests",
    "stream_score_upload_lines",
    "stream_conversion_drift",
    "stream_latest_scores",
    "stream_realised_lift",
)
SOURCE_TABLES = ("lead_requests", "call_events", "upload_lines")
NULL_PREDICTION = dict.fromkeys(["probability", "decile", "contact_recommended"])


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the streaming jobs on the edge-case tables, with each source split into three files.

    The second micro-batch fails after its first write, and the jobs are then restarted.
    """
    source_dir = tmp_path_factory.mktemp("feeds")
    tables = made_up.make_edge_case_tables()
    options = {
        "workspace": str(tmp_path_factory.mktemp("workspace")),
        "files_per_batch": 1,
    }
    write_parquet_tables(
        source_dir,
        {name: rows for name, rows in tables.items() if name not in SOURCE_TABLES},
    )

    def write_source_files(part: int) -> None:
        for name in SOURCE_TABLES:
            write_parquet_file(
                source_dir / f"{name}.parquet" / f"{part}.parquet",
                name,
                tables[name][part::3],
            )

    def append_and_fail(
        table, batch_id, batch_df, original_append=BatchTable.append
    ) -> None:
        original_append(table, batch_id, batch_df)
        if batch_id == 1:
            raise OSError("made-up outage")

    write_source_files(0)
    write_source_files(1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "append", append_and_fail)
        for failed_job in run_jobs(
            spark, str(source_dir), STREAMING_JOBS, **options
        ).values():
            assert "made-up outage" in str(failed_job.exception())
    write_source_files(2)
    return run_jobs(spark, str(source_dir), STREAMING_JOBS, **options)


@pytest.fixture(scope="module")
def model(odd_dir):
    return by_hand.StoredModel.load(odd_dir)


@pytest.fixture(scope="module")
def accepted(odd_dir):
    return [
        request
        for request in by_hand.read_validated_requests(odd_dir)
        if not request["reasons"]
    ]


def test_requests_are_processed_exactly_once(results, odd_dir, model):
    expected = []
    for request in by_hand.read_validated_requests(odd_dir):
        row = {"request_id": request["request_id"], "accepted": not request["reasons"]}
        if row["accepted"]:
            factors = list(model.contributions(request["lead"]))[:3]
            expected.append(
                row | model.answer(request["lead"]) | {"top_factors": factors}
            )
        else:
            expected.append(row | NULL_PREDICTION | {"top_factors": None})
    assert_same_rows(results["stream_score_requests"].result(), expected)


def test_upload_lines_are_validated_and_scored_independently(results, odd_dir, model):
    expected = [
        {"line_id": row.line_id, "upload_id": upload.upload_id, "status": row.status}
        | (model.answer(row.lead) if row.status == "scored" else NULL_PREDICTION)
        for upload in by_hand.parse_uploads(odd_dir)
        for row in upload.rows
    ]
    assert_same_rows(results["stream_score_upload_lines"].result(), expected)


def test_late_events_update_window_aggregates(results, odd_dir):
    expected = query_duckdb(
        odd_dir, load_duckdb_statements()["stream_conversion_drift"]
    )
    assert_same_rows(results["stream_conversion_drift"].result(), expected)


def test_prospect_score_uses_latest_request(results, accepted, model):
    by_prospect, expected = defaultdict(list), []
    for request in accepted:
        by_prospect[request["prospect_id"]].append(request)
    del by_prospect[None]
    for prospect_id, requests in by_prospect.items():
        latest = max(
            requests,
            key=lambda request: (request["requested_at"], request["request_id"]),
        )
        row = dict(
            prospect_id=prospect_id,
            n_requests=len(requests),
            request_id=latest["request_id"],
        )
        expected.append(row | model.answer(latest["lead"]))
    assert_same_rows(results["stream_latest_scores"].result(), expected)


def test_calls_join_to_requests_regardless_of_arrival_order(
    results, odd_dir, accepted, model
):
    leads = {r["request_id"]: r["lead"] for r in accepted}
    by_decile = defaultdict(list)
    for event in {
        row["event_id"]: row for row in read_rows(odd_dir, "call_events")
    }.values():
        if event["y"] in ("yes", "no") and (lead := leads.get(event["request_id"])):
            pair = (model.probability(lead), event["y"] == "yes")
            by_decile[model.answer(lead)["decile"]].append(pair)
    outcomes = [converted for pairs in by_decile.values() for _, converted in pairs]
    expected = []
    for decile, pairs in by_decile.items():
        probability_sum, conversions = map(sum, zip(*pairs))
        expected.append(
            {
                **dict(decile=decile, calls=len(pairs), conversions=conversions),
                "conversion_rate": conversions / len(pairs),
                "mean_probability": probability_sum / len(pairs),
                "lift": conversions / len(pairs) / (sum(outcomes) / len(outcomes)),
                "profit": 20 * conversions - len(pairs),
            }
        )
    assert_same_rows(results["stream_realised_lift"].result(), expected)


def test_keyed_table_upsert_handles_replayed_batches_and_snapshots(spark, tmp_path):
    schema_ddl = "id int, version int"
    table = KeyedTable(Folder(spark, str(tmp_path)), schema_ddl, "id", snapshot_every=2)
    assert table.read().count() == 0
    for batch_id, ids in [(0, [1, 2, 3]), (1, [2, 4]), (1, [2, 4]), (2, [3])]:
        table.upsert(
            batch_id,
            create_local_table(spark, [(i, batch_id) for i in ids], schema_ddl),
        )
    assert sorted(table.read().collect()) == [(1, 0), (2, 1), (3, 2), (4, 1)]
    assert sorted(table.read(before=1).collect()) == [(1, 0), (2, 0), (3, 0)]
