"""Tests for the JSON request jobs, using Python's JSON parser as the reference."""

import pytest

from callrank import schema
from callrank.plans.serving.requests import answer_lead_requests, request_quarantine
from callrank.sources.workspace import Workspace
from tests import by_hand
from tests.support import assert_same_rows, records


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_validation_routes_requests_to_accepted_and_quarantine_tables(
    spark, data_dir, tmp_path
):
    requests = by_hand.read_validated_requests(data_dir)
    assert_same_rows(
        records(request_quarantine(spark, data_dir, str(tmp_path))),
        [
            {
                "request_id": r["request_id"],
                "accepted": not r["reasons"],
                "reasons": r["reasons"],
            }
            for r in requests
        ],
    )
    output_dir = Workspace(spark, str(tmp_path)).latest("request_quarantine")
    assert_same_rows(
        records(output_dir.read("accepted").select("request_id", *schema.INPUTS)),
        [
            {"request_id": r["request_id"], **r["lead"]}
            for r in requests
            if not r["reasons"]
        ],
    )
    bodies = dict(output_dir.read("quarantine").select("request_id", "body").collect())
    assert bodies == {r["request_id"]: r["body"] for r in requests if r["reasons"]}


def test_responses_match_reference_model(spark, data_dir):
    model = by_hand.StoredModel.load(data_dir)
    expected = []
    for request in by_hand.read_validated_requests(data_dir):
        if request["reasons"]:
            continue
        row = {"request_id": request["request_id"], **model.answer(request["lead"])}
        row["expected_value"] = 20 * row["probability"] - 1
        row["lift"] = row["probability"] / model.card["base_rate"]
        for rank, factor in zip(
            (1, 2, 3), model.contributions(request["lead"]).items()
        ):
            row[f"factor_{rank}"], row[f"contribution_{rank}"] = factor
        expected.append(row)

    responses = records(answer_lead_requests(spark, data_dir))
    for row in responses:
        explanation = row.pop("explanation")
        assert f"(decile {row['decile']})" in explanation
        assert ("does not reach" in explanation) != row["contact_recommended"]
        positive_clause, _, negative_clause = explanation.partition("Lowering it")
        for rank in (1, 2, 3):
            clause = (
                positive_clause if row[f"contribution_{rank}"] > 0 else negative_clause
            )
            assert f"{schema.FEATURE_LABELS[row[f'factor_{rank}']]} = " in clause
    assert_same_rows(responses, expected)
