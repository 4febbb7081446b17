"""Test the upload jobs against a reference parser that reads the files character by character."""

import csv
import math
import re
from collections import defaultdict
from contextlib import nullcontext
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callrank import schema
from callrank.config import Economics
from callrank.plans.serving.uploads import plan_campaigns
from callrank.sources.workspace import Workspace
from tests import by_hand
from tests.support import as_if_large, assert_same_rows, records, run_jobs

WRITING_JOBS = (
    "score_uploads",
    "plan_campaigns",
    "expected_gain_curves",
    "load_training_files",
)


class Run:
    """Results of all upload jobs on one dataset, with the reference parse and ranking."""

    def __init__(self, spark, data_dir: str, workspace: str):
        self.workspace = Workspace(spark, workspace)
        self.jobs = run_jobs(spark, data_dir, WRITING_JOBS, workspace=workspace)
        self.jobs |= run_jobs(
            spark, data_dir, ["upload_verdicts", "upload_violation_report"]
        )
        self.uploads = by_hand.parse_uploads(data_dir)
        model = by_hand.StoredModel.load(data_dir)
        self.ranked = {
            upload: sorted(
                ((row, model.answer(row.lead)) for row in upload.rows),
                key=lambda scored: -scored[1]["probability"],
            )
            for upload in self.uploads
            if upload.status == "accepted"
        }

    def __getitem__(self, name: str) -> list[dict]:
        return self.jobs[name].result()


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def run(request, spark, tmp_path_factory):
    data_dir = request.getfixturevalue(request.param)
    with as_if_large(spark) if request.param == "odd_dir" else nullcontext():
        return Run(spark, data_dir, str(tmp_path_factory.mktemp("workspace")))


def round_half_up(number: Fraction) -> int:
    return math.floor(number + Fraction(1, 2))


def conversions(upload, ranked) -> int | None:
    return (
        sum(row.cells["y"] in ("yes", "1") for row, _ in ranked)
        if "y" in upload.names
        else None
    )


def expected_conversions(ranked) -> float:
    return math.fsum(prediction["probability"] for _, prediction in ranked)


def test_verdicts(run):
    expected = [
        {
            "upload_id": upload.upload_id,
            "separator": upload.separator,
            "n_rows": len(upload.rows),
            "status": upload.status,
            "missing_columns": [
                name for name in schema.INPUTS if name not in upload.names
            ],
            "ignored_columns": [
                name for name in ("duration", "y") if name in upload.names
            ],
        }
        for upload in run.uploads
    ]
    assert_same_rows(run["upload_verdicts"], expected)
    verdicts_df = run.workspace.latest("score_uploads").read("verdicts")
    assert "file_name" in verdicts_df.columns
    assert_same_rows(records(verdicts_df.drop("file_name")), expected)


def test_violations(run):
    expected = []
    for upload in run.uploads:
        violations = defaultdict(list)
        for field, rule, cell in (
            finding for row in upload.rows for finding in row.findings
        ):
            violations[field, rule].append(cell)
        only_range_violations = all(rule == "range" for _, rule in violations)
        expected += [
            {
                "upload_id": upload.upload_id,
                "field": field,
                "rule": rule,
                "n_rows": len(invalid_values),
                "examples": sorted(set(invalid_values))[:5],
            }
            for (field, rule), invalid_values in violations.items()
            if rule != "range" or only_range_violations
        ]
    assert_same_rows(run["upload_violation_report"], expected)
    assert_same_rows(
        records(run.workspace.latest("score_uploads").read("violations")), expected
    )


def test_scores_and_ranks(run):
    expected = [
        {
            "upload_id": upload.upload_id,
            "line_id": row.line_id,
            "lead_rank": rank,
            **prediction,
        }
        for upload, ranked in run.ranked.items()
        for rank, (row, prediction) in enumerate(ranked, start=1)
    ]
    assert_same_rows(run["score_uploads"], expected)


def test_ranked_files_keep_every_column_but_duration(run):
    ranked_dir = Path(run.workspace.latest("score_uploads").path) / "ranked"
    assert len(list(ranked_dir.glob("upload_id=*"))) == len(run.ranked)
    for upload, ranked in run.ranked.items():
        part_files = sorted(
            (ranked_dir / f"upload_id={upload.upload_id}").glob("part-*")
        )
        text = "".join(
            part_file.read_text(encoding="utf-8") for part_file in part_files
        )
        header, *lines = csv.reader(text.split("\n")[:-1])
        columns = [name for name in upload.names if name != "duration"]
        assert header == [
            "rank",
            *columns,
            "probability",
            "decile",
            "contact_recommended",
        ]
        assert [line[:-2] for line in lines] == [
            [
                str(rank),
                *(row.cells[name] for name in columns),
                f"{prediction['probability']:.5f}",
            ]
            for rank, (row, prediction) in enumerate(ranked, start=1)
        ]


def test_campaign_plans(run):
    expected, expected_calls = [], []
    for upload, ranked in run.ranked.items():
        n = len(ranked)
        recommended_pct = Fraction(
            100 * sum(pred["contact_recommended"] for _, pred in ranked), n
        )
        break_even_pct = Fraction(
            100 * sum(pred["probability"] >= 0.05 for _, pred in ranked), n
        )
        plan_sizes = {
            "budget": n // 5,
            "recommended": math.ceil(Fraction(max(1, round(recommended_pct)) * n, 100)),
            "break_even": math.ceil(
                Fraction(max(1, round_half_up(break_even_pct)) * n, 100)
            ),
        }
        for plan, k in plan_sizes.items():
            profit = 20 * expected_conversions(ranked[:k]) - k
            expected_calls += [
                (plan, row.line_id, i) for i, (row, _) in enumerate(ranked[:k], 1)
            ]
            expected.append(
                {
                    "upload_id": upload.upload_id,
                    "plan": plan,
                    "n": n,
                    "contacts": k,
                    "expected_conversions": expected_conversions(ranked[:k]),
                    "expected_profit": profit,
                    "profit_vs_all": profit - (20 * expected_conversions(ranked) - n),
                    "realised_conversions": conversions(upload, ranked[:k]),
                    "total_conversions": conversions(upload, ranked),
                }
            )
    assert_same_rows(run["plan_campaigns"], expected)
    df = run.workspace.latest("plan_campaigns").read("call_lists")
    assert sorted(df.select("plan", "line_id", "lead_rank").collect()) == sorted(
        expected_calls
    )
    for plan in ("budget", "recommended", "break_even"):
        files = sorted(file for file in df.inputFiles() if f"plan={plan}" in file)
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        sort_keys = [(row["upload_id"], row["lead_rank"]) for row in rows]
        assert sort_keys and sort_keys == sorted(sort_keys)


def test_campaign_plans_use_custom_parameters(spark, odd_dir):
    plans_df = plan_campaigns(
        spark, odd_dir, economics=Economics(2, 10), percentage=30, budget=9
    )
    for row in plans_df.filter("plan != 'break_even'").collect():
        assert row.contacts == (
            min(row.n, 4) if row.plan == "budget" else -(-3 * row.n // 10)
        )
        revenue = 10 * row.expected_conversions
        assert row.expected_profit == pytest.approx(revenue - 2 * row.contacts)


def test_gain_curves(run):
    expected = []
    for upload, ranked in run.ranked.items():
        predicted = expected_conversions(ranked)
        actual = conversions(upload, ranked)
        for pct in range(101):
            top = ranked[: round_half_up(Fraction(pct * len(ranked), 100))]
            expected.append(
                {
                    "upload_id": upload.upload_id,
                    "pct": pct,
                    "contacts": len(top),
                    "expected_conversions": expected_conversions(top),
                    "expected_gain_pct": 100 * expected_conversions(top) / predicted,
                    "expected_profit": 20 * expected_conversions(top) - len(top),
                    "realised_gain_pct": (
                        100 * conversions(upload, top) / actual if actual else None
                    ),
                }
            )
    assert_same_rows(run["expected_gain_curves"], expected)


def parse_contact(row: by_hand.DataRow) -> dict | None:
    if row.cells is None or not all(
        re.fullmatch("-?[0-9]+", row.cells[f]) for f in schema.NUMERIC
    ):
        return None
    contact = row.cells | {field: int(row.cells[field]) for field in schema.NUMERIC}
    fits_int32 = all(-(2**31) <= contact[field] < 2**31 for field in schema.NUMERIC)
    return contact if fits_int32 and by_hand.is_valid(contact) else None


def test_training_files(run):
    expected, rejected_ids = [], set()
    for upload in run.uploads:
        has_valid_header = by_hand.split_line(upload.header, ";") == list(schema.FIELDS)
        rows = (
            [parse_contact(row) for row in upload.rows] if has_valid_header else [None]
        )
        if None in rows:
            rejected_ids.add(upload.upload_id)
            continue
        expected += [
            dict(
                row,
                upload_id=upload.upload_id,
                row_no=row_no,
                label=int(row["y"] == "yes"),
            )
            for row_no, row in enumerate(rows, start=1)
        ]
    assert_same_rows(run["load_training_files"], expected)
    rejected_df = run.workspace.latest("load_training_files").read("refused")
    assert {row.upload_id for row in rejected_df.collect()} == rejected_ids
