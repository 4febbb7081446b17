"""Small test tables of edge-case rows. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import datetime, timedelta

from callrank import schema
from callrank.models.trees import Node

START = datetime(2024, 3, 1)
LEAD = {
    "age": 41,
    "job": "technician",
    "marital": "married",
    "education": "secondary",
    "default_flag": "no",
    "balance": 820,
    "housing": "yes",
    "loan": "no",
    "contact": "cellular",
    "day": 12,
    "month": "jun",
    "campaign": 2,
    "pdays": -1,
    "previous": 0,
    "poutcome": "unknown",
}


def contact(lead_id: int, **overrides) -> dict:
    fields = {**LEAD, "duration": 150, "y": "no", **overrides}
    return {"lead_id": lead_id, **{field: fields[field] for field in schema.FIELDS}}


def random_lead(rng: random.Random) -> dict:
    previously_contacted = rng.random() < 0.3
    return {
        **LEAD,
        **{field: rng.choice(schema.LEVELS[field][:9]) for field in schema.CATEGORICAL},
        "age": rng.randint(18, 80),
        "balance": rng.choice([0, rng.randint(-900, 9000), rng.randint(1, 500)]),
        "day": rng.randint(1, 31),
        "campaign": rng.choice([1, 1, 2, 3, rng.randint(1, 40)]),
        "pdays": rng.randint(0, 400) if previously_contacted else -1,
        "previous": rng.randint(1, 9) if previously_contacted else 0,
    }


def random_contacts(rng: random.Random, lead_ids) -> list[dict]:
    rows = []
    for lead_id in lead_ids:
        lead = random_lead(rng)
        converted = rng.random() < (0.6 if lead["poutcome"] == "success" else 0.1)
        duration = rng.randint(0, 400) + 300 * converted
        rows.append(
            contact(lead_id, **lead, duration=duration, y="yes" if converted else "no")
        )
    return rows


def _make_contacts(rng: random.Random) -> tuple[list[dict], list[dict]]:
    edge_cases = [
        *({field: None} for field in schema.FIELDS),
        dict.fromkeys(schema.FIELDS),
        *(
            {"job": text}
            for text in ["Admin.", " admin.", "", "técnico", "\U0001f4de", "Ａ"]
        ),
        {"job": "x" * 3000},
        {"month": "May", "y": "yes"},
        {"y": "YES"},
        {"age": -3, "day": 0, "campaign": -2},
        {"balance": 2**31 - 1, "y": "yes"},
        {"balance": -(2**31), "campaign": 0, "duration": 0},
        {"pdays": -1, "previous": 4},
        {"pdays": -2, "day": 32},
    ]
    # A third of the training rows are duplicates of two rows, one of which is also in the holdout.
    duplicates = [{"age": 33}] * 70 + [{"age": 34, "y": "yes"}] * 60
    train = random_contacts(rng, range(240)) + [
        contact(0, **c) for c in edge_cases + duplicates
    ]
    rng.shuffle(train)
    holdout = [
        *train[:25],
        *random_contacts(rng, range(60)),
        *(
            contact(0, **overrides)
            for overrides in [{"age": 33}] * 30 + edge_cases[14:20]
        ),
        contact(0, job="unknown", month="dec", y="yes"),
        {**train[30], "duration": 9999},
    ]
    holdout = [row for row in holdout if row != contact(0, age=34, y="yes")]
    return (
        [{**row, "lead_id": (i - 5) ** 5} for i, row in enumerate(train)],
        [{**row, "lead_id": 7 * i} for i, row in enumerate(holdout)],
    )


def _make_scores(
    rng: random.Random, contacts: list[dict], extra_model: str
) -> list[dict]:
    def score_rows(model: str, rows: list[dict], score_fn) -> list[dict]:
        return [
            dict(lead_id=r["lead_id"], model=model, score=score_fn(), y=r["y"])
            for r in rows
        ]

    by_label = {y: [row for row in contacts if row["y"] == y] for y in ("yes", "no")}
    rows = [
        *score_rows("fine", contacts, rng.random),
        *score_rows(
            "tied",
            contacts,
            lambda: rng.choice([0.0, 0.03125, 0.05, 0.5, 1.0, None, -1.0]),
        ),
        *score_rows("flat", contacts, lambda: 0.125),
        *score_rows("lone", by_label["yes"][:1], lambda: 0.75),
        *score_rows("all won", by_label["yes"][:7], rng.random),
        *score_rows("it's all lost", by_label["no"][:13], rng.random),
        *score_rows("failed", contacts[:3], lambda: float("nan")),
        *score_rows(extra_model, contacts[:50], rng.random),
    ]
    return rows + rows[::9] + rows[:1] * 200


def _make_uploads(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def to_csv(columns, separator: str, rows: list[dict], quote: str = "") -> list[str]:
        lines = [
            columns,
            *([row.get(column, "") for column in columns] for row in rows),
        ]
        return [
            separator.join(f"{quote}{cell}{quote}" for cell in line) for line in lines
        ]

    def make_rows(count: int, **overrides) -> list[dict]:
        return [{**row, **overrides} for row in random_contacts(rng, range(count))]

    def vary_field(field: str, *values) -> list[dict]:
        return [contact(0, **{field: value}) for value in values]

    inputs, fields = schema.INPUTS, schema.FIELDS
    note = '"a, b; ""c"" \\ ' + "long " * 2000 + '"'
    valid_line = to_csv(inputs, ",", [LEAD])[1]
    bom_file_lines = to_csv(fields, ";", make_rows(3), quote='"')
    files = [
        to_csv(fields, ";", make_rows(100) + [contact(0)] * 50) + [""],
        to_csv(fields, ";", make_rows(8), quote='"'),
        ["\ufeff" + bom_file_lines[0], *bom_file_lines[1:]],
        to_csv(
            ["note", *reversed(inputs), "y"],
            ",",
            make_rows(6, note=note, y=1) + make_rows(2, y=0),
        ),
        to_csv([*inputs, "age", "duration", "duration"], ",", make_rows(1)),
        to_csv(
            inputs,
            ",",
            vary_field("balance", "-0", "12.50", "9" * 30) + vary_field("age", "024.9"),
        ),
        to_csv(inputs, ",", []) + ["", ""],
        [""],
        ["", valid_line],
        to_csv(inputs, "\t", make_rows(2)),
        to_csv(inputs[1:], ";", make_rows(2)),
        ['age,"job"x,' + ",".join(inputs[2:]), valid_line],
        to_csv(inputs, ",", make_rows(1))
        + [valid_line + ",", '"' + valid_line, valid_line + '"', " "],
        to_csv(
            inputs,
            ",",
            vary_field("job", *"gfedcba", "", '"x""y"') + vary_field("day", 0),
        ),
        to_csv(
            inputs, ",", vary_field("age", "+30", "3e1", " 30", "30.", "٣٠", "NaN", "")
        ),
        to_csv(
            inputs,
            ",",
            vary_field("age", 17, 17, "100.00000000000000000001", "100.000"),
        ),
        to_csv(
            inputs,
            ",",
            vary_field("pdays", "-1.5") + vary_field("previous", f"-0.{1:0400}"),
        ),
        to_csv(fields, ";", make_rows(2) + vary_field("duration", 2**31)),
        to_csv(fields, ";", vary_field("balance", "1.0") + vary_field("y", 1)),
        to_csv(fields, ";", vary_field("age", "-007", 2**31 - 1)),
    ]
    uploads = [
        {
            "upload_id": 10**10 + i,
            "file_name": None,
            "received_at": START,
            "header": lines[0],
        }
        for i, lines in enumerate(files)
    ]
    lines = [
        {"line_id": 1000 * position + i, "upload_id": 10**10 + i, "line": line}
        for i, lines in enumerate(
            [*files, ["an upload that was never registered", valid_line]]
        )
        for position, line in enumerate(lines[1:])
    ]
    rng.shuffle(lines)
    return uploads, lines


def _make_requests(rng: random.Random) -> list[dict]:
    valid = json.dumps(LEAD)

    def with_age(text: str) -> str:
        return valid.replace('"age": 41', f'"age": {text}')

    ages = [
        "35.0",
        "3.5e1",
        '"035"',
        '"35.0"',
        '"35\\n"',
        "35.5",
        "true",
        "null",
        "[35]",
        "{}",
    ]
    ages += [
        "17",
        "1" + "0" * 45,
        '"' + "9" * 400 + '"',
        "035",
        "NaN",
        "+35",
        '""',
        '"-0"',
    ]
    bodies = [
        *(json.dumps(random_lead(rng)) for _ in range(40)),
        *map(with_age, ages),
        *(
            None,
            "",
            "null",
            "42",
            '"text"',
            f"[{valid}]",
            "{}",
            valid[:-9],
            valid.replace('"', "'"),
        ),
        *(valid + suffix for suffix in (" x", valid, "]", ',"x"]', "\n\t ")),
        "\ufeff" + valid,
        json.dumps(dict(reversed(LEAD.items())), indent=2).replace("job", "\\u006aob"),
        json.dumps({**LEAD, "duration": None, "age": 5}),
        json.dumps({**LEAD, "Age": 41, "note": {"duration": 1}}),
        json.dumps(
            {**LEAD, "job": "Technician", "loan": False, "month": ["jun"], "day": None}
        ),
        json.dumps({**LEAD, "balance": 200_001, "previous": 1}),
        json.dumps({**LEAD, "previous": 1}),
    ]
    rows = [
        {
            "request_id": i,
            "prospect_id": rng.choice([None, 1, 1, 1, rng.randint(2, 15)]),
            "requested_at": START + timedelta(days=rng.randint(0, 4)),
            "logged_at": START,
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    rows += rows[::5] + rows[:1] * 40
    rng.shuffle(rows)
    return rows


def _make_events(rng: random.Random) -> list[dict]:
    times = [
        None,
        datetime(1969, 12, 31, 23),
        *(START + timedelta(days=i / 2) for i in range(20)),
    ]
    rows = [
        {
            "event_id": i,
            "request_id": rng.choice([None, 0, rng.randint(0, 99)]),
            "called_at": rng.choice(times),
            "logged_at": START,
            "contact": rng.choice(["cellular", "unknown", "Unknown", None]),
            "poutcome": rng.choice(["failure", "unknown", None]),
            "y": rng.choice(["yes", "no", "no", "Yes", None]),
        }
        for i in range(300)
    ]
    rows += rows[::7] + rows[:1] * 100
    rng.shuffle(rows)
    return rows


def random_tree(
    rng: random.Random, depth: int, extra_splits: dict | None = None
) -> list[dict]:
    splits = {"age": 40.0, "balance_log": 5.5, "pdays_clean": 150.0, "campaign_w": 2.5}
    splits |= {"day_cos": 0.1, "n_credit_products": 1.0, **(extra_splits or {})}
    nodes = []

    def grow(remaining_depth: int, cover: int) -> int:
        node_id = len(nodes)
        nodes.append(Node(leaf_value=rng.uniform(-0.8, 0.8), cover=cover))
        if remaining_depth and cover > 1:
            feature = rng.choice([*splits, "job", "poutcome", "age_group", "season"])
            levels = (
                None
                if feature in splits
                else rng.sample(schema.FEATURE_LEVELS[feature], 2)
            )
            left_cover = rng.randint(1, cover - 1)
            children = grow(remaining_depth - 1, left_cover), grow(
                remaining_depth - 1, cover - left_cover
            )
            split = (feature, splits.get(feature), levels, rng.random() < 0.5)
            nodes[node_id] = Node(*split, *children, None, cover)
        return node_id

    grow(depth, 1000)
    return [node._asdict() for node in nodes]


def _make_models(rng: random.Random) -> tuple[list[dict], list[dict]]:
    ensembles = {
        "final": [random_tree(rng, depth) for depth in (0, 1, 2, 3, 3, 4)],
        "baseline": [random_tree(rng, 1) for _ in range(3)],
        "prior": [],
        "with_duration": [random_tree(rng, 4, {"duration": 300.0}) for _ in range(3)],
    }
    cards = [
        {
            "model": model,
            "threshold": 0.11,
            "base_margin": -2.0,
            "campaign_cap": 12.5,
            "previous_cap": 5.5,
            "base_rate": 0.1,
            "decile_cuts": [0.02, 0.04, 0.06, 0.06, 0.1, 0.14, 0.2, 0.3, 0.4],
            "cv_metrics": [
                {"metric": metric, "cv_mean": 0.4, "cv_std": 0.1}
                for metric in ("roc_auc", "pr_auc", "gain_20", "gain_30")
            ],
        }
        for model in ensembles
    ]
    trees = [
        (model, nodes) for model, ensemble in ensembles.items() for nodes in ensemble
    ]
    return cards, [
        dict(tree_id=i, model=m, nodes=nodes) for i, (m, nodes) in enumerate(trees)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    train, holdout = _make_contacts(rng)
    uploads, lines = _make_uploads(rng)
    cards, trees = _make_models(rng)
    return {
        "train_contacts": rng.sample(train, len(train)),
        "holdout_contacts": holdout,
        "train_scores": _make_scores(rng, train, "retired"),
        "holdout_scores": _make_scores(rng, holdout, "new"),
        "uploads": uploads,
        "upload_lines": lines,
        "lead_requests": _make_requests(rng),
        "call_events": _make_events(rng),
        "model_cards": cards,
        "model_trees": trees,
    }
