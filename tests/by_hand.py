"""Naive pure-Python reference implementations used to verify the library."""

import json
import math
import re
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np

from callrank import schema
from tests.support import read_rows


def is_valid(row: dict) -> bool:
    is_complete = all(row[field] is not None for field in schema.FIELDS)
    return is_complete and all(
        row[field] in levels for field, levels in schema.LEVELS.items()
    )


def read_valid_holdout(data_dir: str) -> list[dict]:
    rows = filter(is_valid, read_rows(data_dir, "holdout_contacts"))
    return [{**row, "label": int(row["y"] == "yes")} for row in rows]


def features(lead: dict, campaign_cap: float, previous_cap: float) -> dict:
    balance = lead["balance"]
    angle = 2 * math.pi * lead["day"] / 31
    groups = [
        group for group, min_age in schema.AGE_GROUPS.items() if lead["age"] >= min_age
    ]
    return {
        **lead,
        "balance_log": math.copysign(math.log1p(abs(balance)), balance),
        "balance_negative": int(balance < 0),
        "balance_zero": int(balance == 0),
        "campaign_w": min(lead["campaign"], campaign_cap),
        "pdays_clean": None if lead["pdays"] == -1 else lead["pdays"],
        "previously_contacted": int(lead["pdays"] != -1),
        "previous_w": min(lead["previous"], previous_cap),
        "day_sin": math.sin(angle),
        "day_cos": math.cos(angle),
        "contact_known": int(lead["contact"] != "unknown"),
        "prev_campaign_success": int(lead["poutcome"] == "success"),
        "n_credit_products": [
            lead["housing"],
            lead["loan"],
            lead["default_flag"],
        ].count("yes"),
        "age_group": groups[-1] if groups else "nan",
        "season": next(
            name for name, months in schema.SEASONS.items() if lead["month"] in months
        ),
    }


def _goes_left(node: dict, value) -> bool:
    if value is None:
        return node["null_left"]
    return (
        value in node["levels"]
        if node["split_at"] is None
        else value <= node["split_at"]
    )


def _iter_leaf_paths(
    nodes: list[dict], values: dict, node_index: int = 0, path: tuple = ()
):
    """Yield each leaf's value and path, as (feature, branch taken, cover fraction) per split."""
    node = nodes[node_index]
    if node["feature"] is None:
        yield node["leaf_value"], path
        return
    left = _goes_left(node, values[node["feature"]])
    for child, taken in ((node["left_child"], left), (node["right_child"], not left)):
        step = (node["feature"], taken, nodes[child]["cover"] / node["cover"])
        yield from _iter_leaf_paths(nodes, values, child, (*path, step))


@cache
def _path_shapley_values(path: tuple) -> dict[str, float]:
    """Compute exact Shapley values of a leaf's path weight by enumerating feature subsets."""
    players = sorted({feature for feature, _, _ in path})

    def payoff(subset) -> float:
        return math.prod(
            taken if feature in subset else cover for feature, taken, cover in path
        )

    def shapley_value(player: str) -> float:
        others = [other for other in players if other != player]
        return sum(
            (payoff({*subset, player}) - payoff(subset))
            / len(players)
            / math.comb(len(others), k)
            for k in range(len(players))
            for subset in combinations(others, k)
        )

    return {player: shapley_value(player) for player in players}


class StoredModel:
    def __init__(self, card: dict, trees: list[list[dict]]):
        self.card, self.trees = card, trees

    @classmethod
    def load(cls, data_dir: str, name: str = "final") -> "StoredModel":
        (card,) = (
            row for row in read_rows(data_dir, "model_cards") if row["model"] == name
        )
        trees = sorted(
            read_rows(data_dir, "model_trees"), key=lambda row: row["tree_id"]
        )
        return cls(card, [row["nodes"] for row in trees if row["model"] == name])

    def features(self, lead: dict) -> dict:
        return features(lead, self.card["campaign_cap"], self.card["previous_cap"])

    def margin(self, lead: dict) -> float:
        values = self.features(lead)
        total = self.card["base_margin"]
        for nodes in self.trees:
            node = nodes[0]
            while node["feature"]:
                left = _goes_left(node, values[node["feature"]])
                node = nodes[node["left_child" if left else "right_child"]]
            total += node["leaf_value"]
        return total

    def probability(self, lead: dict) -> float:
        return 1 / (1 + math.exp(-self.margin(lead)))

    def answer(self, lead: dict) -> dict:
        probability = self.probability(lead)
        return {
            "probability": round(probability, 5),
            "decile": 10 - sum(cut <= probability for cut in self.card["decile_cuts"]),
            "contact_recommended": probability >= self.card["threshold"],
        }

    def contributions(self, lead: dict) -> dict[str, float]:
        """Return each feature's SHAP value, sorted by descending magnitude."""
        totals = dict.fromkeys(schema.FEATURES, 0.0)
        values = self.features(lead)
        for value, path in (
            leaf for nodes in self.trees for leaf in _iter_leaf_paths(nodes, values)
        ):
            for feature, weight in _path_shapley_values(path).items():
                totals[feature] += value * weight
        return dict(sorted(totals.items(), key=lambda item: (-abs(item[1]), item[0])))


def _ratio(numerator, denominator):
    return numerator / denominator if denominator else None


def compute_metrics(scored: list[tuple[int, float, int]]) -> dict:
    """Compute ranking metrics from (lead_id, score, label) tuples."""
    n = len(scored)
    labels = [
        label for _, _, label in sorted(scored, key=lambda row: (-row[1], row[0]))
    ]
    pos, neg = (
        [score for _, score, label in scored if label == target] for target in (1, 0)
    )
    concordant = sum((a > b) + (a == b) / 2 for a in pos for b in neg)
    precisions = [
        sum(a >= s for a in pos) / sum(a >= s for a in pos + neg) for s in pos
    ]
    metrics = {
        "roc_auc": _ratio(concordant, len(pos) * len(neg)),
        "pr_auc": _ratio(sum(precisions), len(pos)),
        "brier": sum((score - label) ** 2 for _, score, label in scored) / n,
    }
    for pct in (10, 20, 30):
        top = labels[: math.ceil(Fraction(pct * n, 100))]
        metrics[f"lift_{pct}"] = _ratio(sum(top) / len(top), len(pos) / n)
        metrics[f"gain_{pct}"] = _ratio(sum(top), len(pos))
    return metrics


def best_thresholds(scores, labels) -> tuple[float, float]:
    """Return the lowest grid thresholds that maximise profit and F1, respectively."""
    percentiles = np.quantile(scores, np.arange(1, 100) / 100)
    grid = np.unique(np.round([*np.arange(1, 191) * 0.005, *percentiles], 4))
    called = np.asarray(scores) >= grid[:, None]
    calls = called.sum(axis=1)
    true_pos = called @ np.asarray(labels, int)
    return (
        grid[np.argmax(20 * true_pos - calls)],
        grid[np.argmax(true_pos / (calls + sum(labels)))],
    )


def split_line(line: str, separator: str) -> list[str] | None:
    """Parse a CSV line into cells with a state machine; return None if quoting is malformed."""
    cells, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            cells[-1] += character if state == "quoted" else ""
        elif character == separator:
            cells.append("")
            state = "start"
        elif character == '"' and state != "bare":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            cells[-1] += character
            state = "bare"
    return None if state == "quoted" else cells


@dataclass
class DataRow:
    line_id: int
    cells: dict[str, str] | None

    @property
    def findings(self) -> list[tuple[str, str, str]]:
        """The row's validation failures, as (field, rule, cell) tuples."""
        if self.cells is None or not set(schema.INPUTS) <= set(self.cells):
            return []
        violations = []
        for field in schema.INPUTS:
            cell = self.cells[field]
            if field in schema.LEVELS:
                violations += (
                    [] if cell in schema.LEVELS[field] else [(field, "level", cell)]
                )
            elif not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell):
                violations.append((field, "number", cell))
            elif field != "balance":
                low, high = schema.RANGES[field]
                violations += (
                    [] if low <= Fraction(cell) <= high else [(field, "range", cell)]
                )
        return violations

    @property
    def status(self) -> str:
        if self.cells is None:
            return "ragged"
        if not set(schema.INPUTS) <= set(self.cells):
            return "missing_columns"
        rules = {rule for _, rule, _ in self.findings}
        return (
            "bad_values" if rules - {"range"} else "out_of_range" if rules else "scored"
        )

    @property
    def lead(self) -> dict:
        return self.cells | {
            field: float(self.cells[field]) for field in schema.NUMERIC_INPUTS
        }


class Upload:
    def __init__(self, upload_id: int, header: str, lines: list[dict]):
        self.upload_id, self.header = upload_id, header
        self.separator = ";" if header.count(";") > header.count(",") else ","
        self.names = split_line(header.removeprefix("\ufeff"), self.separator) or []
        self.rows = []
        for line in sorted(lines, key=lambda line: line["line_id"]):
            cells = split_line(line["line"], self.separator)
            matches_header = cells is not None and len(cells) == len(self.names)
            by_name = (
                dict(reversed(list(zip(self.names, cells)))) if matches_header else None
            )
            self.rows += [DataRow(line["line_id"], by_name)] if line["line"] else []

    @property
    def status(self) -> str:
        row_statuses = {row.status for row in self.rows} or {"empty"}
        errors = ("empty", "ragged", "missing_columns", "bad_values", "out_of_range")
        return next((error for error in errors if error in row_statuses), "accepted")


def parse_uploads(data_dir: str) -> list[Upload]:
    lines = read_rows(data_dir, "upload_lines")
    return [
        Upload(
            u["upload_id"],
            u["header"],
            [x for x in lines if x["upload_id"] == u["upload_id"]],
        )
        for u in read_rows(data_dir, "uploads")
    ]


def _parse_whole_number(value) -> int | None:
    if isinstance(value, str):
        return int(value) if re.fullmatch("-?[0-9]+", value) else None
    is_number = isinstance(value, int | Fraction) and not isinstance(value, bool)
    return int(value) if is_number and value == int(value) else None


def validate_request(body: str | None) -> tuple[list[str], dict]:
    """Validate a JSON request body and return its rejection reasons and typed inputs."""
    try:
        record = json.loads(body or "", parse_float=Fraction, parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return ["not_object"], {}
    if "duration" in record:
        return ["leakage"], {}
    reasons = ["extra_key"] if set(record) - set(schema.INPUTS) else []
    lead = {}
    for field in schema.INPUTS:
        value = record.get(field)
        lead[field] = value if field in schema.LEVELS else _parse_whole_number(value)
        if value is None:
            reasons.append(f"missing:{field}")
        elif field in schema.LEVELS:
            reasons += [] if value in schema.LEVELS[field] else [f"level:{field}"]
        elif lead[field] is None:
            reasons.append(f"type:{field}")
        elif not schema.RANGES[field][0] <= lead[field] <= schema.RANGES[field][1]:
            reasons.append(f"range:{field}")
    if not reasons and lead["pdays"] == -1 and lead["previous"] > 0:
        reasons.append("inconsistent")
    return sorted(reasons), lead


def read_validated_requests(data_dir: str) -> list[dict]:
    """Read requests, deduplicate by `request_id`, and add `reasons` and the parsed `lead`."""
    requests = {
        row["request_id"]: row for row in read_rows(data_dir, "lead_requests")
    }.values()
    return [
        row | dict(zip(("reasons", "lead"), validate_request(row["body"])))
        for row in requests
    ]
