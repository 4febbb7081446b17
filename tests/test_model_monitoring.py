"""Tests for the model cards and fingerprints of stored models."""

import copy

import pandas as pd

from callrank import schema
from callrank.plans.evaluation.model_cards import describe_stored_models
from tests import made_up
from tests.support import read_rows, records, write_parquet_tables


def test_model_cards_match_stored_models(spark, odd_dir):
    actual = {
        row["model"]: row for row in records(describe_stored_models(spark, odd_dir))
    }
    stored_trees = read_rows(odd_dir, "model_trees")
    for card in read_rows(odd_dir, "model_cards"):
        trees = [
            tree["nodes"] for tree in stored_trees if tree["model"] == card["model"]
        ]
        split_features = sorted(
            {node["feature"] for tree in trees for node in tree} - {None}
        )
        row = actual.pop(card["model"])
        assert (row["n_trees"], row["split_features"]) == (len(trees), split_features)
        assert row["pre_contact"] == ("duration" not in split_features)
        assert all(
            row[name] == card[name]
            for name in ("threshold", "base_rate", "decile_cuts")
        )
        metrics = sorted(tuple(metric.values()) for metric in card["cv_metrics"])
        assert list(zip(row["cv_names"], row["cv_means"], row["cv_stds"])) == metrics
    assert not actual


def test_fingerprint_depends_on_content_not_model_name(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    card = next(card for card in tables["model_cards"] if card["model"] == "final")
    trees = [
        tree["nodes"] for tree in tables["model_trees"] if tree["model"] == "final"
    ]
    modified = copy.deepcopy(trees)
    modified[-1][-1]["cover"] += 1
    variants = {
        "a": trees,
        "b": trees,
        "reversed": trees[::-1],
        "nudged": modified,
        "cap": trees,
    }
    cards = [card | {"model": name} for name in variants]
    cards[-1]["previous_cap"] += 1e-9
    rows = [
        {"model": name, "nodes": nodes}
        for name, ensemble in variants.items()
        for nodes in ensemble
    ]
    rows = [row | {"tree_id": tree_id} for tree_id, row in enumerate(rows)]
    data_dir = write_parquet_tables(
        tmp_path, {"model_cards": cards, "model_trees": rows[::-1]}
    )
    fingerprints = dict(
        describe_stored_models(spark, data_dir).select("model", "fingerprint").collect()
    )
    assert (
        fingerprints["a"] == fingerprints["b"] and len(set(fingerprints.values())) == 4
    )
