"""Load and save models."""

import hashlib
import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import asdict
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callrank import schema
from callrank.frames import estimated_bytes, create_local_table
from callrank.functions.features import FeatureSet
from callrank.models.additive import AdditiveModel
from callrank.models.network import Network
from callrank.models.scoring import ScoringModel
from callrank.models.trees import Node, TreeEnsemble, require_broadcastable
from callrank.session import map_concurrently
from callrank.sources.tables import read_table
from callrank.sources.workspace import Folder, Workspace

FINAL = "final"
TRAINING_STAGE = "training"
# Tree tables up to this size are collected without first counting the requested models' nodes.
_SURELY_SMALL_BYTES = 1 << 20


def _build_scoring_model(card, trees: list[list[Node]]) -> ScoringModel:
    used_features = {node.feature for tree in trees for node in tree} - {None}
    features = FeatureSet(
        card.campaign_cap, card.previous_cap, schema.LEAKAGE in used_features
    )
    if unknown_features := used_features - set(features.names):
        raise ValueError(
            f"model {card.model} splits on unknown features: {sorted(unknown_features)}"
        )
    return ScoringModel(
        TreeEnsemble(features, card.base_margin, trees),
        card.threshold,
        card.base_rate,
        card.decile_cuts,
        {entry.metric: (entry.cv_mean, entry.cv_std) for entry in card.cv_metrics},
    )


def load_stored_models(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> dict[str, ScoringModel]:
    """Load models from the model_cards and model_trees tables, optionally filtered by `name`."""
    cards, tree_rows = (
        read_table(spark, data_dir, t) for t in ("model_cards", "model_trees")
    )
    if name:
        cards, tree_rows = (
            df.filter(col("model") == name) for df in (cards, tree_rows)
        )
    if estimated_bytes(tree_rows) > _SURELY_SMALL_BYTES:
        require_broadcastable(
            tree_rows.selectExpr("coalesce(sum(size(nodes)), 0)").first()[0]
        )

    cards, tree_rows = map_concurrently(
        spark, lambda df: df.collect(), [cards, tree_rows]
    )
    trees_by_model = defaultdict(list)
    for row in sorted(tree_rows, key=attrgetter("tree_id")):
        trees_by_model[row.model].append([Node(*node) for node in row.nodes])
    return {
        card.model: _build_scoring_model(card, trees_by_model[card.model])
        for card in cards
    }


def load_final_model(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> ScoringModel:
    """Load the model used to select which leads to call.

    Uses the latest model trained in the workspace, falling back to the stored model `final`.
    """
    training_run = (
        Workspace(spark, workspace).find(TRAINING_STAGE) if workspace else None
    )
    if training_run:
        return load_model(training_run / "models", FINAL)
    models = load_stored_models(spark, data_dir, FINAL)
    if FINAL not in models:
        raise LookupError(f"model_cards has no model named {FINAL}")
    return models[FINAL]


def build_cv_metric_table(
    spark: SparkSession, models: Mapping[str, ScoringModel]
) -> DataFrame:
    """Build a table of cross-validation results, with one row per model and metric."""
    rows = [
        (name, metric, *stats)
        for name, model in models.items()
        for metric, stats in model.cv_metrics.items()
    ]
    return create_local_table(
        spark, rows, "model string, metric string, cv_mean double, cv_std double"
    )


def model_fingerprint(model: ScoringModel) -> str:
    """Return the SHA-256 hash of all the model's fields."""
    return hashlib.sha256(
        json.dumps(asdict(model), sort_keys=True).encode()
    ).hexdigest()


def save_model(folder: Folder, name: str, model: ScoringModel) -> None:
    """Save a model as a single JSON document with everything needed to score raw inputs."""
    folder.write_json(f"{name}.json", asdict(model))


def load_model(folder: Folder, name: str) -> ScoringModel:
    """Load a model written by `save_model`."""
    document = folder.read_json(f"{name}.json")
    scorer_params = document.pop("scorer")
    scorer_params["features"] = FeatureSet(**scorer_params["features"])
    if "trees" in scorer_params:
        scorer_params["trees"] = [
            [Node(*node) for node in tree] for tree in scorer_params["trees"]
        ]
        return ScoringModel(TreeEnsemble(**scorer_params), **document)
    scorer_cls = Network if "layers" in scorer_params else AdditiveModel
    return ScoringModel(scorer_cls(**scorer_params), **document)
