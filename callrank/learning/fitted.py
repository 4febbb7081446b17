"""Fitted model wrappers. All of them score leads, and deployable ones also support export."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from callrank.frames import scratch_folder
from callrank.functions.sql import literal, named_columns
from callrank.learning.preparation import Encoding
from callrank.learning.similarity import score_by_neighbours
from callrank.learning.training_set import TrainingSet, vectorise
from callrank.models.additive import AdditiveModel
from callrank.models.scoring import probability_sql
from callrank.models.trees import Node, Tree, TreeEnsemble, require_broadcastable


class FittedModel(Protocol):
    """A fitted model with its feature preprocessing."""

    def score(self, leads: DataFrame) -> DataFrame:
        """Add a `score` column to rows of raw features. Higher means more likely to convert."""


@dataclass(frozen=True)
class ConstantFit:
    """A baseline that predicts the training conversion rate for every lead."""

    training: TrainingSet

    def score(self, leads: DataFrame) -> DataFrame:
        """Add a `score` column."""
        rate = literal(self.training.preparation.conversion_rate)
        return leads.select("*", *named_columns(score=f"double({rate})"))

    def export(self) -> TreeEnsemble:
        """Export the model for scoring jobs, as an ensemble with no trees."""
        preparation = self.training.preparation
        return TreeEnsemble(
            preparation.features, preparation.conversion_rate or 0.0, [], False
        )


@dataclass(frozen=True)
class AdditiveFit:
    """An additive model whose log-odds are an intercept plus one SQL term per feature."""

    training: TrainingSet
    intercept: float
    terms: Mapping[str, str]

    def score(self, leads: DataFrame) -> DataFrame:
        """Add a `score` column."""
        model = AdditiveModel(
            self.training.preparation.features, self.intercept, self.terms
        )
        return leads.withColumn("_margin", model.margin()).select(
            *leads.columns, *named_columns(score=probability_sql(model, "_margin"))
        )

    def export(self) -> AdditiveModel:
        """Export the model for scoring jobs, with each term centred on its training mean."""
        mean_exprs = {name: f"avg({term})" for name, term in self.terms.items()}
        means = self.training.rows.agg(*named_columns(**mean_exprs)).first()
        centred = {
            name: f"{term} - {literal(means[name])}"
            for name, term in self.terms.items()
        }
        features = self.training.preparation.features
        return AdditiveModel(features, self.intercept + sum(means), centred)


def linear_terms(
    training: TrainingSet, encoding: Encoding, slopes: Sequence[float]
) -> dict:
    """Build each feature's SQL term for a linear model with one slope per encoded column."""
    preparation = training.preparation
    numeric_exprs = preparation.numbers(encoding)
    slope_by_slot = dict(zip(preparation.slots, slopes[len(numeric_exprs) :]))
    terms = {
        name: f"{literal(slope)} * {numeric_exprs[name]}"
        for name, slope in zip(numeric_exprs, slopes)
    }
    return terms | preparation.per_level(
        lambda *slot: literal(slope_by_slot[slot]), otherwise="0D"
    )


@dataclass(frozen=True)
class NeighbourFit:
    """A k-nearest-neighbours model over the training rows, where `voters` is k."""

    training: TrainingSet
    voters: int

    def score(self, leads: DataFrame) -> DataFrame:
        """Add `score`, and the distance to the farthest of the k neighbours as `radius`."""
        return score_by_neighbours(
            leads, self.training.rows, self.training.preparation, self.voters
        )


@dataclass(frozen=True)
class MllibFit:
    """An MLlib model whose `output` column holds the score or a vector of per-class scores."""

    training: TrainingSet
    encoding: Encoding
    model: Transformer
    output: str

    def score(self, leads: DataFrame) -> DataFrame:
        """Add `score` along with the model's other output columns."""
        scored = self.model.transform(
            vectorise(leads, self.training.preparation, self.encoding)
        )
        output = scored[self.output]
        return scored.withColumn(
            "score",
            output if self.output == "prediction" else vector_to_array(output)[1],
        )


class TreeFit(MllibFit):
    """An MLlib decision tree or random forest that averages leaf conversion rates."""

    def export(self) -> TreeEnsemble:
        """Export the model for scoring jobs, with splits on named features."""
        num_trees = getattr(self.model, "getNumTrees", 1)
        trees = self.trees([1 / num_trees] * num_trees)
        return TreeEnsemble(
            self.training.preparation.features, 0.0, trees, gives_log_odds=False
        )

    def trees(self, scales: Sequence[float]) -> list[Tree]:
        """Extract the model's trees, multiplying each tree's leaf values by its scale."""
        require_broadcastable(
            getattr(self.model, "totalNumNodes", None) or self.model.numNodes
        )
        # MLlib only exposes tree nodes to Python through the data table of a saved model.
        spark = self.training.rows.sparkSession
        with scratch_folder(spark) as path:
            self.model.save(path)
            nodes_df = spark.read.parquet(f"{path}/data")
            if "treeID" in nodes_df.columns:
                nodes_df = nodes_df.select("treeID", "nodeData.*")
            else:
                nodes_df = nodes_df.selectExpr("0 AS treeID", "*")
            node_columns = (
                "leftChild",
                "rightChild",
                "prediction",
                "rawCount",
                "split.*",
            )
            table = (
                nodes_df.select("treeID", "id", *node_columns).toArrow().sort_by("id")
            )
        trees = defaultdict(list)
        for node in table.to_pylist():
            trees[node["treeID"]].append(self._node(node, scales[node["treeID"]]))
        return [trees[tree_id] for tree_id in sorted(trees)]

    def _node(self, node_data: Mapping, scale: float) -> Node:
        left = node_data["leftChild"]
        right = node_data["rightChild"]
        cover = node_data["rawCount"]
        if left < 0:
            return Node(leaf_value=scale * node_data["prediction"], cover=cover)
        preparation = self.training.preparation
        index = node_data["featureIndex"]
        split_values = node_data["leftCategoriesOrThreshold"]
        numeric = preparation.features.numeric
        if index < len(numeric):
            split = {
                "feature": numeric[index],
                "split_at": split_values[0],
                "null_left": split_values[0] >= -1,
            }
        elif self.encoding is Encoding.NATIVE:
            # MLlib tests membership in the smaller category set, so unseen ones go with the larger.
            feature = preparation.features.names[index]
            left_is_smaller = len(split_values) <= node_data["numCategories"] // 2
            indexed_levels = enumerate(preparation.levels[feature])
            levels = [
                level
                for i, level in indexed_levels
                if (i in split_values) == left_is_smaller
            ]
            split = {"feature": feature, "levels": levels, "null_left": False}
            left, right = (left, right) if left_is_smaller else (right, left)
        else:
            feature, level = preparation.slots[index - len(numeric)]
            split = {"feature": feature, "levels": [level], "null_left": False}
            left, right = right, left
        return Node(**split, left_child=left, right_child=right, cover=cover)


@dataclass(frozen=True)
class ForestFit:
    """An ensemble of MLlib forests trained on the same rows, with all trees weighted equally."""

    groves: Sequence[TreeFit]

    def score(self, leads: DataFrame) -> DataFrame:
        """Add a `score` column."""
        first = self.groves[0]
        tree_counts = [forest.model.getNumTrees for forest in self.groves]
        scored = vectorise(leads, first.training.preparation, first.encoding)
        terms = []
        for i, (forest, num_trees) in enumerate(zip(self.groves, tree_counts)):
            scored = forest.model.transform(scored).withColumnRenamed(
                forest.output, f"_p{i}"
            )
            terms.append(f"{num_trees} * _p{i}")
        return scored.select(
            *leads.columns,
            *named_columns(score=f"({' + '.join(terms)}) / {sum(tree_counts)}"),
        )

    def export(self) -> TreeEnsemble:
        """Export the model for scoring jobs, with splits on named features."""
        require_broadcastable(sum(forest.model.totalNumNodes for forest in self.groves))
        num_trees = sum(forest.model.getNumTrees for forest in self.groves)
        trees = [
            tree
            for forest in self.groves
            for tree in forest.trees([1 / num_trees] * num_trees)
        ]
        features = self.groves[0].training.preparation.features
        return TreeEnsemble(features, 0.0, trees, gives_log_odds=False)


@dataclass(frozen=True)
class BoostedFit:
    """A gradient-boosted tree model."""

    model: TreeEnsemble

    def score(self, leads: DataFrame) -> DataFrame:
        """Add a `score` column."""
        return leads.withColumn("_margin", self.model.margin()).select(
            *leads.columns, *named_columns(score=probability_sql(self.model, "_margin"))
        )

    def export(self) -> TreeEnsemble:
        """Export the model for scoring jobs."""
        require_broadcastable(sum(map(len, self.model.trees)))
        return self.model
