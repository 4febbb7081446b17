"""Algorithm registry and candidate model configurations."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

from callrank.learning.boosting import fit_boosted
from callrank.learning.calibration import fit_platt_scaling
from callrank.learning.fitted import (
    AdditiveFit,
    ConstantFit,
    FittedModel,
    ForestFit,
    MllibFit,
    NeighbourFit,
    TreeFit,
    linear_terms,
)
from callrank.learning.forest import MAX_TREE_DEPTH, BinnedForestFit, fit_binned_forest
from callrank.learning.logistic import fit_logistic
from callrank.learning.naive_bayes import fit_naive_bayes
from callrank.learning.network import fit_network
from callrank.learning.preparation import Encoding
from callrank.learning.training_set import VALIDATION_FRACTION, Balance, TrainingSet

# Per-task memory limit for one pass of split statistics. Comparisons train many forests at once.
_FOREST_MAX_MEMORY_MB = 64
# MLlib stores a bootstrap count and node IDs per row and tree, so large forests use subforests.
_MAX_COUNTS_PER_SUBFOREST = 1 << 26
# Each subforest repeats the preprocessing, which isn't worth it for fewer trees than this.
_MIN_SUBFOREST_TREES = 25
# MLlib adds the partition index to the seed, so subforest seeds must be spaced far apart.
_SEEDS_PER_TREE = 1 << 20
# Up to this value of rows * trees, a forest is too small to justify the binning overhead.
_SMALL_FOREST = 1 << 20


def _fit_prior(
    training: TrainingSet, encoding: Encoding, balance: Balance
) -> ConstantFit:
    return ConstantFit(training)


def _fit_neighbours(
    training: TrainingSet, encoding: Encoding, balance: Balance, *, voters: int
) -> NeighbourFit:
    return NeighbourFit(training, voters)


# Trees and forests use regressors. The label's variance is half its Gini impurity, so the splits
# match a classifier's, but MLlib's classifiers would merge sibling leaves predicting the same class.
def _fit_tree(
    training: TrainingSet,
    encoding: Encoding,
    balance: Balance,
    *,
    max_depth: int,
    leaf_rows: int,
) -> TreeFit:
    estimator = DecisionTreeRegressor(
        maxDepth=max_depth,
        minInstancesPerNode=leaf_rows,
        maxBins=128,
        weightCol="weight",
        leafCol="leaf",
        seed=training.seed,
    )
    model = estimator.fit(training.examples(encoding, balance))
    return TreeFit(training, encoding, model, "prediction")


def _fit_forest(
    training: TrainingSet, encoding: Encoding, balance: Balance, **settings: float | str
) -> ForestFit | BinnedForestFit:
    """Fit a random forest on shared bins, using MLlib for small forests or unsupported settings."""
    subset_strategy = settings["feature_share"]
    use_binned = (
        settings["trees"] * training.preparation.rows > _SMALL_FOREST
        and settings["max_depth"] <= MAX_TREE_DEPTH
        and encoding is not Encoding.STANDARDISED
        and (
            subset_strategy == "sqrt"
            or isinstance(subset_strategy, float)
            and 0 < subset_strategy <= 1
        )
    )
    fit = fit_binned_forest if use_binned else _fit_mllib_forest
    return fit(training, encoding, balance, **settings)


def _fit_mllib_forest(
    training: TrainingSet,
    encoding: Encoding,
    balance: Balance,
    *,
    trees: int,
    max_depth: int,
    leaf_rows: int,
    feature_share: float | str,
) -> ForestFit:
    """Fit subforests sequentially, each on all rows, so that storage doesn't grow with `trees`."""
    train_df = training.examples(encoding, balance)
    batch_size = max(
        _MIN_SUBFOREST_TREES, _MAX_COUNTS_PER_SUBFOREST // training.preparation.rows
    )

    def fit_subforest(first_tree: int) -> TreeFit:
        estimator = RandomForestRegressor(
            numTrees=min(batch_size, trees - first_tree),
            maxDepth=max_depth,
            minInstancesPerNode=leaf_rows,
            featureSubsetStrategy=str(feature_share),
            cacheNodeIds=True,
            maxMemoryInMB=_FOREST_MAX_MEMORY_MB,
            weightCol="weight",
            seed=training.seed + first_tree * _SEEDS_PER_TREE,
        )
        return TreeFit(training, encoding, estimator.fit(train_df), "prediction")

    return ForestFit(
        [fit_subforest(first_tree) for first_tree in range(0, trees, batch_size)]
    )


def _fit_linear_svc(
    training: TrainingSet,
    encoding: Encoding,
    balance: Balance,
    *,
    penalty: float,
    iterations: int,
    tolerance: float,
    calibrated: bool,
) -> MllibFit | AdditiveFit:
    """Fit a linear SVC. If `calibrated`, convert margins to probabilities with Platt scaling."""
    train_df = training.examples(encoding, balance)
    # MLlib applies the penalty to the mean loss rather than the sum, so divide by the row count.
    estimator = LinearSVC(
        regParam=penalty / training.preparation.rows,
        standardization=False,
        maxIter=iterations,
        tol=tolerance,
        weightCol="weight",
    )
    model = estimator.fit(train_df)
    if not calibrated:
        return MllibFit(training, encoding, model, "rawPrediction")
    margin = vector_to_array("rawPrediction")[1]
    offset, slope = fit_platt_scaling(
        model.transform(train_df), margin, with_slope=True
    )
    terms = linear_terms(
        training, encoding, (slope * model.coefficients.toArray()).tolist()
    )
    return AdditiveFit(training, offset + slope * model.intercept, terms)


@dataclass(frozen=True)
class Algorithm:
    """A training algorithm with its defaults and capabilities.

    Attributes:
        fit: Training function taking a training set, encoding, balancing strategy and settings.
        encoding: Default feature encoding.
        balances: Supported class balancing strategies.
        interpretability: Rating from 1 (black box) to 5 (fully interpretable).
        settings: Default hyperparameters.
        drawback: The reason it can't be used as the serving model, if any.
        needs_both_classes: Whether the training data must contain both classes.
    """

    fit: Callable[..., FittedModel]
    encoding: Encoding
    balances: tuple[Balance, ...]
    interpretability: int
    settings: Mapping[str, object] = field(default_factory=dict)
    drawback: str | None = None
    needs_both_classes: bool = True


_ANY_BALANCE = tuple(Balance)
_UNBALANCED = (Balance.NONE,)

ALGORITHMS = {
    "prior": Algorithm(
        _fit_prior, Encoding.NATIVE, _UNBALANCED, 5, drawback="it ranks no one"
    ),
    "logistic": Algorithm(
        fit_logistic, Encoding.STANDARDISED, _ANY_BALANCE, 5, {"penalty": 1.0}
    ),
    "tree": Algorithm(
        _fit_tree, Encoding.NATIVE, _ANY_BALANCE, 4, {"max_depth": 6, "leaf_rows": 50}
    ),
    "forest": Algorithm(
        _fit_forest,
        Encoding.NATIVE,
        _ANY_BALANCE,
        2,
        {"trees": 400, "max_depth": 10, "leaf_rows": 5, "feature_share": "sqrt"},
    ),
    "boosted": Algorithm(
        fit_boosted,
        Encoding.NATIVE,
        _ANY_BALANCE,
        2,
        {
            "max_trees": 500,
            "learning_rate": 0.05,
            "max_depth": 5,
            "row_share": 0.8,
            "feature_share": 0.8,
            "leaf_rows": 50,
            "min_improvement": 1e-4,
            "stopping_share": VALIDATION_FRACTION,
        },
    ),
    "naive_bayes": Algorithm(
        fit_naive_bayes, Encoding.NATIVE, _UNBALANCED, 4, {"smoothing": 1.0}
    ),
    "neighbours": Algorithm(
        _fit_neighbours,
        Encoding.STANDARDISED,
        _UNBALANCED,
        2,
        {"voters": 51},
        drawback="its scores can't be split by feature",
        needs_both_classes=False,
    ),
    "network": Algorithm(
        fit_network,
        Encoding.STANDARDISED,
        (Balance.NONE, Balance.SMOTE),
        1,
        {"hidden": (64, 32), "iterations": 280, "stopping_share": 0.1},
    ),
    "margin": Algorithm(
        _fit_linear_svc,
        Encoding.STANDARDISED,
        (Balance.NONE, Balance.WEIGHTS),
        1,
        {"penalty": 1.0, "iterations": 1000, "tolerance": 1e-5, "calibrated": False},
    ),
}

# Hyperparameter overrides, keyed by algorithm name.
Sizes = Mapping[str, Mapping[str, object]]


@dataclass(frozen=True)
class Candidate:
    """A model configuration. Candidates compare by value, so their results can be cached."""

    algorithm: str
    encoding: Encoding
    balance: Balance
    settings: Mapping[str, object] = field(hash=False)
    with_duration: bool = False

    @classmethod
    def usual(cls, algorithm: str, overrides: Sizes | None = None) -> Candidate:
        """Build an algorithm's default candidate, using class weights where supported.

        Boosted trees are the exception: they are unweighted to keep their probabilities calibrated.
        """
        spec = ALGORITHMS[algorithm]
        use_weights = Balance.WEIGHTS in spec.balances and algorithm != "boosted"
        balance = Balance.WEIGHTS if use_weights else Balance.NONE
        settings = {**spec.settings, **(overrides or {}).get(algorithm, {})}
        return cls(algorithm, spec.encoding, balance, settings)

    def balanced_by(self, balance: Balance) -> Candidate:
        """Return a copy with this balancing strategy. SMOTE switches native encoding to one-hot."""
        if balance not in ALGORITHMS[self.algorithm].balances:
            raise ValueError(
                f"{self.algorithm} doesn't support the balance '{balance}'"
            )
        needs_one_hot = balance is Balance.SMOTE and self.encoding is Encoding.NATIVE
        encoding = Encoding.ONE_HOT if needs_one_hot else self.encoding
        return replace(self, balance=balance, encoding=encoding)

    def with_settings(self, **settings: object) -> Candidate:
        """Return a copy with the given hyperparameters overridden."""
        if unknown := settings.keys() - self.settings.keys():
            raise ValueError(
                f"{self.algorithm} has no setting {', '.join(sorted(unknown))}"
            )
        return replace(self, settings={**self.settings, **settings})

    @property
    def gives_probabilities(self) -> bool:
        """Whether the scores are probabilities."""
        return self.settings.get("calibrated", True)

    def giving_probabilities(self) -> Candidate:
        """Return this candidate, with calibration enabled if needed to output probabilities."""
        return self if self.gives_probabilities else self.with_settings(calibrated=True)

    def to_document(self) -> dict:
        """Return the configuration as a JSON-serializable dict."""
        return asdict(self)

    def fit(self, training: TrainingSet) -> FittedModel:
        """Fit the model, falling back to the base rate if a required class is missing."""
        if self.with_duration:
            training = training.seeing_duration()
        algorithm = ALGORITHMS[self.algorithm]
        if algorithm.needs_both_classes and not training.preparation.has_both_classes:
            return ConstantFit(training)
        return algorithm.fit(training, self.encoding, self.balance, **self.settings)
