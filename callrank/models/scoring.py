"""A scorer bundled with the threshold and decile boundaries chosen at training time."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from callrank.functions.sql import literal, named_columns, explode_structs, struct
from callrank.models.additive import AdditiveModel
from callrank.models.network import Network
from callrank.models.trees import TreeEnsemble

Scorer = TreeEnsemble | AdditiveModel | Network

# Published probabilities are rounded, but decisions use the unrounded value.
PUBLISHED_DECIMALS = 5
PUBLISHED_PROBABILITY_SQL = f"bround(probability, {PUBLISHED_DECIMALS})"


def probability_sql(scorer: Scorer, margin: str) -> str:
    """Return SQL that converts the scorer's margin to a conversion probability."""
    if scorer.gives_log_odds:
        return f"(1 / (1 + exp(-{margin})))"
    return f"least(1D, greatest(0D, {margin}))"


def decile_sql(probability: str, cuts: Sequence[float]) -> str:
    """Return SQL for the decile (1 is best): 10 minus the number of cuts <= `probability`."""
    return "10" + "".join(f" - int({literal(cut)} <= {probability})" for cut in cuts)


@dataclass(frozen=True)
class ScoringModel:
    """The model artifact loaded by scoring jobs.

    Attributes:
        scorer: Computes a lead's margin and per-feature contributions.
        threshold: The minimum probability at which a call is recommended.
        base_rate: The conversion rate of the training data.
        decile_cuts: The nine decile boundaries of the out-of-fold probabilities.
        cv_metrics: Each metric's mean and standard deviation in cross-validation.
        threshold_f1: The threshold with the best F1 in cross-validation, for comparison.
    """

    scorer: Scorer
    threshold: float
    base_rate: float
    decile_cuts: Sequence[float] = ()
    cv_metrics: Mapping[str, Sequence[float]] = field(default_factory=dict)
    threshold_f1: float | None = None

    def score(self, leads: DataFrame) -> DataFrame:
        """Add `margin`, `probability`, `decile` (1 is best) and `contact_recommended`."""
        return leads.select("*", self.scorer.margin().alias("margin")).select(
            "*",
            *named_columns(
                probability=probability_sql(self.scorer, "margin"),
                decile=decile_sql("probability", self.decile_cuts),
                contact_recommended=f"probability >= {literal(self.threshold)}",
            ),
        )

    def explain(self, leads: DataFrame) -> DataFrame:
        """Score the leads and add per-feature margin `contributions`, in feature order."""
        return self.score(
            leads.select("*", self.scorer.contributions().alias("contributions"))
        )


def score_with_models(
    leads: DataFrame, models: Mapping[str, ScoringModel]
) -> DataFrame:
    """Return one row per lead and `model` with its `score` and `threshold`, in a single scan."""
    if not models:
        placeholder_columns = named_columns(model="''", score="0D", threshold="0D")
        return leads.select("*", *placeholder_columns).filter("false")
    margins, score_structs = {}, []
    for index, (name, model) in enumerate(models.items()):
        margins[f"_margin_{index}"] = model.scorer.margin()
        score = probability_sql(model.scorer, f"_margin_{index}")
        score_structs.append(
            struct(model=literal(name), score=score, threshold=literal(model.threshold))
        )
    return leads.withColumns(margins).select(
        *leads.columns, explode_structs(score_structs)
    )
