"""Models whose log-odds are a sum of one term per feature, such as logistic regression."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import expr

from callrank.functions.features import FeatureSet
from callrank.functions.sql import array, literal


@dataclass(frozen=True)
class AdditiveModel:
    """Model whose margin is `base_value` plus one SQL term per feature over the raw inputs.

    Each term has zero mean over the training rows, so it equals the feature's Shapley value.
    """

    features: FeatureSet
    base_value: float
    terms: Mapping[str, str]
    gives_log_odds: ClassVar[bool] = True

    def margin(self) -> Column:
        """Return a column that computes the margin from the raw input columns."""
        terms = (f"({self.terms[name]})" for name in self.features.names)
        return expr(" + ".join([literal(self.base_value), *terms]))

    def contributions(self) -> Column:
        """Return an array column with each feature's contribution to the margin."""
        return expr(
            array(f"double({self.terms[name]})" for name in self.features.names)
        )
