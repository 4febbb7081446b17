"""Tests for model selection rules and candidate comparisons."""

import math

import pandas as pd
import pytest
from callrank.learning.algorithms import Candidate
from callrank.learning.training_set import Balance

SMALL_MODEL_PARAMS = {
    "forest": {"trees": 12, "max_depth": 5},
    "boosted": {"max_trees": 1},
    "network": {"iterations": 15, "stopping_share": 0},
    "margin": {"iterations": 10},
}


def test_rejects_unsupported_hyperparameters_and_class_balancing():
    with pytest.raises(ValueError, match="no setting depth"):
        Candidate.usual("tree").with_settings(depth=3)
    with pytest.raises(ValueError):
        Candidate.usual("naive_bayes").balanced_by(Balance.SMOTE)
