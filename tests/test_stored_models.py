"""Tests for loading, saving and scoring with stored models."""

import random
import statistics

import pytest

from callrank import schema
from callrank.sources.model_store import load_model, load_stored_models, save_model
from callrank.sources.workspace import Folder
from tests import made_up

MODELS = ("final", "baseline", "prior", "with_duration")


def test_models_round_trip_and_only_leaky_model_uses_duration(spark, odd_dir, tmp_path):
    leads_df = spark.createDataFrame(
        made_up.random_contacts(random.Random(1), range(40))
    )
    model_dir = Folder(spark, str(tmp_path))
    for name, model in load_stored_models(spark, odd_dir).items():
        assert model.scorer.features.with_duration == (name == "with_duration")
        save_model(model_dir, name, model)
        input_df = leads_df if name == "with_duration" else leads_df.drop("duration")
        assert (
            load_model(model_dir, name).score(input_df).collect()
            == model.score(input_df).collect()
        )
