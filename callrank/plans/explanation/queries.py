"""Standalone queries that explain a model's hold-out scores."""

from pyspark.sql import DataFrame, SparkSession

from callrank.frames import checkpoint, repartition_if_small
from callrank.learning.algorithms import Candidate
from callrank.learning.training_set import TrainingSet
from callrank.sources.contacts import (
    read_accepted_requests,
    read_clean_train,
    read_valid_holdout,
)
from callrank.sources.model_store import load_final_model
