"""Standalone queries for descriptive statistics on the training data."""

from pyspark.sql import DataFrame, SparkSession
from callrank.sources.contacts import (
    read_labelled_train,
    read_raw_train,
    read_valid_train,
)
