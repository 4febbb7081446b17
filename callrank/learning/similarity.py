"""Nearest-neighbour search and SMOTE oversampling of leads in a model's feature space."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from callrank.config import SEED
from callrank.frames import checkpoint, create_local_table
from callrank.functions.arithmetic import random_fraction, random_key
from callrank.functions.features import season
from callrank.functions.sql import array, named_columns, evaluate_once
from callrank.learning.preparation import Encoding, Preparation
from callrank.operators.joins import balanced_join
from callrank.operators.neighbours import (
    find_nearest_neighbours,
    find_neighbours_excluding_self,
)
from callrank.operators.ordering import with_position

PARTNER_COUNT = 5
_SYNTHETIC_SCHEMA = "synthetic_no bigint, base_id bigint, partner_id bigint, gap double, vector array<double>"
# Sort keys for each encoding, starting with the features that contribute most to distance.
_LOCALITY = {
    Encoding.STANDARDISED: (
        *("pdays != -1", "signum(balance)", "contact = 'unknown'", "housing = 'yes'"),
        *("loan = 'yes'", "poutcome = 'success'", "campaign > 4", f"hash({season()})"),
        *("day div 8", "age div 15"),
    ),
    Encoding.ONE_HOT: (
        *("shiftright(pdays, 5)", "signum(balance)", "age div 3", "campaign div 3"),
        *("pdays div 4", "log1p(abs(double(balance))) / 2", "age"),
    ),
}


def to_search_points(
    leads: DataFrame, preparation: Preparation, encoding: Encoding
) -> DataFrame:
    """Encode leads as feature vectors in the compact format used by the neighbour search."""
    locality = array([*(f"int({sql})" for sql in _LOCALITY[encoding]), "hash(flags)"])
    return (
        leads.select("*", *named_columns(flags=preparation.flags()))
        .select("*", *named_columns(locality=evaluate_once(locality)))
        .select(
            "lead_id",
            "label",
            "flags",
            "locality",
            *named_columns(**preparation.numbers(encoding)),
        )
    )


def find_nearest_converters(df: DataFrame, preparation: Preparation) -> DataFrame:
    """Find the five nearest other converters for each converter, using standardised features."""
    points = to_search_points(
        df.filter("label = 1"), preparation, Encoding.STANDARDISED
    )
    return find_neighbours_excluding_self(
        points, preparation.features.numeric, PARTNER_COUNT
    )


def score_by_neighbours(
    leads: DataFrame, train_df: DataFrame, preparation: Preparation, k: int
) -> DataFrame:
    """Score leads by the conversion rate of their `k` nearest training rows, all within `radius`."""
    queries = to_search_points(
        leads.withColumn("label", lit(0)), preparation, Encoding.STANDARDISED
    )
    corpus = to_search_points(train_df, preparation, Encoding.STANDARDISED)
    scores = (
        find_nearest_neighbours(queries, corpus, preparation.features.numeric, k)
        .groupBy("lead_id")
        .agg(*named_columns(score="avg(neighbour_label)", radius="max(distance)"))
    )
    return leads.join(scores, "lead_id", "left")


def generate_smote_samples(
    df: DataFrame, preparation: Preparation, encoding: Encoding, seed: int = SEED
) -> DataFrame:
    """Generate enough synthetic converters to balance the classes (SMOTE, Chawla et al. 2002).

    Each `vector` interpolates by `gap` from a random converter to one of its five nearest neighbours.
    """
    if encoding is Encoding.NATIVE:
        raise ValueError(
            "category codes can't be interpolated: oversample in one-hot form"
        )
    spark = df.sparkSession
    n_pos = preparation.conversions
    n_synthetic = preparation.rows - 2 * n_pos
    if n_synthetic <= 0 or n_pos <= PARTNER_COUNT:
        return create_local_table(spark, [], _SYNTHETIC_SCHEMA)

    numeric_cols = preparation.features.numeric
    n_slots = len(preparation.slots)
    points = checkpoint(to_search_points(df.filter("label = 1"), preparation, encoding))
    point_sql = f"struct({array(numeric_cols)} AS numbers, flags)"
    base_points = with_position(
        points.select("lead_id", *named_columns(base=point_sql))
    )
    neighbour_points = points.select(
        *named_columns(neighbour_id="lead_id", partner=point_sql)
    )
    pairs = balanced_join(
        find_neighbours_excluding_self(points, numeric_cols, PARTNER_COUNT).join(
            base_points, "lead_id"
        ),
        neighbour_points,
        ["neighbour_id"],
        row_id="lead_id",
    )
    draws = spark.range(1, n_synthetic + 1).select(
        *named_columns(
            synthetic_no="id",
            position=f"{random_key('id', seed, 'base')} % {n_pos}",
            neighbour_no=f"int(1 + {random_key('id', seed, 'partner')} % {PARTNER_COUNT})",
            gap=random_fraction("id", seed, "gap"),
        )
    )
    slot_endpoints = [
        [f"getbit({endpoint}.flags, {i})" for endpoint in ("base", "partner")]
        for i in range(n_slots)
    ]
    interpolation_sql = (
        "concat(zip_with(base.numbers, partner.numbers, (a, b) -> a + gap * (b - a)), "
        f"{array(f'{a} + gap * ({b} - {a})' for a, b in slot_endpoints)})"
    )
    return draws.join(pairs, ["position", "neighbour_no"]).select(
        "synthetic_no",
        *named_columns(
            base_id="lead_id",
            partner_id="neighbour_id",
            gap="gap",
            vector=interpolation_sql,
        ),
    )
