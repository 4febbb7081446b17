"""Tests for row-level SQL expressions."""

import math
from fractions import Fraction

import pytest

from callrank import schema
from callrank.config import Economics
from callrank.frames import create_local_table
from callrank.functions import arithmetic
from callrank.functions.features import FeatureSet
from callrank.functions.sql import literal
from callrank.models.scoring import decile_sql
from callrank.sources.tables import CONTACT_SCHEMA
from tests import made_up


def evaluate_expression(spark, schema_ddl: str, rows, expression: str) -> list:
    return [
        row[0]
        for row in create_local_table(spark, rows, schema_ddl)
        .selectExpr(expression)
        .collect()
    ]


def test_sql_literals_round_trip(spark):
    values = ["it's", "back\\slash", "", 0.1, -1e-300, math.inf, 7, True, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


@pytest.mark.parametrize(
    ("formula", "rounding"),
    [
        (arithmetic.divide_up, math.ceil),
        (arithmetic.divide_half_even, round),
        (arithmetic.divide_half_up, lambda x: math.floor(x + Fraction(1, 2))),
    ],
)
def test_integer_division_is_exact(spark, formula, rounding):
    pairs = [(a, b) for a in [*range(30), 10**17 + 50] for b in (1, 2, 3, 4, 100)]
    actual = evaluate_expression(spark, "a bigint, b bigint", pairs, formula("a", "b"))
    assert actual == [rounding(Fraction(a, b)) for a, b in pairs]


def test_sign_of_sum_avoids_floating_point_rounding_errors(spark):
    rows = [(k / 20, 0.1, 0.2) for k in (2, 3, 4)] + [
        (0.375, 0.25, 0.5),
        (0.4, 0.1, 0.7),
    ]
    sign_expr = arithmetic.sign_of_sum([("10", "x"), ("-5", "low"), ("-5", "high")])
    exact_sums = [
        2 * Fraction(x) - Fraction(low) - Fraction(high) for x, low, high in rows
    ]
    actual = evaluate_expression(
        spark, "x double, low double, high double", rows, sign_expr
    )
    assert actual == [(total > 0) - (total < 0) for total in exact_sums]


def test_decile_decreases_as_probability_increases(spark):
    cuts = [0.1, 0.2, 0.2, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    actual = evaluate_expression(
        spark, "p double", zip([0.0, 0.1, 0.19, 0.2, 1.0]), decile_sql("p", cuts)
    )
    assert actual == [10, 9, 9, 7, 1]


def test_derived_features_match_known_values(spark):
    credit_flags = dict.fromkeys(["housing", "loan", "default_flag"], "yes")
    leads = [
        made_up.contact(0, age=25, balance=-50, contact="unknown", day=31, campaign=80),
        made_up.contact(
            1,
            age=70,
            balance=0,
            month="dec",
            pdays=180,
            poutcome="success",
            **credit_flags
        ),
    ]
    features = FeatureSet(campaign_cap=12.5)
    derived_df = features.derive(
        spark.createDataFrame(leads, CONTACT_SCHEMA).drop("duration", "y")
    )
    young, old = derived_df.select(*features.names).collect()
    assert features.names == schema.FEATURES
    assert young[:8] == pytest.approx((25, -math.log(51), 1, 0, 12.5, None, 0, 0))
    assert young[8:13] == pytest.approx((0, 1, 0, 0, 1))
    assert (young.contact, young.age_group, young.season) == (
        "unknown",
        "25-34",
        "summer",
    )
    assert old[:8] + old[10:13] == (70, 0, 0, 1, 2, 180, 1, 0, 1, 1, 3)
    assert (old.age_group, old.season) == ("65+", "winter")


def test_economics_requires_positive_cost():
    assert Economics(cost=2, value=50).break_even == 0.04
    with pytest.raises(ValueError):
        Economics(cost=0)
