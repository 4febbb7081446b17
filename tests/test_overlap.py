"""Tests for train/holdout overlap detection.

Contacts are shuffled in a compact encoding, which must distinguish them as the original fields do.
"""

import re
from collections import Counter

import pytest

from callrank.operators import joins, overlap
from callrank.schema import FIELDS, LEVELS
from callrank.sources.tables import CONTACT_SCHEMA
from tests import made_up
from tests.support import as_if_large, assert_same_rows, records

VALID_OVERRIDES = [{field: levels[-1]} for field, levels in LEVELS.items()] + [
    {"balance": -(2**31)}
]
# Synthetic invalid values.
INVALID_OVERRIDES = [
    {"job": None},
    {"job": ""},
    {"job": "Admin."},
    {"month": None},
    {"age": None},
]


def test_shuffle_encoding_is_lossless_and_omits_string_columns(spark):
    rows = [
        made_up.contact(i, **overrides)
        for i, overrides in enumerate(VALID_OVERRIDES + INVALID_OVERRIDES * 2)
    ]
    keys = [tuple(row[field] for field in FIELDS) for row in rows]
    train_df, holdout_df = (
        spark.createDataFrame(split, CONTACT_SCHEMA) for split in (rows, rows[::3])
    )
    expected_flags = [
        row | {"in_holdout": key in keys[::3]} for row, key in zip(rows, keys)
    ]
    expected_clean = [
        row
        for row, key in zip(rows[: len(VALID_OVERRIDES)], keys)
        if key not in keys[::3]
    ]
    transforms = (
        overlap.flag_overlap,
        overlap.clean_training_rows,
        overlap.tally_contacts,
    )
    with as_if_large(spark):
        result_dfs = [transform(train_df, holdout_df) for transform in transforms]
        for result_df in result_dfs:
            plan = result_df._jdf.queryExecution().executedPlan().toString()
            assert not re.search(r"hashpartitioning\([^)]*job#|struct\([^)]*job#", plan)
        actual_flags, actual_clean, counts = map(records, result_dfs)
    assert_same_rows(actual_flags, expected_flags)
    assert_same_rows(
        actual_clean,
        [row | {"label": int(row["y"] == "yes")} for row in expected_clean],
    )
    assert {
        tuple(row[f] for f in FIELDS): row["train_raw"] for row in counts
    } == Counter(keys)


def test_hash_collision_is_not_treated_as_overlap(spark):
    # The hash function skips nulls, so these two rows collide.
    rows = [
        made_up.contact(0, pdays=None, previous=1),
        made_up.contact(1, pdays=1, previous=None),
    ]
    train_df, holdout_df = (
        spark.createDataFrame([row], CONTACT_SCHEMA) for row in rows
    )
    overlap.require_no_overlap(train_df, holdout_df)
    with pytest.raises(ValueError, match="1 training rows"):
        overlap.require_no_overlap(train_df.union(holdout_df), holdout_df)


@pytest.mark.parametrize(("filter_words", "most_joined"), [(1000, 150), (1, 1000)])
def test_contacts_are_prefiltered_before_join(
    spark, monkeypatch, filter_words, most_joined
):
    rows = [made_up.contact(i, balance=i) for i in range(1000)]
    join_input_counts = []

    def spy_join(contacts_df, *args, **kwargs):
        join_input_counts.append(contacts_df.count())
        return joins.balanced_join(contacts_df, *args, **kwargs)

    monkeypatch.setattr(overlap, "balanced_join", spy_join)
    monkeypatch.setattr(joins, "_MAX_FILTER_WORDS", filter_words)
    train_df, holdout_df = (
        spark.createDataFrame(split, CONTACT_SCHEMA) for split in (rows, rows[::10])
    )
    with as_if_large(spark):
        flags = dict(
            overlap.flag_overlap(train_df, holdout_df)
            .select("lead_id", "in_holdout")
            .collect()
        )
        clean_ids = [
            row.lead_id
            for row in overlap.clean_training_rows(train_df, holdout_df).collect()
        ]
    assert flags == {i: i % 10 == 0 for i in range(1000)}
    assert sorted(clean_ids) == [i for i in range(1000) if i % 10]
    assert len(join_input_counts) == 2 and max(join_input_counts) <= most_joined
