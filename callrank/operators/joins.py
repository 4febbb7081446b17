"""Equi-joins that handle skewed join keys."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, get, xxhash64

from callrank.frames import fits_broadcast, create_local_table
from callrank.functions.sql import named_columns, evaluate_once
from callrank.session import get_rows_per_task

_SAMPLES_PER_SALT = 200
# Only the most frequent keys are salted. The rest are left to adaptive query execution.
_MAX_HOT_KEYS = 10_000
# The Bloom filter is capped at 16 MB. Beyond its capacity, the false positive rate rises.
_KEYS_PER_WORD = 6
_MAX_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `lookup` on `keys`.

    Uses a Bloom filter so that a join only needs to shuffle the possible matches. The keys must
    have the same types on both sides and are compared null-safely.
    """
    num_words = min(_MAX_FILTER_WORDS, 1 + lookup.count() // _KEYS_PER_WORD)
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = f"int(shiftrightunsigned(_hash, {6 * _BITS_PER_KEY}) % {num_words})"
    bit_positions = (
        f"int(shiftright(_hash, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    hashes = lookup.select(*named_columns(_hash=hash_sql))
    word_masks = (
        hashes.groupBy(*named_columns(word=word_index))
        .agg(*named_columns(bits=f"bit_or({bitmask})"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    filter_table = pa.table({"words": pa.ListArray.from_arrays([0, num_words], words)})
    filter_word = get(
        lookup.sparkSession.createDataFrame(filter_table).scalar(), expr(word_index)
    )
    might_match = filter_word.bitwiseAND(expr(bitmask)) == expr(bitmask)
    hashed_df = rows.select("*", *named_columns(_hash=evaluate_once(hash_sql)))
    return hashed_df.filter(might_match).drop("_hash"), hashed_df.filter(
        ~might_match
    ).drop("_hash")


def salt_hot_keys(
    rows: DataFrame,
    partner: DataFrame,
    key: str,
    row_id: str,
    salt_column: str,
    sample_fn: Callable[[float], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in `rows` and replicate the matching `partner` rows for each salt value.

    Both results hold the salt in `salt_column`. Hot keys are detected from a sample, which only
    affects how the work is distributed. If `rows` is expensive to compute, pass `sample_fn` to
    produce a given fraction of it without computing the rest.
    """
    rows_per_salt = get_rows_per_task(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    sample_df = (
        sample_fn(fraction) if sample_fn else rows.sample(fraction=fraction, seed=0)
    )
    hot_keys = (
        sample_df.groupBy(xxhash64(key).alias("_hash"))
        .agg(expr(f"int(ceil(count(*) / {fraction * rows_per_salt})) AS _pieces"))
        .filter("_pieces > 1")
        .orderBy(desc("_pieces"))
        .take(_MAX_HOT_KEYS)
    )
    salt_counts = broadcast(
        create_local_table(rows.sparkSession, hot_keys, "_hash bigint, _pieces int")
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(salt_counts, expr(f"xxhash64({key}) = _hash"), "left")
        return joined_df.selectExpr("*", f"{salt_sql} AS {salt_column}").drop(
            "_hash", "_pieces"
        )

    return (
        add_salt(rows, f"int(pmod(xxhash64({row_id}), coalesce(_pieces, 1)))"),
        add_salt(partner, "explode(sequence(0, coalesce(_pieces, 1) - 1))"),
    )


def balanced_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    lookup_id: str | None = None,
) -> DataFrame:
    """Perform a null-safe join on `keys` without sending a hot key to a single task.

    Broadcasts `lookup` if it is small enough. Otherwise salts the hot keys in `rows`.

    Args:
        rows: The left side, which may be skewed. The result takes `keys` from it.
        lookup: The right side.
        keys: Join key columns, present on both sides.
        row_id: A SQL expression that distinguishes rows with the same key.
        how: inner, left, left_semi or left_anti.
        lookup_id: Like `row_id`, for an inner join where `lookup` may also be skewed.
    """
    if lookup_id and how != "inner":
        raise ValueError("only an inner join can split hot keys on both sides")
    key_sql = f"struct({', '.join(keys)}) AS _key"
    left = rows.selectExpr("*", key_sql)
    right = lookup.selectExpr("*", key_sql).drop(*keys)
    if fits_broadcast(lookup):
        return left.join(broadcast(right), "_key", how).drop("_key")

    if how in ("left_semi", "left_anti"):
        right = right.select("_key").distinct()
    join_keys = ["_key", "_left_salt"]
    left, right = salt_hot_keys(left, right, "_key", row_id, "_left_salt")
    if lookup_id:
        join_keys.append("_right_salt")
        right, left = salt_hot_keys(right, left, "_key", lookup_id, "_right_salt")
    # Drop the key columns so that they are shuffled only once, inside the struct.
    joined_df = (
        left.drop(*keys)
        .join(right, join_keys, how)
        .select("*", "_key.*")
        .drop(*join_keys)
    )
    return joined_df.select(
        *rows.columns, *(c for c in joined_df.columns if c not in rows.columns)
    )
