"""Ranks and running totals that never sort a whole group in one task.

The ordered rows are cut into slices. Each slice is summed by a window of its own, and the totals
of the slices before it are added. A row's slice follows from its values alone, so a retried task
gives the same answer. Where only a few ranks matter, as for deciles, only their slices are sorted.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, when

from callrank.frames import scratch_table, create_local_table
from callrank.functions.sql import named_columns, struct
from callrank.session import parallelism, get_rows_per_task

_MIN_SLICE_ROWS = 8_000
# Slices are hashed to tasks, which evens out only if each task gets a good many.
_SLICES_PER_CORE = 32
_MAX_SLICE_BITS = 15
_SAMPLES_PER_SLICE = 16
_MIN_SLICES_PER_PART_FOR_PRUNING = 8
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def with_bucket_index(
    df: DataFrame, name: str, value: str, cuts: Column, bits: int
) -> DataFrame:
    """Add how many elements of the ascending array `cuts` are at most the column `value`.

    This is a binary search in generated code. The array must have fewer than 2^bits elements.
    """
    df = df.selectExpr("*", f"0 AS {name}")
    sought = col(value)
    for bit in reversed(range(bits)):
        stride = 1 << bit
        reaches = get(cuts, expr(f"{name} + {stride - 1}")) <= sought
        df = df.withColumn(name, expr(name) + when(reaches, stride).otherwise(0))
    return df


def _slice_bits(df: DataFrame, rows: int) -> int:
    to_fill_cluster = min(
        _SLICES_PER_CORE * parallelism(df.sparkSession), rows / _MIN_SLICE_ROWS
    )
    slices = max(2, to_fill_cluster, rows / get_rows_per_task(df.sparkSession))
    return min(_MAX_SLICE_BITS, math.ceil(math.log2(slices)))


def with_slices(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """The rows with their `_slice`, and the number of slices.

    The cuts are points of a bounded sample, and affect only how evenly the work is spread.
    """
    key = {f"key_{i}": expression for i, expression in enumerate(order)}
    rows = df.count()
    bits = _slice_bits(df, rows)
    keys = df.select(*named_columns(**key)).dropna()
    fraction = min(1.0, (_SAMPLES_PER_SLICE << bits) / max(rows, 1))
    sample = sorted(keys.sample(fraction=fraction, seed=0).collect())
    cuts = [
        sample[i * len(sample) >> bits].asDict() for i in range(1, 1 << bits) if sample
    ]
    key_type = keys.schema.simpleString()
    keyed = df.selectExpr("*", f"CAST({struct(**key)} AS {key_type}) AS _key")
    # As a literal, thousands of cuts would be copied into every version of the plan.
    table = create_local_table(df.sparkSession, [[cuts]], f"cuts array<{key_type}>")
    return (
        with_bucket_index(keyed, "_slice", "_key", table.scalar(), bits).drop("_key"),
        1 << bits,
    )


def _compute_group_offsets(
    subtotals: DataFrame, by: Sequence[str], names: Iterable[str]
) -> DataFrame:
    """For each slice of each group, the sums of the slices before it and of the whole group."""
    group = f"PARTITION BY {', '.join(by)}"
    offsets = {}
    for name in names:
        so_far = f"sum(_{name}) OVER ({group} ORDER BY _slice {_CUMULATIVE_FRAME})"
        offsets[f"_before_{name}"] = f"{so_far} - _{name}"
        offsets[f"total_{name}"] = f"sum(_{name}) OVER ({group})"
    return subtotals.select("*", *named_columns(**offsets))


def _compute_global_offsets(subtotals: DataFrame, names: Iterable[str]) -> DataFrame:
    """The same for a single list, whose bounded number of slices can be added up right here."""
    table = subtotals.toArrow().sort_by("_slice")
    offsets = dict(zip(table.column_names, table.columns))
    for name in names:
        amounts = table[f"_{name}"].to_numpy()
        offsets[f"_before_{name}"] = amounts.cumsum() - amounts
        offsets[f"total_{name}"] = np.full_like(amounts, amounts.sum())
    return subtotals.sparkSession.createDataFrame(pa.table(offsets))


def _near_part_boundary_sql(parts: int) -> str:
    """Whether a slice, widened by `parts` ranks each way, holds a multiple of `total_n / parts`."""
    start = f"(_before_n - {parts})"
    end = f"(_before_n + _n + {parts})"
    return f"{end} * {parts} div total_n * total_n >= {start} * {parts}"


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    slices: str | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Add `cum_<name>` (up to and including the row) and `total_<name>` (its group) for `sums`.

    Args:
        df: The rows. They are scanned several times, so pass a table or a checkpoint.
        by: The non-null columns that form the groups; none for one list of all rows.
        order: Expressions that order a group's rows, ascending and without ties.
        sums: The non-null expression to add up under each name. Summing "1" gives the rank.
        slices: An expression that never falls along `order` and splits every group into a
            bounded number of bounded slices. Without it, slices are found by sampling.
        parts: Says that only the rows within that many ranks of a multiple of `total_n / parts`
            are needed. Others may then be missing from the result, though they still count.
    """
    if slices is None:
        sliced, slice_count = with_slices(df, [*by, *order])
    else:
        sliced = df.selectExpr("*", f"{slices} AS _slice")
        slice_count = 0

    cell = ["_slice", *by]
    subtotals = sliced.groupBy(*cell).agg(
        *named_columns(**{f"_{n}": f"sum({x})" for n, x in sums.items()})
    )
    offsets = (
        _compute_group_offsets(subtotals, by, sums)
        if by
        else _compute_global_offsets(subtotals, sums)
    )
    if parts and slice_count >= _MIN_SLICES_PER_PART_FOR_PRUNING * parts:
        # Once stored, the few slices left are known to be few and filter the rows before a shuffle.
        offsets = scratch_table(offsets.filter(_near_part_boundary_sql(parts)))
        sliced = sliced.join(offsets, cell, "left_semi")

    window = f"(PARTITION BY {', '.join(cell)} ORDER BY {', '.join(order)} {_CUMULATIVE_FRAME})"
    local = {
        f"_local_{name}": f"sum({value}) OVER {window}" for name, value in sums.items()
    }
    cumulative = {f"cum_{name}": f"_before_{name} + _local_{name}" for name in sums}
    return (
        sliced.select("*", *named_columns(**local))
        .join(offsets, cell, "left")
        .select(
            *df.columns,
            *named_columns(**cumulative),
            *(f"total_{name}" for name in sums),
        )
    )


def with_position(
    df: DataFrame, order: str = "lead_id", by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `position` from 0 without gaps, and `total_n`, the rows of its group."""
    ranked = with_running_totals(df, by, [order], {"n": "1"})
    return ranked.selectExpr("*", "cum_n - 1 AS position").drop("cum_n")
