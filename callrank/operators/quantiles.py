"""Exact quantiles.

Spark's `percentile` collects all distinct values of a group in one buffer. This module uses
cumulative value counts instead, which give the range of sorted positions for each value.
A *ranked* table has the columns `value`, `n`, `cum_n` and `total_n`.

Quantile `step / steps` interpolates linearly at position `step * (total_n - 1) / steps`. Steps
are integers so that positions are exact.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from callrank.functions.arithmetic import divide_up
from callrank.functions.sql import named_columns
from callrank.operators.ordering import with_running_totals

# At most 65,536 slices of at most 65,536 distinct 32-bit integers each.
INTEGER_SLICE_SQL = "shiftright(value, 16)"


def rank_integer_counts(
    counts: DataFrame, by: Sequence[str], sums: Mapping[str, str] | None = None
) -> DataFrame:
    """Build a ranked table from counts `n`, given as one row per group and integer `value`."""
    return with_running_totals(
        counts, by, ["value"], {"n": "n", **(sums or {})}, INTEGER_SLICE_SQL
    )


def value_at_position_sql(position: str, count_col: str = "n") -> str:
    """Return a SQL aggregate for the value at a zero-based sorted position in a ranked table."""
    return (
        f"min(if(cum_{count_col} > {position} AND total_{count_col} > 0, value, NULL))"
    )


def scaled_quantile_sql(step: int, steps: int, count_col: str = "n") -> str:
    """Return a SQL aggregate for `steps` times a ranked table's quantile, exact for integers."""
    offset = f"{step} * (total_{count_col} - 1)"
    lower = value_at_position_sql(f"({offset}) div {steps}", count_col)
    upper = value_at_position_sql(divide_up(offset, steps), count_col)
    remainder = f"max(({offset}) % {steps})"
    return f"(({steps} - {remainder}) * {lower} + {remainder} * {upper})"


def quantile(step: int, steps: int, count_col: str = "n") -> str:
    """Return a SQL aggregate for the `step / steps` quantile of a ranked table."""
    return f"({scaled_quantile_sql(step, steps, count_col)} / {steps})"


def compute_inner_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, row_id: str, steps: int
) -> DataFrame:
    """Compute quantiles of a non-null column, one row per group and `step` from 1 to `steps - 1`.

    `quantile` is interpolated from `lower` to `upper` at the fraction `remainder / steps`.
    Best suited to high-cardinality columns. `df` should be materialised and `row_id` unique.
    """
    ranked = with_running_totals(df, by, [value_col, row_id], {"n": "1"}, parts=steps)
    last_position = "(total_n - 1)"
    first_step = f"if(cum_n = 1, 1, (cum_n - 2) * {steps} div {last_position} + 1)"
    last_step = f"if(cum_n = total_n, {steps}, {divide_up(f'cum_n * {steps}', last_position)}) - 1"
    step_range = (
        f"if({first_step} <= {last_step}, sequence({first_step}, {last_step}), NULL)"
    )
    interpolated = f"(({steps} - remainder) * lower + remainder * upper) / {steps}"
    return (
        ranked.selectExpr(
            *by, f"{value_col} AS value", "total_n", f"explode({step_range}) AS step"
        )
        .groupBy(*by, "step")
        .agg(
            *named_columns(
                lower="min(value)",
                upper="max(value)",
                remainder=f"max(step * {last_position} % {steps})",
            )
        )
        .select(
            "*", *named_columns(quantile=f"if(lower = upper, lower, {interpolated})")
        )
    )


def count_quantiles_below_sql(steps: int) -> str:
    """Return SQL that counts the inner quantiles strictly below a row's value in a ranked table."""
    first_step = divide_up(f"(cum_n - n) * {steps}", "total_n - 1")
    return f"int(if(cum_n = n, 0, {first_step} - 1))"
