"""Stateful stream-stream join of calls and scored requests, which may arrive in either order.

The state stores each request's score or, until the score arrives, only counts of its pending calls.
Each call is therefore emitted exactly once, without rereading earlier data.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Requests in the same id range share a state entry and are processed as one array.
_RANGE_BITS = 10
# Duplicates of a request have identical scores, so taking the maximum deduplicates them.
_AGGREGATIONS = {
    "decile": "max",
    "probability": "max",
    "calls": "sum",
    "conversions": "sum",
}
_STATE_FIELDS = {
    "request_id": "bigint",
    "decile": "int",
    "probability": "double",
    "calls": "bigint",
    "conversions": "bigint",
}
_UNSCORED = 0


def _pre_aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.groupby("request_id", as_index=False).agg(_AGGREGATIONS)


def _join_with_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    state_pdfs = (
        [pd.DataFrame(dict(zip(_STATE_FIELDS, state.get)))] if state.exists else []
    )
    for batch in batches:
        state_pdfs = list(_pre_aggregate_batches([pd.concat([*state_pdfs, batch])]))
    (requests_pdf,) = state_pdfs
    is_matched = (requests_pdf.decile != _UNSCORED) & (requests_pdf.calls > 0)
    matched_pdf = requests_pdf.loc[is_matched, list(_AGGREGATIONS)]
    requests_pdf.loc[is_matched, ["calls", "conversions"]] = 0
    state.update(tuple(requests_pdf[name].tolist() for name in _STATE_FIELDS))
    yield matched_pdf


def join_scores_with_calls(scores_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Return each batch's increments to a `decile`'s `calls`, `conversions` and `expected_conversions`.

    `scores_df` has `request_id`, `decile` and `probability`. `calls_df` has `request_id` and `label`,
    and must be deduplicated. Calls are pre-aggregated before the shuffle to avoid hot-key skew.
    """
    combined_df = scores_df.selectExpr(
        "request_id", "decile", "probability", "0L calls", "0L conversions"
    )
    combined_df = combined_df.union(
        calls_df.selectExpr("request_id", str(_UNSCORED), "0D", "1L", "bigint(label)")
    )
    joined_df = (
        combined_df.mapInPandas(_pre_aggregate_batches, combined_df.schema)
        .selectExpr("*", f"shiftright(request_id, {_RANGE_BITS}) AS id_range")
        .groupBy("id_range")
        .applyInPandasWithState(
            _join_with_state,
            combined_df.select(*_AGGREGATIONS).schema,
            ", ".join(
                f"{name} array<{data_type}>"
                for name, data_type in _STATE_FIELDS.items()
            ),
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return joined_df.selectExpr(
        "decile", "calls", "conversions", "calls * probability AS expected_conversions"
    )
