"""Rank uploaded leads and plan calling campaigns from the rankings."""

import math

from pyspark.sql import DataFrame

from callrank.config import DEFAULT_ECONOMICS, Economics
from callrank.functions.arithmetic import (
    divide_half_even,
    divide_half_up,
    divide_up,
    percent,
)
from callrank.functions.formatting import fixed
from callrank.functions.sql import literal, named_columns, explode_structs, struct
from callrank.models.scoring import (
    PUBLISHED_DECIMALS,
    PUBLISHED_PROBABILITY_SQL,
    ScoringModel,
)
from callrank.operators.ordering import with_running_totals
from callrank.operators.ranking import get_totals_at_percentages

# Published probabilities are summed as fixed-point integers with this scale factor.
_PROBABILITY_SCALE = 10**PUBLISHED_DECIMALS
# The default budget covers calls to 1 / _DEFAULT_BUDGET_DIVISOR of an upload's leads.
_DEFAULT_BUDGET_DIVISOR = 5


def score_rows(validated_df: DataFrame, model: ScoringModel) -> DataFrame:
    """Add the published probability, decile and recommendation, or nulls for invalid rows."""
    score_exprs = {
        "probability": PUBLISHED_PROBABILITY_SQL,
        "decile": "decile",
        "contact_recommended": "contact_recommended",
    }
    masked_exprs = {
        name: f"if(status = 'sound', {sql}, NULL)" for name, sql in score_exprs.items()
    }
    return model.score(validated_df).select(
        *validated_df.columns, *named_columns(**masked_exprs)
    )


def score_valid_rows(valid_df: DataFrame, model: ScoringModel) -> DataFrame:
    """Score rows known to be valid, keeping only the columns needed for ranking."""
    return model.score(valid_df).select(
        *("upload_id", "line_id", "converted", "decile", "contact_recommended"),
        *named_columns(probability=PUBLISHED_PROBABILITY_SQL),
    )


def rank_uploads(
    scored_df: DataFrame, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Rank each upload's rows. `scored_df` should be the materialised output of `score_valid_rows`.

    Adds `lead_rank` and the running and overall totals used by call plans and gain curves.
    """
    sum_exprs = {
        "n": "1",
        "points": f"bigint(rint(probability * {_PROBABILITY_SCALE}))",
        "converted": "coalesce(converted, 0)",
        "recommended": "int(contact_recommended)",
        "paying": f"int(probability >= {literal(economics.break_even)})",
    }
    ranked_df = with_running_totals(
        scored_df, ["upload_id"], ["-probability", "line_id"], sum_exprs
    )
    return ranked_df.select("*", *named_columns(lead_rank="cum_n"))


def format_ranked_csv(ranked_df: DataFrame, layout_df: DataFrame) -> DataFrame:
    """Format ranked uploads as CSV lines in a `text` column, each with its `lead_rank`.

    `layout_df` holds the accepted uploads, whose header lines get rank 0.
    """
    header_sql = "concat('rank,', carried, ',probability,decile,contact_recommended')"
    scores_sql = (
        f"{fixed('probability', PUBLISHED_DECIMALS)}, decile, contact_recommended"
    )
    line_sql = f"concat_ws(',', lead_rank, carried, {scores_sql})"
    headers_df = layout_df.select(
        "upload_id", *named_columns(lead_rank="0L", text=header_sql)
    )
    return headers_df.unionByName(
        ranked_df.select("upload_id", "lead_rank", *named_columns(text=line_sql))
    )


def expand_call_plans(
    ranked_df: DataFrame,
    economics: Economics = DEFAULT_ECONOMICS,
    percentage: int | None = None,
    budget: float | None = None,
) -> DataFrame:
    """Return one row per `plan` and selected lead, with the plan's number of `contacts`.

    A plan with no contacts keeps its first lead as a placeholder row.

    The `recommended` plan calls `percentage` of an upload, defaulting to the share the model
    recommends. The `break_even` plan calls the share at or above the break-even probability. The
    `budget` plan calls as many leads as `budget` covers, defaulting to a fifth of the upload.
    """
    if percentage is not None and not 1 <= percentage <= 100:
        raise ValueError("percentage must be from 1 to 100")
    if budget is not None and budget < 0:
        raise ValueError("budget must not be negative")

    def contact_count_sql(pct: str | int) -> str:
        return divide_up(f"greatest(1, {pct}) * total_n", 100)

    if budget is None:
        budget_contacts = f"total_n div {_DEFAULT_BUDGET_DIVISOR}"
    else:
        budget_contacts = (
            f"least(total_n, {math.floor(round(budget / economics.cost, 9))})"
        )
    plan_sizes = {
        "recommended": contact_count_sql(
            percentage or divide_half_even("100 * total_recommended", "total_n")
        ),
        "break_even": contact_count_sql(
            divide_half_up("100 * total_paying", "total_n")
        ),
        "budget": budget_contacts,
    }
    plans = (
        struct(plan=literal(plan), contacts=size) for plan, size in plan_sizes.items()
    )
    return ranked_df.select("*", explode_structs(plans)).filter(
        "lead_rank <= greatest(contacts, 1)"
    )


def call_lists(plans_df: DataFrame) -> DataFrame:
    """Return the leads selected by each plan, in calling order."""
    selected_df = plans_df.filter("lead_rank <= contacts")
    sort_keys = ("plan", "upload_id", "lead_rank")
    return selected_df.select(*sort_keys, "line_id", "probability", "decile").orderBy(
        *sort_keys
    )


def compute_plan_outcomes(
    plans_df: DataFrame, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Compute each plan's expected results, plus realised results if the upload has outcomes."""
    call_all_profit = economics.profit(
        f"total_points / {_PROBABILITY_SCALE}", "total_n"
    )
    return plans_df.filter("lead_rank = greatest(contacts, 1)").select(
        "upload_id",
        "plan",
        *named_columns(
            n="total_n",
            contacts="contacts",
            expected_conversions=f"if(contacts = 0, 0, cum_points) / {_PROBABILITY_SCALE}",
            expected_profit=economics.profit("expected_conversions", "contacts"),
            profit_vs_all=f"expected_profit - {call_all_profit}",
            realised_conversions="nvl2(converted, if(contacts = 0, 0, cum_converted), NULL)",
            total_conversions="nvl2(converted, total_converted, NULL)",
        ),
    )


def compute_gain_curves(
    ranked_df: DataFrame, economics: Economics = DEFAULT_ECONOMICS
) -> DataFrame:
    """Compute expected profit, expected gain and realised gain at each whole percentage of an upload."""
    return get_totals_at_percentages(
        ranked_df, divide_half_up, ["points", "converted"]
    ).select(
        *("upload_id", "pct", "contacts"),
        *named_columns(
            expected_conversions=f"reached_points / {_PROBABILITY_SCALE}",
            expected_gain_pct=percent("reached_points", "total_points"),
            expected_profit=economics.profit("expected_conversions", "contacts"),
            realised_gain_pct=percent("reached_converted", "total_converted"),
        ),
    )
