"""Jobs that process the single-lead request log. Duplicate log records are counted once."""

from pyspark.sql import DataFrame, SparkSession

from callrank import schema
from callrank.config import DEFAULT_ECONOMICS, Economics
from callrank.frames import checkpoint, repartition_if_small
from callrank.functions.arithmetic import safe_divide
from callrank.functions.sql import literal, named_columns
from callrank.models.scoring import PUBLISHED_PROBABILITY_SQL, ScoringModel
from callrank.operators import explanation
from callrank.operators.requests import validate_requests
from callrank.sources.model_store import load_final_model
from callrank.sources.tables import read_table
from callrank.sources.workspace import Workspace

_ENVELOPE_COLUMNS = ("request_id", "prospect_id", "requested_at")


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, deduplicate, validate and checkpoint requests. Only rejected ones keep their body."""
    request_log = read_table(spark, data_dir, "lead_requests").select(
        *_ENVELOPE_COLUMNS, "body"
    )
    validated = validate_requests(
        repartition_if_small(request_log, "request_id").distinct()
    )
    output_cols = (*_ENVELOPE_COLUMNS, *schema.INPUTS, "accepted", "reasons")
    return checkpoint(
        validated.select(*output_cols, *named_columns(body="if(accepted, NULL, body)"))
    )


def _filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("accepted").select(*_ENVELOPE_COLUMNS, *schema.INPUTS)


def _filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter("NOT accepted").select(
        *_ENVELOPE_COLUMNS, "body", "reasons"
    )


def request_quarantine(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return each request's validation result, with the code of every rule it violates.

    Writes `accepted` as a typed table, and `quarantine` with the raw bodies of rejected requests.
    """
    validated = _read_validated_requests(spark, data_dir)
    with Workspace(spark, workspace).run("request_quarantine") as out:
        out.write_all(
            {
                "accepted": lambda: _filter_accepted(validated),
                "quarantine": lambda: _filter_rejected(validated),
            }
        )
    return validated.select("request_id", "accepted", "reasons")


def answer(leads: DataFrame, model: ScoringModel, economics: Economics) -> DataFrame:
    """Return each accepted request's score, expected value, top three factors and explanation."""
    factor_indices = range(explanation.FACTOR_COUNT)
    return explanation.with_factors(model.explain(leads), model.scorer).select(
        "request_id",
        *named_columns(
            probability=PUBLISHED_PROBABILITY_SQL,
            decile="decile",
            contact_recommended="contact_recommended",
            expected_value=economics.profit(PUBLISHED_PROBABILITY_SQL, "1"),
            lift=safe_divide(PUBLISHED_PROBABILITY_SQL, literal(model.base_rate)),
            **{f"factor_{i + 1}": f"factors[{i}].feature" for i in factor_indices},
            **{
                f"contribution_{i + 1}": f"factors[{i}].contribution"
                for i in factor_indices
            },
            explanation=explanation.sentence(model),
        ),
    )


def answer_lead_requests(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    economics: Economics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Score and explain valid requests, and write rejected ones to `refused` with their reasons."""
    model = load_final_model(spark, data_dir, workspace)
    validated = _read_validated_requests(spark, data_dir)
    with Workspace(spark, workspace).run("answer_lead_requests") as out:
        tables = {
            "answers": lambda: answer(_filter_accepted(validated), model, economics),
            "refused": lambda: _filter_rejected(validated),
        }
        return out.write_all(tables)["answers"]
