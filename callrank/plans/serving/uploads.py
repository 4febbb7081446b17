"""Jobs that process uploaded lead files."""

from pyspark.sql import DataFrame, SparkSession

from callrank.config import DEFAULT_ECONOMICS, Economics
from callrank.frames import Store, checkpoint, scratch_space
from callrank.models.scoring import ScoringModel
from callrank.operators import campaigns, uploads
from callrank.operators.fingerprints import byte_digests, file_digests
from callrank.sources.keyed_text import write_text_by_key
from callrank.sources.model_store import load_final_model
from callrank.sources.text_files import read_uploads, list_upload_files
from callrank.sources.workspace import Workspace

_UPLOAD_KEY = "upload_id"
_RANKED_COLUMNS = (
    _UPLOAD_KEY,
    "line_id",
    "lead_rank",
    "probability",
    "decile",
    "contact_recommended",
)


def _read_layouts_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    files, lines = read_uploads(spark, data_dir)
    return uploads.parse_layouts(files), lines


def _score_accepted_rows(
    validated: DataFrame, model: ScoringModel, store: Store
) -> DataFrame:
    """Score the rows of accepted uploads, and checkpoint the columns needed for ranking."""
    return checkpoint(
        campaigns.score_valid_rows(
            uploads.filter_accepted_rows(validated, store), model
        )
    )


def _rank_accepted_rows(
    spark: SparkSession, data_dir: str, workspace: str | None, economics: Economics
) -> DataFrame:
    model = load_final_model(spark, data_dir, workspace)
    validated = uploads.validate_rows(*_read_layouts_and_lines(spark, data_dir))
    with scratch_space(spark) as store:
        scored = _score_accepted_rows(
            store(validated.drop("line", "findings", "carried")), model, store
        )
    return campaigns.rank_uploads(scored, economics)


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each upload's SHA-256 checksum, so results can be traced to their exact input."""
    files = list_upload_files(spark, data_dir)
    return (
        byte_digests(files) if files else file_digests(*read_uploads(spark, data_dir))
    )


def upload_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's layout, validation status and any rejection reasons."""
    layout, lines = _read_layouts_and_lines(spark, data_dir)
    return uploads.verdicts(layout, uploads.validate_rows(layout, lines))


def upload_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's violations by column and rule, with row counts and examples."""
    return uploads.violations(
        uploads.validate_rows(*_read_layouts_and_lines(spark, data_dir))
    )


def load_training_files(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Load the uploads that match the strict training schema into one typed, numbered table.

    A file with any invalid row is rejected. Writes the table as `rows`, and the rule violations as
    `refused`.
    """
    layout, lines = _read_layouts_and_lines(spark, data_dir)
    validated = checkpoint(uploads.validate_training_rows(layout, lines))
    with Workspace(spark, workspace).run("load_training_files") as out:
        tables = {
            "rows": lambda: uploads.get_accepted_training_rows(validated),
            "refused": lambda: uploads.summarise_rejected_training_files(
                layout, validated
            ),
        }
        return out.write_all(tables)["rows"]


def score_uploads(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Score and rank the leads in each valid upload. A file with any invalid row is rejected.

    Writes each ranked file as CSV under `ranked/upload_id=<id>`, keeping its original columns
    except duration. `verdicts` lists the rejected files and ignored columns, and `violations`
    lists the validation errors.
    """
    files, lines = read_uploads(spark, data_dir)
    layout = uploads.parse_layouts(files)
    file_names = files.select(_UPLOAD_KEY, "file_name")
    model = load_final_model(spark, data_dir, workspace)
    with Workspace(spark, workspace).run("score_uploads") as out, scratch_space(
        spark
    ) as store:
        validated = store(uploads.validate_rows(layout, lines).drop("line"))

        def rank_leads() -> DataFrame:
            return campaigns.rank_uploads(
                _score_accepted_rows(validated, model, store)
            ).select(*_RANKED_COLUMNS)

        ranks, validation_results, _ = out.write_all(
            {
                "ranks": rank_leads,
                "verdicts": lambda: file_names.join(
                    uploads.verdicts(layout, validated), _UPLOAD_KEY
                ),
                "violations": lambda: uploads.violations(validated),
            }
        ).values()
        # The passthrough text is wide, so join it back only for the final sort.
        ranked_rows = ranks.join(
            validated.select(_UPLOAD_KEY, "line_id", "carried"),
            [_UPLOAD_KEY, "line_id"],
        )
        accepted_layouts = layout.join(
            validation_results.filter("status = 'accepted'"), _UPLOAD_KEY, "left_semi"
        )
        csv_lines = campaigns.format_ranked_csv(ranked_rows, accepted_layouts)
        write_text_by_key(csv_lines, _UPLOAD_KEY, "lead_rank", out / "ranked")
    return ranks


def plan_campaigns(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    economics: Economics = DEFAULT_ECONOMICS,
    percentage: int | None = None,
    budget: float | None = None,
) -> DataFrame:
    """Build three call campaign plans for each valid upload, and write their `call_lists`.

    See `operators.campaigns.expand_call_plans` for the plans, `percentage` and `budget`.
    """
    ranked = _rank_accepted_rows(spark, data_dir, workspace, economics)
    call_plans = campaigns.expand_call_plans(
        checkpoint(ranked), economics, percentage, budget
    )
    with Workspace(spark, workspace).run("plan_campaigns") as out:
        out.write("call_lists", campaigns.call_lists(call_plans), partition_by=["plan"])
        return out.write(
            "plans", campaigns.compute_plan_outcomes(call_plans, economics)
        )


def expected_gain_curves(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    economics: Economics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Compute expected profit, expected gain and realised gain curves for each ranked upload."""
    ranked = _rank_accepted_rows(spark, data_dir, workspace, economics)
    return campaigns.compute_gain_curves(ranked, economics)
