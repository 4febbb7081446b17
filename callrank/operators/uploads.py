"""Parsing and validation of uploaded files, each with its own header and separator.

An upload's *layout* is parsed once from its header and joined to its lines, which are then
processed independently. No file is collected into one partition, so any file size is supported.
"""

from pyspark.sql import DataFrame

from callrank import schema
from callrank.frames import Store, repartition_if_small
from callrank.functions import delimited
from callrank.functions.sql import (
    array,
    case_when,
    literal,
    literal_array,
    named_columns,
    evaluate_once,
)
from callrank.operators.joins import balanced_join
from callrank.operators.ordering import with_running_totals
from callrank.operators.validation import (
    LABEL_SQL,
    LEVEL_RULES,
    Rule,
    findings,
    summarise_findings,
)

# Row statuses, most severe first. An upload's status is determined by its most severe row status.
ROW_STATUSES = ("ragged", "missing_columns", "bad_values", "out_of_range", "sound")

_VALUE_RULES = [rule for rule in LEVEL_RULES if rule.field in schema.INPUTS] + [
    Rule(field, "number", f"NOT {delimited.is_number(field)}", field)
    for field in schema.NUMERIC_INPUTS
]
# Uploaded files have no range check on balance.
_RANGE_RULES = [
    Rule(field, "range", f"NOT {delimited.number_between(field, low, high)}", field)
    for field, (low, high) in schema.RANGES.items()
    if field != "balance"
]
_TRAINING_RULES = list(LEVEL_RULES) + [
    Rule(field, "integer", f"{delimited.to_int(field)} IS NULL")
    for field in schema.NUMERIC
]


def parse_layouts(uploads: DataFrame) -> DataFrame:
    """Parse each upload's separator, column names and field positions (-1 if a field is absent).

    `durations` holds the positions of all columns named duration, and `carried` is the output
    header with those columns removed.
    """
    positions = (
        f"int(array_position(names, {literal(field)})) - 1" for field in schema.FIELDS
    )
    ignored_columns = literal_array([schema.LEAKAGE, schema.OUTCOME])
    index_if_duration = f"(name, i) -> if(name = {literal(schema.LEAKAGE)}, i, NULL)"
    headers = uploads.select(
        "*", *named_columns(separator=delimited.detect_separator("header"))
    ).select(
        "*",
        *named_columns(
            names=evaluate_once(delimited.split_header("header", "separator"))
        ),
    )
    return headers.select(
        *("upload_id", "separator", "names"),
        *named_columns(
            marked=delimited.has_byte_order_mark("header"),
            positions=array(positions),
            missing_columns=f"array_except({literal_array(schema.INPUTS)}, names)",
            ignored_columns=f"array_intersect({ignored_columns}, names)",
            durations=f"array_compact(transform(names, {index_if_duration}))",
            carried=delimited.to_csv_line(delimited.drop_cells("names", "durations")),
        ),
    )


def _parse_data_rows(
    lines: DataFrame, layout: DataFrame, **layout_exprs: str
) -> DataFrame:
    """Parse non-empty lines into `cells`, a `ragged` flag and one string column per field."""
    layout_lookup = layout.select(
        "upload_id",
        "separator",
        "positions",
        *named_columns(width="size(names)", **layout_exprs),
    )
    joined = balanced_join(
        repartition_if_small(lines.filter("line != ''"), "line_id"),
        layout_lookup,
        ["upload_id"],
        row_id="line_id",
    )
    cells_expr = evaluate_once(delimited.split_cells("line", "separator"))
    string_exprs = {
        field: delimited.unescape(f"get(cells, positions[{i}])")
        for i, field in enumerate(schema.FIELDS)
    }
    return joined.select("*", *named_columns(cells=cells_expr)).select(
        "*",
        *named_columns(ragged="cells IS NULL OR size(cells) != width", **string_exprs),
    )


def validate_rows(layout: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each data row with its validation `status` and, if it is valid, the 15 typed inputs.

    `findings` lists the invalid cells of a row with bad values. `converted` is 1 or 0, or null if
    the upload has no outcome column. `carried` is the output row with duration columns removed.
    """
    parsed = _parse_data_rows(
        lines, layout, complete="size(missing_columns) = 0", durations="durations"
    )
    failure_conditions = [
        "ragged",
        "NOT complete",
        " OR ".join(rule.broken for rule in _VALUE_RULES),
        " OR ".join(rule.broken for rule in _RANGE_RULES),
    ]
    status = case_when(
        dict(zip(failure_conditions, map(literal, ROW_STATUSES))), otherwise="'sound'"
    )
    finding_cases = {
        "status = 'bad_values'": findings(_VALUE_RULES),
        "status = 'out_of_range'": findings(_RANGE_RULES),
    }
    numeric_exprs = {
        f: f"if(status = 'sound', try_cast({f} AS DOUBLE), NULL)" for f in schema.RANGES
    }
    return (
        parsed.select("*", *named_columns(status=evaluate_once(status)))
        .select("*", *named_columns(kept=delimited.drop_cells("cells", "durations")))
        .select(
            *("upload_id", "line_id", "line", "status", *schema.CATEGORICAL),
            *named_columns(
                **numeric_exprs,
                findings=case_when(finding_cases),
                converted="int(y IN ('yes', '1'))",
                carried=delimited.to_csv_line("kept"),
            ),
        )
    )


def filter_accepted_rows(validated: DataFrame, store: Store) -> DataFrame:
    """Return the rows of uploads whose rows are all valid. `validated` should be materialised."""
    rejected_uploads = store(
        validated.filter("status != 'sound'").select("upload_id").distinct()
    )
    valid_rows = validated.filter("status = 'sound'")
    return balanced_join(
        valid_rows, rejected_uploads, ["upload_id"], "line_id", "left_anti"
    )


def verdicts(layout: DataFrame, validated: DataFrame) -> DataFrame:
    """Return each upload's status: accepted for scoring, or its most severe rejection reason."""
    worst_status_index = (
        f"int(min(array_position({literal_array(ROW_STATUSES)}, status))) - 1"
    )
    upload_stats = validated.groupBy("upload_id").agg(
        *named_columns(rows="count(*)", worst=worst_status_index)
    )
    upload_statuses = literal_array([*ROW_STATUSES[:-1], "accepted"])
    return layout.join(upload_stats, "upload_id", "left").select(
        "upload_id",
        "separator",
        *named_columns(
            n_rows="coalesce(rows, 0)",
            status=f"nvl(get({upload_statuses}, worst), 'empty')",
        ),
        "missing_columns",
        "ignored_columns",
    )


def violations(validated: DataFrame) -> DataFrame:
    """Summarise violations by upload, field and rule, with row counts and example values.

    Range violations are reported only if the upload has no invalid levels or numbers.
    """
    # Without the coalesce, the optimizer would duplicate all the checks in an inferred filter.
    exploded = validated.selectExpr(
        "upload_id", "line_id", "inline(coalesce(findings, array()))"
    )
    only_range_violations = "every(rule = 'range') OVER (PARTITION BY upload_id)"
    return (
        summarise_findings(exploded, ["upload_id"], "line_id")
        .select("*", *named_columns(readable=only_range_violations))
        .filter("readable OR rule != 'range'")
        .select("upload_id", "field", "rule", "n_rows", "examples")
    )


def _header_violation_sql() -> str:
    return case_when(
        {
            "separator != ';'": "'separator'",
            "marked": "'byte_order_mark'",
            f"names != {literal_array(schema.FIELDS)}": "'columns'",
        }
    )


def validate_training_rows(layout: DataFrame, lines: DataFrame) -> DataFrame:
    """Return typed rows of uploads with a valid training header; `fault` is a row's first violation."""
    violation_cases = {"ragged": "'ragged'"}
    violation_cases |= {
        rule.broken: literal(f"{rule.name}:{rule.field}") for rule in _TRAINING_RULES
    }
    typed_exprs = {
        f: f"try_cast({f} AS INT)" if f in schema.NUMERIC else f for f in schema.FIELDS
    }
    return (
        _parse_data_rows(lines, layout.filter(f"{_header_violation_sql()} IS NULL"))
        .select("*", *named_columns(fault=evaluate_once(case_when(violation_cases))))
        .select("upload_id", "line_id", "fault", *named_columns(**typed_exprs))
    )


def get_accepted_training_rows(validated: DataFrame) -> DataFrame:
    """Return the numbered, labelled rows of files whose rows are all valid."""
    sums = {"n": "1", "faults": "int(fault IS NOT NULL)"}
    return (
        with_running_totals(validated, ["upload_id"], ["line_id"], sums)
        .filter("total_faults = 0")
        .select(
            "upload_id",
            *named_columns(row_no="cum_n"),
            *schema.FIELDS,
            *named_columns(label=LABEL_SQL),
        )
    )


def summarise_rejected_training_files(
    layout: DataFrame, validated: DataFrame
) -> DataFrame:
    """List the rules each rejected file violates, with a count and first line for row-level rules."""
    header_results = layout.select(
        "upload_id", *named_columns(rule=_header_violation_sql())
    )
    row_results = validated.groupBy("upload_id", *named_columns(rule="fault")).agg(
        *named_columns(n_rows="count(*)", first_line_id="min(line_id)")
    )
    return row_results.unionByName(header_results, allowMissingColumns=True).filter(
        "rule IS NOT NULL"
    )
