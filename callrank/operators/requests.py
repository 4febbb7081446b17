"""Validation of single-lead JSON requests against the record schema."""

from pyspark.sql import DataFrame

from callrank import schema
from callrank.functions.delimited import is_integer
from callrank.functions.sql import (
    array,
    case_when,
    is_in,
    literal,
    literal_array,
    named_columns,
    evaluate_once,
)
from callrank.operators.validation import INCONSISTENT_HISTORY_SQL


def _parse_request_bodies(requests: DataFrame) -> DataFrame:
    """Add `_record`, the body parsed as a string map, or null if it is not a JSON object.

    Spark's variant parser is strict but ignores anything after the first value. To reject trailing
    content, the body is parsed as the first element of an array whose second element must be a
    sentinel: the body's own digest, which it cannot contain.
    """
    parsed_array = """try_parse_json(concat('[', body, ',"', _seal, '"]'))"""
    sentinel_matches = "try_variant_get(_json, '$[1]', 'string') = _seal"
    record = f"if({sentinel_matches}, try_variant_get(_json, '$[0]', 'map<string, string>'), NULL)"
    return (
        requests.select("*", *named_columns(_seal="md5(body)"))
        .select("*", *named_columns(_json=evaluate_once(parsed_array)))
        .select("*", *named_columns(_record=evaluate_once(record)))
    )


def _parse_whole_number_sql(field: str) -> str:
    """Return SQL that casts an integer-valued JSON number or digit string to double, else null."""
    # Integers and decimals such as 35.0 are already rendered as digits; numbers like 3.5e1 are not.
    number = f"try_cast({field} AS DOUBLE)"
    is_double = f"schema_of_variant(try_variant_get(_json, '$[0].{field}', 'variant')) = 'DOUBLE'"
    return f"if({is_integer(field)} OR ({number} = rint({number}) AND {is_double}), {number}, NULL)"


def _field_violation_sql(field: str) -> str:
    """Return SQL for the first rule a field violates, such as `range:age`, or null if it is valid."""
    rules = {"missing": f"{field} IS NULL"}
    if field in schema.LEVELS:
        rules["level"] = f"NOT {is_in(field, schema.LEVELS[field])}"
    else:
        low, high = schema.RANGES[field]
        rules["type"] = f"_{field} IS NULL"
        rules["range"] = f"_{field} NOT BETWEEN {low} AND {high}"
    return case_when(
        {condition: literal(f"{rule}:{field}") for rule, condition in rules.items()}
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add `accepted`, the sorted rejection `reasons`, and the 15 typed inputs.

    Rows are validated independently, so this also works on streaming DataFrames. The input values
    of a rejected request are undefined.
    """
    has_extra_key = (
        f"size(array_except(map_keys(_record), {literal_array(schema.INPUTS)})) > 0"
    )
    violations = array(
        [
            f"if({has_extra_key}, 'extra_key', NULL)",
            *map(_field_violation_sql, schema.INPUTS),
        ]
    )
    reasons = {
        "_record IS NULL": "array('not_object')",
        f"map_contains_key(_record, {literal(schema.LEAKAGE)})": "array('leakage')",
        f"size(_faults) = 0 AND {INCONSISTENT_HISTORY_SQL}": "array('inconsistent')",
    }
    string_exprs = {field: f"_record[{literal(field)}]" for field in schema.INPUTS}
    numeric_exprs = {
        f"_{field}": _parse_whole_number_sql(field) for field in schema.NUMERIC_INPUTS
    }
    typed_exprs = {
        f: f if f in schema.LEVELS else f"try_cast(_{f} AS INT)" for f in schema.INPUTS
    }
    return (
        _parse_request_bodies(requests)
        .select("*", *named_columns(**string_exprs, **numeric_exprs))
        .select(
            "*",
            *named_columns(
                _faults=evaluate_once(
                    f"sort_array(array_except({violations}, array(NULL)))"
                )
            ),
        )
        .select(*requests.columns, "_record", "_faults", *named_columns(**typed_exprs))
        .select(
            "*", *named_columns(reasons=evaluate_once(case_when(reasons, "_faults")))
        )
        .select(
            *requests.columns,
            *typed_exprs,
            "reasons",
            *named_columns(accepted="size(reasons) = 0"),
        )
    )
