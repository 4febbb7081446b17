"""Validation rules and filters for contacts and scores, and reports of rule violations."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from callrank import schema
from callrank.frames import checkpoint
from callrank.functions.sql import all_of, array, is_in, literal, named_columns, struct

EXAMPLE_COUNT = 5

LABEL_SQL = "int(y = 'yes')"
IS_LABELLED_SQL = is_in("y", schema.LEVELS["y"])
# Requires non-null fields and allowed categorical levels. Ignores ranges. Never evaluates to null.
IS_VALID_SQL = all_of(
    [f"{field} IS NOT NULL" for field in schema.FIELDS]
    + [is_in(field, levels) for field, levels in schema.LEVELS.items()]
)


class SchemaError(ValueError):
    """Raised when an input doesn't have the required columns, types or values."""


class Rule(NamedTuple):
    """A field validation rule, with SQL for the violation predicate and the value to report."""

    field: str
    name: str
    broken: str
    value: str = "string(NULL)"


LEVEL_RULES = tuple(
    Rule(field, "level", f"NOT {is_in(field, levels)}", field)
    for field, levels in schema.LEVELS.items()
)
VALIDITY_RULES = (
    *(Rule(f, "missing", f"{f} IS NULL") for f in schema.FIELDS),
    *LEVEL_RULES,
)
INCONSISTENT_HISTORY_SQL = "(pdays = -1 AND previous > 0)"
PLAUSIBILITY_RULES = (
    *(
        Rule(f, "range", f"{f} NOT BETWEEN {lo} AND {hi}")
        for f, (lo, hi) in schema.RANGES.items()
    ),
    Rule("pdays", "consistency", INCONSISTENT_HISTORY_SQL),
)


def require_contact_schema(contacts: DataFrame, table_name: str) -> DataFrame:
    """Raise `SchemaError` on unexpected column names, order or types. Triggers no Spark job."""
    expected = [("lead_id", "bigint")]
    expected += [(f, "int" if f in schema.NUMERIC else "string") for f in schema.FIELDS]
    if contacts.dtypes != expected:
        raise SchemaError(
            f"{table_name} must have the columns {expected}, but has {contacts.dtypes}"
        )
    return contacts


def filter_labelled_rows(df: DataFrame) -> DataFrame:
    """Return rows whose outcome is exactly yes or no, adding a `label` of 1 or 0."""
    return df.filter(IS_LABELLED_SQL).select("*", *named_columns(label=LABEL_SQL))


def filter_valid_rows(contacts: DataFrame) -> DataFrame:
    """Return the valid contacts, adding a `label` column."""
    return contacts.filter(IS_VALID_SQL).select("*", *named_columns(label=LABEL_SQL))


def clean_score_log(score_log: DataFrame) -> DataFrame:
    """Deduplicate a score log, ignoring the outcome. Drops failed scores (not in [0, 1])."""
    return score_log.filter("score BETWEEN 0 AND 1").drop("y").distinct()


def get_labelled_scores(score_log: DataFrame) -> DataFrame:
    """Return the valid, deduplicated scores of leads with a known outcome, with their `label`."""
    return clean_score_log(filter_labelled_rows(score_log))


def findings(rules: Iterable[Rule]) -> str:
    """Build SQL for an array with the `field`, `rule` and `value` of each violation in a row."""

    def violation_sql(rule: Rule) -> str:
        violation = struct(
            field=literal(rule.field), rule=literal(rule.name), value=rule.value
        )
        return f"if({rule.broken}, {violation}, NULL)"

    return f"array_compact({array(map(violation_sql, rules))})"


def filter_invalid_rows(contacts: DataFrame) -> DataFrame:
    """Return the invalid contacts, with `reasons` such as `missing:age` or `level:job`."""
    reasons = f"sort_array(transform({findings(VALIDITY_RULES)}, f -> f.rule || ':' || f.field))"
    return contacts.filter(f"NOT {IS_VALID_SQL}").select(
        "*", *named_columns(reasons=reasons)
    )


def summarise_findings(
    violations: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Count violations by field and rule, with the lowest id and the first five distinct values."""
    keys = [*group_cols, "field", "rule"]
    first_id_col = f"first_{id_col}"
    value_counts = checkpoint(
        violations.groupBy(*keys, "value").agg(
            *named_columns(n_rows="count(*)", first_id=f"min({id_col})")
        )
    )
    # Spark also applies this limit before the shuffle, so no task receives all of a rule's values.
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY value)"
    )
    examples = (
        value_counts.select("*", *named_columns(place=row_number_sql))
        .filter(f"place <= {EXAMPLE_COUNT}")
        .groupBy(*keys)
        .agg(*named_columns(examples="sort_array(collect_list(value))"))
    )
    totals = value_counts.groupBy(*keys).agg(
        *named_columns(**{"n_rows": "sum(n_rows)", first_id_col: "min(first_id)"})
    )
    return totals.join(examples, keys)


def find_rule_violations(contacts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Audit contacts for nulls, invalid levels, out-of-range values and inconsistent histories."""
    rules = VALIDITY_RULES + PLAUSIBILITY_RULES
    violating_rows = contacts.filter(" OR ".join(rule.broken for rule in rules))
    violations = violating_rows.selectExpr(
        *group_cols, "lead_id", f"inline({findings(rules)})"
    )
    return summarise_findings(violations, group_cols, "lead_id")
