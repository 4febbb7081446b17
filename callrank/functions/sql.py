"""Building blocks for SQL expressions.

Expressions are composed as strings and parsed once. A wide projection built this way needs one
JVM call per column, whereas the Column API needs several per operator.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Convert `name="SQL"` pairs to aliased columns. Later ones may reference earlier aliases."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def literal(value: str | float | bool | None) -> str:
    """Format a Python scalar as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array(expressions: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(expressions)})"


def literal_array(values: Iterable[str | float | None]) -> str:
    """Build an array of literals."""
    return array(map(literal, values))


def struct(**expressions: str) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(k)}, {sql}' for k, sql in expressions.items())})"


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Build an IN predicate over literal `choices`. It evaluates to null if `value` is null."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND."""
    return "(" + " AND ".join(conditions) + ")"


def case_when(cases: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression from a condition-to-result mapping, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases.items()
    )
    return f"CASE {branches} ELSE {otherwise} END" if cases else otherwise


def map_lookup(
    key: str, mapping: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Look up `key` in a constant map, falling back to `otherwise` or null."""
    lookup = (
        f"map_from_arrays({literal_array(mapping)}, {array(mapping.values())})[{key}]"
    )
    if not mapping:
        return otherwise or "NULL"
    return f"coalesce({lookup}, {otherwise})" if otherwise else lookup


def position_in(value: str, choices: Iterable[str], start: int = 0) -> str:
    """Return the index of `value` in `choices`, counting from `start`, or null if not found."""
    return (
        f"int({map_lookup(value, {c: str(i) for i, c in enumerate(choices, start)})})"
    )


def evaluate_once(expression: str) -> str:
    """Wrap an expensive expression in a single-row generator. Only one is allowed per select.

    This stops the optimizer from inlining it into downstream filters. It also starts a new method
    in the generated code, which keeps wide projections below the JVM's compilation size limit.
    """
    return f"explode(array({expression}))"


def explode_structs(structs: Iterable[str]) -> Column:
    """Explode structs into one row each, with the struct fields as columns."""
    return expr(f"inline({array(structs)})")
