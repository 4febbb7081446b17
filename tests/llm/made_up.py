"""Synthetic text and DataFrame generators for tests."""

import random

from callrank.frames import create_local_table

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouäé"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "Ünïcödé 😀 中文",
    "a" * 3000,
    "word " * 30_000,
]
# Extra columns whose names collide with intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "node",
    "score",
    "spans",
    "shard",
    "place",
    "rank",
    "count",
    "a.b",
)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def table(spark, rows, ddl: str, num_partitions: int = 3):
    """Create a DataFrame from the rows, add the conflicting columns, and repartition it."""
    extra_cols = (f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        create_local_table(spark, rows, ddl)
        .selectExpr("*", *extra_cols)
        .repartition(num_partitions)
    )


def documents(spark, rows):
    return table(spark, rows, "doc_id long, text string")
