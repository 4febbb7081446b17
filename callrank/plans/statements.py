"""DuckDB reference queries that the tests use to cross-check job results.

The queries favour clarity over performance. They expect the input tables as views.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parents[1]
_INPUT_VIEWS_PATH = Path(__file__).with_name("input_views.sql")


def load_duckdb_statements() -> dict[str, str]:
    """Return the complete SQL statement for each job that has one, keyed by job name."""
    views_sql = _INPUT_VIEWS_PATH.read_text(encoding="utf-8")
    return {
        path.stem: f"{views_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path != _INPUT_VIEWS_PATH
    }
