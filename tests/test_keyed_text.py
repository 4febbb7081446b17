"""Tests for writing text files partitioned by key."""

import pytest

from callrank.sources.keyed_text import write_text_by_key
from callrank.sources.workspace import Folder
from tests.support import as_if_large

LINES_BY_KEY = {-1: ["a,b", "", "größe"], 7: [f"line {i}" for i in range(250)]}


@pytest.mark.parametrize("mounted", [True, False])
def test_write_text_by_key_preserves_line_order(spark, tmp_path, monkeypatch, mounted):
    if not mounted:
        monkeypatch.setattr(Folder, "mounted_path", lambda folder: None)
    rows = [
        (key, i, line)
        for key, lines in LINES_BY_KEY.items()
        for i, line in enumerate(lines)
    ]
    lines_df = spark.createDataFrame(rows[::-1], "id bigint, place bigint, text string")
    with as_if_large(spark):
        write_text_by_key(
            lines_df, "id", "place", Folder(spark, f"file://{tmp_path}/a b")
        )

    for key, lines in LINES_BY_KEY.items():
        partition_dir = tmp_path / "a b" / f"id={key}"
        parts = sorted(partition_dir.glob("part-*"))
        assert (
            b"".join(part.read_bytes() for part in parts).decode()
            == "\n".join(lines) + "\n"
        )
        if mounted:
            assert (
                sorted(partition_dir.iterdir()) == parts
                and len(parts) == 1 + len(lines) // 20
            )
