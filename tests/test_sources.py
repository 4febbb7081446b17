"""Tests for text file ingestion, schema validation and the workspace."""

import hashlib
from collections import Counter
from pathlib import Path

import pytest

from callrank import schema
from callrank.operators.validation import SchemaError
from callrank.sources.tables import read_table
from callrank.sources.text_files import (
    read_contact_files,
    read_contacts,
    read_upload_files,
    read_uploads,
    list_upload_files,
)
from callrank.sources.workspace import Workspace
from tests import made_up
from tests.support import run_jobs, write_parquet_tables

HEADER = ";".join(schema.FIELDS)


def line(**overrides) -> str:
    return ";".join(
        str(made_up.contact(0, **overrides)[field]) for field in schema.FIELDS
    )


PLAIN_CSV = f"{HEADER}\n{line()}\n{line(age=50)}\n"
UPLOADS = {
    "plain.csv": (PLAIN_CSV, "accepted"),
    "marked.csv": (f"\ufeff{PLAIN_CSV}", "accepted"),
    "windows 100% +é.csv": (PLAIN_CSV.replace("\n", "\r\n"), "accepted"),
    "unterminated.csv": (PLAIN_CSV[:-1], "accepted"),
    "_list.csv": ("age,job\n30,técnico\n\n31,admin.\n", "missing_columns"),
    "header.csv": (HEADER, "empty"),
    "nothing.csv": ("", "empty"),
}
ROW_JOBS = ("load_training_files", "score_uploads")


def write_lines(path: Path, *lines: str) -> str:
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return str(path)


def test_lead_ids_preserve_file_order_across_input_splits(spark, tmp_path):
    quoted_header = (
        '"' + HEADER.replace(";", '";"').replace("default_flag", "default") + '"'
    )
    path = write_lines(
        tmp_path / "big.csv", quoted_header, *(line(balance=i) for i in range(900))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        contacts = read_contact_files(spark, path).orderBy("lead_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row.balance for row in contacts] == list(range(900))


def test_reordered_columns_raise_schema_error(spark, odd_dir, tmp_path):
    path = write_lines(
        tmp_path / "reversed.csv", ";".join(reversed(schema.FIELDS)), line()
    )
    with pytest.raises(SchemaError):
        read_contact_files(spark, path)
    contacts_df = read_table(spark, odd_dir, "train_contacts")
    reordered_df = contacts_df.select(*sorted(contacts_df.columns))
    reordered_df.write.parquet(str(tmp_path / "train_contacts.parquet"))
    with pytest.raises(SchemaError):
        read_contacts(spark, str(tmp_path), "train_contacts", strict=True)


@pytest.fixture(scope="module")
def upload_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("files") / "uploads"
    folder.mkdir()
    for name, (content, _) in UPLOADS.items():
        (folder / name).write_bytes(content.encode())
    model_tables = {
        name: rows
        for name, rows in made_up.make_edge_case_tables().items()
        if "model" in name
    }
    return write_parquet_tables(folder.parent, model_tables)


def test_each_upload_has_expected_status_and_checksum(spark, upload_dir):
    file_names = dict(
        read_uploads(spark, upload_dir)[0].select("upload_id", "file_name").collect()
    )
    jobs = run_jobs(
        spark, upload_dir, ["file_fingerprints", "upload_verdicts", *ROW_JOBS]
    )
    digests, statuses, loaded, scored = (job.result() for job in jobs.values())
    assert len(digests) == len(statuses) == len(UPLOADS)
    for row in digests:
        content = UPLOADS[file_names[row["upload_id"]]][0].encode()
        assert row["sha256"] == hashlib.sha256(content).hexdigest()
        assert (row["n_bytes"], row["n_lines"]) == (
            len(content),
            len(content.splitlines()[1:]),
        )
    assert all(
        row["status"] == UPLOADS[file_names[row["upload_id"]]][1] for row in statuses
    )
    expected_counts = {
        name: 2 for name, (_, status) in UPLOADS.items() if status == "accepted"
    }
    assert Counter(file_names[row["upload_id"]] for row in scored) == expected_counts
    del expected_counts["marked.csv"]
    assert Counter(file_names[row["upload_id"]] for row in loaded) == expected_counts


@pytest.mark.parametrize("block_bytes", [1, 50])
def test_lines_are_preserved_across_block_boundaries(spark, upload_dir, block_bytes):
    uploads_df, lines = read_upload_files(
        list_upload_files(spark, upload_dir), block_bytes
    )
    lines = lines.orderBy("line_id").collect()
    for upload in uploads_df.collect():
        actual = [
            upload.header,
            *(row.line for row in lines if row.upload_id == upload.upload_id),
        ]
        assert actual == (UPLOADS[upload.file_name][0].splitlines() or [""])


def test_workspace_latest_returns_last_successful_run(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        workspace.latest("job")
    with workspace.run("job") as output_dir:
        output_dir.write_json("result.json", {"attempt": 1})
    with pytest.raises(KeyError), workspace.run("job") as output_dir:
        output_dir.write_json("result.json", {"attempt": 2})
        raise KeyError
    assert workspace.latest("job").read_json("result.json") == {"attempt": 1}
    with workspace.run("job") as output_dir:
        output_dir.write_json("result.json", {"attempt": 3})
    assert workspace.latest("job").read_json("result.json") == {"attempt": 3}
