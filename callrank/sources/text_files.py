"""Read delimited text files into tables with ids that preserve line order."""

import hashlib
import io
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from callrank import schema
from callrank.frames import checkpoint, scratch_table
from callrank.functions import delimited
from callrank.functions.sql import literal_array, named_columns
from callrank.operators.ordering import with_running_totals
from callrank.operators.validation import SchemaError, require_contact_schema
from callrank.sources.files import split_into_blocks, list_files, open_file
from callrank.sources.tables import SCHEMAS, read_table, table_path
from callrank.sources.workspace import Folder

# File headers may name the default_flag column `default`, which is a SQL keyword.
_CSV_COLUMN_NAMES = tuple(
    "default" if field == "default_flag" else field for field in schema.FIELDS
)
_BLOCK_BYTES = 8 << 20


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` of the files at `path`, with its `file` and an order-preserving `line_id`.

    `is_header` marks each file's first line. Large files are read in parallel splits.
    """
    # Generated ids depend on the partitioning, so checkpoint them before they are used.
    lines_df = checkpoint(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_modification_time AS modified_at",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS counter",
            "value AS line",
        )
    )
    numbered_df = checkpoint(
        with_running_totals(
            lines_df, ["file"], ["split_start", "counter"], {"row": "1"}
        )
    )
    return with_running_totals(
        numbered_df, [], ["file", "cum_row"], {"line": "1"}
    ).selectExpr(
        "file", "modified_at", "cum_line AS line_id", "cum_row = 1 AS is_header", "line"
    )


def _read_block_lines(uri: str, start: int, size: int) -> tuple[list[int], list[str]]:
    """Return the byte offsets and text of the lines that start within a file block."""
    with io.BufferedReader(open_file(uri)) as file:
        if start:
            file.seek(start - 1)
            file.readline(size + 1)
        first_offset = file.tell()
        data = file.read(start + size - first_offset)
        if data and not data.endswith(b"\n"):
            data += file.readline()
    lines = data.splitlines(keepends=True)
    offsets = list(accumulate(map(len, lines), initial=first_offset))[:-1]
    return offsets, [line.rstrip(b"\r\n").decode(errors="replace") for line in lines]


def read_upload_files(
    files_df: DataFrame, block_bytes: int = _BLOCK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Read the files from `list_upload_files` into the uploads and upload_lines tables.

    Each file is one upload, even if empty, and any byte order mark is preserved in its header. A
    line's id is its byte offset within the file. Large files are read in parallel blocks.
    """

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            offsets, lines = _read_block_lines(
                row["file"], row["block"] * block_bytes, block_bytes
            )
            if lines:
                upload_ids = [row["upload_id"]] * len(lines)
                yield pa.record_batch(
                    {"line_id": offsets, "upload_id": upload_ids, "line": lines}
                )

    blocks_df = split_into_blocks(
        files_df.select("upload_id", "file", "n_bytes"), block_bytes
    )
    lines_df = scratch_table(blocks_df.mapInArrow(read_blocks, SCHEMAS["upload_lines"]))
    uploads_df = files_df.join(
        lines_df.filter("line_id = 0"), "upload_id", "left"
    ).select(
        "upload_id",
        *named_columns(
            file_name="url_decode(replace(substring_index(file, '/', -1), '+', '%2B'))",
            received_at="convert_timezone('UTC', CAST(modified_at AS TIMESTAMP_NTZ))",
            header="coalesce(line, '')",
        ),
    )
    return scratch_table(uploads_df), lines_df.filter("line_id > 0")


def read_contact_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse semicolon-delimited contact files into a typed table, with `lead_id` in file order.

    An invalid header raises `SchemaError`. Non-integer values in integer columns become null, as do
    all fields of a row with the wrong column count, so that validation quarantines the row.
    """
    lines_df = checkpoint(read_lines(spark, path).filter("is_header OR line != ''"))
    split_df = lines_df.select(
        "*", *named_columns(cells=delimited.split_cells("line", "';'"))
    )
    valid_header_sql = (
        f"cells IN ({literal_array(schema.FIELDS)}, {literal_array(_CSV_COLUMN_NAMES)})"
    )
    if invalid_header := split_df.filter(
        f"is_header AND ({valid_header_sql}) IS NOT TRUE"
    ).first():
        raise SchemaError(
            f"{invalid_header.file} must have the header {';'.join(schema.FIELDS)}"
        )

    def parse_cell(position: int, field: str) -> str:
        cell_sql = f"if(size(cells) = {len(schema.FIELDS)}, cells[{position}], NULL)"
        return (
            delimited.to_int(cell_sql)
            if field in schema.NUMERIC
            else delimited.unescape(cell_sql)
        )

    typed_columns = {
        field: parse_cell(position, field)
        for position, field in enumerate(schema.FIELDS)
    }
    return split_df.filter("NOT is_header").select(
        *named_columns(lead_id="line_id", **typed_columns)
    )


def _uses_text_fallback(
    spark: SparkSession, data_dir: str, text_name: str, table_name: str
) -> bool:
    """Return whether the Parquet table is missing and its text fallback exists."""
    has_table = Folder(spark, table_path(data_dir, table_name)).exists()
    return not has_table and (Folder(spark, data_dir) / text_name).exists()


def list_upload_files(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """List the files in `uploads/` if the text fallback applies. Ids are hashes of the paths."""
    if not _uses_text_fallback(spark, data_dir, "uploads", "uploads"):
        return None
    return list_files(spark, f"{data_dir}/uploads").selectExpr(
        "xxhash64(file) AS upload_id", "*"
    )


def read_uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the uploads and upload_lines tables, falling back to the files in `uploads/`."""
    if files_df := list_upload_files(spark, data_dir):
        return read_upload_files(files_df)
    return read_table(spark, data_dir, "uploads"), read_table(
        spark, data_dir, "upload_lines"
    )


def get_contacts_version(data_folder: Folder, name: str) -> str:
    """Hash a contact table's file names, sizes and modification times without scanning its data."""
    files = (data_folder / f"{name}.parquet").files() or (
        data_folder / f"{name}.csv"
    ).files()
    return hashlib.sha256(repr(files).encode()).hexdigest()


def read_contacts(
    spark: SparkSession, data_dir: str, name: str, strict: bool = False
) -> DataFrame:
    """Read a contact table from `<name>.parquet`, falling back to `<name>.csv`.

    `strict` also rejects a Parquet table whose column names, order or types differ from the schema.
    """
    if _uses_text_fallback(spark, data_dir, f"{name}.csv", name):
        return scratch_table(read_contact_files(spark, f"{data_dir}/{name}.csv"))
    if strict:
        require_contact_schema(spark.read.parquet(table_path(data_dir, name)), name)
    return read_table(spark, data_dir, name)
