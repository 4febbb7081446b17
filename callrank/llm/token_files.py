"""Count the tokens per document in flat, unindexed token files.

A file contains only little-endian token ids, with a separator id after each document. Files are
split into blocks that tasks scan for separators independently. A prefix scan over one summary row
per block then gives each block the number of preceding documents and the end position of the last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from callrank.frames import scratch_table
from callrank.llm.chunks import map_batches
from callrank.sources.files import split_into_blocks, open_file

_BLOCKS_PER_BUCKET = 4096


def _split_into_blocks(
    files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    files = files.select("file", "n_bytes").dropna().distinct()
    if truncated := files.filter(f"n_bytes % {token_bytes} > 0").first():
        raise ValueError(
            f"{truncated.file} ends in the middle of a {token_bytes}-byte token"
        )
    blocks = split_into_blocks(files, token_bytes * block_tokens)
    return blocks.selectExpr(
        "file", f"n_bytes div {token_bytes} AS file_tokens", "block"
    )


def _find_document_ends(
    blocks: DataFrame, separator: int, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Find the document end positions in each block, as token offsets within the file."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            start = row["block"] * block_tokens
            n_tokens = min(block_tokens, row["file_tokens"] - start)
            with open_file(row["file"]) as file:
                data = file.read_at(n_tokens * token_bytes, start * token_bytes)
            tokens = np.frombuffer(data, f"<u{token_bytes}", n_tokens)
            ends = start + np.flatnonzero(tokens == separator)
            if start + n_tokens == row["file_tokens"] and tokens[-1] != separator:
                ends = np.append(ends, row["file_tokens"])
            if len(ends):
                summary = {
                    **row,
                    "ends": ends,
                    "n_ends": len(ends),
                    "next_start": ends[-1] + 1,
                }
                yield {name: [value] for name, value in summary.items()}

    fields = "ends array<long>, n_ends long, next_start long"
    return map_batches(
        blocks, scan_blocks, f"file string, file_tokens long, block long, {fields}"
    )


def _prefix_scan(summaries: DataFrame) -> DataFrame:
    """Compute the index and start offset of the first document that ends in each block.

    The scan runs within buckets of blocks and then across buckets, so no single task has to process
    all the block summaries of a very large file.
    """

    def build_running_aggs(
        partition_cols: list[str], order_col: str, prefix: str
    ) -> dict:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            f"{prefix}_ends": coalesce(F.sum("n_ends").over(preceding), lit(0)),
            f"{prefix}_start": F.max("next_start").over(preceding),
        }

    blocks = summaries.withColumn("stretch", expr(f"block div {_BLOCKS_PER_BUCKET}"))
    buckets = (
        blocks.groupBy("file", "stretch")
        .agg(F.sum("n_ends").alias("n_ends"), F.max("next_start").alias("next_start"))
        .withColumns(build_running_aggs(["file"], "stretch", "outer"))
    )
    return (
        blocks.withColumns(build_running_aggs(["file", "stretch"], "block", "inner"))
        .join(buckets, ["file", "stretch"])
        .selectExpr(
            "file",
            "block",
            "inner_ends + outer_ends AS first_document",
            "coalesce(inner_start, outer_start, 0) AS first_start",
        )
    )


def count_tokens(
    files: DataFrame, separator: int, token_bytes: int = 2, block_tokens: int = 1 << 22
) -> DataFrame:
    """Locate the documents in flat token files and count their tokens.

    Args:
        files: `file` and `n_bytes`, as returned by `sources.files.list_files`.
            Rows are deduplicated; empty files, rows with a null and other columns are ignored.
            A file whose size is not a multiple of `token_bytes` raises a `ValueError`.
        separator: The token id that ends a document.
        token_bytes: The size of a token id in bytes.
        block_tokens: The number of tokens read per block. It does not affect the result.

    Returns:
        `file`, `document` (zero-based per file), `start` (in tokens), `n_tokens` (excluding the
        separator, so 0 between consecutive separators) and `terminated`, which is false for tokens
        after a file's last separator. A document may span any number of blocks, but not files.
    """
    blocks = _split_into_blocks(files, token_bytes, block_tokens)
    summaries = scratch_table(
        _find_document_ends(blocks, separator, token_bytes, block_tokens)
    )
    documents_expr = """transform(ends, (stop, i) -> named_struct(
        'document', first_document + i,
        'start', if(i = 0, first_start, get(ends, i - 1) + 1),
        'stop', stop))"""
    return (
        summaries.join(_prefix_scan(summaries), ["file", "block"])
        .selectExpr("file", "file_tokens", f"inline({documents_expr})")
        .selectExpr("*", "stop - start AS n_tokens", "stop < file_tokens AS terminated")
        .drop("file_tokens", "stop")
    )
