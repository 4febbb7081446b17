"""Run vectorised code in Spark tasks on chunks bounded by byte size rather than row count."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from callrank.llm import ragged

CHUNK_BYTES = 1 << 20
# For operations whose cost scales with distinct words, since larger chunks deduplicate better.
LARGE_CHUNK_BYTES = 4 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to one large chunk, unless the session already sets a limit.

    Spark's default buffers up to 64 MB per task, in several off-heap copies.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, LARGE_CHUNK_BYTES * 15 // 16)


def release_memory() -> None:
    """Release unused Arrow memory so workers reused across tasks don't retain their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def normalise_text(column: str | Column = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def iter_chunks(
    batches: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split string or binary batches into chunks of at most `max_bytes`, or one oversized row."""
    for batch in batches:
        offsets = ragged.lengths_to_offsets(pc.binary_length(batch).to_numpy())
        for start, stop in ragged.iter_batch_ranges(offsets, max_bytes):
            yield batch[start:stop]


def chunked_udf(
    func: Callable[[pa.Array], object], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to chunks of a string or binary column.

    `func` returns one value per row. For a struct type, it may return a dict of arrays by field.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches, max_bytes):
            values = func(chunk)
            if isinstance(values, dict):
                yield pa.record_batch(values, pa.schema(arrow_type)).to_struct_array()
            else:
                yield pa.array(values, arrow_type)
        release_memory()

    # Mark the UDF nondeterministic so a filter on its result doesn't make Spark evaluate it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (pa.record_batch(columns, schema) for columns in func(batches))
        release_memory()

    return df.mapInArrow(process_batches, ddl)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Mapping],
    ddl: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of the `text` column to zero or more output rows."""
    return map_batches(
        docs.select(normalise_text().alias("text")),
        lambda batches: map(
            func, iter_chunks((batch["text"] for batch in batches), max_bytes)
        ),
        ddl,
    )
