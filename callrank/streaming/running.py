"""Deduplicate streams and run streaming queries over all available data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from callrank.sources.workspace import Folder

# Ids stay in state indefinitely, since a duplicate may arrive at any time. RocksDB keeps them
# off-heap and uploads only each batch's changes. Values set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per key, regardless of how late or how often duplicates arrive.

    Streaming deduplication has no map-side combine, so duplicates within each Arrow batch are
    dropped before the shuffle to keep a hot key from overloading one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key_col].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_col]
    )


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    stream_df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` on each micro-batch available since the last run, then stop."""
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _default_settings(stream_df.sparkSession, _STATE_SETTINGS):
        query = writer.option("checkpointLocation", (folder / "progress").path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
