"""Idempotent Parquet sinks for micro-batches: replaying a batch leaves the table unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from callrank.frames import create_local_table
from callrank.functions.sql import named_columns
from callrank.sources.workspace import Folder

_PREFIX = "batch="
BATCHES_PER_SNAPSHOT = 50


class BatchTable:
    """An append-only table with one atomically committed partition per batch."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema
        self.empty = create_local_table(folder.spark, [], schema)

    def append(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write a batch's rows, unless the batch has already been committed."""
        writer = batch_df.select(*self.empty.columns).write
        if (self.folder / f"{_PREFIX}{batch_id}").exists():
            # A stateful stream commits its state only once the batch is fully consumed.
            writer.format("noop").mode("append").save()
            return
        with self.folder.publishing(f"{_PREFIX}{batch_id}") as temp_name:
            writer.parquet((self.folder / temp_name).path)

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return [i for i in self.folder.numbers(_PREFIX) if before is None or i < before]

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch id in the `batch` column."""
        if not batch_ids:
            return self.empty.selectExpr("*", "0L AS batch")
        reader = self.folder.spark.read.schema(f"{self.schema}, batch bigint")
        paths = [(self.folder / f"{_PREFIX}{i}").path for i in batch_ids]
        return reader.option("basePath", self.folder.path).parquet(*paths)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batch_ids()).drop("batch")

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        return self.read_batches(self.batch_ids(before)[-1:]).drop("batch")


class KeyedTable:
    """A merge-on-read table with one row per key.

    An upsert writes only the changed rows, so its cost doesn't grow with the table. Snapshots are
    written periodically, and reads merge later changes into the latest one.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: str,
        snapshot_every: int = BATCHES_PER_SNAPSHOT,
    ):
        self.key = key
        self.snapshot_every = snapshot_every
        self._changes = BatchTable(folder / "changes", schema)
        self._snapshots = BatchTable(folder / "snapshots", schema)

    def upsert(self, batch_id: int, updates_df: DataFrame) -> None:
        """Insert or replace rows. `updates_df` must have one row per key."""
        self._changes.append(batch_id, updates_df)
        if (batch_id + 1) % self.snapshot_every == 0:
            self._snapshots.append(batch_id, self.read(before=batch_id + 1))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before`."""
        snapshot_ids = self._snapshots.batch_ids(before)
        change_ids = self._changes.batch_ids(before)
        if snapshot_ids:
            base_df = self._snapshots.read_batches(snapshot_ids[-1:])
            unmerged_ids = [i for i in change_ids if i > snapshot_ids[-1]]
        else:
            base_df = self._changes.read_batches(change_ids[:1])
            unmerged_ids = change_ids[1:]
        if unmerged_ids:
            changes_by_key = self._changes.read_batches(unmerged_ids).groupBy(self.key)
            latest_df = changes_by_key.agg(
                *named_columns(row="max_by(struct(*), batch)")
            ).select("row.*")
            base_df = latest_df.unionByName(
                base_df.join(latest_df, self.key, "left_anti")
            )
        return base_df.drop("batch")
