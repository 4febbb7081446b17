"""Versioned storage for job outputs.

A workspace has one directory per job, with a numbered subdirectory per run. Readers use the latest
completed run, so a rerun replaces a job's outputs atomically and a failed run leaves them
unchanged. Existing data is never overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from callrank.session import map_concurrently, new_scratch_path

log = logging.getLogger(__name__)

_RUN_PREFIX = "run-"
_COMPLETION_MARKER = "finished.json"


def utc_now() -> str:
    """Return the current UTC time as an ISO 8601 string."""
    return datetime.now(UTC).isoformat(timespec="seconds")


@dataclass(frozen=True)
class Folder:
    """A directory of tables and small documents on any file system supported by Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._locate()
        return file_system.exists(path)

    def mounted_path(self) -> str | None:
        """Return the local path, or None if the directory is not on a mounted file system."""
        file_system, path = self._locate()
        uri = file_system.makeQualified(path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def files(self) -> list[tuple[str, int, int]]:
        """Recursively list the URI, size and modification time (ms) of each file at this path."""
        file_system, path = self._locate()
        files = []
        pending_dirs = [path] if file_system.exists(path) else []
        while pending_dirs:
            for entry in file_system.listStatus(pending_dirs.pop()):
                if entry.isDirectory():
                    pending_dirs.append(entry.getPath())
                else:
                    uri = entry.getPath().toUri().toASCIIString()
                    files.append((uri, entry.getLen(), entry.getModificationTime()))
        return sorted(files)

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named `<prefix><number>`, in ascending order."""
        file_system, path = self._locate()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        names = [entry.getPath().getName() for entry in entries]
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary name to write to, and rename it to `name` on success."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        yield temp_name
        file_system, source = (self / temp_name)._locate()
        _, target = (self / name)._locate()
        if file_system.exists(target) or not file_system.rename(source, target):
            raise OSError(f"could not publish {self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table."""
        return self.spark.read.parquet((self / name).path)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back to avoid recomputation."""
        df.write.partitionBy(*partition_by).parquet((self / name).path)
        return (
            self.spark.read.schema(df.schema)
            .parquet((self / name).path)
            .select(*df.columns)
        )

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, builders[name]()), builders
        )
        return dict(zip(builders, written_dfs))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as CSV with a header."""
        df.write.options(header=True, escape='"').csv((self / name).path)

    def read_json(self, name: str) -> dict:
        """Read a JSON document."""
        file_system, path = (self / name)._locate()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: Mapping) -> None:
        """Write a JSON document."""
        file_system, path = (self / name)._locate()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(document, indent=2, ensure_ascii=False).encode())
        finally:
            stream.close()


class Workspace:
    """Output storage for all jobs. Defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.path = path or new_scratch_path(spark)
        self.root = Folder(spark, self.path)

    def _run_folder(self, job: str, run_number: int) -> Folder:
        return self.root / job / f"{_RUN_PREFIX}{run_number:05d}"

    def find(self, job: str) -> Folder | None:
        """Return the job's latest completed run, or None if there is none."""
        for run_number in reversed((self.root / job).numbers(_RUN_PREFIX)):
            if (self._run_folder(job, run_number) / _COMPLETION_MARKER).exists():
                return self._run_folder(job, run_number)
        return None

    def latest(self, job: str) -> Folder:
        """Return the job's latest completed run, or raise `FileNotFoundError`."""
        folder = self.find(job)
        if folder is None:
            raise FileNotFoundError(f"'{job}' has no finished run in {self.path}")
        return folder

    def finished_at(self, job: str) -> float | None:
        """Return the job's last completion time, if any, in seconds since the epoch."""
        folder = self.find(job)
        return folder.read_json(_COMPLETION_MARKER)["finished_at"] if folder else None

    def ran_with(self, job: str, inputs: Mapping | None) -> bool:
        """Return whether the job has a completed run and the latest one used these `inputs`."""
        folder = self.find(job)
        normalised_inputs = json.loads(json.dumps(inputs))
        return (
            folder is not None
            and folder.read_json(_COMPLETION_MARKER).get("inputs") == normalised_inputs
        )

    @contextmanager
    def run(self, job: str, inputs: Mapping | None = None) -> Iterator[Folder]:
        """Yield the directory for a new run, and write its completion marker on success.

        `inputs` records the run's dependencies, so that `ran_with` can detect stale outputs.
        """
        start_time = time.time()
        run_number = 1 + max((self.root / job).numbers(_RUN_PREFIX), default=0)
        folder = self._run_folder(job, run_number)
        yield folder
        end_time = time.time()
        with folder.publishing(_COMPLETION_MARKER) as temp_name:
            metadata = {
                "finished_at": end_time,
                "seconds": end_time - start_time,
                "inputs": inputs,
            }
            folder.write_json(temp_name, metadata)
        log.info("%s finished in %.1f s: %s", job, end_time - start_time, folder.path)
