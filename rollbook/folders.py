"""Directory utilities for Hadoop-compatible file systems, with rename-based atomic commits.

Output is never overwritten in place. A job writes to a new hidden staging directory and renames it on success, so
readers never see partial output. Like Spark's own streaming checkpoints, this requires an atomic rename.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_BYTES_PER_CORE = 512 * 2**20


def scan_options(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return batch or streaming reader options for a recursive directory scan, with ``overrides`` applied."""
    # With the default maxFileAge, a stream skips files more than a week older than the newest file it has seen.
    options = {
        "recursiveFileLookup": "true",
        "maxFileAge": "36500d",
        **(overrides or {}),
    }
    if "maxFilesPerTrigger" not in options:
        # Split a backlog into micro-batches that use the whole cluster but still fit in its cache.
        options.setdefault(
            "maxBytesPerTrigger",
            str(max(spark.sparkContext.defaultParallelism, 8) * _BYTES_PER_CORE),
        )
    return options


class Folder:
    """A directory path with the metadata operations that the jobs need. Never reads or writes file contents."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rsplit("/", 1)[-1]

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> Folder:
        return Folder(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def uri_path(self) -> str:
        """Return the path without scheme or host, URL-encoded like the file paths that Spark reports."""
        return self._hadoop_path.toUri().getRawPath()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> Folder:
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {self.path}")
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def entry_count(self) -> int:
        return len(self._file_system.listStatus(self._hadoop_path))

    def staging(self) -> Folder:
        """Return a unique hidden path in this directory for staging uncommitted output."""
        return self / f"_staging-{uuid4().hex}"

    def rename(self, target: Folder) -> None:
        """Rename this directory to ``target``. The target must not exist, but its parent must."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on a directory that the caller created in the current run."""
        self._file_system.delete(self._hadoop_path, True)

    @contextmanager
    def publishing(self, output_type: str | None = None) -> Iterator[Folder]:
        """Yield a staging directory to write to, and rename it to this path on success.

        This path must not exist, unless it was published with the same ``output_type``. In that case the previous
        output is kept in a hidden sibling directory prefixed with ``_replaced``.
        """
        if self.exists() and not (output_type and (self / f"_{output_type}").exists()):
            raise FileExistsError(self.path)
        parent = Folder(self.spark, self.absolute().path.rsplit("/", 1)[0])
        staging_dir = parent.staging()
        yield staging_dir
        if output_type:
            (staging_dir / f"_{output_type}").create()
            if self.exists():
                self.rename(parent / f"_replaced-{self.name}-{uuid4().hex}")
        staging_dir.rename(self)


class Loads:
    """Applies each load exactly once, even if it spans several destinations and the job fails midway.

    A load is first staged in full, with one ``part=NAME`` partition per destination, then renamed to its ID. That
    rename is the commit point. Each partition is then moved to ``destination(NAME, LOAD_ID)``, a step that any later
    run can resume. The empty directory is kept in ``_loads`` as a completion marker that makes retries idempotent.
    """

    PART = "part"

    def __init__(self, root: Folder, destination: Callable[[str, str], Folder]) -> None:
        self._finished = root / "_loads"
        self._decided = self._finished / "_decided"
        self._destination = destination

    def exist(self) -> bool:
        """Return whether any load has been started."""
        return self._finished.exists()

    def apply(self, load_id: str, write_fn: Callable[[Folder], object]) -> None:
        """Stage the load's partitions with ``write_fn`` and publish them. Skip the write if already committed."""
        if not self.finish(load_id):
            staging_dir = self._decided.staging()
            write_fn(staging_dir)
            staging_dir.rename(self._decided / load_id)
            self.finish(load_id)

    def finish(self, load_id: str) -> bool:
        """Move any pending partitions of a committed load into place, and return whether the load is committed."""
        load_dir = self._decided / load_id
        if not load_dir.exists():
            return (self._finished / load_id).exists()
        for partition in load_dir.names():
            (load_dir / partition).rename(
                self._destination(partition.removeprefix(f"{self.PART}="), load_id)
            )
        load_dir.rename(self._finished / load_id)
        return True

    def finish_all(self, prefix: str = "") -> None:
        """Finish publishing every committed but interrupted load whose ID starts with ``prefix``."""
        for load_id in self._decided.names():
            if load_id.startswith(prefix):
                self.finish(load_id)
