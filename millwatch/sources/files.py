"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from millwatch.functions.clock import utc_now

# Spark's readers skip names that start with an underscore.
SUPERSEDED = "_superseded"


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def set_modified(self, epoch_millis: int) -> None:
        self._system.setTimes(self._path, epoch_millis, -1)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._system.listStatus(self._path)]
            if self.exists()
            else []
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.uri} to {target.uri}.")

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths the caller created."""
        self._system.delete(self._path, True)


@contextmanager
def publishing(
    spark: SparkSession, folder: str, name: str, *, replace: bool = True
) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``<folder>/<name>`` if the block succeeds.

    Readers never see partial output, and a failed run leaves the previous output in place. Nothing is deleted: existing
    output is archived to ``<folder>/_superseded/<time>/<name>``, or raises ``OSError`` if ``replace`` is false.
    """
    run_id = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    staging_path = f"{folder}/_draft-{run_id}"
    target = Location(spark, f"{folder}/{name}")
    yield staging_path
    if replace and target.exists():
        target.move_to(Location(spark, f"{folder}/{SUPERSEDED}/{run_id}/{name}"))
    Location(spark, staging_path).move_to(target)
