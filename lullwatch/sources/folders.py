"""Directories with atomically committed subdirectories.

Spark retries tasks and micro-batches, so every output is first written to a hidden staging directory
and then renamed. The file system must support atomic directory renames, as HDFS and local disks do.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_CHILD_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.=-]*")
# Directories that this process created and is allowed to delete.
_RETIRABLE: set[str] = set()
# Staging directories of this process's in-progress commits.
_ACTIVE_STAGING_DIRS: set[str] = set()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a file stream reader that, unlike the default, does not skip files a week older than the newest."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


class Folder:
    """A directory on any Hadoop file system, written by committing one subdirectory at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @staticmethod
    def checked_name(name: str) -> str:
        """Validate and return ``name``, rejecting names that would be hidden or resolve outside the directory."""
        if not _CHILD_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} must start with a letter or digit and hold only those and _.=-"
            )
        return name

    def uri(self) -> str:
        """Return the directory's fully qualified, percent-encoded URI."""
        return (
            self._files.makeQualified(self._to_path(self.path)).toUri().toASCIIString()
        )

    def child(self, name: str) -> str:
        """Return the path of the child ``name``."""
        return f"{self.path}/{name}"

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._to_path(self.path))

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._to_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the child ``name`` exists."""
        return self._files.exists(self._to_path(self.child(name)))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under the directory matches the glob ``pattern``."""
        return bool(self._files.globStatus(self._to_path(self.child(pattern))))

    def names(self) -> list[str]:
        """Return the sorted names of the committed children."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._to_path(self.path))
        )
        return sorted(name for name in names if _CHILD_NAME_PATTERN.fullmatch(name))

    def commit(
        self, name: str, write_fn: Callable[[str], None], retirable: bool = False
    ) -> bool:
        """Call ``write_fn`` on a staging directory, then atomically rename it to ``name``.

        Returns False, and changes nothing, if ``name`` was committed earlier or by a concurrent writer.
        """
        if self.has(self.checked_name(name)):
            return False
        staging_name = f"_draft-{uuid.uuid4().hex}"
        # If another writer commits first, the rename nests the staging directory inside that writer's output.
        nested_staging_name = f"{name}/{staging_name}"
        _ACTIVE_STAGING_DIRS.add(self.child(staging_name))
        try:
            write_fn(self.child(staging_name))
            self.adopt(self.child(staging_name), name)
            committed = not self.has(nested_staging_name)
        finally:
            _ACTIVE_STAGING_DIRS.remove(self.child(staging_name))
            for leftover in (staging_name, nested_staging_name):
                self._files.delete(self._to_path(self.child(leftover)), True)
        if committed and retirable:
            _RETIRABLE.add(self.child(name))
        return committed

    def commit_version(self, label: str, write_fn: Callable[[str, str], None]) -> str:
        """Commit a child named ``<next number>-<label>``. Requires a single writer and only versioned children.

        ``write_fn`` receives the staging path and the final version name, which is also returned.
        """
        next_version = 1 + max(
            (int(name.partition("-")[0]) for name in self.names()), default=0
        )
        name = f"{next_version:010d}-{label}"
        if not self.commit(name, lambda staging_path: write_fn(staging_path, name)):
            raise RuntimeError(f"another writer changed {self.path} meanwhile")
        return name

    def labelled(self, label: str) -> list[str]:
        """Return the names of the versions committed with ``label``, oldest first."""
        return [name for name in self.names() if name.partition("-")[2] == label]

    def temporary_child(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a temporary child that is deleted on application exit, and return its path."""
        path = self.child(f"temporary-{uuid.uuid4().hex}")
        try:
            write_fn(path)
        finally:
            self._files.deleteOnExit(self._to_path(path))
        return path

    def adopt(self, source: str, name: str) -> None:
        """Rename the fully written path ``source`` to the child ``name``."""
        self.create()
        if not self._files.rename(
            self._to_path(source), self._to_path(self.child(name))
        ):
            raise OSError(f"could not rename {source} to {self.child(name)}")

    def can_concatenate(self) -> bool:
        """Return whether the file system supports native file concatenation, as HDFS does."""
        return self._files.hasPathCapability(
            self._to_path(self.path), "fs.capability.paths.concat"
        )

    def concatenate(self, part_files: Sequence[str], name: str) -> None:
        """Concatenate ``part_files``, in order, into the new file ``name``.

        This deletes the inputs, so it is only allowed in the staging directory of an in-progress ``commit``.
        """
        if self.path not in _ACTIVE_STAGING_DIRS:
            raise ValueError(f"{self.path} is not being written by this process")
        target = self._to_path(self.child(name))
        self._files.create(target, False).close()
        # HDFS can only concatenate files in the same directory.
        sources = self.spark.sparkContext._gateway.new_array(
            self._to_path, len(part_files)
        )
        for index, part_file in enumerate(part_files):
            self.adopt(self.child(part_file), f"{name}.{index}")
            sources[index] = target.suffix(f".{index}")
        self._files.concat(target, sources)
        for source in sources:
            self._files.delete(source, False)

    def retire(self, name: str) -> None:
        """Delete the child ``name`` only if this process committed it as ``retirable``."""
        if self.child(name) in _RETIRABLE:
            _RETIRABLE.remove(self.child(name))
            self._files.delete(self._to_path(self.child(name)), True)

    def read(self, names: Sequence[str], schema: StructType) -> DataFrame:
        """Read the children ``names`` as Parquet."""
        if not names:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self.child, names))

    def write_json(self, name: str, value: dict) -> None:
        """Write a small JSON document to the file ``name``."""
        stream = self._files.create(self._to_path(self.child(name)), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        """Read a JSON document written by ``write_json``."""
        stream = self._files.open(self._to_path(self.child(name)))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
