"""Parquet output tables. Failed or duplicate writes are never visible, and commits are never overwritten."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lullwatch.functions.checks import require_non_null
from lullwatch.operators.joins import lookup_join
from lullwatch.sources.folders import Folder, create_file_stream_reader, create_empty_df


class AppendTable:
    """An append-only table written in named batches. Supports concurrent writers."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.folder = Folder(spark, path)
        self.schema = _as_struct(schema)

    def append(self, df: DataFrame, batch_name: str | None = None) -> bool:
        """Append ``df`` unless ``batch_name`` is already committed. Return whether it was appended."""
        name = uuid.uuid4().hex if batch_name is None else batch_name
        return self.folder.commit(name, _cast_to_schema(df, self.schema).write.parquet)

    def lacking(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` are not currently in the table. Keys must be non-null."""
        return lookup_join(
            df.withColumns(require_non_null(keys)),
            self.read().select(*keys).distinct(),
            keys,
            "left_anti",
        )

    def read(self) -> DataFrame:
        """Read all rows committed so far."""
        if not self.folder.exists():
            return create_empty_df(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def stream(self, pattern: str = "") -> DataFrame:
        """Stream existing and future rows without splitting a batch. The glob ``pattern`` selects subdirectories."""
        self.folder.create()
        return create_file_stream_reader(self.folder.spark, self.schema).parquet(
            self.folder.child(pattern), recursiveFileLookup=True
        )

    def watch(self, predicate: Callable[[DataFrame], bool]) -> Callable[[], bool]:
        """Return a cached check for polling that re-evaluates ``predicate`` on the table only after a new batch."""
        cached_predicate = lru_cache(maxsize=1)(lambda _: predicate(self.read()))
        return lambda: cached_predicate(len(self.folder.names()))


class VersionedTable:
    """A single-writer table that supports full replacement and upserts on non-null ``keys``.

    Each write is a numbered directory holding either a full snapshot or only the changed rows, so upsert
    cost scales with the size of the change. Every ``max_changes`` upserts are compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        max_changes: int = 24,
    ) -> None:
        self.folder = Folder(spark, path)
        self.schema = _as_struct(schema)
        self.keys = list(keys)
        self.max_changes = max_changes

    def exists(self) -> bool:
        """Return whether the table has any committed version."""
        return bool(self.folder.names())

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, "snapshot")

    def upsert(self, df: DataFrame) -> None:
        """Insert or update one row per key. Retrying the latest upsert is idempotent."""
        if not self.keys:
            raise ValueError("only a table with keys takes upserts")
        self._write(df, "changes")
        _, changes = self._current()
        if len(changes) >= self.max_changes:
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        snapshot, changes = self._current()
        snapshot_df = self.folder.read(snapshot, self.schema)
        if not changes:
            return snapshot_df
        changes_df = self.folder.read(
            changes, StructType([*self.schema, StructField("_version", StringType())])
        )
        if len(changes) > 1:
            newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            changes_df = changes_df.withColumn(
                "_age", F.row_number().over(newest_first)
            ).filter("_age = 1")
        changes_df = changes_df.select(*self.schema.names)
        return changes_df.unionByName(
            snapshot_df.join(changes_df, self.keys, "left_anti")
        )

    def superseded(self) -> list[str]:
        """Return the version directories that new readers no longer need, for a retention policy to delete."""
        snapshot, changes = self._current()
        return [
            self.folder.child(name)
            for name in self.folder.names()
            if name not in snapshot + changes
        ]

    def _current(self) -> tuple[list[str], list[str]]:
        """Return the version names of the latest snapshot, if any, and of the changes committed after it."""
        names = self.folder.names()
        snapshot = [name for name in names if name.endswith("snapshot")][-1:]
        return snapshot, [name for name in names if not snapshot or name > snapshot[0]]

    def _write(self, df: DataFrame, label: str) -> None:
        def write_version(staging_path: str, version: str) -> None:
            validated_df = _cast_to_schema(df, self.schema).withColumns(
                {**require_non_null(self.keys), "_version": F.lit(version)}
            )
            validated_df.write.parquet(staging_path)

        self.folder.commit_version(label, write_version)


def save_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new snapshot of the versioned table at ``path`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
