"""Input tables, read in batch or as a stream with their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lullwatch.functions.checks import require_non_null
from lullwatch.schemas import TABLE_SCHEMAS
from lullwatch.session import MICRO_BATCH_BYTES
from lullwatch.sources.folders import Folder, create_file_stream_reader


class SchemaMismatchError(ValueError):
    """Raised when a source is missing a declared column or stores it with a different type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from the Parquet file or directory ``name.parquet`` in ``data_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        _get_validated_path(spark, data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` as an unordered stream, including files added later.

    New files cannot be validated in advance, so a null in a required column fails the query.
    """
    path = _get_validated_path(spark, data_dir, name)
    if not Folder(spark, path).exists():
        # The file stream source accepts a directory or a glob, but not the path of a single file.
        path = f"{data_dir}/{{{name}.parquet}}"
    stream = (
        create_file_stream_reader(spark, TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        .parquet(path)
    )
    return _enforce_not_null(stream, TABLE_SCHEMAS[name])


class TableFiles:
    """A file-level reader for a table's ``columns`` (all by default). File paths are relative to ``data_dir``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] = ()
    ) -> None:
        self.spark, self.name = spark, f"{name}.parquet"
        self.schema = StructType(
            [
                field
                for field in TABLE_SCHEMAS[name]
                if not columns or field.name in columns
            ]
        )
        self._parent = Folder(spark, data_dir)
        self._path = _get_validated_path(spark, data_dir, name)
        self._options = (
            {"basePath": self._path} if Folder(spark, self._path).exists() else {}
        )

    def added_since(self, known_sizes: Mapping[str, int]) -> dict[str, int]:
        """Return the paths and sizes of files not in ``known_sizes``. Raise if a known file has changed size."""
        listing = self.spark.read.load(
            self._path, "binaryFile", recursiveFileLookup=True
        )
        sizes = dict(listing.select(self._file(), "length").collect())
        # A single-file table that became a directory may hold the original rows under any file name.
        current_sizes = {self.name: None} | sizes
        if changed := [
            file
            for file, size in known_sizes.items()
            if current_sizes.get(file, size) != size
        ]:
            raise ValueError(
                f"{changed[0]} has changed since it was read; add rows as new files, or start afresh"
            )
        return {file: size for file, size in sizes.items() if file not in known_sizes}

    def read(self, files: Sequence[str]) -> DataFrame:
        """Read ``files``, adding a ``file`` column with each row's relative source path."""
        reader = self.spark.read.schema(self.schema).options(**self._options)
        return reader.parquet(self._pattern(files)).select(
            *self.schema.names, self._file().alias("file")
        )

    def stream(self, files: Sequence[str]) -> DataFrame:
        """Read ``files`` as a stream with a single micro-batch."""
        reader = create_file_stream_reader(self.spark, self.schema).options(
            **self._options
        )
        return _enforce_not_null(
            reader.parquet(self._pattern(files)).select(*self.schema.names), self.schema
        )

    def _file(self) -> Column:
        path_parts = F.split("_metadata.file_path", "/+")
        return F.array_join(
            F.slice(
                path_parts,
                len(re.split("/+", self._parent.uri().rstrip("/"))) + 1,
                F.size(path_parts),
            ),
            "/",
        )

    def _pattern(self, files: Sequence[str]) -> str:
        file_globs = [re.sub(r"[][{},*\\]", "?", unquote(file)) for file in files]
        return self._parent.child(f"{{{','.join(file_globs) or '_none'}}}")


def validate_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaMismatchError`` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: _normalize_type_name(field.dataType) for field in actual
    }
    mismatches = [
        f"{field.name} should be {_normalize_type_name(field.dataType)} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != _normalize_type_name(field.dataType)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{source}: {'; '.join(mismatches)}")


def _get_validated_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    validate_schema(spark.read.parquet(path).schema, TABLE_SCHEMAS[name], path)
    return path


def _enforce_not_null(df: DataFrame, schema: StructType) -> DataFrame:
    return df.withColumns(
        require_non_null(field.name for field in schema if not field.nullable)
    )


def _normalize_type_name(data_type: DataType) -> str:
    """Return the type name, treating ``timestamp_ntz`` as ``timestamp`` because it is read as UTC."""
    return data_type.simpleString().replace("timestamp_ntz", "timestamp")
