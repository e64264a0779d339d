"""Write text files with a sink-defined directory, name and suffix, which Spark's built-in writers do not support."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.file_names import (
    base_name,
    folder_name,
    sanitize_path_part,
    relative_folder,
)
from lullwatch.operators.joins import lookup_join
from lullwatch.operators.windows import FILE_NAMING_COLUMNS, SINK_KEYS, WINDOW_KEYS
from lullwatch.sources.folders import Folder

PANE_KEYS = [*WINDOW_KEYS, "pane_index", "pane_open_us"]
PANE_FILES_SCHEMA = f"{' long, '.join(PANE_KEYS)} long, folder string, path string, line_count long, byte_count long"


def write_pane_files(lines: DataFrame, sinks: DataFrame, root: str) -> DataFrame:
    """Lazily write one file per pane and ``shard`` of ``lines`` under ``root``, returning ``PANE_FILES_SCHEMA`` rows.

    Paths look like ``folder/sink=1/window=0_5000000/out-pane-0-shard-1-of-3.txt``. When the result is
    evaluated, each file is written to a hidden temporary path and then renamed. The final name depends
    only on the pane and shard, so task retries are idempotent. ``root`` must be accessible to PyArrow.
    """
    root_uri = Folder(lines.sparkSession, root).uri()

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        folder, _, file_name = f"{base_path}/{key[-1].as_py()}".rpartition("/")
        temp_path = f"{folder}/_draft-{TaskContext.get().taskAttemptId()}"
        fs.create_dir(folder)
        line_count = byte_count = 0
        with fs.open_output_stream(temp_path, compression=None) as file:
            for batch in batches:
                content = b"".join(batch["line"].to_pylist())
                line_count, byte_count = line_count + content.count(
                    b"\n"
                ), byte_count + file.write(content)
        fs.move(temp_path, f"{folder}/{file_name}")
        row = [*(value.as_py() for value in key), line_count, byte_count]
        yield pa.record_batch(
            [[value] for value in row],
            [*PANE_KEYS, "folder", "path", "line_count", "byte_count"],
        )

    prefix = F.col("filename_prefix")
    path = F.format_string(
        "%ssink=%d/window=%d_%d/%s-pane-%d-shard-%d-of-%d%s",
        *(relative_folder(prefix), *WINDOW_KEYS, sanitize_path_part(base_name(prefix))),
        *(
            "pane_index",
            "shard",
            "num_shards",
            sanitize_path_part(F.col("file_suffix")),
        ),
    )
    line = F.concat("line_text", F.lit("\n")).cast("binary")
    output_df = lookup_join(
        lines, sinks.select(*FILE_NAMING_COLUMNS), SINK_KEYS
    ).select(*PANE_KEYS, folder_name(prefix), path, line)
    return (
        output_df.toDF(*PANE_KEYS, "folder", "path", "line")
        .groupBy(*PANE_KEYS, "folder", "path")
        .applyInArrow(write_shard, PANE_FILES_SCHEMA)
    )
