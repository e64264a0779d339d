"""Write a large text file in parallel as part files that the file system then concatenates.

A sink with a fixed shard count writes each window to a few files, regardless of data volume. HDFS
concatenates part files by relinking blocks, so no data is copied and no task has to write a whole file.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lullwatch.operators.joins import lookup_join
from lullwatch.operators.windows import WINDOW_KEYS
from lullwatch.session import cached, input_bytes
from lullwatch.sources.folders import Folder

FILE_KEYS = [*WINDOW_KEYS, "shard"]
PIECE_BYTES = 256 << 20


def should_split_into_parts(lines: DataFrame, folder: Folder) -> bool:
    """Return whether ``folder`` supports concatenation and the input size of ``lines`` exceeds ``PIECE_BYTES``."""
    return folder.can_concatenate() and input_bytes(lines) > PIECE_BYTES


@contextmanager
def in_pieces(lines: DataFrame, size: Column) -> Iterator[DataFrame]:
    """Yield ``lines`` with a ``piece`` column that splits each file into parts of about ``PIECE_BYTES`` by ``size``.

    Part numbers are non-decreasing in ``position`` order. Lines with no position come last and are
    distributed by input partition ID, which also avoids skew from heavily duplicated lines.
    """
    position = (
        F.col("position")
        if "position" in lines.columns
        else F.lit(None).cast("struct<file:long,split:long>")
    )
    split_cols = {
        "_loose": position.isNull(),
        "_file": F.zeroifnull(position["file"]),
        "_split": F.zeroifnull(position["split"]),
    }
    keyed_df = lines.withColumns(split_cols)
    join_keys = [*FILE_KEYS, *split_cols]
    byte_offset = F.sum("bytes").over(
        Window.partitionBy(*FILE_KEYS).orderBy(*split_cols)
    ) - F.col("bytes")
    first_part = F.floor(byte_offset / PIECE_BYTES).alias("_first")
    part_count = (
        F.when(F.col("_loose"), F.ceil(F.col("bytes") / PIECE_BYTES))
        .otherwise(1)
        .alias("_count")
    )
    ranges_df = (
        keyed_df.groupBy(*join_keys)
        .agg(F.sum(size).alias("bytes"))
        .select(*join_keys, first_part, part_count)
    )
    with cached(ranges_df.filter("_first > 0 OR _count > 1")) as overflow_ranges_df:
        joined_df = lookup_join(
            keyed_df.withColumn("_task", F.spark_partition_id()),
            overflow_ranges_df,
            join_keys,
            "left",
        )
        part_number = F.zeroifnull(F.col("_first") + F.col("_task") % F.col("_count"))
        yield joined_df.withColumn("piece", part_number).drop(
            *split_cols, "_task", "_first", "_count"
        )
