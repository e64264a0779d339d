"""Split the lines of each window into shards, which are numbered from 0 to ``num_shards - 1``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.operators.joins import RANGE_PIECE, explode_range, lookup_join
from lullwatch.operators.windows import WINDOW_KEYS


def compute_shard_counts(
    lines: DataFrame, weight: Column, shard_size: int, keys: Sequence[str] = WINDOW_KEYS
) -> DataFrame:
    """Compute the shard count as ``ceil(sum(weight) / shard_size)`` for each window whose ``num_shards`` is null."""
    if shard_size < 1:
        raise ValueError(f"the size of a shard must be at least 1, got {shard_size}")
    shard_count = F.ceil(F.sum(weight) / shard_size).cast("int").alias("shards_needed")
    return lines.filter(F.isnull("num_shards")).groupBy(*keys).agg(shard_count)


def fill_shard_counts(lines: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Fill null ``num_shards`` values in ``lines`` from the result of ``compute_shard_counts``."""
    num_shards = F.coalesce("num_shards", "shards_needed")
    return (
        lookup_join(lines, shard_counts, shard_counts.columns[:-1], "left")
        .withColumn("num_shards", num_shards)
        .drop("shards_needed")
    )


def shard_by_key(lines: DataFrame, key: Column) -> DataFrame:
    """Add ``shard`` as the integer ``key`` modulo ``num_shards``, which defaults to 1."""
    return lines.fillna({"num_shards": 1}).withColumn(
        "shard", F.pmod(key, "num_shards").cast("int")
    )


def assign_shards_without_shuffle(lines: DataFrame) -> DataFrame:
    """Add a roughly balanced ``shard`` column without a shuffle.

    The hash includes the input partition id, so a heavily duplicated line does not end up in one file. The
    result therefore depends on the input partitioning; use ``assign_shards_round_robin`` where it must not.
    """
    return shard_by_key(lines, F.xxhash64("line_id", F.spark_partition_id()))


def assign_shards_round_robin(lines: DataFrame) -> DataFrame:
    """Add a balanced, deterministic ``shard`` column that depends only on the row values.

    A line's hash picks its starting shard, and its duplicates are assigned round-robin from there. Only
    heavily duplicated lines are shuffled a second time, so no single task has to expand all their copies.
    """
    line_counts = lines.groupBy(*lines.columns).agg(F.count("*").alias("_copies"))
    is_skewed = F.col("_copies") > RANGE_PIECE
    unskewed_copies = line_counts.filter(~is_skewed).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))
    )
    copies = unskewed_copies.unionByName(
        explode_range(
            line_counts.filter(is_skewed),
            F.lit(1),
            F.col("_copies"),
            "_copy",
            ["line_id"],
        )
    )
    shard_key = F.pmod(F.xxhash64("line_id"), "num_shards") + F.col("_copy")
    return shard_by_key(copies, shard_key).drop("_copies", "_copy")
