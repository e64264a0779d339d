"""DataFrame helpers shared by several operators, notably global ordering without a single-partition sort."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

_BLOCKS_PER_PARTITION = 8
_SAMPLES_PER_BLOCK = 8


def text_or_empty(col_name: str = "text") -> Column:
    """Return the string column ``col_name`` with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def utf8(col_name: str = "text") -> Column:
    """Return the string column ``col_name`` as UTF-8 bytes. Null is treated as empty."""
    return text_or_empty(col_name).cast("binary")


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return the columns of ``df``, quoted so that names may contain dots or backticks."""
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]


def unit_hash(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def array_literal(values: Sequence, element_type: DataType = LongType()) -> Column:
    """Return ``values`` as one array literal. Unlike ``F.lit``, this does not build an expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(element_type))


def search_sorted(value: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the entries of the ascending array ``bounds`` that are at most ``value``, using binary search."""
    steps = F.lit(
        [1 << power for power in reversed(range(max(num_bounds.bit_length(), 1)))]
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(bounds, count + step - 1) <= value, count + step).otherwise(
            count
        )

    return F.aggregate(steps, F.lit(0), advance)


def range_block_id(df: DataFrame, order_by: Sequence[Column | str]) -> Column:
    """Return a block id, non-decreasing in ``order_by``, that range-partitions ``df`` into similarly sized blocks.

    The bounds come from a sample of the keys, a fixed number per shuffle partition, and are embedded
    in the plan as literals. A recomputed task therefore assigns every row to the same block, which
    ``repartitionByRange`` does not guarantee across actions.
    """
    sort_cols = [F.col(key) if isinstance(key, str) else key for key in order_by]
    key = F.struct(*(column.alias(f"key{i}") for i, column in enumerate(sort_cols)))
    keys = df.select(key.alias("key"))
    sample_size = shuffle_partitions(df) * _BLOCKS_PER_PARTITION * _SAMPLES_PER_BLOCK
    sample = keys.filter(unit_hash("key") * keys.count() < sample_size).agg(
        F.to_json(F.sort_array(F.collect_set("key")))
    )
    bounds = json.loads(sample.first()[0])[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
    return search_sorted(
        key,
        F.sort_array(array_literal(bounds, keys.schema["key"].dataType)),
        len(bounds),
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based global row number in ``output_col``, and the total row count.

    Rows are numbered in ascending ``order_by`` order within blocks, and only the block sizes are collected.
    Ties get consecutive numbers. The sort keys are evaluated four times, so they should be cheap to compute.
    """
    block_col = unused_column_name(df, "block")
    with_blocks = df.withColumn(block_col, range_block_id(df, order_by))
    block_sizes = dict(with_blocks.groupBy(block_col).count().collect())
    offsets = [0]
    for block_id in range(max(block_sizes, default=0) + 1):
        offsets.append(offsets[-1] + block_sizes.get(block_id, 0))
    local_idx = (
        F.row_number().over(Window.partitionBy(block_col).orderBy(*order_by)) - 1
    )
    return (
        with_blocks.withColumn(
            output_col, F.get(array_literal(offsets), F.col(block_col)) + local_idx
        ).drop(block_col),
        offsets[-1],
    )
