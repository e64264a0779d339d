"""Deterministically shuffle rows into shards of equal row count, using only built-in Spark functions.

Rows are numbered in key order and mapped through a keyed permutation of ``0 .. n-1``. Shard and
slot are derived from the permuted position by integer division, so the row count and seed are
enough to map a row to its slot, or a slot to its row, without reading the shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.llm.frames import add_row_numbers, unused_column_name

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``0 .. size-1`` (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).

    The Feistel network permutes a nearly square grid just large enough to hold ``size`` values.
    Out-of-range results are handled by cycle walking: the network is reapplied until they are in range.
    """

    size: int
    seed: int = 0

    def apply(self, index: Column) -> Column:
        """Return the permuted position of ``index``."""
        num_rows, num_cols = self._grid()

        def forward_round(value: Column, round_key: Column) -> Column:
            left = _int_div(value, num_cols)
            right = value % num_cols
            return (
                right * num_rows
                + (left + self._noise(round_key, right, num_rows)) % num_rows
            )

        return self._walk(index, forward_round, range(_FEISTEL_ROUNDS))

    def invert(self, position: Column) -> Column:
        """Return the index that maps to ``position``."""
        num_rows, num_cols = self._grid()

        def inverse_round(value: Column, round_key: Column) -> Column:
            right = _int_div(value, num_rows)
            return (
                F.pmod(
                    value % num_rows - self._noise(round_key, right, num_rows),
                    F.lit(num_rows),
                )
                * num_cols
                + right
            )

        return self._walk(position, inverse_round, range(_FEISTEL_ROUNDS)[::-1])

    def _grid(self) -> tuple[int, int]:
        num_rows = math.isqrt(max(self.size - 1, 0)) + 1
        return num_rows, max(-(-self.size // num_rows), 1)

    def _noise(self, round_key: Column, half: Column, modulus: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), round_key, half), F.lit(modulus)
        )

    def _walk(
        self,
        start: Column,
        apply_round: Callable[[Column, Column], Column],
        round_keys: range,
    ) -> Column:
        """Apply the Feistel network with cycle walking.

        A cycle visits each out-of-range cell at most once, so their count is an exact bound on the
        iterations. There are fewer than ``sqrt(size)`` such cells, and at most that many values need to walk.
        """

        def apply_network(value: Column) -> Column:
            return F.aggregate(F.lit(list(round_keys)), value, apply_round)

        def reapply_if_out_of_range(value: Column, _: Column) -> Column:
            return F.when(value < self.size, value).otherwise(apply_network(value))

        def cycle_walk(value: Column) -> Column:
            iterations = F.array_repeat(F.lit(0), math.prod(self._grid()) - self.size)
            return F.when(value < self.size, value).otherwise(
                F.aggregate(iterations, value, reapply_if_out_of_range)
            )

        return F.aggregate(
            F.lit(list(round_keys)), start.cast("long"), apply_round, cycle_walk
        )


def assign_shards(
    df: DataFrame, num_shards: int, key_cols: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``. Shard sizes differ by at most one row, and slots are zero-based.

    The result depends on the keys and the seed, not on input partitioning. Null keys sort first. Rows
    with duplicate keys get distinct positions in arbitrary order. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    position_col = unused_column_name(df, "place")
    numbered_df, row_count = add_row_numbers(df, key_cols, position_col)
    return (
        numbered_df.withColumn(
            position_col, FeistelPermutation(row_count, seed).apply(F.col(position_col))
        )
        .withColumns(
            {
                "shard": (F.col(position_col) % num_shards).cast("int"),
                "slot": _int_div(F.col(position_col), num_shards),
            }
        )
        .drop(position_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard.

    Multiple tasks write each shard. Each file holds a range of slots, and file name order matches slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _int_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
