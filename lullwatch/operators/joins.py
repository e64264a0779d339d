"""Skew-resistant joins and range expansion."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from lullwatch.functions.clock import END_OF_TIME, MINUTE, int_div
from lullwatch.functions.payloads import payload_size
from lullwatch.session import (
    get_broadcast_threshold,
    materialize,
    get_shuffle_partitions,
)

# Salting replicates the right side, so joins that keep unmatched right rows are not supported.
JoinType = Literal["inner", "left", "left_anti"]
# Aggregates rows by timestamp and the given columns.
Aggregator = Callable[[DataFrame, Sequence[str]], DataFrame]

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 100_000
# With these limits on skewed keys and salts per key, no bucket holds more than 1/10,000 of the rows.
HEAVY_KEYS = 10_000
MAX_SALTS = 10_000
STREAM_SALTS = 16
RANGE_PIECE = 4096
SPAN_BLOCK = MINUTE

# The random suffix keeps these temporary columns from colliding with the caller's columns.
_SALT, _SALTS = (f"_{name}_{uuid.uuid4().hex[:8]}" for name in ("salt", "salts"))


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join ``facts``, which may be streaming or skewed, to a static ``dimension``.

    The dimension is measured first and broadcast only if it fits within ``BROADCAST_BYTES`` or the
    session's broadcast threshold. If it is larger, or broadcasts are disabled, the facts are counted
    by join key and skewed keys are salted. A stream cannot be counted, so all of its keys are salted.
    """
    return prepare_lookup(dimension, on)(facts, how)


def prepare_lookup(
    dimension: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame, JoinType], DataFrame]:
    """Return a reusable ``lookup_join`` that takes the facts and join type, measuring ``dimension`` only once."""
    if _fits_broadcast(dimension):
        return lambda facts, how: facts.join(F.broadcast(dimension), list(on), how)
    return lambda facts, how: join_salted(facts, dimension, on, how)


def join_salted(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Run a salted sort-merge join that spreads each skewed key of ``facts`` across several tasks."""
    if facts.isStreaming:
        sides = [
            side.withColumn(_SALTS, F.lit(STREAM_SALTS)) for side in (facts, dimension)
        ]
    else:
        sides = _mark_skewed_keys([facts, dimension], on, facts.groupBy(*on).count())
    salted, replicated = _add_salt(*sides)
    # Spark only estimates sizes, so without the hint it might broadcast a table that is too large.
    return salted.join(replicated.hint("merge"), [*on, _SALT], how).drop(_SALT)


def salted_join_by_weight(
    facts: DataFrame, summary: DataFrame, on: Sequence[str], weight: str
) -> DataFrame:
    """Join ``facts`` to a ``summary`` covering all of them, salting skewed keys without counting the facts.

    The ``weight`` column holds the number of fact rows that each summary row represents.
    """
    skewed_keys = (
        summary.filter(F.col(weight) > ROWS_PER_SALT)
        .groupBy(*on)
        .agg(F.sum(weight).alias("count"))
    )
    salted, replicated = _add_salt(
        *_mark_skewed_keys([facts, summary], on, skewed_keys)
    )
    return salted.join(replicated, [*on, _SALT]).drop(_SALT)


def explode_range(
    rows: DataFrame, first: Column, last: Column, name: str, spread_by: Sequence[str]
) -> DataFrame:
    """Explode the inclusive range ``first`` to ``last`` into column ``name``. Empty ranges produce no rows.

    Ranges are split into chunks and repartitioned by ``spread_by`` and chunk before they are
    exploded, so a long range neither builds one large array nor runs in a single task.
    """
    chunk_start = F.col("_piece")
    return (
        rows.filter(first <= last)
        .withColumn("_piece", F.explode(F.sequence(first, last, F.lit(RANGE_PIECE))))
        .repartition(*spread_by, chunk_start)
        .withColumn(
            name,
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + (RANGE_PIECE - 1), last))
            ),
        )
        .drop("_piece")
    )


def range_join(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tally: Aggregator | None = None,
) -> DataFrame:
    """Join each point to the spans with the same key where ``start_us <= time_col < end_us``.

    A null ``end_us`` means the span is open-ended. Both sides are bucketed into time blocks, so a point
    is only compared with nearby spans. Each key's non-empty blocks are ranked, and a span is replicated
    only for the ranks it overlaps, so gaps without points cost nothing regardless of their length.

    Passing ``tally`` is equivalent to aggregating the points first, but saves one shuffle of the points.
    """
    points = points.withColumn("_block", int_div(time_col, SPAN_BLOCK))
    bounds = {
        "_before": int_div("start_us", SPAN_BLOCK) - 1,
        "_last": int_div(F.coalesce("end_us", F.lit(END_OF_TIME)), SPAN_BLOCK),
    }
    # Counts are only needed for ``tally``. Without them, Spark can skip any upstream grouping of the points.
    point_blocks = points.groupBy(*keys, "_block").agg(
        (F.count("*") if tally else F.lit(1)).alias("_points")
    )
    all_blocks = point_blocks.union(
        spans.select(*keys, F.explode(F.array(*bounds.values())), F.lit(0))
    )
    blocks = all_blocks.groupBy(*keys, "_block").agg(F.max("_points").alias("_points"))
    has_points = F.col("_points") > 0
    rank = F.count_if(has_points).over(Window.partitionBy(*keys).orderBy("_block"))
    ranked = materialize(blocks.withColumn("_rank", rank))
    for name, block in bounds.items():
        ranks = ranked.select(*keys, "_block", F.col("_rank").alias(name))
        spans = (
            spans.withColumn("_block", block)
            .join(ranks, [*keys, "_block"])
            .drop("_block")
        )

    exploded = explode_range(
        spans,
        F.col("_before") + 1,
        F.col("_last"),
        "_rank",
        spread_by=[*keys, "start_us"],
    )
    span_blocks = (
        exploded.drop(*bounds)
        .join(ranked.filter(has_points).hint("merge"), [*keys, "_rank"])
        .drop("_rank", "_points")
    )
    in_span = (F.col(time_col) >= F.col("start_us")) & (
        F.col("end_us").isNull() | (F.col(time_col) < F.col("end_us"))
    )
    subsets = (
        _aggregate_by_block(points, [*keys, "_block"], ranked, tally)
        if tally
        else [points]
    )
    joined = reduce(
        DataFrame.unionByName,
        (subset.join(span_blocks, [*keys, "_block"]) for subset in subsets),
    )
    return joined.filter(in_span).drop("_block")


def _aggregate_by_block(
    points: DataFrame, on: Sequence[str], sizes: DataFrame, tally: Aggregator
) -> list[DataFrame]:
    """Aggregate ``points`` into one or two DataFrames, using the per-block ``_points`` counts in ``sizes``.

    Non-skewed blocks are repartitioned by block, which a later join on block can reuse. Skewed blocks
    are aggregated separately, before any shuffle, so a large set of duplicates never lands in one task.
    """
    total_points, max_block_size = sizes.agg(
        F.zeroifnull(F.sum("_points")), F.zeroifnull(F.max("_points"))
    ).first()
    # Each task both aggregates and joins, so large inputs get twice the usual number of partitions.
    # Use at least two, because Spark would reshuffle a single partition for the join.
    num_partitions = min(
        total_points // ROWS_PER_SALT + 2,
        2 * get_shuffle_partitions(points.sparkSession),
    )
    if max_block_size <= ROWS_PER_SALT:
        return [tally(points.repartition(num_partitions, *on), on)]
    (marked,) = _mark_skewed_keys(
        [points], on, sizes.withColumnRenamed("_points", "count")
    )
    is_skewed = F.col(_SALTS) > 1
    return [
        tally(marked.filter(~is_skewed).repartition(num_partitions, *on), on),
        tally(marked.filter(is_skewed), on),
    ]


def _mark_skewed_keys(
    sides: Sequence[DataFrame], on: Sequence[str], key_counts: DataFrame
) -> list[DataFrame]:
    """Add the salt count ``_SALTS`` to each side: proportional to ``count`` for skewed keys, otherwise 1.

    The list of skewed keys is capped at ``HEAVY_KEYS`` to bound the broadcast size. Keys beyond the
    cap are still joined, but without salting.
    """
    skewed_keys = F.broadcast(
        key_counts.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *on)
        .limit(HEAVY_KEYS)
        .select(
            *on,
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
                _SALTS
            ),
        )
    )
    return [
        side.join(skewed_keys, list(on), "left").withColumn(
            _SALTS, F.coalesce(_SALTS, F.lit(1))
        )
        for side in sides
    ]


def _add_salt(facts: DataFrame, other: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each fact row one of its ``_SALTS`` salt values and replicate ``other`` for every value.

    A fact row's salt is derived from its input partition ID, so exact duplicates are also spread out.
    """
    num_salts = F.col(_SALTS)
    return (
        facts.withColumn(_SALT, F.spark_partition_id() % num_salts).drop(_SALTS),
        other.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))).drop(
            _SALTS
        ),
    )


def _fits_broadcast(rows: DataFrame) -> bool:
    threshold = get_broadcast_threshold(rows.sparkSession)
    if threshold < 0:
        return False
    row_bytes = sum(map(_field_bytes, rows.schema), F.lit(16).cast("long"))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= max(
        BROADCAST_BYTES, threshold
    )


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 16 + payload_size(F.col(field.name))
    if isinstance(field.dataType, AtomicType):
        return F.lit(8)
    raise TypeError(f"cannot measure the nested column {field.name}")
