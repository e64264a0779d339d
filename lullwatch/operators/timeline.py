"""Time-ordered computations per key, without sorting all of a key's rows in one task.

A plain ``Window.partitionBy(key)`` sends a hot key to a single task. These operators process
short time blocks in parallel and combine only per-block summaries across a key's blocks.
Keys and timestamps must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lullwatch.functions.clock import HOUR, MINUTE, floor_to, int_div


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows before or after the current row, with a function to merge partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    order: Callable[[str], Column]

    def over(
        self, value: Column | str, partition_cols: Sequence[str], time_col: str
    ) -> Column:
        """Aggregate ``value`` over the rows that precede the current row when sorted by ``order``."""
        window = Window.partitionBy(*partition_cols).orderBy(self.order(time_col))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column | str) -> RunningAggregate:
    """Return the running sum of ``value`` over all earlier rows, 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), F.asc
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Return the running maximum of ``value`` over all earlier rows, null if there are none."""
    return RunningAggregate(value, F.max, F.greatest, F.asc)


def min_after(value: Column | str) -> RunningAggregate:
    """Return the running minimum of ``value`` over all later rows, null if there are none."""
    return RunningAggregate(value, F.min, F.least, F.desc)


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], time_col: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate, computed over each key's rows ordered by ``time_col``.

    ``rows`` must hold one row per key and microsecond, so aggregate ties first. That also bounds
    the size of the largest group (one minute of one key) regardless of message volume.
    """
    block_keys = [*keys, "_block"]
    # The join would infer this filter on one side only, preventing the two sides from reusing the same input.
    blocks = rows.withColumn("_block", int_div(time_col, MINUTE)).filter(
        F.isnotnull("_block")
    )
    block_totals = blocks.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    running_totals = block_totals.withColumns(
        {name: agg.over(name, keys, "_block") for name, agg in aggregates.items()}
    )
    merged_cols = {
        name: agg.merge(F.col(name), agg.over(agg.value, block_keys, time_col))
        for name, agg in aggregates.items()
    }
    # Without the explicit shuffle, Spark would keep an upstream partitioning by the key alone.
    return (
        blocks.repartition(*block_keys)
        .join(running_totals, block_keys)
        .withColumns(merged_cols)
        .drop("_block")
    )


def find_arrival_gaps(
    arrivals: DataFrame, keys: Sequence[str], min_gap_us: Column | int
) -> DataFrame:
    """Find each key's gaps of at least ``min_gap_us`` between consecutive ``arrival_us`` values, ties allowed.

    Returns the keys, ``last_us`` and ``next_us``, which is null for the gap after a key's last
    arrival. No such gap fits inside a bucket of that width, so only each bucket's min and max are shuffled.
    """
    buckets = arrivals.groupBy(
        *keys, floor_to(F.col("arrival_us"), min_gap_us).alias("_cell")
    ).agg(F.min("arrival_us").alias("first_us"), F.max("arrival_us").alias("last_us"))
    return (
        with_running_aggregates(buckets, keys, "last_us", next_us=min_after("first_us"))
        .filter(
            F.col("next_us").isNull()
            | (F.col("next_us") - F.col("last_us") >= min_gap_us)
        )
        .select(*keys, "last_us", "next_us")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's overlapping ``[start_us, end_us)`` intervals, summing the columns in ``sum_cols``.

    Intervals that are only adjacent are not merged. An interval that starts later must not end earlier,
    so that only the first and last merged intervals of an hour can overlap those of another hour.
    """
    hour_keys = [*keys, "_hour"]
    by_hour = intervals.withColumn("_hour", int_div("start_us", HOUR)).repartition(
        *hour_keys
    )
    hour_window = Window.partitionBy(*hour_keys).orderBy("start_us")
    is_interior = (
        F.lag("start_us").over(hour_window).isNotNull()
        & F.lead("start_us").over(hour_window).isNotNull()
    )
    hourly = _merge_intervals_within_groups(by_hour, hour_keys, sum_cols).withColumn(
        "_settled", F.when(is_interior, F.col("_hour"))
    )
    return _merge_intervals_within_groups(hourly, [*keys, "_settled"], sum_cols).drop(
        "_settled"
    )


def compute_coverage_depth(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count a key's active ``[start_us, end_us)`` intervals at each timestamp where that count changes.

    Returns the keys, ``at_us``, ``depth_before`` and ``depth``, which applies from ``at_us`` onward.
    Empty intervals are ignored.
    """
    boundary_events = F.array(
        F.struct(F.col("start_us").alias("at_us"), F.lit(1).alias("change")),
        F.struct(F.col("end_us").alias("at_us"), F.lit(-1).alias("change")),
    )
    changes = (
        intervals.filter(F.col("start_us") < F.col("end_us"))
        .select(*keys, F.inline(boundary_events))
        .groupBy(*keys, "at_us")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )
    return with_running_aggregates(
        changes, keys, "at_us", depth_before=sum_before("change")
    ).select(
        *keys,
        "at_us",
        "depth_before",
        (F.col("depth_before") + F.col("change")).alias("depth"),
    )


def find_gaps_and_overlaps(depths: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each maximal bounded ``gap`` or ``overlap`` interval in the result of ``compute_coverage_depth``."""

    def classify_depth(depth_col: str) -> Column:
        return (
            F.when(F.col(depth_col) == 0, "gap")
            .when(F.col(depth_col) > 1, "overlap")
            .otherwise("")
        )

    transitions = depths.filter(
        classify_depth("depth") != classify_depth("depth_before")
    )
    transitions = transitions.select(
        *keys, F.col("at_us").alias("start_us"), classify_depth("depth").alias("kind")
    )
    return (
        with_running_aggregates(
            transitions, keys, "start_us", end_us=min_after("start_us")
        )
        .filter("kind != '' AND end_us IS NOT NULL")
        .select(*keys, "start_us", "end_us", "kind")
    )


def _merge_intervals_within_groups(
    intervals: DataFrame, groups: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*groups).orderBy("start_us", "end_us")
    overlaps_previous = F.col("start_us") < F.lag("end_us").over(window)
    return (
        intervals.withColumn(
            "start_us",
            F.max(F.when(overlaps_previous, None).otherwise(F.col("start_us"))).over(
                window
            ),
        )
        .groupBy(*groups, "start_us")
        .agg(
            F.max("end_us").alias("end_us"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
