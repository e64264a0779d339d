"""Compute pane open times in parallel, even though each depends on the previous one.

The algorithm is a prefix scan over time blocks:

1. Split each key's arrivals into blocks of a few pane lengths. Reduce each block to the arrivals
   that could open its first pane, each paired with the resulting open time of its last pane.
   This leaves at most one pane's worth of rows, and usually far fewer.
2. Up-sweep: merge a few summaries at a time in the same way, level by level, until little data
   remains per key. Larger inputs use more levels.
3. Down-sweep: propagate the pane that is open at the start of each block to the level below.

Even for a hot key, a group therefore contains only the distinct arrival times of a few pane lengths,
and its task processes it in batches. Multiple delays over the same arrivals share the blocks
of the longest delay, so the arrivals are shuffled and sorted only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.clock import END_OF_TIME, floor_to
from lullwatch.operators import pane_kernel
from lullwatch.operators.pane_kernel import PaneRule
from lullwatch.session import input_bytes, get_shuffle_partitions

# Widths are measured in pane lengths. They are built from primes so that block boundaries do not
# keep aligning with bursts from producers that run on the hour.
SINGLE_LEVEL_WIDTH = 31
FAN_IN = 7
# More than a year even at the shortest delay.
MAX_WIDTH = FAN_IN**9
# A larger width unit would overflow for the widest blocks.
MAX_UNIT_US = END_OF_TIME // MAX_WIDTH
TOP_LEVEL_BYTES = 64 << 20

# Pickle the kernel by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(pane_kernel)


def find_anchors(
    arrivals: DataFrame,
    keys: Sequence[str],
    rule: PaneRule = PaneRule(),
    longest_unit_us: int = MAX_UNIT_US,
    delays_us: Sequence[int] = (),
) -> DataFrame:
    """Annotate each arrival with its anchor: the latest preceding arrival of the same key that opened a pane.

    ``arrivals`` must have non-null ``keys``, the ``rule.axes()`` columns and a ``delay_us`` that is
    constant per key. The result adds ``rule.axes("anchor_")``, the anchor's position, and
    ``anchor_number``, its pane number, which is 0 before the first pane.

    Rows that already summarize several arrivals must provide ``rule.exit_columns()``.
    ``longest_unit_us`` caps the pane length used to size blocks and never affects the result.

    When ``delays_us`` is given, each arrival is returned once per delay, with ``delay_us`` set to that delay.
    """
    unit_us = F.least(
        F.lit(max(delays_us)).cast("long") if delays_us else "delay_us",
        F.lit(longest_unit_us),
    )
    levels = [
        floor_to(F.col("arrival_us"), unit_us * width)
        for width in block_widths(input_bytes(arrivals))
    ]
    return _scan_levels(arrivals, keys, rule, levels, delays_us).drop(
        "_block", *rule.exit_columns()
    )


def repeat_for_delays(rows: DataFrame, delays_us: Sequence[int]) -> DataFrame:
    """Replicate each row once per value in ``delays_us``, setting ``delay_us`` to that value."""
    # Spark would constant-fold a plain literal into one pass of the scan, which would prevent shuffle reuse.
    replicated = rows.withColumn(
        "delay_us", F.explode(F.lit(list(delays_us)).cast("array<long>"))
    )
    return replicated.withMetadata("delay_us", {"longest": max(delays_us)})


def within_anchor_delay() -> Column:
    """Return whether a row from ``find_anchors`` has an anchor and arrives less than ``delay_us`` after it."""
    return (F.col("anchor_number") > 0) & (
        F.col("arrival_us") < F.col("anchor_arrival_us") + F.col("delay_us")
    )


def block_widths(size: int) -> list[int]:
    """Return the block width for each level, chosen to reduce ``size`` bytes of input to fit in one task.

    Small inputs benefit from fewer stages, and large inputs from narrow blocks that keep tasks short.
    """
    if size <= TOP_LEVEL_BYTES * SINGLE_LEVEL_WIDTH:
        return [SINGLE_LEVEL_WIDTH]
    widths = [FAN_IN]
    while size > TOP_LEVEL_BYTES * widths[-1] and widths[-1] < MAX_WIDTH:
        widths.append(widths[-1] * FAN_IN)
    return widths


def summarize_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    rule: PaneRule,
    delays_us: Sequence[int] = (),
) -> DataFrame:
    """Summarize rows by key and ``_block``, using their own ``delay_us`` or each of ``delays_us``."""
    return _apply_block_kernel(
        blocks,
        keys,
        rule,
        pane_kernel.condense,
        [*rule.exit_columns(), "_leads"],
        delays_us,
    )


def resolve_anchors(
    summaries: DataFrame, keys: Sequence[str], rule: PaneRule
) -> DataFrame:
    """Scan each key's summaries sequentially from its first pane, adding each row's preceding anchor."""
    initial_state = dict.fromkeys(
        ["_block", *rule.anchor_columns()], F.lit(0).cast("long")
    )
    return _apply_block_kernel(
        summaries.withColumns(initial_state), keys, rule, pane_kernel.walk
    )


def _scan_levels(
    rows: DataFrame,
    keys: Sequence[str],
    rule: PaneRule,
    levels: Sequence[Column],
    delays_us: Sequence[int] = (),
) -> DataFrame:
    """Run the scan recursively. ``levels`` holds the block start expression for this level and each one above."""
    if not levels:
        return resolve_anchors(rows, keys, rule)
    groups = [*keys, "_block"]
    timeline_keys = [*keys, "delay_us"] if delays_us else keys
    # Both passes and the join require this partitioning, so Spark shuffles the rows only once.
    blocks = _repartition_by_group(
        rows.withColumn("_block", levels[0]), groups, delays_us
    )
    first_rows = _scan_levels(
        summarize_blocks(blocks, keys, rule, delays_us), timeline_keys, rule, levels[1:]
    ).filter("_leads = 1")
    initial_anchors = first_rows.select(
        *timeline_keys, levels[0].alias("_block"), *rule.anchor_columns()
    )
    if delays_us:
        initial_anchors = _pivot_anchors_by_delay(
            initial_anchors, groups, rule, delays_us
        )
    blocks_with_anchors = blocks.join(initial_anchors, groups, "left")
    return _apply_block_kernel(
        blocks_with_anchors,
        keys,
        rule,
        pane_kernel.walk,
        rule.anchor_columns(),
        delays_us,
    )


def _repartition_by_group(
    rows: DataFrame, groups: Sequence[str], delays_us: Sequence[int]
) -> DataFrame:
    """Repartition by ``groups``, using a fixed partition count when ``delays_us`` is given.

    AQE coalesces partitions by byte size, which would overload tasks that replicate their rows per delay.
    """
    return (
        rows.repartition(get_shuffle_partitions(rows.sparkSession), *groups)
        if delays_us
        else rows.repartition(*groups)
    )


def _pivot_anchors_by_delay(
    anchors: DataFrame, groups: Sequence[str], rule: PaneRule, delays_us: Sequence[int]
) -> DataFrame:
    """Pivot the anchors of all delays into one row per group, so joining them does not duplicate arrivals."""
    columns = [
        F.max(F.when(F.col("delay_us") == delay, F.col(name))).alias(alias)
        for delay in delays_us
        for name, alias in rule.anchor_columns_at(delay).items()
    ]
    # Shuffle before pivoting, while the rows are still narrow.
    return (
        _repartition_by_group(anchors, groups, delays_us).groupBy(*groups).agg(*columns)
    )


def _apply_block_kernel(
    blocks: DataFrame,
    keys: Sequence[str],
    rule: PaneRule,
    kernel: Callable,
    added_columns: Sequence[str] = (),
    delays_us: Sequence[int] = (),
) -> DataFrame:
    groups = [*keys, "_block"]
    pivoted_columns = [
        alias for delay in delays_us for alias in rule.anchor_columns_at(delay).values()
    ]
    dtypes = {
        name: dtype for name, dtype in blocks.dtypes if name not in pivoted_columns
    } | dict.fromkeys(added_columns, "bigint")
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in dtypes.items())
    sorted_blocks = _repartition_by_group(
        blocks, groups, delays_us
    ).sortWithinPartitions(*groups, *rule.axes())
    return sorted_blocks.mapInArrow(
        partial(kernel, groups=groups, rule=rule, delays_us=delays_us), schema
    )
