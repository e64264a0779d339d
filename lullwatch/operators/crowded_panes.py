"""Bound the pane scan's memory use for hot keys, which have too many arrival times in a single pane.

The scan buffers one pane's arrival times, since any of them might open a pane. For a hot key,
nearly all candidates are pruned beforehand:

1. Each pane-length interval is split into ``STRIPES`` cells, and cells at the same offset form a stripe.
   With dense arrivals, each pane opens just over one delay after the previous one, so a chain of pane
   openings stays in its stripe. When it does leave, it continues at the first arrival of some cell.
2. Each stripe independently computes where the chain from each of its cells' first arrivals exits
   the stripe. Traversing only those rows identifies the one cell per pane that contains an opening.
3. Arrivals in each remaining cell are collapsed to one timestamp, which preserves their pane assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.clock import END_OF_TIME, floor_to, int_div
from lullwatch.operators import pane_scan
from lullwatch.operators.joins import lookup_join
from lullwatch.operators.pane_kernel import PaneRule
from lullwatch.session import materialize, input_bytes

# Timestamps have microsecond precision, so a pane of five seconds or less never exceeds this limit.
MAX_PANE_TIMES = 5_000_000
# Smaller inputs cannot exceed the pane limit by much, so they skip the extra pass that detects hot keys.
CHECK_FROM_BYTES = 128 << 20
STRIPES = 1000


def find_anchors(
    arrivals: DataFrame,
    keys: Sequence[str],
    delays_us: Sequence[int] = (),
    check_crowding: bool = True,
) -> DataFrame:
    """Run ``pane_scan.find_anchors`` with hot key handling, for panes of any size that close only on their delay."""
    timeline = timeline_keys(keys)
    if not (check_crowding and has_hot_keys(arrivals, keys)):
        return pane_scan.find_anchors(arrivals, keys, delays_us=delays_us)

    arrivals = materialize(arrivals)
    hot_keys = materialize(_crowded(arrivals, timeline))
    regular_anchors = pane_scan.find_anchors(
        lookup_join(arrivals, hot_keys, timeline, "left_anti"),
        keys,
        delays_us=delays_us,
    )
    hot_arrivals = lookup_join(arrivals, hot_keys, timeline)
    if delays_us:
        # Stripes depend on the delay, so hot keys cannot share blocks across delays.
        return regular_anchors.unionByName(
            find_anchors(pane_scan.repeat_for_delays(hot_arrivals, delays_us), timeline)
        )
    hot_anchors = pane_scan.find_anchors(
        _coarsen_arrivals(hot_arrivals, keys), keys, longest_unit_us=MAX_PANE_TIMES
    )
    return regular_anchors.unionByName(
        hot_anchors.withColumn("arrival_us", F.col("_exact_us")).drop("_exact_us")
    )


def timeline_keys(keys: Sequence[str]) -> list[str]:
    """Return ``keys`` with ``delay_us`` appended unless it is already present."""
    return list(dict.fromkeys([*keys, "delay_us"]))


def has_hot_keys(arrivals: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows in a single pane-length interval."""
    max_delay_us = arrivals.schema["delay_us"].metadata.get("longest", END_OF_TIME)
    should_check = (
        max_delay_us > MAX_PANE_TIMES and input_bytes(arrivals) >= CHECK_FROM_BYTES
    )
    return should_check and not _crowded(arrivals, timeline_keys(keys)).isEmpty()


def _crowded(arrivals: DataFrame, timeline: Sequence[str]) -> DataFrame:
    """Return the timeline keys with more than ``MAX_PANE_TIMES`` arrival times in any pane-length interval."""
    slot_counts = (
        arrivals.filter(F.col("delay_us") > MAX_PANE_TIMES)
        .groupBy(*timeline, _slot())
        .count()
    )
    return (
        slot_counts.filter(F.col("count") > MAX_PANE_TIMES).select(*timeline).distinct()
    )


def _coarsen_arrivals(arrivals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse each cell without a pane opening to its first arrival time. ``_exact_us`` keeps the original times."""
    arrival_us = F.col("arrival_us")
    anchor_us = F.col("anchor_arrival_us")
    binned_arrivals = arrivals.withColumns(
        {"_slot": _slot(), "_block": _stripe(arrival_us)}
    )
    block_summaries = pane_scan.summarize_blocks(
        binned_arrivals, keys, PaneRule(within_stripe=True)
    )
    is_on_chain = (anchor_us >= arrival_us) & (
        _stripe(anchor_us) == _stripe(arrival_us)
    )
    cells_without_opening = (
        pane_scan.resolve_anchors(block_summaries, keys, PaneRule())
        .filter(pane_scan.within_anchor_delay() & ~is_on_chain)
        .select(
            *keys,
            "_slot",
            _stripe(arrival_us).alias("_block"),
            arrival_us.alias("_first_us"),
        )
    )
    return (
        binned_arrivals.join(cells_without_opening, [*keys, "_slot", "_block"], "left")
        .withColumns(
            {"_exact_us": arrival_us, "arrival_us": F.coalesce("_first_us", arrival_us)}
        )
        .drop("_slot", "_block", "_first_us")
    )


def _slot() -> Column:
    return floor_to(F.col("arrival_us"), F.col("delay_us"))


def _stripe(time_us: Column) -> Column:
    return int_div(F.pmod(time_us, "delay_us") * STRIPES, F.col("delay_us"))
