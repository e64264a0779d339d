"""Cut a recorded log into panes.

A pane opens at the earliest arrival outside all earlier panes and covers ``[open, open + delay)``.
Unlike a tumbling window it is not aligned to the clock, and unlike a session it is not extended by
later arrivals. Each combination of ``keys``, which must not be null, has panes of its own; with no
keys the whole log is one stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.clock import MILLISECOND, duration_us, int_div
from lullwatch.operators import crowded_panes
from lullwatch.operators.joins import explode_range, salted_join_by_weight
from lullwatch.operators.pane_kernel import PaneRule
from lullwatch.operators.pane_scan import (
    find_anchors,
    repeat_for_delays,
    within_anchor_delay,
)
from lullwatch.operators.timeline import max_before, with_running_aggregates, sum_before
from lullwatch.session import materialize

DEFAULT_DELAY_SECONDS = 5
PANE_COLUMNS = ("pane_number", "pane_open_us", "pane_close_us")


def tally_arrivals(
    messages: DataFrame, keys: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """One row per key and ``arrival_us``, with ``message_count`` and the aggregates ``measures``.

    Panes are cut on these tallies, so neither payloads nor piles of copies enter the pane scan.
    """
    return messages.groupBy(*keys, F.unix_micros("arrival_ts").alias("arrival_us")).agg(
        F.count("*").alias("message_count"), *_alias_columns(measures)
    )


def with_delay(rows: DataFrame, delay_seconds: int, *other_delays: int) -> DataFrame:
    """Give all rows the same ``delay_us``, or repeat them for several. Less than a second is refused."""
    return repeat_for_delays(rows, _normalize_delays_us([delay_seconds, *other_delays]))


def may_exceed_pane_capacity(messages: DataFrame, keys: Sequence[str] = ()) -> bool:
    """Whether messages, which carry their key's ``delay_us``, are enough to crowd a pane if no two tie.

    This shuffles only counts, whereas the exact check in ``cut_panes`` computes its arrivals a second time.
    """
    return crowded_panes.has_hot_keys(
        messages.withColumn("arrival_us", F.unix_micros("arrival_ts")), keys
    )


def aggregate_panes(
    arrivals: DataFrame,
    keys: Sequence[str] = (),
    *,
    delays: Sequence[int] = (),
    check_crowding: bool = True,
    **measures: Column,
) -> DataFrame:
    """Group tallied arrivals, which carry their key's ``delay_us``, into panes.

    Returns the keys, ``PANE_COLUMNS``, ``message_count`` and the aggregates ``measures``.

    With ``delays``, in seconds, the arrivals carry the longest of them. They are cut once for each, and
    the result has ``delay_us`` as one more key. Pass what ``may_crowd`` found as ``check_crowding``.
    """
    timeline = crowded_panes.timeline_keys(keys)
    opens = ~within_anchor_delay()
    opening = F.when(opens, F.col("arrival_us")).otherwise(F.col("anchor_arrival_us"))
    pane = (
        F.col("anchor_number") + opens.cast("long"),
        opening,
        opening + F.col("delay_us"),
    )
    # A pane's times are not grouped by, so that they stay out of the shuffle where nothing uses them.
    totals = {
        "pane_open_us": F.min("pane_open_us"),
        "message_count": F.sum("message_count"),
        **measures,
    }
    return (
        crowded_panes.find_anchors(
            arrivals, keys, _normalize_delays_us(delays), check_crowding
        )
        .withColumns(dict(zip(PANE_COLUMNS, pane)))
        .groupBy(*timeline, "pane_number")
        .agg(*_alias_columns(totals))
        .withColumn("pane_close_us", F.col("pane_open_us") + F.col("delay_us"))
        .select(
            *(timeline if delays else keys), *PANE_COLUMNS, "message_count", *measures
        )
    )


def count_per_pane(
    messages: DataFrame,
    keys: Sequence[str] = (),
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """One row per pane, the last included, with the number of messages in it."""
    return aggregate_panes(
        with_delay(tally_arrivals(messages, keys), delay_seconds), keys
    )


def assign_panes(
    messages: DataFrame,
    keys: Sequence[str] = (),
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Add ``PANE_COLUMNS`` to every message."""
    panes = materialize(count_per_pane(messages, keys, delay_seconds))
    return join_panes(with_delay(messages, delay_seconds), panes, keys).select(
        *messages.columns, *PANE_COLUMNS
    )


def join_panes(
    messages: DataFrame, panes: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join messages, which carry their key's ``delay_us``, to the panes they fall in.

    Both sides meet on a grid one pane wide, in which a cell touches two panes at most. Cells are
    split further by the ``message_count`` of their panes. ``panes`` is read twice, so store it first.
    """
    arrival = F.unix_micros("arrival_ts")
    opening = F.col("pane_open_us")
    close = F.col("pane_close_us")
    cells = F.sequence(
        int_div(opening, close - opening), int_div(close - 1, close - opening)
    )
    candidates = salted_join_by_weight(
        messages.withColumn("_cell", int_div(arrival, F.col("delay_us"))),
        panes.withColumn("_cell", F.explode(cells)),
        on=[*keys, "_cell"],
        weight="message_count",
    )
    return candidates.filter((opening <= arrival) & (arrival < close)).drop("_cell")


def feedback_panes(
    messages: DataFrame,
    keys: Sequence[str],
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    echo_millis: int = 200,
) -> DataFrame:
    """The panes that hold ``messages`` when every pane sends a heartbeat to the next one.

    A heartbeat arrives ``echo_millis`` after its pane's close, so through a silence panes follow
    each other at a fixed period. Those are counted by arithmetic, as ``idle_panes_before``, and
    never generated. ``message_count`` includes the heartbeat, which only a key's first pane lacks.
    """
    delay = duration_us(delay_seconds, "delay_seconds")
    echo = echo_millis * MILLISECOND
    if not 0 < echo < delay:
        raise ValueError(
            f"echo_millis must be positive and shorter than the delay, got {echo_millis}"
        )
    arrivals = with_delay(tally_arrivals(messages, keys), delay_seconds)

    is_first = F.col("anchor_number") == 0
    elapsed = F.col("arrival_us") - F.col("anchor_arrival_us")
    phase = elapsed % (delay + echo)
    opens = is_first | (phase >= delay)
    skipped = F.when(is_first, 0).otherwise(int_div(elapsed, delay + echo))
    panes = (
        find_anchors(arrivals, keys, PaneRule(echo_us=echo))
        .groupBy(
            *keys,
            (F.col("anchor_number") + skipped + opens.cast("long")).alias(
                "pane_number"
            ),
            (F.col("arrival_us") - F.when(opens, 0).otherwise(phase)).alias(
                "pane_open_us"
            ),
        )
        .agg(F.sum("message_count").alias("message_count"))
    )
    number = F.col("pane_number")
    return with_running_aggregates(
        materialize(panes), keys, "pane_open_us", previous=max_before(number)
    ).select(
        *keys,
        "pane_number",
        "pane_open_us",
        (F.col("message_count") + (number > 1).cast("long")).alias("message_count"),
        (number - F.zeroifnull("previous") - 1).alias("idle_panes_before"),
    )


def count_or_time_panes(
    messages: DataFrame,
    keys: Sequence[str],
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    max_messages: int = 10,
) -> DataFrame:
    """Panes that fire with their ``max_messages``-th message or after the delay, whichever is first.

    Messages of the same instant can be split between panes. ``fired_by`` is ``count`` or ``time``.
    """
    if max_messages < 1:
        raise ValueError(f"max_messages must be at least 1, got {max_messages}")
    ranked = with_running_aggregates(
        tally_arrivals(messages, keys),
        keys,
        "arrival_us",
        first_rank=sum_before("message_count"),
    )
    entries = with_delay(
        _explode_candidate_offsets(ranked, max_messages), delay_seconds
    )
    instants = find_anchors(entries, keys, PaneRule(max_messages=max_messages)).filter(
        "rank = first_rank"
    )
    panes = (
        _allocate_to_panes(instants, keys, max_messages)
        .groupBy(*keys, "pane_number")
        .agg(
            F.min("arrival_us").alias("pane_open_us"),
            F.max("arrival_us").alias("last_us"),
            F.sum("share").alias("message_count"),
        )
    )
    full = F.col("message_count") == max_messages
    close = F.col("pane_open_us") + duration_us(delay_seconds, "delay_seconds")
    return panes.select(
        *keys,
        "pane_number",
        "pane_open_us",
        F.when(full, F.col("last_us")).otherwise(close).alias("fired_us"),
        "message_count",
        F.when(full, "count").otherwise("time").alias("fired_by"),
    )


def _explode_candidate_offsets(instants: DataFrame, capacity: int) -> DataFrame:
    """One row for each of an instant's first messages, as only those can open its first pane."""
    count = F.col("message_count")
    offset = F.col("_offset")
    rank = F.col("first_rank") + offset
    further_panes = int_div(count - 1 - offset, capacity)
    way_out = (F.col("arrival_us"), rank + further_panes * capacity, further_panes)
    return (
        instants.withColumn(
            "_offset",
            F.explode(F.sequence(F.lit(0), F.least(count, F.lit(capacity)) - 1)),
        )
        .withColumns(
            {
                "rank": rank,
                **dict(zip(PaneRule(max_messages=capacity).exit_columns(), way_out)),
            }
        )
        .drop("_offset")
    )


def _allocate_to_panes(
    instants: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    """Let each instant top up the open pane and then fill new ones, giving each pane its ``share``."""
    taken = F.when(
        within_anchor_delay(), F.col("rank") - F.col("anchor_rank")
    ).otherwise(capacity)
    filled = taken + F.col("message_count")
    shares = explode_range(
        instants,
        int_div(taken, capacity),
        int_div(filled - 1, capacity),
        "_ahead",
        [*keys, "arrival_us"],
    )
    start = F.col("_ahead") * capacity
    return shares.withColumns(
        {
            "pane_number": F.col("anchor_number") + F.col("_ahead"),
            "share": F.least(filled, start + capacity) - F.greatest(taken, start),
        }
    )


def _normalize_delays_us(delays: Sequence[int]) -> list[int]:
    return sorted({duration_us(seconds, "delay_seconds") for seconds in delays})


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
