"""Evaluate each monitor run using the messages that arrived while it was active."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.clock import END_OF_TIME
from lullwatch.operators.joins import range_join
from lullwatch.operators.messages import is_idle
from lullwatch.operators.panes import (
    aggregate_panes,
    may_exceed_pane_capacity,
    tally_arrivals,
)
from lullwatch.operators.subscriptions import (
    SUBSCRIPTION_DELAY_KEYS,
    SUBSCRIPTION_KEYS,
    filter_monitors,
    with_configured_delay,
)
from lullwatch.operators.timeline import (
    compute_coverage_depth,
    min_after,
    find_arrival_gaps,
    with_running_aggregates,
    find_gaps_and_overlaps,
)
from lullwatch.session import materialize

STALL_DELAY_MULTIPLIER = 3


def get_run_intervals(job_runs: DataFrame) -> DataFrame:
    """Return each run with its ``start_us`` and ``end_us``.

    A run without a recorded stop ends when its subscription is next started, or is otherwise open-ended.
    """
    runs = job_runs.withColumn("start_us", F.unix_micros("started_ts"))
    starts = runs.select("subscription_id", "start_us").distinct()
    restarts = with_running_aggregates(
        starts, SUBSCRIPTION_KEYS, "start_us", restart_us=min_after("start_us")
    )
    return runs.join(restarts, ["subscription_id", "start_us"]).select(
        "run_id",
        "subscription_id",
        "end_state",
        "start_us",
        F.coalesce(F.unix_micros("stopped_ts"), "restart_us").alias("end_us"),
    )


def find_stalled_heartbeats(
    messages: DataFrame, job_runs: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Find intervals longer than ``STALL_DELAY_MULTIPLIER`` pane delays in which a running monitor received nothing.

    A stall starts at an arrival, because nothing seeds the heartbeat loop before the first one.
    Gaps are computed once per subscription and then joined to its runs, however many runs overlap.
    """
    threshold_us = STALL_DELAY_MULTIPLIER * F.col("delay_us")
    arrivals = messages.select(
        "subscription_id", F.unix_micros("arrival_ts").alias("arrival_us")
    )
    gaps = find_arrival_gaps(
        with_configured_delay(arrivals, subscriptions),
        SUBSCRIPTION_DELAY_KEYS,
        threshold_us,
    )
    stall_end = F.least("next_us", "end_us")
    return (
        range_join(
            materialize(gaps), get_run_intervals(job_runs), SUBSCRIPTION_KEYS, "last_us"
        )
        .filter(stall_end - F.col("last_us") > threshold_us)
        .select(
            "run_id",
            "subscription_id",
            F.col("last_us").alias("stall_start_us"),
            stall_end.alias("stall_end_us"),
            (~stall_end.eqNullSafe(F.col("end_us"))).alias("recovered"),
        )
    )


def summarize_job_run_panes(
    messages: DataFrame, job_runs: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Replay each run from empty state, counting fired panes, idle signals and messages left unfired when it stopped."""
    runs = materialize(
        with_configured_delay(get_run_intervals(job_runs), subscriptions)
    )
    with_arrival_us = messages.withColumn("arrival_us", F.unix_micros("arrival_ts"))
    arrivals = range_join(
        with_arrival_us, runs, SUBSCRIPTION_KEYS, "arrival_us", tally=tally_arrivals
    )
    panes = aggregate_panes(
        arrivals.select("run_id", "arrival_us", "delay_us", "message_count", "end_us"),
        ["run_id"],
        check_crowding=may_exceed_pane_capacity(
            with_configured_delay(messages, subscriptions), SUBSCRIPTION_KEYS
        ),
        # Evaluated here to avoid shuffling pane timestamps. An open-ended run fires every pane.
        fired=F.coalesce(
            F.bool_or(F.col("pane_close_us") <= F.col("end_us")), F.lit(True)
        ),
    )
    fired = F.col("fired")
    metrics = {
        "message_count": F.sum("message_count"),
        "fired_panes": F.count_if(fired),
        "idle_signals": F.count_if(fired & is_idle()),
        "unfired_messages": F.sum(F.when(~fired, F.col("message_count"))),
    }
    totals = panes.groupBy("run_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return runs.join(totals, "run_id", "left").select(
        "run_id",
        "subscription_id",
        "end_state",
        *(F.zeroifnull(name).alias(name) for name in metrics),
    )


def find_coverage_gaps(
    messages: DataFrame, job_runs: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Find intervals in which a monitor had zero or multiple active runs, and count the messages published in each.

    The timeline starts at the first run of any monitor. ``end_us`` is null for open-ended intervals.
    """
    first_start_us = job_runs.agg(F.unix_micros(F.min("started_ts"))).first()[0]
    runs = (
        get_run_intervals(job_runs)
        .select("subscription_id", "start_us", "end_us")
        .fillna({"end_us": END_OF_TIME})
    )
    monitor_ids = (
        job_runs.select(*SUBSCRIPTION_KEYS)
        .union(filter_monitors(subscriptions).select(*SUBSCRIPTION_KEYS))
        .distinct()
    )
    # A sentinel interval over the whole timeline bounds the first and last gaps. It is subtracted from the depth below.
    intervals = runs.union(
        monitor_ids.select(
            *SUBSCRIPTION_KEYS, F.lit(first_start_us).cast("long"), F.lit(END_OF_TIME)
        )
    )
    depths = compute_coverage_depth(materialize(intervals), SUBSCRIPTION_KEYS)
    depths = depths.withColumns(
        {name: F.col(name) - 1 for name in ("depth_before", "depth")}
    )
    gaps_and_overlaps = materialize(find_gaps_and_overlaps(depths, SUBSCRIPTION_KEYS))

    published = messages.select(
        "subscription_id", "message_id", F.unix_micros("publish_ts").alias("at_us")
    ).distinct()
    by_interval = range_join(
        published, gaps_and_overlaps, SUBSCRIPTION_KEYS, "at_us"
    ).groupBy("subscription_id", "start_us")
    counts = by_interval.agg(F.count_distinct("message_id").alias("published_messages"))
    return gaps_and_overlaps.join(
        counts, ["subscription_id", "start_us"], "left"
    ).withColumns(
        {
            "end_us": F.nullif("end_us", F.lit(END_OF_TIME)),
            "published_messages": F.zeroifnull("published_messages"),
        }
    )
