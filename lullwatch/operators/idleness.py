"""Evaluate the idle rule on a recorded log: idle episodes, misclassifications, costs and export batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.clock import SECOND, int_div
from lullwatch.functions.payloads import is_exact_heartbeat
from lullwatch.operators.joins import lookup_join
from lullwatch.operators.messages import filter_idle_panes, is_idle, real_messages
from lullwatch.operators.panes import (
    aggregate_panes,
    join_panes,
    may_exceed_pane_capacity,
    tally_arrivals,
    with_delay,
)
from lullwatch.operators.subscriptions import (
    SUBSCRIPTION_DELAY_KEYS,
    SUBSCRIPTION_KEYS,
    build_subscription_panes,
    with_configured_delay,
)
from lullwatch.operators.timeline import (
    max_before,
    merge_intervals,
    min_after,
    with_running_aggregates,
    sum_before,
)
from lullwatch.session import materialize

CANDIDATE_DELAYS = (1, 2, 5, 10, 30, 60, 300)


def idle_episodes(panes: DataFrame) -> DataFrame:
    """Merge idle panes into episodes when each opens less than one delay after the previous one closes."""
    delay = F.col("pane_close_us") - F.col("pane_open_us")
    # No other pane fits in a gap shorter than one delay, so idle panes separated by such a gap are consecutive.
    padded_intervals = filter_idle_panes(panes).select(
        "subscription_id",
        delay.alias("delay_us"),
        F.col("pane_open_us").alias("start_us"),
        (F.col("pane_close_us") + delay).alias("end_us"),
        F.lit(1).alias("idle_panes"),
    )
    return merge_intervals(
        padded_intervals, SUBSCRIPTION_DELAY_KEYS, ["idle_panes"]
    ).select(
        "subscription_id",
        "start_us",
        (F.col("end_us") - F.col("delay_us")).alias("end_us"),
        "idle_panes",
    )


def idle_signal_audit(panes: DataFrame) -> DataFrame:
    """Compute the idle signal's confusion matrix per subscription, treating heartbeat-only panes as truly idle."""
    is_heartbeat_only = F.col("heartbeat_count") == F.col("message_count")
    return panes.groupBy("subscription_id").agg(
        F.count("*").alias("pane_count"),
        F.count_if(is_idle() & is_heartbeat_only).alias("true_idle"),
        F.count_if(is_idle() & ~is_heartbeat_only).alias("false_idle"),
        F.count_if(~is_idle() & is_heartbeat_only).alias("missed_idle"),
        F.count_if(~is_idle() & ~is_heartbeat_only).alias("busy"),
    )


def sweep_delays(
    messages: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Compute pane count, idle pane count, maximum pane size and mean wait per subscription and candidate delay.

    All candidates share one pane scan, so each arrival is shuffled once regardless of the number of delays.
    """
    arrivals = with_delay(tally_arrivals(messages, SUBSCRIPTION_KEYS), max(delays))
    may_have_hot_keys = may_exceed_pane_capacity(
        with_delay(messages, max(delays)), SUBSCRIPTION_KEYS
    )
    wait_us = (F.col("pane_close_us") - F.col("arrival_us")).cast("double")
    total_wait_us = F.sum(wait_us * F.col("message_count"))
    return (
        aggregate_panes(
            arrivals,
            SUBSCRIPTION_KEYS,
            delays=delays,
            check_crowding=may_have_hot_keys,
            waited=total_wait_us,
        )
        .groupBy(
            "subscription_id",
            int_div("delay_us", SECOND).cast("int").alias("delay_seconds"),
        )
        .agg(
            F.count("*").alias("pane_count"),
            F.count_if(is_idle()).alias("idle_panes"),
            F.max("message_count").alias("largest_pane"),
            (F.sum("waited") / F.sum("message_count") / SECOND).alias(
                "mean_wait_seconds"
            ),
        )
    )


def heartbeat_round_trips(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the first exact heartbeat within one delay of each pane's close, with its round-trip time.

    Any arrival in that interval belongs to the next pane, so only each pane's first heartbeat is
    kept and no range join is needed.
    """
    heartbeat_id = F.when(is_exact_heartbeat(F.col("payload")), F.col("message_id"))
    tagged = messages.select(
        "subscription_id", "arrival_ts", heartbeat_id.alias("heartbeat_id")
    )
    arrivals = tally_arrivals(
        with_configured_delay(tagged, subscriptions),
        SUBSCRIPTION_DELAY_KEYS,
        heartbeat_id=F.min("heartbeat_id"),
    )
    heartbeat_us = F.when(F.col("heartbeat_id").isNotNull(), F.col("arrival_us"))
    panes = aggregate_panes(
        arrivals,
        SUBSCRIPTION_KEYS,
        heartbeat_us=F.min(heartbeat_us),
        heartbeat_id=F.min_by("heartbeat_id", heartbeat_us),
    )
    first_heartbeat = F.when(
        F.col("heartbeat_us").isNotNull(), F.struct("heartbeat_us", "heartbeat_id")
    )
    round_trip_us = F.col("echo.heartbeat_us") - F.col("pane_close_us")
    is_within_delay = round_trip_us < F.col("pane_close_us") - F.col("pane_open_us")
    return with_running_aggregates(
        panes, SUBSCRIPTION_KEYS, "pane_open_us", echo=min_after(first_heartbeat)
    ).select(
        "subscription_id",
        "pane_close_us",
        F.when(is_within_delay, F.col("echo.heartbeat_id")).alias("echo_message_id"),
        F.when(is_within_delay, round_trip_us).alias("round_trip_micros"),
    )


def assign_exports(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Assign each real message to an export batch.

    When an idle pane closes, it exports the messages accumulated since the previous export. ``batch_number``
    counts only non-empty exports, and ``exported_us`` is null for the batch that is still pending.
    """
    schedule = materialize(
        _export_schedule(materialize(build_subscription_panes(messages, subscriptions)))
    )
    messages_to_export = with_configured_delay(real_messages(messages), subscriptions)
    return join_panes(messages_to_export, schedule, SUBSCRIPTION_KEYS).select(
        *messages.columns, "batch_number", "exported_us"
    )


def offset_batch_numbers(
    new_batches: DataFrame, exported_batches: DataFrame
) -> DataFrame:
    """Offset each subscription's ``batch_number`` in ``new_batches`` to start right after its maximum in ``exported_batches``."""
    first_new = new_batches.groupBy(*SUBSCRIPTION_KEYS).agg(
        F.min("batch_number").alias("first")
    )
    last_exported = exported_batches.groupBy(*SUBSCRIPTION_KEYS).agg(
        F.max("batch_number").alias("last")
    )
    offsets = first_new.join(last_exported, SUBSCRIPTION_KEYS).select(
        *SUBSCRIPTION_KEYS, (F.col("last") + 1 - F.col("first")).alias("shift")
    )
    with_offsets = lookup_join(
        new_batches,
        materialize(offsets.filter("shift != 0")),
        SUBSCRIPTION_KEYS,
        "left",
    )
    return with_offsets.withColumn(
        "batch_number", F.col("batch_number") + F.zeroifnull("shift")
    ).drop("shift")


def _export_schedule(panes: DataFrame) -> DataFrame:
    """Return the panes that contain real messages, with their ``batch_number`` and ``exported_us``."""
    has_real = F.col("message_count") > F.col("heartbeat_count")
    idle_close_us = F.when(is_idle(), F.col("pane_close_us"))
    with_export_times = with_running_aggregates(
        panes,
        SUBSCRIPTION_KEYS,
        "pane_open_us",
        last_filled=max_before(F.when(has_real, F.col("pane_close_us"))),
        last_export=max_before(idle_close_us),
        next_export=min_after(idle_close_us),
    )
    panes_to_export = materialize(with_export_times.filter(has_real))
    starts_batch = F.when(
        F.col("last_filled").isNull() | (F.col("last_export") >= F.col("last_filled")),
        1,
    )
    return with_running_aggregates(
        panes_to_export,
        SUBSCRIPTION_KEYS,
        "pane_open_us",
        earlier_batches=sum_before(starts_batch),
    ).select(
        *panes.columns,
        (F.col("earlier_batches") + F.zeroifnull(starts_batch)).alias("batch_number"),
        F.coalesce(idle_close_us, "next_export").alias("exported_us"),
    )
