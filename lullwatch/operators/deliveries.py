"""Broker delivery metrics: redeliveries, missing deliveries, late data and backlog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.clock import SECOND
from lullwatch.operators.joins import lookup_join
from lullwatch.operators.panes import tally_arrivals
from lullwatch.operators.subscriptions import (
    SUBSCRIPTION_KEYS,
    filter_subscriptions_in_use,
)
from lullwatch.operators.timeline import (
    compute_coverage_depth,
    max_before,
    with_running_aggregates,
)
from lullwatch.session import materialize

MESSAGE_KEY = ["subscription_id", "message_id"]
ALLOWED_LATENESS_SECONDS = (0, 5, 60, 600, 3600)


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Count rows, distinct deliveries and distinct messages per subscription, with redelivery statistics."""
    deliveries = messages.groupBy(
        *MESSAGE_KEY, F.unix_micros("arrival_ts").alias("arrival_us")
    ).count()
    per_message = deliveries.groupBy(*MESSAGE_KEY).agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("deliveries"),
        (F.max("arrival_us") - F.min("arrival_us")).alias("spread"),
    )
    return per_message.groupBy("subscription_id").agg(
        F.sum("rows").alias("row_count"),
        F.sum("deliveries").alias("delivery_count"),
        F.count("*").alias("message_count"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered_messages"),
        F.max("deliveries").alias("max_deliveries"),
        F.max("spread").alias("max_spread_micros"),
    )


def missing_deliveries(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per subscription and message that only other subscribers to the same topic received.

    Recipient counts identify partially delivered messages, and only those are checked per subscriber.
    """
    subscribers = filter_subscriptions_in_use(messages, subscriptions).select(
        "subscription_id", "topic_id"
    )
    shared_topics = (
        subscribers.groupBy("topic_id")
        .agg(F.count("*").alias("readers"))
        .filter("readers > 1")
    )
    shared_topic_subscribers = materialize(
        lookup_join(subscribers, shared_topics, ["topic_id"])
    )
    first_deliveries = (
        lookup_join(
            messages.select(*MESSAGE_KEY, "arrival_ts"),
            shared_topic_subscribers,
            SUBSCRIPTION_KEYS,
        )
        .groupBy(*MESSAGE_KEY, "topic_id", "readers")
        .agg(F.min(F.unix_micros("arrival_ts")).alias("arrival_us"))
    )
    partially_delivered = (
        first_deliveries.groupBy("topic_id", "readers", "message_id")
        .agg(
            F.count("*").alias("received_by"),
            F.min("arrival_us").alias("first_arrival_us"),
        )
        .filter(F.col("received_by") < F.col("readers"))
    )
    return (
        lookup_join(
            partially_delivered, shared_topic_subscribers.drop("readers"), ["topic_id"]
        )
        .join(first_deliveries, MESSAGE_KEY, "left_anti")
        .select(*MESSAGE_KEY, "topic_id", "received_by", "first_arrival_us")
    )


def backlog_peaks(messages: DataFrame) -> DataFrame:
    """Return each subscription's peak backlog size, the time of that peak and the total time with a backlog.

    A message is in the backlog from its publish time until its first arrival.
    """
    wait_intervals = messages.groupBy(*MESSAGE_KEY).agg(
        F.unix_micros(F.min_by("publish_ts", "arrival_ts")).alias("start_us"),
        F.unix_micros(F.min("arrival_ts")).alias("end_us"),
    )
    # Backlog duration is the sum of end times minus the sum of start times. Use decimal because the sums overflow a bigint.
    event_us = F.col("at_us").cast("decimal(20)")
    signed_boundary_us = F.when(F.col("depth") == 0, event_us).when(
        F.col("depth_before") == 0, -event_us
    )
    peaks = (
        compute_coverage_depth(wait_intervals, SUBSCRIPTION_KEYS)
        .groupBy("subscription_id")
        .agg(
            F.max("depth").alias("peak_backlog"),
            F.max_by("at_us", F.struct("depth", -F.col("at_us"))).alias("peak_us"),
            F.sum(signed_boundary_us).cast("long").alias("backlog_micros"),
        )
    )
    all_subscriptions = messages.select("subscription_id").distinct()
    return all_subscriptions.join(peaks, SUBSCRIPTION_KEYS, "left").fillna(
        {"peak_backlog": 0, "backlog_micros": 0}
    )


def lateness_profile(
    messages: DataFrame,
    allowed_lateness_seconds: Sequence[int] = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Count the rows that a watermark on ``publish_ts`` would drop, per subscription and allowed lateness.

    A row's lateness is how far its publish time lags the maximum publish time of earlier arrivals.
    Most arrival times have no late rows, so only those that do are joined back to the messages.
    """
    published_us = F.unix_micros("publish_ts")
    watermark = F.col("watermark_us")
    arrivals = tally_arrivals(
        messages,
        SUBSCRIPTION_KEYS,
        oldest_us=F.min(published_us),
        newest_us=F.max(published_us),
    )
    watermarks = with_running_aggregates(
        arrivals, SUBSCRIPTION_KEYS, "arrival_us", watermark_us=max_before("newest_us")
    )
    late_arrivals = watermarks.filter(F.col("oldest_us") < watermark).select(
        "subscription_id", "arrival_us", watermark
    )
    message_times = messages.select(
        "subscription_id", "publish_ts", F.unix_micros("arrival_ts").alias("arrival_us")
    )
    late_row_counts = F.array(
        *(
            F.count_if(watermark - published_us > seconds * SECOND)
            for seconds in allowed_lateness_seconds
        )
    )
    lateness_stats = (
        lookup_join(
            message_times, materialize(late_arrivals), ["subscription_id", "arrival_us"]
        )
        .groupBy("subscription_id")
        .agg(late_row_counts.alias("late_rows"))
    )
    dropped_count = F.zeroifnull(F.col("late_rows")[F.col("position")])
    return (
        messages.groupBy("subscription_id")
        .count()
        .join(lateness_stats, SUBSCRIPTION_KEYS, "left")
        .select(
            "*",
            F.posexplode(F.lit(list(allowed_lateness_seconds))).alias(
                "position", "allowed_seconds"
            ),
        )
        .withColumns(
            {"late_rows": dropped_count, "late_share": dropped_count / F.col("count")}
        )
        .select("subscription_id", "allowed_seconds", "late_rows", "late_share")
    )
