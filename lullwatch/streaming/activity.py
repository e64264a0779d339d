"""Track per-subscription activity on a stream: counts, rates, sessions, silence alerts and status.

Except for ``track_status``, these jobs expect input ordered by ``arrival_ts``, as produced by a reader
that timestamps messages on receipt. An out-of-order row is treated as arriving now. If that
makes it miss its window's deadline, it is routed to the late table like any other late row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.clock import SECOND, duration_us, floor_to
from lullwatch.functions.payloads import is_heartbeat, payload_size
from lullwatch.operators.joins import prepare_lookup
from lullwatch.operators.messages import real_messages
from lullwatch.operators.subscriptions import SUBSCRIPTION_KEYS
from lullwatch.operators.timeline import merge_intervals, find_arrival_gaps
from lullwatch.session import cached
from lullwatch.sources.results import AppendTable, VersionedTable
from lullwatch.streaming.branches import Branch, MicroBatch
from lullwatch.streaming.recorded import ClockStep

WINDOW_COUNTS_SCHEMA = "subscription_id long, window_start_us long, message_count long, heartbeat_count long, payload_bytes long"
RATES_SCHEMA = (
    "forward_topic_id long, window_start_us long, message_count long, per_second double"
)
RATE_KEYS = ["forward_topic_id", "window_start_us"]
SESSIONS_SCHEMA = "subscription_id long, start_us long, end_us long, message_count long, payload_bytes long"
ALERTS_SCHEMA = "subscription_id long, alert_us long, resumed_us long"
ALERT_KEYS = ["subscription_id", "alert_us"]
ACTIVITY_STATS_SCHEMA = "subscription_id long, real_count long, heartbeat_count long, last_arrival_us long, last_real_us long"


def count_by_window(
    messages: DataFrame,
    counts_table: AppendTable,
    late_table: AppendTable,
    window_seconds: int = 60,
    grace_seconds: int = 120,
) -> list[Branch]:
    """Append counts (``WINDOW_COUNTS_SCHEMA``) per subscription and publish-time window once the window closes.

    A window closes ``grace_seconds`` after its end. Rows that arrive from then on go to ``late_table``.
    State holds the counts of the open windows.
    """
    window_us = duration_us(window_seconds, "window_seconds")
    window_start = floor_to(F.unix_micros("publish_ts"), window_us)
    close_offset_us = window_us + grace_seconds * SECOND
    is_late = F.unix_micros("arrival_ts") >= window_start + close_offset_us
    measures = {
        "message_count": F.lit(1),
        "heartbeat_count": is_heartbeat(F.col("payload")),
        "payload_bytes": payload_size(F.col("payload")),
    }

    def process_batch(batch: MicroBatch) -> None:
        step = ClockStep(batch)
        late_table.append(
            batch.rows.filter(
                is_late | (step.previous_us >= window_start + close_offset_us)
            ),
            batch.name,
        )
        columns = (value.cast("long").alias(name) for name, value in measures.items())
        on_time_df = step.rows.filter(~is_late).select(
            "subscription_id", window_start.alias("window_start_us"), *columns
        )
        windows = step.with_carried(on_time_df).groupBy(
            "subscription_id", "window_start_us"
        )
        is_closed = F.col("window_start_us") + close_offset_us <= step.now_us
        with cached(
            windows.agg(*(F.sum(name).alias(name) for name in measures))
        ) as totals:
            counts_table.append(totals.filter(is_closed), batch.name)
            step.finish(totals.filter(~is_closed))

    return [Branch("windows", messages, process_batch)]


def track_rates(
    messages: DataFrame,
    subscriptions: DataFrame,
    rates_table: VersionedTable,
    window_seconds: int = 300,
    slide_seconds: int = 60,
) -> list[Branch]:
    """Upsert non-heartbeat message rates (``RATES_SCHEMA``) per target topic over sliding arrival-time windows.

    Messages are pre-aggregated by subscription and time bucket before the join to their target topics,
    so a high-volume subscription does not skew the join. State holds the open windows.
    """
    join_target_topic = prepare_lookup(
        subscriptions.select("subscription_id", "forward_topic_id").dropna(),
        SUBSCRIPTION_KEYS,
    )
    window_us = duration_us(window_seconds, "window_seconds")
    slide_us = duration_us(slide_seconds, "slide_seconds")
    if slide_us > window_us:
        raise ValueError("slide_seconds must not exceed window_seconds")
    time_bucket = floor_to(
        F.unix_micros("arrival_ts"), math.gcd(window_us, slide_us)
    ).alias("cell")
    window_starts = F.sequence(
        floor_to(F.col("cell") - window_us, slide_us) + slide_us,
        F.col("cell"),
        F.lit(slide_us),
    )

    def process_batch(batch: MicroBatch) -> None:
        step = ClockStep(batch)
        bucket_counts = join_target_topic(
            step.rows.groupBy("subscription_id", time_bucket).count(), "inner"
        )
        new_counts = bucket_counts.select(
            "forward_topic_id", F.explode(window_starts), "count", F.lit(True)
        )
        windows = step.with_carried(
            new_counts.toDF(*RATE_KEYS, "message_count", "changed")
        ).groupBy(*RATE_KEYS)
        totals = windows.agg(
            F.sum("message_count").alias("message_count"),
            F.max("changed").alias("changed"),
        )
        with cached(totals) as cached_totals:
            rates_table.upsert(
                cached_totals.filter("changed").withColumn(
                    "per_second", F.col("message_count") / window_seconds
                )
            )
            step.finish(
                cached_totals.filter(
                    F.col("window_start_us") + window_us > step.now_us
                ).withColumn("changed", F.lit(False))
            )

    return [
        Branch(
            "rates",
            real_messages(messages).select("subscription_id", "arrival_ts"),
            process_batch,
        )
    ]


def sessionize(
    messages: DataFrame, sessions_table: AppendTable, gap_seconds: int = 5
) -> list[Branch]:
    """Append per-subscription sessions (``SESSIONS_SCHEMA``) of non-heartbeat messages less than ``gap_seconds`` apart.

    A session ends ``gap_seconds`` after its last message and is written once the recorded clock reaches that time.
    """
    gap_us = duration_us(gap_seconds, "gap_seconds")

    def process_batch(batch: MicroBatch) -> None:
        step = ClockStep(batch)
        arrival_us = F.unix_micros("arrival_ts")
        partial_sessions = (
            step.rows.filter(~F.col("heartbeat"))
            .groupBy("subscription_id", floor_to(arrival_us, gap_us).alias("cell"))
            .agg(
                F.min(arrival_us).alias("start_us"),
                (F.max(arrival_us) + gap_us).alias("end_us"),
                F.count("*").alias("message_count"),
                F.sum("payload_bytes").alias("payload_bytes"),
            )
            .drop("cell")
        )
        is_closed = F.col("end_us") <= step.now_us
        with cached(
            merge_intervals(
                step.with_carried(partial_sessions),
                SUBSCRIPTION_KEYS,
                ["message_count", "payload_bytes"],
            )
        ) as merged:
            sessions_table.append(merged.filter(is_closed), batch.name)
            step.finish(merged.filter(~is_closed))

    return [Branch("sessions", _select_traffic_columns(messages), process_batch)]


def alert_on_silence(
    messages: DataFrame, alerts_table: VersionedTable, silence_seconds: int = 60
) -> list[Branch]:
    """Upsert an alert (``ALERTS_SCHEMA``) once a subscription has had no non-heartbeat message for ``silence_seconds``.

    Traffic on any subscription advances the clock, so a silent one is detected without receiving another row.
    Its alert is updated with ``resumed_us`` when a non-heartbeat message arrives.
    """
    silence_us = duration_us(silence_seconds, "silence_seconds")

    def process_batch(batch: MicroBatch) -> None:
        step = ClockStep(batch)
        non_heartbeat_df = step.rows.filter(~F.col("heartbeat"))
        arrivals = step.with_carried(
            non_heartbeat_df.select(
                "subscription_id", F.unix_micros("arrival_ts").alias("arrival_us")
            )
        )
        alert_us = F.col("last_us") + silence_us
        is_ongoing = F.isnull("next_us")
        with cached(find_arrival_gaps(arrivals, SUBSCRIPTION_KEYS, silence_us)) as gaps:
            updates_df = gaps.filter(
                ~is_ongoing
                | ((step.previous_us < alert_us) & (alert_us <= step.now_us))
            )
            alerts_table.upsert(
                updates_df.withColumns(
                    {"alert_us": alert_us, "resumed_us": F.col("next_us")}
                )
            )
            step.finish(
                gaps.filter(is_ongoing).select(
                    "subscription_id", F.col("last_us").alias("arrival_us")
                )
            )

    return [
        Branch(
            "silences",
            _select_traffic_columns(messages).drop("payload_bytes"),
            process_batch,
        )
    ]


def track_status(messages: DataFrame, stats_table: VersionedTable) -> list[Branch]:
    """Upsert each subscription's counts and latest arrival times (``ACTIVITY_STATS_SCHEMA``). Input may be unordered."""
    arrival_us = F.unix_micros("arrival_ts")
    heartbeat = F.col("heartbeat")
    stats_df = (
        _select_traffic_columns(messages)
        .groupBy("subscription_id")
        .agg(
            F.count_if(~heartbeat).alias("real_count"),
            F.count_if(heartbeat).alias("heartbeat_count"),
            F.max(arrival_us).alias("last_arrival_us"),
            F.max(F.when(~heartbeat, arrival_us)).alias("last_real_us"),
        )
    )
    return [
        Branch(
            "status", stats_df, lambda batch: stats_table.upsert(batch.rows), "update"
        )
    ]


def get_current_status(
    stats_df: DataFrame, subscriptions: DataFrame, recent_seconds: int = 15
) -> DataFrame:
    """Classify each subscription as ``active``, ``idle``, ``silent`` or ``unread`` as of the latest arrival.

    The status is computed at read time because it changes with the clock even when no row does.
    """
    latest_arrival_us = stats_df.agg(F.max("last_arrival_us")).first()[0]
    cutoff_us = F.lit(latest_arrival_us).cast("long") - recent_seconds * SECOND
    status = (
        F.when(F.col("last_real_us") >= cutoff_us, "active")
        .when(F.col("last_arrival_us") >= cutoff_us, "idle")
        .when(F.col("last_arrival_us").isNotNull(), "silent")
        .otherwise("unread")
    )
    return (
        subscriptions.select("subscription_id", "subscription_name")
        .join(stats_df, SUBSCRIPTION_KEYS, "full")
        .fillna({"real_count": 0, "heartbeat_count": 0})
        .withColumn("status", status)
    )


def _select_traffic_columns(messages: DataFrame) -> DataFrame:
    payload = F.col("payload")
    return messages.select(
        "subscription_id",
        "arrival_ts",
        is_heartbeat(payload).alias("heartbeat"),
        payload_size(payload).alias("payload_bytes"),
    )
