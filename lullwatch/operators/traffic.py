"""Traffic statistics, using mergeable sketches where an exact result would need a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.clock import DAY, HOUR, floor_to, utc_date
from lullwatch.functions.payloads import is_heartbeat, payload_size
from lullwatch.operators.joins import lookup_join
from lullwatch.operators.messages import real_messages
from lullwatch.operators.panes import tally_arrivals
from lullwatch.operators.subscriptions import SUBSCRIPTION_KEYS
from lullwatch.operators.timeline import max_before, with_running_aggregates
from lullwatch.session import cut_and_measure

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
BUCKETS_PER_FREQUENT_PAYLOAD = 16


def compute_topic_publish_volume(
    messages: DataFrame, subscriptions: DataFrame, topics: DataFrame
) -> DataFrame:
    """Count distinct messages, payload bytes and heartbeats per topic and UTC publish date."""
    delivery = F.struct(
        "arrival_ts",
        "subscription_id",
        utc_date(F.unix_micros("publish_ts")).alias("publish_day"),
        is_heartbeat(F.col("payload")).alias("heartbeat"),
        payload_size(F.col("payload")).alias("size"),
    )
    subscription_topics = subscriptions.select("subscription_id", "topic_id").dropna()
    daily = (
        lookup_join(
            messages.select(
                "subscription_id", "message_id", delivery.alias("delivery")
            ),
            subscription_topics,
            SUBSCRIPTION_KEYS,
        )
        .groupBy("topic_id", "message_id")
        .agg(F.min("delivery").alias("earliest"))
        .groupBy("topic_id", "earliest.publish_day")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if("earliest.heartbeat").alias("heartbeat_count"),
            F.sum("earliest.size").alias("payload_bytes"),
        )
    )
    return daily.join(topics, "topic_id", "left").select(
        "topic_id",
        "publish_day",
        "topic_name",
        "message_count",
        "heartbeat_count",
        "payload_bytes",
        (F.col("heartbeat_count") / F.col("message_count")).alias("heartbeat_share"),
    )


def estimate_distinct_traffic(messages: DataFrame) -> DataFrame:
    """Estimate distinct messages, payloads and subscriptions per hour, per day and overall.

    Sketches are built once per hour of the log, then unioned for the longer periods.
    """
    sketch_inputs = {
        "distinct_messages": F.col("message_id"),
        # Hash the payload first, because the sketch would skip empty byte strings.
        "distinct_payloads": F.when(
            F.col("payload").isNotNull(), F.xxhash64("payload")
        ),
        "distinct_subscriptions": F.col("subscription_id"),
    }
    hourly = messages.groupBy(_arrival_hour()).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(expr, SKETCH_BITS).alias(name)
            for name, expr in sketch_inputs.items()
        ),
    )
    hour = F.col("hour_start_us")
    periods = F.create_map(
        F.lit("hour"), hour, F.lit("day"), floor_to(hour, DAY), F.lit("all"), F.lit(0)
    )
    return (
        hourly.select("*", F.explode(periods).alias("grain", "period_start_us"))
        .groupBy("grain", "period_start_us")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def estimate_lag_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return the maximum and approximate percentiles of publish-to-arrival lag per arrival hour."""
    lag = F.unix_micros("arrival_ts") - F.unix_micros("publish_ts")
    return messages.groupBy(_arrival_hour()).agg(
        F.count("*").alias("row_count"),
        F.max(lag).alias("max_micros"),
        *_approx_percentiles(lag, percentiles),
    )


def compute_interarrival_gaps(messages: DataFrame) -> DataFrame:
    """Return the distinct arrival times of real messages per subscription, with the time since the previous as ``gap_us``."""
    arrivals = tally_arrivals(real_messages(messages), SUBSCRIPTION_KEYS)
    with_previous_arrival = with_running_aggregates(
        arrivals, SUBSCRIPTION_KEYS, "arrival_us", previous_us=max_before("arrival_us")
    )
    return with_previous_arrival.withColumn(
        "gap_us", F.col("arrival_us") - F.col("previous_us")
    ).drop("previous_us")


def estimate_gap_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the gaps between real messages for each subscription."""
    return (
        compute_interarrival_gaps(messages)
        .filter(F.col("gap_us").isNotNull())
        .groupBy("subscription_id")
        .agg(
            F.count("*").alias("gap_count"),
            *_approx_percentiles(F.col("gap_us"), percentiles),
        )
    )


def find_frequent_payloads(messages: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find payloads that make up at least ``1 / one_in`` of real rows, with ``row_count`` and ``total_rows``.

    Most payloads are unique, and grouping by them would shuffle the whole log. A first pass counts
    hash buckets instead. A frequent payload makes its bucket frequent, so the second pass computes
    exact counts only for the payloads in those buckets.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, got {one_in}")
    payloads = real_messages(messages).select(
        F.coalesce("payload", F.lit(b"")).alias("payload")
    )
    hashed = payloads.withColumn(
        "bucket", F.pmod(F.xxhash64("payload"), one_in * BUCKETS_PER_FREQUENT_PAYLOAD)
    )
    bucket_counts, metrics = cut_and_measure(
        hashed.groupBy("bucket").count(), total=F.zeroifnull(F.sum("count"))
    )
    is_frequent = F.col("count") >= math.ceil(metrics["total"] / one_in)
    # At most ``one_in`` buckets can reach the frequency threshold, which bounds the broadcast size.
    return (
        hashed.join(
            F.broadcast(bucket_counts.filter(is_frequent)), "bucket", "left_semi"
        )
        .groupBy("payload")
        .count()
        .filter(is_frequent)
        .select(
            "payload",
            F.col("count").alias("row_count"),
            F.lit(metrics["total"]).cast("long").alias("total_rows"),
        )
    )


def _arrival_hour() -> Column:
    return floor_to(F.unix_micros("arrival_ts"), HOUR).alias("hour_start_us")


def _approx_percentiles(
    duration_us: Column, percentiles: Sequence[int]
) -> list[Column]:
    estimates = F.percentile_approx(
        duration_us, [percent / 100 for percent in percentiles], PERCENTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percent}_micros")
        for index, percent in enumerate(percentiles)
    ]
