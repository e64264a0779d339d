"""Detect traffic gaps that indicate a producer outage rather than a normal pause.

A gap is any interval between two real messages, however short. Three sources of false positives are ruled out in turn:

* Monitor downtime. Only monitored time counts, and only up to the point where a heartbeat or
  the publish time of the next real message confirms that the producer had sent nothing.
* Daily seasonality. A gap is measured by its expected message count, using the subscription's own
  rate for those times of day and falling back to the global profile where it has no history.
* Bursty producers. The expected count is compared with those of the subscription's other gaps.

Scoring is leave-one-out: each gap is excluded from the rates and the baseline used to score it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lullwatch.functions.clock import (
    DAY,
    END_OF_TIME,
    MINUTE,
    SECOND,
    floor_to,
    int_div,
)
from lullwatch.functions.payloads import is_heartbeat
from lullwatch.operators.joins import lookup_join
from lullwatch.operators.panes import tally_arrivals
from lullwatch.operators.runs import get_run_intervals
from lullwatch.operators.subscriptions import SUBSCRIPTION_KEYS
from lullwatch.operators.timeline import (
    max_before,
    min_after,
    with_running_aggregates,
    sum_before,
)
from lullwatch.session import materialize

SLOT_US = 30 * MINUTE
# Weight of the global daily profile in a subscription's per-slot rate, as a pseudocount of messages.
PRIOR_MESSAGES = 0.1
# A gap is only scored if its subscription was monitored for at least this long outside the gap.
MIN_HISTORY_US = MINUTE
# Approximate number of false positives per subscription, since some gaps are long purely by chance.
FALSE_ALARM_RATE = 0.001

_SLOTS_PER_DAY = DAY // SLOT_US
_GAP_COLUMNS = ["subscription_id", "start_us", "end_us", "resumed"]
_STEPS_PER_DOUBLING = 8
# For Poisson arrivals, gaps with an expected count above this value account for half of all expected messages.
_RANDOM_MEDIAN = 1.678


def abnormal_silences(
    messages: DataFrame, job_runs: DataFrame, min_score: float = 3.0
) -> DataFrame:
    """Run ``detect_anomalous_gaps`` on the gaps during which a monitor was running."""
    is_real = ~is_heartbeat(F.col("payload"))
    arrivals = tally_arrivals(
        messages,
        SUBSCRIPTION_KEYS,
        published_us=F.min(F.when(is_real, F.unix_micros("publish_ts"))),
    )
    return detect_anomalous_gaps(
        _monitored_gaps(arrivals, get_run_intervals(job_runs)), min_score
    )


def feed_outages(arrivals: DataFrame, min_score: float = 3.0) -> DataFrame:
    """Run ``detect_anomalous_gaps`` on feeds, which are read continuously up to the latest arrival across all feeds."""
    arrival_counts = tally_arrivals(arrivals, SUBSCRIPTION_KEYS)
    latest_us = F.lit(arrivals.agg(F.unix_micros(F.max("arrival_ts"))).first()[0]).cast(
        "long"
    )
    gaps = with_running_aggregates(
        arrival_counts, SUBSCRIPTION_KEYS, "arrival_us", next_us=min_after("arrival_us")
    )
    gaps = gaps.select(
        "subscription_id",
        "arrival_us",
        F.coalesce("next_us", latest_us),
        F.isnotnull("next_us"),
    )
    return detect_anomalous_gaps(
        gaps.toDF(*_GAP_COLUMNS).filter("start_us < end_us"), min_score
    )


def detect_anomalous_gaps(gaps: DataFrame, min_score: float) -> DataFrame:
    """Return the statistically significant gaps whose ``score`` is at least ``min_score``.

    The score is the number of missed bursts, where a burst is a single message for a Poisson producer.
    A gap that long occurs by chance with probability ``exp(-score)``. ``resumed`` is false for a gap
    that was still open when its consumer was last known to be running.
    """
    measured_gaps = materialize(_with_expected_messages(materialize(gaps)))
    score = F.col("expected_messages") / F.col("burst")
    return (
        lookup_join(
            measured_gaps,
            materialize(_burst_sizes(measured_gaps)),
            [*SUBSCRIPTION_KEYS, "step"],
        )
        .filter(
            (score >= min_score) & (F.col("bursts") * F.exp(-score) <= FALSE_ALARM_RATE)
        )
        .select(
            *_GAP_COLUMNS,
            (_gap_duration() / SECOND).alias("silent_seconds"),
            "expected_messages",
            score.alias("score"),
        )
    )


def _monitored_gaps(arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the intervals with no real messages during which at least one monitor was running."""
    run_boundaries = (
        runs.fillna({"end_us": END_OF_TIME})
        .filter("start_us < end_us")
        .selectExpr(
            "subscription_id",
            "stack(2, start_us, 1, end_us, -1) AS (arrival_us, change)",
        )
    )
    events = (
        arrivals.unionByName(run_boundaries, allowMissingColumns=True)
        .groupBy("subscription_id", F.col("arrival_us").alias("at_us"))
        .agg(
            F.min("published_us").alias("published_us"),
            (F.count("message_count") > 0).alias("heard"),
            F.sum(F.zeroifnull("change")).alias("change"),
        )
    )
    event_us = F.col("at_us")
    active_monitors = F.col("monitors")
    is_real = F.col("published_us").isNotNull()
    monitor_states = with_running_aggregates(
        materialize(events),
        SUBSCRIPTION_KEYS,
        "at_us",
        monitors=sum_before("change"),
        heard_us=max_before(F.when(F.col("heard"), event_us)),
    )
    gap_boundaries = materialize(
        monitor_states.filter(
            is_real | ((active_monitors > 0) != (active_monitors + F.col("change") > 0))
        )
    )
    # A message published before the previous one arrived still counts, as a one-microsecond gap.
    sent_us = F.greatest(F.least(event_us, "published_us"), F.col("start_us") + 1)
    confirmed_end_us = F.when(is_real, sent_us).otherwise(F.col("heard_us"))
    return (
        with_running_aggregates(
            gap_boundaries, SUBSCRIPTION_KEYS, "at_us", start_us=max_before(event_us)
        )
        .filter((active_monitors > 0) & (confirmed_end_us > F.col("start_us")))
        .select(
            "subscription_id",
            "start_us",
            confirmed_end_us.alias("end_us"),
            is_real.alias("resumed"),
        )
    )


def _with_expected_messages(gaps: DataFrame) -> DataFrame:
    """Add ``expected_messages`` and its log-scale bucket, ``step``.

    Each slot uses the minimum rate across itself and its two neighbours. Otherwise, working hours
    that begin mid-slot would make the last minutes of every night look like an outage.
    """
    slot = F.col("slot")
    first_slot, last_slot = (
        int_div(floor_to(time_us, SLOT_US), SLOT_US)
        for time_us in (F.col("start_us"), F.col("end_us") - 1)
    )
    slot_ids = F.transform(
        F.sequence(first_slot, F.least(last_slot, first_slot + _SLOTS_PER_DAY - 1)),
        lambda i: F.pmod(i, _SLOTS_PER_DAY),
    )
    gap_slots = gaps.withColumn("slot", F.explode(slot_ids))
    slot_stats = gap_slots.groupBy("subscription_id", "slot").agg(
        F.count_if(
            F.col("resumed") & (slot == F.pmod(last_slot, _SLOTS_PER_DAY))
        ).alias("messages"),
        F.sum(_slot_overlap(slot)).alias("watched_us"),
    )
    history_us = F.col("all_watched_us") - _gap_duration()

    def estimate_rate(offset: int) -> Column:
        prior_rate = F.col("all_messages") / history_us * F.col(f"pace{offset}")
        monitored_us = F.col(f"watched_us{offset}") - _slot_overlap(
            F.pmod(slot + offset, _SLOTS_PER_DAY)
        )
        return (F.col(f"messages{offset}") + PRIOR_MESSAGES) / (
            monitored_us + PRIOR_MESSAGES / prior_rate
        )

    return (
        lookup_join(
            gap_slots,
            materialize(_slot_traffic_profiles(materialize(slot_stats))),
            [*SUBSCRIPTION_KEYS, "slot"],
        )
        .filter(history_us >= MIN_HISTORY_US)
        .groupBy(*_GAP_COLUMNS)
        .agg(
            F.sum(
                _slot_overlap(slot)
                * F.least(estimate_rate(-1), estimate_rate(0), estimate_rate(1))
            ).alias("expected_messages")
        )
        .withColumn("step", F.ceil(F.log2("expected_messages") * _STEPS_PER_DOUBLING))
    )


def _slot_traffic_profiles(slot_stats: DataFrame) -> DataFrame:
    """Return the statistics of each monitored slot and its neighbours, along with the subscription's totals.

    ``pace`` is the other subscriptions' traffic in a slot relative to their own averages, capped at 1.
    Subscriptions are weighted equally and each can at most halve it, so a few simultaneous outages are
    not mistaken for a global low-traffic period. Only one row per slot of the day is collected to the driver.
    """
    subscription_window = Window.partitionBy("subscription_id")
    totals = {
        f"all_{name}": F.sum(name).over(subscription_window)
        for name in ("messages", "watched_us")
    }
    slot_stats = slot_stats.withColumns(totals).filter("all_messages > 0")
    shares = [
        F.col("messages") / F.col("all_messages"),
        F.col("watched_us") / F.col("all_watched_us"),
        F.lit(1.0),
    ]
    sums_by_slot = {
        slot: values
        for slot, *values in slot_stats.groupBy("slot")
        .agg(*map(F.sum, shares))
        .collect()
    }
    slot_lookup = F.lit(
        [sums_by_slot.get(slot, [0.0] * len(shares)) for slot in range(_SLOTS_PER_DAY)]
    )
    peer_message_share, peer_time_share, peer_count = (
        slot_lookup[F.col("slot")][index] - share for index, share in enumerate(shares)
    )
    relative_rate = F.greatest(
        F.try_divide(peer_message_share, peer_time_share),
        F.pow(0.5, F.least(peer_count, F.lit(30))),
    )
    slot_stats = slot_stats.withColumn("pace", F.least(relative_rate, F.lit(1.0)))
    pivot_columns = [
        F.max(F.when(F.col("shift") == offset, F.col(name))).alias(f"{name}{offset}")
        for name in ("messages", "watched_us", "pace")
        for offset in (-1, 0, 1)
    ]
    neighbours = slot_stats.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
    centre_slot = F.pmod(F.col("slot") - F.col("shift"), _SLOTS_PER_DAY).alias("slot")
    return neighbours.groupBy("subscription_id", centre_slot, *totals).agg(
        *pivot_columns
    )


def _burst_sizes(measured_gaps: DataFrame) -> DataFrame:
    """Estimate the messages per ``burst`` and number of ``bursts`` for a gap in each ``step`` bucket, using the other gaps.

    Burst size is derived from the median bucket of the other gaps, weighted by expected messages.
    This median is robust to both the many short gaps within bursts and a few outages. A subscription
    has at most a few hundred buckets, regardless of its number of gaps.
    """
    buckets = measured_gaps.groupBy("subscription_id", "step").agg(
        F.sum("expected_messages").alias("mass"),
        F.avg("expected_messages").alias("own"),
    )
    subscription_window = Window.partitionBy("subscription_id")
    buckets = buckets.withColumn(
        "up_to", F.sum("mass").over(subscription_window.orderBy("step"))
    )
    buckets = buckets.withColumn(
        "others", F.sum("mass").over(subscription_window) - F.col("own")
    )
    buckets = buckets.withColumn(
        "ladder",
        F.sort_array(
            F.collect_list(F.struct("step", "up_to")).over(subscription_window)
        ),
    )
    median_bucket = F.get(
        F.filter("ladder", lambda bucket: bucket["up_to"] >= F.col("others") / 2), 0
    )["step"]
    burst_size = F.greatest(
        F.pow(2, median_bucket / _STEPS_PER_DOUBLING) / _RANDOM_MEDIAN,
        F.lit(1 / _RANDOM_MEDIAN),
    )
    return buckets.select(
        "subscription_id",
        "step",
        burst_size.alias("burst"),
        (1 + F.col("others") / burst_size).alias("bursts"),
    )


def _gap_duration() -> Column:
    return F.col("end_us") - F.col("start_us")


def _slot_overlap(slot: Column) -> Column:
    """Return a gap's overlap with ``slot`` in microseconds, summed across all days."""

    def cumulative_slot_us(time_us: Column) -> Column:
        partial_day_us = F.greatest(
            F.least(F.pmod(time_us, DAY) - slot * SLOT_US, F.lit(SLOT_US)), F.lit(0)
        )
        return int_div(floor_to(time_us, DAY), DAY) * SLOT_US + partial_day_us

    return cumulative_slot_us(F.col("end_us")) - cumulative_slot_us(F.col("start_us"))
