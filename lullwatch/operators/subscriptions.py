"""Apply each subscription's monitor settings to its messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.clock import SECOND
from lullwatch.functions.payloads import is_heartbeat
from lullwatch.operators.joins import lookup_join
from lullwatch.operators.panes import (
    DEFAULT_DELAY_SECONDS,
    aggregate_panes,
    tally_arrivals,
)
from lullwatch.session import materialize

SUBSCRIPTION_KEYS = ["subscription_id"]
# Composite key of a subscription and its pane delay.
SUBSCRIPTION_DELAY_KEYS = ["subscription_id", "delay_us"]


def configured_delay_us() -> Column:
    """Return a subscription's ``delay_seconds`` in microseconds, or the default delay if it is null."""
    return (
        F.coalesce("delay_seconds", F.lit(DEFAULT_DELAY_SECONDS)).cast("long") * SECOND
    )


def with_configured_delay(df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``delay_us``. Unknown subscriptions get the default; rows with an invalid delay are dropped."""
    overrides = subscriptions.filter(F.col("delay_seconds") != DEFAULT_DELAY_SECONDS)
    return (
        lookup_join(
            df,
            overrides.select("subscription_id", "delay_seconds"),
            SUBSCRIPTION_KEYS,
            "left",
        )
        .withColumn("delay_us", configured_delay_us())
        .filter(F.col("delay_us") >= SECOND)
        .drop("delay_seconds")
    )


def build_subscription_panes(
    messages: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Build each subscription's panes at its configured delay, with the message count and ``heartbeat_count``."""
    flagged = messages.select(
        "subscription_id",
        "arrival_ts",
        is_heartbeat(F.col("payload")).alias("heartbeat"),
    )
    arrivals = tally_arrivals(
        with_configured_delay(flagged, subscriptions),
        SUBSCRIPTION_DELAY_KEYS,
        beats=F.count_if("heartbeat"),
    )
    return aggregate_panes(arrivals, SUBSCRIPTION_KEYS, heartbeat_count=F.sum("beats"))


def filter_subscriptions_in_use(
    messages: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return the subscriptions that received at least one message."""
    return materialize(
        subscriptions.join(
            messages.select("subscription_id").distinct(),
            SUBSCRIPTION_KEYS,
            "left_semi",
        )
    )


def filter_monitors(subscriptions: DataFrame) -> DataFrame:
    """Return the subscriptions configured as monitors, i.e. those with a signal or forwarding topic."""
    return subscriptions.filter(
        F.isnotnull("signal_topic_id") | F.isnotnull("forward_topic_id")
    )
