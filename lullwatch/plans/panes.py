"""Batch jobs that group a recorded log into panes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.operators import messages as steps
from lullwatch.operators import panes
from lullwatch.operators.panes import DEFAULT_DELAY_SECONDS, PANE_COLUMNS
from lullwatch.operators.subscriptions import (
    SUBSCRIPTION_KEYS,
    build_subscription_panes,
)
from lullwatch.plans.columns import delivery_columns
from lullwatch.session import resolve_output_dir
from lullwatch.sources.results import save_snapshot
from lullwatch.sources.tables import read_table, read_tables


def assign_panes(
    spark: SparkSession, data_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """Assign each message to a pane, treating the whole log as one stream."""
    assigned_df = panes.assign_panes(
        read_table(spark, data_dir, "messages"), delay_seconds=delay_seconds
    )
    return assigned_df.select(*delivery_columns(), *PANE_COLUMNS)


def count_per_pane(
    spark: SparkSession, data_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """Count the messages in each pane, treating the whole log as one stream."""
    counts_df = panes.count_per_pane(
        read_table(spark, data_dir, "messages"), delay_seconds=delay_seconds
    )
    return counts_df.drop("pane_number")


def filter_idle_panes(
    spark: SparkSession, data_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """Return the panes that contain exactly one message."""
    return steps.filter_idle_panes(count_per_pane(spark, data_dir, delay_seconds))


def format_count_messages(
    spark: SparkSession, data_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """Format each pane's count as a message."""
    return _pane_texts(
        steps.format_count_messages(count_per_pane(spark, data_dir, delay_seconds))
    )


def make_heartbeats(
    spark: SparkSession, data_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """Generate the heartbeat that each pane emits when it closes."""
    return _pane_texts(
        steps.make_heartbeats(count_per_pane(spark, data_dir, delay_seconds))
    )


def event_log_idle_signals(
    spark: SparkSession, data_dir: str, delay_seconds: int = 300
) -> DataFrame:
    """Return an idle signal and the event ID for each single-event pane in a generic event log."""
    events_df = (
        read_table(spark, data_dir, "events")
        .dropna(subset="ts")
        .withColumnRenamed("ts", "arrival_ts")
    )
    arrivals_df = panes.with_delay(
        panes.tally_arrivals(events_df, event_id=F.min("event_id")), delay_seconds
    )
    return _pane_texts(
        steps.idle_signals(
            panes.aggregate_panes(arrivals_df, event_id=F.min("event_id"))
        ),
        "event_id",
    )


def subscription_pane_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each subscription's pane history using its configured delay and save a snapshot."""
    history_df = build_subscription_panes(
        *read_tables(spark, data_dir, "messages", "subscriptions")
    )
    return save_snapshot(
        history_df, f"{resolve_output_dir(spark, out_dir)}/pane_history"
    )


def heartbeat_feedback(
    spark: SparkSession,
    data_dir: str,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    echo_millis: int = 200,
) -> DataFrame:
    """Group each subscription's non-heartbeat messages into panes, simulating uninterrupted heartbeat feedback."""
    non_heartbeat_df = steps.real_messages(read_table(spark, data_dir, "messages"))
    return panes.feedback_panes(
        non_heartbeat_df, SUBSCRIPTION_KEYS, delay_seconds, echo_millis
    )


def count_or_time_panes(
    spark: SparkSession,
    data_dir: str,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    max_messages: int = 10,
) -> DataFrame:
    """Build per-subscription panes that fire early at ``max_messages``, so that bursts are reported sooner."""
    return panes.count_or_time_panes(
        read_table(spark, data_dir, "messages"),
        SUBSCRIPTION_KEYS,
        delay_seconds,
        max_messages,
    )


def _pane_texts(messages: DataFrame, *extra_columns: str) -> DataFrame:
    return steps.decode_payloads(messages).select(
        "pane_open_us", "pane_close_us", *extra_columns, "payload_text"
    )
