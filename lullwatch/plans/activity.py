"""Streaming jobs that track per-subscription activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lullwatch.operators.subscriptions import SUBSCRIPTION_KEYS
from lullwatch.schemas import MESSAGES_SCHEMA
from lullwatch.session import resolve_output_dir
from lullwatch.sources.results import AppendTable, VersionedTable
from lullwatch.sources.tables import TableFiles, read_table, stream_table
from lullwatch.streaming import activity
from lullwatch.streaming.branches import run
from lullwatch.streaming.replay import replay


def stream_window_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count messages per subscription in one-minute publish-time windows, writing late rows to a separate table."""
    output_dir = resolve_output_dir(spark, out_dir)
    counts_table = AppendTable(
        spark, f"{output_dir}/window_counts", activity.WINDOW_COUNTS_SCHEMA
    )
    late_table = AppendTable(spark, f"{output_dir}/late", MESSAGES_SCHEMA)
    replay(
        TableFiles(spark, data_dir, "messages"),
        lambda stream: activity.count_by_window(stream, counts_table, late_table),
        output_dir,
    )
    return counts_table.read()


def stream_sliding_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the rate of messages forwarded to each target topic over a five-minute sliding window."""
    output_dir = resolve_output_dir(spark, out_dir)
    subscriptions = read_table(spark, data_dir, "subscriptions")
    rates_table = VersionedTable(
        spark, f"{output_dir}/rates", activity.RATES_SCHEMA, activity.RATE_KEYS
    )
    replay(
        _get_arrival_files(spark, data_dir),
        lambda stream: activity.track_rates(stream, subscriptions, rates_table),
        output_dir,
    )
    return rates_table.read()


def stream_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, gap_seconds: int = 5
) -> DataFrame:
    """Sessionize each subscription's non-heartbeat messages with an inactivity gap of ``gap_seconds``."""
    output_dir = resolve_output_dir(spark, out_dir)
    sessions_table = AppendTable(
        spark, f"{output_dir}/sessions", activity.SESSIONS_SCHEMA
    )
    replay(
        _get_arrival_files(spark, data_dir),
        lambda stream: activity.sessionize(stream, sessions_table, gap_seconds),
        output_dir,
    )
    return sessions_table.read()


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    silence_seconds: int = 60,
) -> DataFrame:
    """Raise one alert when a subscription's non-heartbeat traffic stops, and clear it when traffic resumes."""
    output_dir = resolve_output_dir(spark, out_dir)
    alerts_table = VersionedTable(
        spark, f"{output_dir}/alerts", activity.ALERTS_SCHEMA, activity.ALERT_KEYS
    )
    replay(
        _get_arrival_files(spark, data_dir),
        lambda stream: activity.alert_on_silence(stream, alerts_table, silence_seconds),
        output_dir,
    )
    return alerts_table.read()


def stream_subscription_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each subscription's current status: active, idle (heartbeats only), silent or unread."""
    output_dir = resolve_output_dir(spark, out_dir)
    stats_table = VersionedTable(
        spark, f"{output_dir}/status", activity.ACTIVITY_STATS_SCHEMA, SUBSCRIPTION_KEYS
    )
    run(
        activity.track_status(stream_table(spark, data_dir, "messages"), stats_table),
        f"{output_dir}/checkpoint",
    )
    return activity.get_current_status(
        stats_table.read(), read_table(spark, data_dir, "subscriptions")
    )


def _get_arrival_files(spark: SparkSession, data_dir: str) -> TableFiles:
    return TableFiles(
        spark, data_dir, "messages", ["subscription_id", "arrival_ts", "payload"]
    )
