"""Jobs that analyze idle signals and heartbeats per subscription, and export messages on idle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.functions.payloads import payload_size
from lullwatch.operators import idleness, runs
from lullwatch.operators.subscriptions import build_subscription_panes
from lullwatch.session import materialize, resolve_output_dir
from lullwatch.sources.results import AppendTable
from lullwatch.sources.tables import read_table, read_tables


def idle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a subscription's consecutive idle signals into episodes, so each episode raises one alert."""
    return idleness.idle_episodes(
        build_subscription_panes(
            *read_tables(spark, data_dir, "messages", "subscriptions")
        )
    )


def idle_signal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count idle signal false positives (a single non-heartbeat message) and false negatives (duplicate heartbeats)."""
    return idleness.idle_signal_audit(
        build_subscription_panes(
            *read_tables(spark, data_dir, "messages", "subscriptions")
        )
    )


def pane_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate pane delays by heartbeat count, idle signal count and wait time."""
    return idleness.sweep_delays(read_table(spark, data_dir, "messages"))


def heartbeat_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the round-trip latency of each pane's heartbeat, or null if it was not received."""
    return idleness.heartbeat_round_trips(
        *read_tables(spark, data_dir, "messages", "subscriptions")
    )


def stalled_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a running monitor received no messages, indicating a stalled heartbeat loop."""
    return runs.find_stalled_heartbeats(
        *read_tables(spark, data_dir, "messages", "job_runs", "subscriptions")
    )


def job_run_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each monitor run, counting its idle signals and the messages left in unfired panes when it stopped."""
    return runs.summarize_job_run_panes(
        *read_tables(spark, data_dir, "messages", "job_runs", "subscriptions")
    )


def export_on_idle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a subscription's buffered messages each time it goes idle, and return a summary per batch.

    Exports are incremental: rerunning on the same or an extended log appends only unexported messages.
    Batch numbers continue from the subscription's last stored batch, so they are never reused.
    Messages still waiting for an idle pane are reported as a final batch with a null ``exported_us``.
    """
    batched_messages = idleness.assign_exports(
        *read_tables(spark, data_dir, "messages", "subscriptions")
    )
    exports_table = AppendTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/exports", batched_messages.schema
    )
    new_messages = materialize(
        exports_table.lacking(
            batched_messages, ["subscription_id", "message_id", "arrival_ts"]
        )
    )
    new_messages = idleness.offset_batch_numbers(new_messages, exports_table.read())
    is_pending = F.isnull("exported_us")
    exports_table.append(new_messages.filter(~is_pending))
    return (
        exports_table.read()
        .unionByName(new_messages.filter(is_pending))
        .groupBy("subscription_id", "batch_number", "exported_us")
        .agg(
            F.unix_micros(F.min("arrival_ts")).alias("first_arrival_us"),
            F.count("*").alias("row_count"),
            F.sum(payload_size(F.col("payload"))).alias("payload_bytes"),
        )
    )
