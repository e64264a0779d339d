"""Jobs that audit monitor configuration, run coverage, dropped data, and duplicate, missing or late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lullwatch.operators import deliveries, payloads, reconciliation, runs, settings
from lullwatch.plans.columns import delivery_columns, payload_hex
from lullwatch.session import resolve_output_dir
from lullwatch.sources.results import save_snapshot
from lullwatch.sources.tables import read_table, read_tables


def quarantine_malformed_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw bytes of invalid UTF-8 payloads, which forwarding would corrupt."""
    malformed = payloads.find_malformed_messages(
        read_table(spark, data_dir, "messages")
    )
    snapshot = save_snapshot(
        malformed, f"{resolve_output_dir(spark, out_dir)}/malformed"
    )
    return snapshot.select(
        *delivery_columns(), payload_hex(), "repaired_text", "replacements"
    )


def heartbeat_filter_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the messages the heartbeat filter drops and retains, and save its false positives."""
    messages = read_table(spark, data_dir, "messages")
    save_snapshot(
        payloads.find_heartbeat_false_positives(messages),
        f"{resolve_output_dir(spark, out_dir)}/swallowed",
    )
    return payloads.audit_heartbeat_filter(messages)


def stripped_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attributes stripped during forwarding to show what downstream consumers lose."""
    return payloads.summarize_stripped_attributes(
        read_table(spark, data_dir, "messages")
    )


def reconcile_forwarding(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = 60
) -> DataFrame:
    """Reconcile the messages each monitor should forward with downstream deliveries, by payload text and time."""
    messages, subscriptions = read_tables(spark, data_dir, "messages", "subscriptions")
    return reconciliation.reconcile_forwarding(
        messages, subscriptions, tolerance_seconds
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the redeliveries and duplicate rows that inflate each subscription's counts."""
    return deliveries.redelivery_report(read_table(spark, data_dir, "messages"))


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages delivered to one subscription of a topic but missing from another."""
    return deliveries.missing_deliveries(
        *read_tables(spark, data_dir, "messages", "subscriptions")
    )


def backlog_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subscription's peak backlog, the time of the peak and the total backlog duration."""
    return deliveries.backlog_peaks(read_table(spark, data_dir, "messages"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each allowed-lateness threshold would drop, to help choose when to close windows."""
    return deliveries.lateness_profile(read_table(spark, data_dir, "messages"))


def monitor_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in each subscription's monitor runs, and count the messages published during them."""
    return runs.find_coverage_gaps(
        *read_tables(spark, data_dir, "messages", "job_runs", "subscriptions")
    )


def monitor_settings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settings that break idle detection, such as two monitors receiving each other's heartbeats."""
    return settings.audit_settings(
        *read_tables(spark, data_dir, "subscriptions", "topics")
    )
