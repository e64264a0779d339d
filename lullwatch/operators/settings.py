"""Find monitor settings that break idle detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.operators.joins import lookup_join
from lullwatch.operators.subscriptions import filter_monitors
from lullwatch.session import materialize


def audit_settings(subscriptions: DataFrame, topics: DataFrame) -> DataFrame:
    """Return one row per monitor and ``finding``, with the count and lowest id of the monitors that cause it.

    ``bad_delay``, ``no_topic`` (for heartbeats) and ``no_signal_topic`` prevent a monitor from signalling.
    The other findings mean it never receives only its own heartbeat: ``forwards_to_itself``,
    ``hears_heartbeats`` (another monitor shares its topic) and ``hears_signals`` (signals are sent to its topic).
    """
    monitors = filter_monitors(subscriptions)
    monitor_id = F.col("subscription_id")
    known_topics = topics.select(
        F.col("topic_id").alias("signal_topic_id"), F.lit(True).alias("signal_listed")
    )
    enriched = lookup_join(
        monitors, _summarize_topic_usage(monitors, topics), ["topic_id"], "left"
    )
    enriched = lookup_join(enriched, known_topics, ["signal_topic_id"], "left")

    def build_finding(
        name: str,
        condition: Column,
        count: Column = F.lit(1),
        first_id: Column = monitor_id,
    ) -> Column:
        cause_cols = count.cast("long").alias("cause_count"), first_id.alias(
            "first_cause_id"
        )
        return F.when(condition, F.struct(F.lit(name).alias("finding"), *cause_cols))

    first_other_id = F.when(
        monitor_id == F.col("first_reader"), F.col("second_reader")
    ).otherwise(F.col("first_reader"))
    findings = F.array(
        build_finding("bad_delay", F.col("delay_seconds") < 1),
        build_finding("no_topic", F.isnull("listed")),
        build_finding("no_signal_topic", F.isnull("signal_listed")),
        build_finding(
            "forwards_to_itself", F.col("forward_topic_id") == F.col("topic_id")
        ),
        build_finding(
            "hears_heartbeats",
            F.col("readers") > 1,
            F.col("readers") - 1,
            first_other_id,
        ),
        build_finding(
            "hears_signals",
            F.col("signallers") > 0,
            F.col("signallers"),
            F.col("first_signaller"),
        ),
    )
    return enriched.select("subscription_id", F.inline(F.array_compact(findings)))


def _summarize_topic_usage(monitors: DataFrame, topics: DataFrame) -> DataFrame:
    """Aggregate the monitors that read or signal to each topic, avoiding a pairwise self-join of monitors."""
    readers = monitors.selectExpr("topic_id", "subscription_id AS reader").dropna()
    first_readers = readers.groupBy("topic_id").agg(F.min("reader").alias("first"))
    topic_usage = (
        lookup_join(readers, first_readers, ["topic_id"])
        .unionByName(
            monitors.selectExpr(
                "signal_topic_id AS topic_id", "subscription_id AS signaller"
            ),
            True,
        )
        .unionByName(topics.selectExpr("topic_id", "true AS listed"), True)
    )
    return materialize(
        topic_usage.groupBy("topic_id").agg(
            F.max("listed").alias("listed"),
            F.count("reader").alias("readers"),
            F.min("reader").alias("first_reader"),
            F.min(F.nullif("reader", "first")).alias("second_reader"),
            F.count("signaller").alias("signallers"),
            F.min("signaller").alias("first_signaller"),
        )
    )
