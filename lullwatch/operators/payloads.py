"""Audit the data that forwarding drops, alters or strips, and build payload table upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.payloads import (
    HEARTBEAT,
    is_exact_heartbeat,
    is_heartbeat,
    is_malformed,
    payload_text,
    replacement_count,
)
from lullwatch.operators.deliveries import MESSAGE_KEY
from lullwatch.operators.messages import real_messages


def find_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return messages with invalid UTF-8, adding the text that would be forwarded and its replacement count."""
    payload = F.col("payload")
    repair_columns = {
        "repaired_text": payload_text(payload),
        "replacements": replacement_count(payload),
    }
    return messages.filter(is_malformed(payload)).withColumns(repair_columns)


def find_heartbeat_false_positives(messages: DataFrame) -> DataFrame:
    """Return messages that the heartbeat filter drops even though no monitor sent them."""
    return messages.filter(
        is_heartbeat(F.col("payload")) & ~is_exact_heartbeat(F.col("payload"))
    )


def audit_heartbeat_filter(messages: DataFrame) -> DataFrame:
    """Count rows and distinct messages by subscription and heartbeat match category."""
    return (
        messages.groupBy(
            "subscription_id",
            _classify_heartbeat_match(F.col("payload")).alias("category"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("message_id").alias("message_count"),
        )
        .withColumn("dropped", F.col("category").isin("heartbeat", "swallowed"))
    )


def summarize_stripped_attributes(messages: DataFrame) -> DataFrame:
    """Summarize the attributes of non-heartbeat messages.

    Returns each attribute key's row count, distinct subscription and value counts, and most frequent value.
    """
    attribute_counts = (
        real_messages(messages)
        .select(
            "subscription_id", F.explode("attributes").alias("attribute_key", "value")
        )
        .groupBy("attribute_key", "value", "subscription_id")
        .count()
    )
    key_stats = attribute_counts.groupBy("attribute_key").agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("subscription_id").alias("subscription_count"),
    )
    sort_key = F.when(F.col("value").isNotNull(), F.struct(-F.col("rows"), "value"))
    value_stats = (
        attribute_counts.groupBy("attribute_key", "value")
        .agg(F.sum("count").alias("rows"))
        .groupBy("attribute_key")
        .agg(
            F.count("value").alias("distinct_values"),
            F.min(sort_key)["value"].alias("top_value"),
        )
    )
    return key_stats.join(value_stats, "attribute_key")


def build_payload_upserts(messages: DataFrame, target: DataFrame) -> DataFrame:
    """Build the rows to upsert into the payload table ``target`` from the non-heartbeat ``messages``.

    Existing keys keep their text and extend their arrival time range. New keys use the text of their
    earliest delivery. Unchanged keys are omitted.
    """
    source = (
        real_messages(messages)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.min_by("payload", "arrival_ts").alias("payload"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
        )
    )
    extends_range = (F.col("first_seen") < F.col("first_arrival_ts")) | (
        F.col("last_seen") > F.col("last_arrival_ts")
    )
    return (
        source.join(target, MESSAGE_KEY, "left")
        .filter(F.col("payload_text").isNull() | extends_range)
        .select(
            *MESSAGE_KEY,
            F.coalesce("payload_text", payload_text(F.col("payload"))).alias(
                "payload_text"
            ),
            F.least("first_arrival_ts", "first_seen").alias("first_arrival_ts"),
            F.greatest("last_arrival_ts", "last_seen").alias("last_arrival_ts"),
        )
    )


def _classify_heartbeat_match(payload: Column) -> Column:
    return (
        F.when(is_exact_heartbeat(payload), "heartbeat")
        .when(is_heartbeat(payload), "swallowed")
        .when(payload.cast("string").startswith(HEARTBEAT), "multiline")
        .when(payload_text(payload).rlike(f"(?i){HEARTBEAT}"), "near_miss")
        .otherwise("plain")
    )
