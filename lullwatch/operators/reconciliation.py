"""Check that the messages each monitor should forward reached the subscribers of its target topic.

Forwarding gives a message a new id, so rows are matched by text and time: a real upstream row is
matched if a downstream row with the same text was published within a tolerance after its arrival.
An upstream row joins to one aggregate row per subscriber that saw its text at about that time. This
avoids a quadratic join on frequent texts, and subscribers that received nothing add no join rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.clock import duration_us, floor_to
from lullwatch.functions.payloads import payload_text
from lullwatch.operators.joins import join_salted, lookup_join
from lullwatch.operators.messages import real_messages
from lullwatch.operators.subscriptions import (
    SUBSCRIPTION_KEYS,
    filter_subscriptions_in_use,
)
from lullwatch.operators.timeline import min_after, with_running_aggregates
from lullwatch.session import materialize

PAIR_KEYS = ["upstream_id", "downstream_id"]


def reconcile_forwarding(
    messages: DataFrame, subscriptions: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Return expected and unmatched row counts and the first unmatched arrival per upstream/downstream pair."""
    tolerance_us = duration_us(tolerance_seconds, "tolerance_seconds")
    pairs = materialize(
        _build_forwarding_pairs(filter_subscriptions_in_use(messages, subscriptions))
    )
    sent = materialize(
        _get_text_digests(messages, pairs, "upstream_id")
        .groupBy(
            "upstream_id",
            "topic_id",
            "digest",
            F.unix_micros("arrival_ts").alias("arrival_us"),
        )
        .agg(F.count("*").alias("rows"))
    )
    match_counts = _count_matches(
        sent, _get_text_digests(messages, pairs, "downstream_id"), tolerance_us
    )
    return _summarize_reconciliation(pairs, sent, match_counts)


def _build_forwarding_pairs(subscriptions: DataFrame) -> DataFrame:
    upstreams = subscriptions.selectExpr(
        "subscription_id AS upstream_id", "forward_topic_id AS topic_id"
    )
    downstreams = subscriptions.selectExpr(
        "subscription_id AS downstream_id", "topic_id"
    )
    return lookup_join(upstreams, downstreams, ["topic_id"]).filter(
        "upstream_id != downstream_id"
    )


def _get_text_digests(messages: DataFrame, pairs: DataFrame, id_col: str) -> DataFrame:
    """Return the real messages of the subscriptions in ``id_col``, with the text replaced by its digest."""
    subscription_topics = pairs.select(
        F.col(id_col).alias("subscription_id"), "topic_id"
    ).distinct()
    digest = F.unhex(F.sha2(payload_text(F.col("payload")), 256)).alias("digest")
    digests = real_messages(messages).select(
        "subscription_id", "publish_ts", "arrival_ts", digest
    )
    return lookup_join(
        digests, subscription_topics, SUBSCRIPTION_KEYS
    ).withColumnRenamed("subscription_id", id_col)


def _count_matches(
    sent: DataFrame, received: DataFrame, tolerance_us: int
) -> DataFrame:
    """Count matched rows per pair and upstream arrival time.

    Time is split into buckets as wide as the tolerance. A row matches if its text was last published in
    the same bucket at or after its arrival, or first published in the next bucket within the tolerance.
    """
    publish_us = F.unix_micros("publish_ts")
    arrival_us = F.col("arrival_us")
    bucket = F.col("cell")
    publish_bucket = floor_to(publish_us, tolerance_us)
    publish_bounds = (
        received.withColumn(
            "cell", F.explode(F.array(publish_bucket, publish_bucket - tolerance_us))
        )
        .groupBy("topic_id", "digest", "cell", "downstream_id")
        .agg(
            F.max(F.when(bucket == publish_bucket, publish_us)).alias("last_here"),
            F.min(F.when(bucket != publish_bucket, publish_us)).alias("first_next"),
        )
    )
    return (
        join_salted(
            sent.withColumn("cell", floor_to(arrival_us, tolerance_us)),
            publish_bounds,
            ["topic_id", "digest", "cell"],
        )
        .filter("upstream_id != downstream_id")
        .filter(
            (F.col("last_here") >= arrival_us)
            | (F.col("first_next") <= arrival_us + tolerance_us)
        )
        .groupBy(*PAIR_KEYS, "arrival_us")
        .agg(F.sum("rows").alias("matched"))
    )


def _summarize_reconciliation(
    pairs: DataFrame, sent: DataFrame, match_counts: DataFrame
) -> DataFrame:
    """Compare each pair's expected and matched row counts.

    The first unmatched arrival time is either the upstream's first or follows a fully matched one. In ``votes``,
    each such candidate adds 1 and each fully matched time subtracts 1, so it is the earliest with a positive sum.
    """
    arrival_counts = sent.groupBy("upstream_id", "arrival_us").agg(
        F.sum("rows").alias("rows")
    )
    totals = sent.groupBy("upstream_id").agg(
        F.sum("rows").alias("due"), F.min("arrival_us").alias("arrival_us")
    )
    initial_rows = pairs.join(totals, "upstream_id", "left").select(
        *PAIR_KEYS, "arrival_us", "due", F.lit(1).alias("votes")
    )

    fully_matched = (F.col("matched") == F.col("rows")).cast("int")
    deltas = F.array(
        F.struct("arrival_us", "matched", (-fully_matched).alias("votes")),
        F.struct(
            F.col("next_us").alias("arrival_us"),
            F.lit(0).cast("long").alias("matched"),
            fully_matched.alias("votes"),
        ),
    )
    with_next_arrival = with_running_aggregates(
        arrival_counts, ["upstream_id"], "arrival_us", next_us=min_after("arrival_us")
    )
    delta_rows = match_counts.join(
        with_next_arrival, ["upstream_id", "arrival_us"]
    ).select(*PAIR_KEYS, F.inline(deltas))

    return (
        initial_rows.unionByName(delta_rows, allowMissingColumns=True)
        .groupBy(*PAIR_KEYS, "arrival_us")
        .agg(
            *(
                F.sum(F.zeroifnull(name)).alias(name)
                for name in ("due", "matched", "votes")
            )
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum("due").alias("forwarded_rows"),
            (F.sum("due") - F.sum("matched")).alias("unmatched_rows"),
            F.min(F.when(F.col("votes") > 0, F.col("arrival_us"))).alias(
                "first_unmatched_us"
            ),
        )
    )
