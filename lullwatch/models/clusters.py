"""Cluster subscriptions by traffic pattern so that each cluster can share monitor settings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.clock import SECOND
from lullwatch.functions.payloads import is_heartbeat
from lullwatch.operators.panes import tally_arrivals
from lullwatch.operators.subscriptions import SUBSCRIPTION_KEYS
from lullwatch.operators.timeline import max_before, with_running_aggregates
from lullwatch.session import cached, cut_and_measure

FEATURES = ("log_volume", "heartbeat_share", "burst_share")
# Restart k-means with a new seed while the fraction of unexplained variance exceeds this threshold.
GOOD_FIT_THRESHOLD = 0.45
MAX_STARTS = 8
ROWS_PER_PARTITION = 200_000


def traffic_features(messages: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each subscription with at least two real messages.

    ``burst_share`` is the fraction of gaps between real messages that are shorter than one second.
    """
    real_count = F.col("reals")
    arrivals = tally_arrivals(
        messages, SUBSCRIPTION_KEYS, reals=F.count_if(~is_heartbeat(F.col("payload")))
    )
    real_arrival_us = F.when(real_count > 0, F.col("arrival_us"))
    return (
        with_running_aggregates(
            arrivals,
            SUBSCRIPTION_KEYS,
            "arrival_us",
            previous_us=max_before(real_arrival_us),
        )
        .groupBy("subscription_id")
        .agg(
            F.count_if(real_arrival_us - F.col("previous_us") >= SECOND).alias(
                "long_gaps"
            ),
            F.sum("message_count").alias("rows"),
            F.sum(real_count).alias("reals"),
        )
        .filter(real_count >= 2)
        .select(
            "subscription_id",
            F.log(real_count).alias("log_volume"),
            ((F.col("rows") - real_count) / F.col("rows")).alias("heartbeat_share"),
            ((real_count - 1 - F.col("long_gaps")) / (real_count - 1)).alias(
                "burst_share"
            ),
        )
    )


def assign_clusters(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster_id`` from k-means on the standardized ``FEATURES``. The clustering is deterministic."""
    moments = {name: F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES}
    features, stats = cut_and_measure(features, rows=F.count("*"), **moments)
    scaled = [
        _standardized(name, *stats[name])
        for name in FEATURES
        if round(stats[name][1] or 0, 9)
    ]
    if not scaled:
        return features.withColumn("cluster_id", F.lit(0))

    # A seed only yields the same initial centroids if the partitioning and row order are the same.
    training_data = (
        features.repartition(1 + stats["rows"] // ROWS_PER_PARTITION, "subscription_id")
        .sortWithinPartitions("subscription_id")
        .withColumn("features", array_to_vector(F.array(*scaled)))
    )
    models = []
    with cached(training_data):
        for seed in range(MAX_STARTS):
            models.append(
                KMeans(
                    k=num_clusters, seed=seed, tol=1e-2, predictionCol="cluster_id"
                ).fit(training_data)
            )
            if models[-1].summary.trainingCost <= GOOD_FIT_THRESHOLD * stats[
                "rows"
            ] * len(scaled):
                break
    return (
        min(models, key=lambda model: round(model.summary.trainingCost, 6))
        .transform(training_data)
        .drop("features")
    )


def _standardized(name: str, mean: float, stddev: float) -> Column:
    """Return the column's z-score. The moments are rounded because their last digits depend on summation order."""
    return (F.col(name) - round(mean, 9)) / round(stddev, 9)
