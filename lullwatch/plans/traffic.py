"""Jobs that compute traffic metrics and analyze the forwarding topology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.operators import topology, traffic
from lullwatch.plans.columns import payload_hex
from lullwatch.sources.tables import read_table, read_tables


def topic_publish_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's daily publish volume and heartbeat share."""
    return traffic.compute_topic_publish_volume(
        *read_tables(spark, data_dir, "messages", "subscriptions", "topics")
    )


def approx_distinct_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct messages, payloads and subscriptions per hour, per day and overall."""
    return traffic.estimate_distinct_traffic(read_table(spark, data_dir, "messages"))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of publish-to-arrival latency."""
    return traffic.estimate_lag_quantiles(read_table(spark, data_dir, "messages"))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subscription's inter-arrival time quantiles, excluding heartbeats, to help tune its pane delay."""
    return traffic.estimate_gap_quantiles(read_table(spark, data_dir, "messages"))


def frequent_payloads(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find heavy-hitter payloads in the forwarded stream, such as producer keep-alives."""
    frequent_df = traffic.find_frequent_payloads(
        read_table(spark, data_dir, "messages"), one_in
    )
    return frequent_df.select(
        payload_hex(), F.col("row_count").alias("estimated_count"), "total_rows"
    )


def topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all downstream topics reachable from each topic through chained monitors."""
    return topology.compute_topic_reachability(
        read_table(spark, data_dir, "subscriptions")
    )


def forwarding_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monitors that form a cycle and would forward non-heartbeat payloads indefinitely."""
    return topology.find_forwarding_cycles(read_table(spark, data_dir, "subscriptions"))
