"""Machine learning jobs over the message log."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.functions.clock import DAY, floor_to
from lullwatch.models import clusters, forecast, resumption, silence
from lullwatch.session import materialize, resolve_output_dir
from lullwatch.sources.folders import Folder
from lullwatch.sources.tables import read_table, read_tables


def predict_traffic_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier for premature idle signals, then score the log's last UTC day.

    To avoid label leakage, training uses only examples whose outcome was known at the start of that day.
    """
    messages = read_table(spark, data_dir, "messages")
    last_day_start_us = (
        messages.agg(floor_to(F.unix_micros(F.max("arrival_ts")), DAY)).first()[0] or 0
    )
    examples = materialize(resumption.idle_examples(messages))
    pane_close_us = F.col("pane_close_us")

    models_dir = Folder(spark, f"{resolve_output_dir(spark, out_dir)}/models")
    model = resumption.train(
        examples.filter(pane_close_us + resumption.HORIZON_US <= last_day_start_us)
    )
    version = models_dir.commit_version(
        "resumption", lambda staging_path, _: model.save(staging_path)
    )
    return resumption.score(
        LogisticRegressionModel.load(models_dir.child(version)),
        examples.filter(pane_close_us >= last_day_start_us),
    )


def forecast_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each subscription's hourly non-heartbeat message forecast against the last day's actual counts."""
    return forecast.backtest_last_day(read_table(spark, data_dir, "messages"))


def cluster_subscriptions(
    spark: SparkSession, data_dir: str, groups: int = 4
) -> DataFrame:
    """Cluster subscriptions by traffic features so that each cluster can share monitor settings."""
    return clusters.assign_clusters(
        clusters.traffic_features(read_table(spark, data_dir, "messages")), groups
    )


def detect_abnormal_silence(
    spark: SparkSession, data_dir: str, min_score: float = 3.0
) -> DataFrame:
    """Model each subscription's baseline traffic and flag anomalous gaps that suggest a producer failure."""
    return silence.abnormal_silences(
        *read_tables(spark, data_dir, "messages", "job_runs"), min_score
    )


def detect_feed_outages(
    spark: SparkSession, data_dir: str, min_score: float = 3.0
) -> DataFrame:
    """Model each feed's daily active hours and flag producer outages, assuming feeds are consumed continuously."""
    return silence.feed_outages(read_table(spark, data_dir, "feed_arrivals"), min_score)
