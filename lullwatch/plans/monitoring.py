"""Streaming jobs that run all or part of the monitor over the message log."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.functions.clock import duration_us
from lullwatch.functions.payloads import payload_size
from lullwatch.operators import messages as steps
from lullwatch.operators.panes import DEFAULT_DELAY_SECONDS, with_delay
from lullwatch.schemas import FORWARDED_COLUMNS
from lullwatch.session import resolve_output_dir
from lullwatch.sources.results import AppendTable
from lullwatch.sources.tables import TableFiles, read_table, stream_table
from lullwatch.sources.topics import Topic
from lullwatch.streaming.chain import drain_chain
from lullwatch.streaming.monitor import (
    OUTBOX_COLUMNS,
    TOPIC_NAMES,
    Monitor,
    monitor_all,
)
from lullwatch.streaming.panes import (
    LIVE_PANES_SCHEMA,
    PaneHandler,
    fire_recorded_panes,
)
from lullwatch.streaming.replay import replay

LIVE_POLL_SECONDS = 0.1


def monitor_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Run the full monitor using recorded arrival times and return all published messages."""
    out = resolve_output_dir(spark, out_dir)
    monitor = Monitor.in_folder(spark, f"{out}/topics", delay_seconds)
    replay(
        TableFiles(spark, data_dir, "messages", FORWARDED_COLUMNS),
        monitor.recorded,
        out,
    )
    topic_dfs = [
        getattr(monitor, role).read().withColumn("topic", F.lit(name))
        for role, name in TOPIC_NAMES.items()
    ]
    return steps.decode_payloads(reduce(DataFrame.unionByName, topic_dfs)).select(
        "topic",
        "message_id",
        F.unix_micros("arrival_ts").alias("at_us"),
        "payload_text",
    )


def monitor_live(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Publish the log to a topic and monitor it in processing time until two idle signals are emitted.

    Returns the fired panes. Takes at least ``3 * delay_seconds`` of wall-clock time.
    """
    out = resolve_output_dir(spark, out_dir)
    monitor = Monitor.in_folder(spark, f"{out}/topics", delay_seconds)
    pane_log = AppendTable(spark, f"{out}/panes", LIVE_PANES_SCHEMA)
    monitor.heartbeats.publish(
        read_table(spark, data_dir, "messages"), "log", "initial"
    )
    if total := monitor.heartbeats.read().filter("producer = 'log'").count():
        monitor.watch(
            f"{out}/checkpoint",
            LIVE_POLL_SECONDS,
            pane_log.watch(partial(_is_drained, total)),
            pane_log,
        )
    return pane_log.read().select(
        "pane_number",
        F.col("pane_open_us").alias("open_us"),
        F.col("pane_close_us").alias("fired_us"),
        "message_count",
        "fed_back",
        steps.is_idle().alias("idle"),
    )


def drain_monitor_chain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Stream the log through two chained monitors in processing time until their idle signals stop both.

    Returns input and output metrics per stage. Takes at least ``3 * delay_seconds`` of wall-clock time.
    """
    out = resolve_output_dir(spark, out_dir)
    stages = [
        Monitor.in_folder(spark, f"{out}/stage-{stage_number}/topics", delay_seconds)
        for stage_number in (1, 2)
    ]
    pane_logs = drain_chain(
        stream_table(spark, data_dir, "messages"), stages, out, LIVE_POLL_SECONDS
    )

    one = F.lit(1)
    source_count = F.col("message_count") - F.col("fed_back")
    metric_dfs = [
        sink.read().agg(
            F.lit(stage_number).alias("stage"), F.zeroifnull(F.sum(value)).alias(name)
        )
        for stage_number, (stage, pane_log) in enumerate(zip(stages, pane_logs), 1)
        for name, sink, value in (
            ("source_rows", pane_log, source_count),
            ("forwarded_rows", stage.forwarded, one),
            ("forwarded_bytes", stage.forwarded, payload_size(F.col("payload"))),
            ("fired_panes", pane_log, one),
            ("heartbeats_sent", stage.heartbeats, one),
            ("idle_signals", stage.signals, one),
        )
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return combined_df.groupBy("stage").agg(
        *(F.max(name).alias(name) for name in combined_df.columns[1:])
    )


def monitor_subscriptions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor all subscriptions and count published and rejected messages by subscription, branch and topic."""
    out = resolve_output_dir(spark, out_dir)
    message_files = TableFiles(spark, data_dir, "messages")
    subscriptions_df = read_table(spark, data_dir, "subscriptions")
    outbox = Topic(spark, f"{out}/outbox", OUTBOX_COLUMNS)
    rejects = AppendTable(
        spark, f"{out}/rejects", f"{message_files.schema.toDDL()}, problem string"
    )
    replay(
        message_files,
        lambda stream: monitor_all(stream, subscriptions_df, outbox, rejects),
        out,
    )
    return (
        outbox.read()
        .unionByName(
            rejects.read().withColumn("branch", F.lit("rejected")),
            allowMissingColumns=True,
        )
        .groupBy("subscription_id", "branch", "topic_id")
        .agg(F.count("*").alias("message_count"))
    )


def stream_pane_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Append each pane's message count to a table when the pane fires. The last pane stays open."""
    out = resolve_output_dir(spark, out_dir)
    count_table = AppendTable(
        spark,
        f"{out}/pane_counts",
        "pane_open_us long, pane_close_us long, message_count long",
    )
    _replay_panes(spark, data_dir, delay_seconds, count_table.append, out)
    return count_table.read()


def idle_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Publish an idle signal whenever a pane fires with exactly one message."""
    out = resolve_output_dir(spark, out_dir)
    delay_us = duration_us(delay_seconds, "delay_seconds")
    topic = Topic(spark, f"{out}/topics/{TOPIC_NAMES['signals']}")

    def publish_idle_signals(panes: DataFrame, batch_name: str) -> None:
        topic.publish(steps.idle_signals(panes), "monitor-signals", batch_name)

    _replay_panes(spark, data_dir, delay_seconds, publish_idle_signals, out)
    close_us = F.unix_micros("arrival_ts")
    return steps.decode_payloads(topic.read()).select(
        (close_us - delay_us).alias("pane_open_us"),
        close_us.alias("pane_close_us"),
        "payload_text",
    )


def _replay_panes(
    spark: SparkSession,
    data_dir: str,
    delay_seconds: int,
    on_fired: PaneHandler,
    out: str,
) -> None:
    duration_us(delay_seconds, "delay_seconds")
    add_delay = partial(with_delay, delay_seconds=delay_seconds)
    message_files = TableFiles(spark, data_dir, "messages", ["arrival_ts"])
    replay(
        message_files,
        lambda stream: [fire_recorded_panes(stream, add_delay, on_fired)],
        out,
    )


def _is_drained(total: int, panes: DataFrame) -> bool:
    """Return whether all ``total`` messages were counted and the last two panes contain only their heartbeat."""
    is_heartbeat_only = steps.is_idle() & (F.col("fed_back") == 1)
    trailing_idle_count = F.max("pane_number") - F.max(
        F.when(~is_heartbeat_only, F.col("pane_number"))
    )
    all_counted = F.sum(F.col("message_count") - F.col("fed_back")) >= total
    return bool(panes.agg(all_counted & (trailing_idle_count >= 2)).first()[0])
