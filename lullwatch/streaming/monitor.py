"""Idle stream monitor: forward non-heartbeat payloads, emit a heartbeat per pane, and signal idle panes.

::

    source --+--> drop heartbeats ----------------------> forwarded
             +--> count per pane --+--> "dummy" --------> heartbeats (live: fed back into the source)
                                   +--> "1" if idle ----> signals

Forwarding runs as a separate query, so payloads never wait for a pane to fire.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.functions.clock import SECOND, duration_us
from lullwatch.operators.joins import prepare_lookup
from lullwatch.operators.messages import (
    forward_payloads,
    idle_signals,
    is_idle,
    make_heartbeats,
)
from lullwatch.operators.panes import DEFAULT_DELAY_SECONDS, with_delay
from lullwatch.operators.subscriptions import SUBSCRIPTION_KEYS, configured_delay_us
from lullwatch.session import cached
from lullwatch.sources.results import AppendTable
from lullwatch.sources.topics import Topic
from lullwatch.streaming.branches import Branch, MicroBatch, run_continuously
from lullwatch.streaming.panes import fire_live_panes, fire_recorded_panes
from lullwatch.streaming.routing import forward

# Default names of a monitor's three topics, keyed by role.
TOPIC_NAMES = {"heartbeats": "foo", "signals": "export", "forwarded": "bq_topic"}

# Extra routing columns on messages in an outbox shared by multiple monitors.
OUTBOX_COLUMNS = "branch string, topic_id long"


@dataclass(frozen=True)
class Monitor:
    """Configuration for a single monitor. Pass the branches from ``recorded`` or ``live`` to ``run``."""

    forwarded: Topic
    heartbeats: Topic
    signals: Topic
    delay_seconds: int = DEFAULT_DELAY_SECONDS
    name: str = "monitor"

    def __post_init__(self) -> None:
        duration_us(self.delay_seconds, "delay_seconds")

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        topics_dir: str,
        delay_seconds: int = DEFAULT_DELAY_SECONDS,
    ) -> Monitor:
        """Create a monitor whose topics are the ``TOPIC_NAMES`` subdirectories of ``topics_dir``."""
        topics = {
            role: Topic(spark, f"{topics_dir}/{name}")
            for role, name in TOPIC_NAMES.items()
        }
        return cls(**topics, delay_seconds=delay_seconds)

    def recorded(self, messages: DataFrame) -> list[Branch]:
        """Build the branches that monitor a stream ordered by ``arrival_ts``, using that column as event time."""
        add_delay = partial(with_delay, delay_seconds=self.delay_seconds)
        return [
            forward(messages, self.forwarded, self.name),
            fire_recorded_panes(messages, add_delay, self._announce),
        ]

    def live(
        self,
        pane_log: AppendTable | None = None,
        source: DataFrame | Topic | None = None,
        since: float = 0,
    ) -> list[Branch]:
        """Build the processing-time forwarding and counting branches, both of which also read ``heartbeats``.

        This forms a feedback loop: after the first message, each pane's heartbeat opens the next pane, so
        an idle stream keeps emitting idle signals. Producers can publish directly to the heartbeat topic,
        or ``source`` can supply another topic or message stream. Topic subscriptions start at ``since``.
        """

        def on_fired(panes: DataFrame, batch_name: str) -> None:
            self._announce(panes, batch_name)
            if pane_log is not None:
                pane_log.append(panes, batch_name)

        messages = self.heartbeats.subscribe(since)
        if source is not None:
            source_messages = (
                source.subscribe(since) if isinstance(source, Topic) else source
            )
            messages = messages.unionByName(
                source_messages.drop("producer"), allowMissingColumns=True
            )
        is_feedback = F.col("producer") == self._heartbeat_producer
        return [
            forward(messages, self.forwarded, self.name),
            fire_live_panes(messages, self.delay_seconds, is_feedback, on_fired),
        ]

    def watch(
        self,
        checkpoint: str,
        poll_seconds: float,
        until: Callable[[], bool] = lambda: False,
        pane_log: AppendTable | None = None,
        source: DataFrame | Topic | None = None,
    ) -> None:
        """Run the ``live`` branches continuously. ``poll_seconds`` should be well below the pane delay."""
        run_continuously(
            self.heartbeats.spark,
            partial(self.live, pane_log, source),
            checkpoint,
            poll_seconds,
            until,
        )

    @property
    def _heartbeat_producer(self) -> str:
        return f"{self.name}-heartbeats"

    def _announce(self, panes: DataFrame, batch_name: str) -> None:
        fired_count, idle_count = panes.agg(F.count("*"), F.count_if(is_idle())).first()
        if fired_count:
            self.heartbeats.publish(
                make_heartbeats(panes), self._heartbeat_producer, batch_name
            )
        if idle_count:
            self.signals.publish(
                idle_signals(panes), f"{self.name}-signals", batch_name
            )


def monitor_all(
    messages: DataFrame, subscriptions: DataFrame, outbox: Topic, rejects: AppendTable
) -> list[Branch]:
    """Monitor all subscriptions in a single event-time job, using per-subscription settings.

    All output goes to ``outbox`` and is routed by ``OUTBOX_COLUMNS``, because a directory per target
    would create thousands of small files per batch. Messages whose subscription is unlisted or has
    an invalid delay go to ``rejects``, with the reason in the ``problem`` column.
    """
    settings = subscriptions.withColumn("delay_us", configured_delay_us())
    delay_us = F.col("delay_us")
    reject_reason = F.when(delay_us.isNull(), "unlisted_subscription").when(
        delay_us < SECOND, "invalid_delay"
    )
    join_settings = prepare_lookup(
        settings.drop("subscription_name", "delay_seconds"), SUBSCRIPTION_KEYS
    )

    def route_batch(batch: MicroBatch) -> None:
        with cached(
            join_settings(batch.rows, "left").withColumn("problem", reject_reason)
        ) as validated_df:
            payloads = forward_payloads(validated_df.filter("problem IS NULL"))
            outbox.publish(
                _with_routing_columns(payloads, "forward", "forward_topic_id"),
                "monitors",
                batch.name,
            )
            rejects.append(validated_df.filter("problem IS NOT NULL"), batch.name)

    def add_delay(arrivals: DataFrame) -> DataFrame:
        return (
            join_settings(arrivals, "inner")
            .filter(reject_reason.isNull())
            .select(*arrivals.columns, "delay_us")
        )

    def on_fired(fired_panes: DataFrame, batch_name: str) -> None:
        panes = join_settings(fired_panes, "inner")
        heartbeats = _with_routing_columns(
            make_heartbeats(panes), "heartbeat", "topic_id"
        )
        signals = _with_routing_columns(idle_signals(panes), "idle", "signal_topic_id")
        outbox.publish(heartbeats.unionByName(signals), "monitors", batch_name)

    return [
        Branch("route", messages, route_batch),
        fire_recorded_panes(messages, add_delay, on_fired, SUBSCRIPTION_KEYS),
    ]


def _with_routing_columns(
    messages: DataFrame, branch: str, topic_id_col: str
) -> DataFrame:
    return messages.withColumns(
        {"branch": F.lit(branch), "topic_id": F.col(topic_id_col)}
    )
