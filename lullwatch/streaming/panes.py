"""Fire consecutive panes on a stream, in event time (recorded) or processing time (live)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from lullwatch.functions.clock import MILLISECOND, duration_us
from lullwatch.operators.panes import (
    aggregate_panes,
    may_exceed_pane_capacity,
    tally_arrivals,
)
from lullwatch.session import cached, compute_observed_metric
from lullwatch.streaming.branches import NO_DATA_BATCHES_CONF, Branch, MicroBatch
from lullwatch.streaming.recorded import ClockStep

# Callback that receives the panes fired by a micro-batch and the name of that batch.
PaneHandler = Callable[[DataFrame, str], object]

LIVE_PANES_SCHEMA = "pane_number long, pane_open_us long, pane_close_us long, message_count long, fed_back long"


def fire_recorded_panes(
    messages: DataFrame,
    add_delay: Callable[[DataFrame], DataFrame],
    on_fired: PaneHandler,
    keys: Sequence[str] = (),
) -> Branch:
    """Fire each pane once the event-time clock reaches its close time.

    ``add_delay`` adds the per-key ``delay_us`` column. The state is one row per open pane, which is
    unioned into the next batch as an arrival at the pane's open time, weighted by its message count so far.
    """

    def process_batch(batch: MicroBatch) -> None:
        step = ClockStep(batch, advance=False)
        observed_df = step.rows.observe("latest_us", F.unix_micros(F.max("arrival_ts")))
        arrivals = add_delay(step.with_carried(tally_arrivals(observed_df, keys)))
        may_exceed_capacity = may_exceed_pane_capacity(add_delay(step.rows), keys)
        with cached(
            aggregate_panes(arrivals, keys, check_crowding=may_exceed_capacity).drop(
                "pane_number"
            )
        ) as panes:
            # Advance the clock and populate the cache in one pass, so multiple readers don't each recompute the panes.
            step.advance(compute_observed_metric(panes, "latest_us"))
            is_closed = F.col("pane_close_us") <= step.now_us
            on_fired(panes.where(is_closed), batch.name)
            step.finish(
                panes.where(~is_closed).select(
                    *keys, F.col("pane_open_us").alias("arrival_us"), "message_count"
                )
            )

    return Branch("panes", messages.select(*keys, "arrival_ts"), process_batch)


def fire_live_panes(
    messages: DataFrame, delay_seconds: int, is_feedback: Column, on_fired: PaneHandler
) -> Branch:
    """Fire each pane on a timeout, in the first batch that starts at least ``delay_seconds`` after it opens.

    Panes follow ``LIVE_PANES_SCHEMA``, where ``fed_back`` counts the messages that match
    ``is_feedback``. Each input partition is pre-aggregated, so the stateful task receives
    one row per partition instead of one per message.
    """
    delay_us = duration_us(delay_seconds, "delay_seconds")
    pane_columns = StructType.fromDDL(LIVE_PANES_SCHEMA).names

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = fed_back = 0
        for batch in batches:
            total = total + len(batch)
            fed_back = fed_back + batch["fed_back"].true_count
        if total:
            yield pa.record_batch(
                {"stream": [0], "message_count": [total], "fed_back": [fed_back]}
            )

    def update_pane_state(
        _key: tuple, counts: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now_us = state.getCurrentProcessingTimeMs() * MILLISECOND
        pane_number, open_us, total, fed_back = state.getOption or (1, now_us, 0, 0)
        if total and now_us >= open_us + delay_us:
            yield pd.DataFrame(
                [(pane_number, open_us, now_us, total, fed_back)], columns=pane_columns
            )
            pane_number = pane_number + 1
            total = 0
            fed_back = 0
        open_us = open_us if total else now_us
        for pdf in counts:
            total = total + int(pdf["message_count"].sum())
            fed_back = fed_back + int(pdf["fed_back"].sum())
        state.update((pane_number, open_us, total, fed_back))
        if total:
            # Subtract 1 ms: a timeout fires strictly after its timestamp, but the pane is due exactly at its deadline.
            state.setTimeoutDuration(
                max(1, (open_us + delay_us - now_us) // MILLISECOND - 1)
            )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as panes:
            if panes.count():
                on_fired(panes, batch.name)

    # A restarted query doesn't check timeouts until it receives input, so add a rate source in case the topic is idle.
    ticks = messages.sparkSession.readStream.load(
        format="rate", rowsPerSecond=1, numPartitions=1
    )
    fired_panes = (
        messages.select(is_feedback.alias("fed_back"))
        .mapInArrow(count_partition, "stream long, message_count long, fed_back long")
        .unionByName(
            ticks.selectExpr("0L AS stream", "0L AS message_count", "0L AS fed_back")
        )
        .groupBy("stream")
        .applyInPandasWithState(
            update_pane_state,
            LIVE_PANES_SCHEMA,
            "pane_number long, pane_open_us long, message_count long, fed_back long",
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    )
    return Branch(
        "live-panes",
        fired_panes,
        process_batch,
        settings={"spark.sql.shuffle.partitions": "1", NO_DATA_BATCHES_CONF: "true"},
    )
