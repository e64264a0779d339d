"""Run a job's streaming queries as a group, so that they start, fail and stop together."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lullwatch.session import setting
from lullwatch.sources.folders import Folder

# Whether Spark runs a micro-batch without input when a timer or the watermark requires one.
NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"

# How long ``run_continuously`` runs its queries before saving their read position and restarting them.
SHIFT_SECONDS = 600
# How far a producer's clock may lag behind a subscriber's.
CLOCK_SKEW_SECONDS = 300

_STATUS_POLL_SECONDS = 0.1
_COMMON_SETTINGS = {
    # Allows a small cached batch to be written as one file instead of one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # By default, every poll of a topic with a few dozen batches would run a listing job with one task per batch.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. ``name`` is stable across retries and unique across all batches and queries.

    ``state`` is a directory stored with the query's checkpoint, for state passed from one batch to the next.
    """

    rows: DataFrame
    number: int
    name: str
    state: Folder


@dataclass(frozen=True)
class Branch:
    """A stream and its micro-batch handler, which must be idempotent.

    ``handle`` returns False if it skips reading a batch because its output already exists.
    ``settings`` are Spark settings that apply only to this query.
    """

    name: str
    stream: DataFrame
    handle: Callable[[MicroBatch], object]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)


def prefix_branch_names(job: str, branches: Sequence[Branch]) -> list[Branch]:
    """Return ``branches`` with names prefixed by ``job``, so that several jobs of the same kind can run together."""
    return [replace(branch, name=f"{job}-{branch.name}") for branch in branches]


def run(
    branches: Sequence[Branch],
    checkpoint: str,
    poll_seconds: float | None = None,
    until: Callable[[], bool] = lambda: False,
) -> float:
    """Run ``branches`` concurrently, resuming from ``checkpoint``.

    Without ``poll_seconds`` they process the available input and stop. With it they poll for new input
    at that interval, until ``until()`` is true or the caller is interrupted. If one branch fails, all are
    stopped and its error is raised.

    Returns the start time, in epoch seconds, of the slowest branch's last completed poll, or 0.
    """
    with ExitStack() as stack:
        queries = [
            stack.enter_context(
                _running_query(b, f"{checkpoint}/{b.name}", poll_seconds)
            )
            for b in branches
        ]
        running = queries
        while running and not until():
            running = [
                query
                for query in running
                if not query.awaitTermination(_STATUS_POLL_SECONDS)
            ]
    return min(map(_get_last_poll_time, queries), default=0)


def run_continuously(
    spark: SparkSession,
    job: Callable[[float], Sequence[Branch]],
    checkpoint: str,
    poll_seconds: float,
    until: Callable[[], bool] = lambda: False,
) -> None:
    """Like ``run``, but for a long-running job that reads topics.

    ``job`` receives the time up to which its topics have been read, to pass to ``Topic.subscribe``.
    A running query cannot change its source glob, so the job restarts from its checkpoint every ``SHIFT_SECONDS``.
    """
    positions_dir = Folder(spark, f"{checkpoint}/read-until")
    while not until():
        position, restart_time = (
            get_read_position(spark, checkpoint),
            time.monotonic() + SHIFT_SECONDS,
        )
        last_poll_time = run(
            job(position),
            checkpoint,
            poll_seconds,
            lambda: until() or time.monotonic() > restart_time,
        )
        if (new_position := int(last_poll_time - CLOCK_SKEW_SECONDS)) > position:
            positions_dir.commit(
                str(new_position),
                lambda staging_path: Folder(spark, staging_path).create(),
                retirable=True,
            )
            positions_dir.retire(str(position))


def get_read_position(spark: SparkSession, checkpoint: str) -> int:
    """Return the epoch second up to which the ``run_continuously`` job at ``checkpoint`` has read its topics."""
    return max(map(int, Folder(spark, f"{checkpoint}/read-until").names()), default=0)


@contextmanager
def _running_query(
    branch: Branch, checkpoint: str, poll_seconds: float | None
) -> Iterator[StreamingQuery]:
    """Run ``branch`` for the duration of the context, then stop it once any in-flight batch has finished writing."""
    spark = branch.stream.sparkSession
    checkpoint_dir = Folder(spark, checkpoint)
    state_dir = Folder(spark, f"{checkpoint}/carried")
    batch_lock = threading.Lock()
    stop_event = threading.Event()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with batch_lock:
            if stop_event.is_set():
                raise InterruptedError(
                    f"stopping, so batch {batch_id} is left to the next run"
                )
            name = f"{checkpoint_dir.read_json('metadata')['id']}-{batch_id:010d}"
            if branch.handle(MicroBatch(batch_df, batch_id, name, state_dir)) is False:
                # Force evaluation: Spark commits a query's keyed state only when the batch is read.
                batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    writer = (
        branch.stream.writeStream.outputMode(branch.output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query copies the session settings and the thread's scheduler pool on start, so both can be restored right after.
    with ExitStack() as overrides:
        for name, value in {**_COMMON_SETTINGS, **branch.settings}.items():
            overrides.enter_context(setting(spark, name, value))
        overrides.enter_context(_use_scheduler_pool(spark, checkpoint))
        query = writer.start(checkpointLocation=checkpoint)
    try:
        yield query
    finally:
        with batch_lock:
            stop_event.set()
        query.stop()


@contextmanager
def _use_scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily use pool ``name``, so that under fair scheduling one branch's large write does not block another's timer."""
    context = spark.sparkContext
    key = "spark.scheduler.pool"
    original = context.getLocalProperty(key)
    context.setLocalProperty(key, name)
    try:
        yield
    finally:
        context.setLocalProperty(key, original)


def _get_last_poll_time(query: StreamingQuery) -> float:
    """Return the start time of the last completed trigger in epoch seconds, or 0.

    The first trigger is ignored because it may only have replayed an unfinished batch without polling.
    """
    if len(query._jsq.recentProgress()) < 2:
        return 0
    return datetime.fromisoformat(query._jsq.lastProgress().timestamp()).timestamp()
