"""Event-time processing for recorded streams, where the clock is the maximum ``arrival_ts`` seen so far.

With this clock, a job's output is independent of micro-batch boundaries and processing speed,
which makes it suitable for replaying historical data.

Jobs with per-key state, such as an open pane, store it in a small table that each batch writes for
the next. Spark's keyed state would shuffle all rows for a key to one task, whereas a table can be
joined to the batch and passed to the same parallel operators that process recorded logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lullwatch.functions.checks import require_non_null
from lullwatch.functions.clock import END_OF_TIME
from lullwatch.sources.folders import Folder
from lullwatch.streaming.branches import MicroBatch


class ClockStep:
    """A micro-batch that advances the event-time clock from ``previous_us`` to ``now_us``.

    The clock is monotonic: in ``rows``, arrival times earlier than ``previous_us`` are clamped to it.
    With ``advance=False``, ``now_us`` is unset until ``advance`` is called. Every batch must call ``finish`` last.
    """

    def __init__(self, batch: MicroBatch, advance: bool = True) -> None:
        self._batch = batch
        self._previous = [self._name(-1)] if batch.number else []
        metadata = (
            batch.state.read_json(f"{self._name(-1)}/_notes.json")
            if batch.number
            else {}
        )
        self.previous_us = metadata.get("clock_us", -END_OF_TIME)
        # Map each directory of buffered rows to its latest deadline.
        self._held = {
            name: deadline
            for name, deadline in metadata.get("held", {}).items()
            if deadline > self.previous_us
        }
        self._drained = metadata.get("held", {}).keys() - self._held.keys()
        arrival_us = F.greatest(F.unix_micros("arrival_ts"), F.lit(self.previous_us))
        self._checked = batch.rows.withColumns(require_non_null(["arrival_ts"]))
        self.rows = self._checked.withColumn(
            "arrival_ts", F.timestamp_micros(arrival_us)
        )
        if advance:
            self.advance()

    def advance(self, latest_us: int | None = None) -> None:
        """Set ``now_us`` from the latest arrival time, scanning the batch if ``latest_us`` is not provided."""
        if latest_us is None:
            latest_us = self._checked.agg(F.unix_micros(F.max("arrival_ts"))).first()[0]
        self.now_us = (
            self.previous_us if latest_us is None else max(latest_us, self.previous_us)
        )

    def carried(self, schema: StructType) -> DataFrame:
        """Read the state rows that the previous batch passed to ``finish``."""
        return self._batch.state.read(self._previous, schema)

    def with_carried(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the previous batch's state rows, which share its schema."""
        return df.unionByName(self.carried(StructType(df.schema.fields)))

    def release(self, df: DataFrame, deadline_us: Column) -> DataFrame:
        """Buffer the rows of ``df`` until their deadline, and return those now due from this or earlier batches.

        Rows are buffered in Parquet files, which are written once and reread only until all their rows are due.
        """
        state = self._batch.state
        buffer_name = f"held-{self._batch.number:010d}"
        candidates_df = df.unionByName(state.read(list(self._held), df.schema))
        pending_df = df.filter(deadline_us > self.now_us)
        max_deadline_us = pending_df.agg(F.max(deadline_us)).first()[0]
        if max_deadline_us is not None:
            state.commit(buffer_name, pending_df.write.parquet, retirable=True)
            self._held[buffer_name] = max_deadline_us
        return candidates_df.filter(
            (self.previous_us < deadline_us) & (deadline_us <= self.now_us)
        )

    def finish(self, state_df: DataFrame | None = None) -> None:
        """Commit ``state_df`` and the clock as the state for the next batch."""
        state = self._batch.state

        def write_state(staging_dir: str) -> None:
            if state_df is not None:
                state_df.write.parquet(staging_dir)
            Folder(state.spark, staging_dir).write_json(
                "_notes.json", {"clock_us": self.now_us, "held": self._held}
            )

        state.commit(self._name(0), write_state, retirable=True)
        # Only the latest batch can be retried, and a retry needs only the previous batch's state.
        for name in (self._name(-2), *self._drained):
            state.retire(name)

    def _name(self, offset: int) -> str:
        return f"after-{self._batch.number + offset:010d}"


def list_superseded_state_dirs(spark: SparkSession, checkpoint: str) -> list[str]:
    """List the state and buffer directories that no branch still needs, so a retention policy can delete them.

    Each process cleans up the directories it wrote, so these are orphans left when earlier processes stopped.
    """
    stale_dirs = []
    for branch in Folder(spark, checkpoint).names():
        state = Folder(spark, f"{checkpoint}/{branch}/carried")
        latest_snapshots = [
            name for name in state.names() if name.startswith("after-")
        ][-2:]
        active_buffers = {
            name
            for snapshot in latest_snapshots
            for name in state.read_json(f"{snapshot}/_notes.json").get("held", {})
        }
        older_names = [
            name
            for name in state.names()
            if latest_snapshots and name[-10:] < latest_snapshots[0][-10:]
        ]
        stale_dirs += [
            state.child(name) for name in older_names if name not in active_buffers
        ]
    return stale_dirs
