"""Streaming windowed text sinks that write either complete windows or individual panes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lullwatch.archive import writers
from lullwatch.archive.named_files import PANE_KEYS, PANE_FILES_SCHEMA, write_pane_files
from lullwatch.archive.store import Archive, stored_size
from lullwatch.functions.clock import SECOND, duration_us
from lullwatch.operators.panes import (
    aggregate_panes,
    join_panes,
    tally_arrivals,
    with_delay,
)
from lullwatch.operators.shards import (
    assign_shards_round_robin,
    fill_shard_counts,
    compute_shard_counts,
)
from lullwatch.operators.windows import (
    WINDOW_KEYS,
    validate_lines,
    route_to_single_sink,
)
from lullwatch.session import staged
from lullwatch.sources.results import AppendTable
from lullwatch.streaming.branches import Branch, MicroBatch, run
from lullwatch.streaming.recorded import ClockStep

QUARANTINED_LINES_SCHEMA = """line_id long, sink_id long, window_start_us long, window_end_us long, line_text string,
    arrival_ts timestamp, problem string"""


def write_complete_windows(
    lines: DataFrame,
    sinks: DataFrame,
    archive: Archive,
    quarantine: AppendTable,
    grace_seconds: int = 600,
) -> list[Branch]:
    """Archive each window once the event-time clock is ``grace_seconds`` past its end.

    Invalid lines and lines arriving at or after that deadline go to ``quarantine`` (``QUARANTINED_LINES_SCHEMA``).
    A window can be far too large for a row in Spark's state store, so its lines are buffered alongside the checkpoint.
    """
    deadline_us = F.col("window_end_us") + grace_seconds * SECOND
    reject_reason = F.coalesce(
        "problem", F.when(F.unix_micros("arrival_ts") >= deadline_us, "late")
    )

    def process_batch(batch: MicroBatch) -> None:
        step = ClockStep(batch)
        validated_lines = step.rows.withColumn("problem", reject_reason)
        quarantine.append(validated_lines.filter("problem IS NOT NULL"), batch.name)
        due_lines = step.release(
            validated_lines.filter("problem IS NULL").drop("problem"), deadline_us
        )
        if not due_lines.isEmpty():
            writers.write_lines(due_lines, sinks, archive, batch.name)
        step.finish()

    return [Branch("windowed-text", validate_lines(lines, sinks), process_batch)]


def write_panes(
    lines: DataFrame, sinks: DataFrame, root: str, delay_seconds: int
) -> list[Branch]:
    """Split each window into panes by arrival time and write each pane's files when it fires. Lateness is unbounded.

    ``write_pane_files`` writes the files under ``root``, and ``get_pane_manifest`` returns the table that lists
    them. Invalid lines are quarantined in the ``_set_aside`` table under ``root``. The state is the index and
    open time of each window's latest pane.
    """
    spark = sinks.sparkSession
    delay_us = duration_us(delay_seconds, "delay_seconds")
    manifest = get_pane_manifest(spark, root)
    quarantine = AppendTable(spark, f"{root}/_set_aside", QUARANTINED_LINES_SCHEMA)
    state_schema = StructType.fromDDL(", ".join(f"{name} long" for name in PANE_KEYS))

    def process_batch(batch: MicroBatch) -> None:
        step = ClockStep(batch)
        quarantine.append(step.rows.filter("problem IS NOT NULL"), batch.name)
        valid_lines = step.rows.filter("problem IS NULL")
        latest_panes = step.carried(state_schema)
        # Seed each window's scan with its latest pane's open time as the first arrival, even if that pane has fired.
        seed_arrivals = latest_panes.select(
            *WINDOW_KEYS,
            F.col("pane_open_us").alias("arrival_us"),
            F.lit(1).alias("message_count"),
        )
        arrivals = with_delay(
            tally_arrivals(valid_lines, WINDOW_KEYS).unionByName(seed_arrivals),
            delay_seconds,
        )
        numbered_panes = aggregate_panes(arrivals, WINDOW_KEYS).join(
            latest_panes.drop("pane_open_us"), WINDOW_KEYS, "left"
        )
        with staged(
            numbered_panes.withColumn(
                "pane_index", F.zeroifnull("pane_index") + F.col("pane_number") - 1
            )
        ) as panes:
            lines_with_panes = join_panes(
                with_delay(valid_lines, delay_seconds), panes, WINDOW_KEYS
            )
            with staged(
                lines_with_panes.select(
                    *PANE_KEYS, "line_id", "line_text", "num_shards"
                )
            ) as new_lines:
                due_lines = step.release(new_lines, F.col("pane_open_us") + delay_us)
                if not due_lines.isEmpty():
                    output_df = fill_shard_counts(
                        due_lines,
                        compute_shard_counts(
                            due_lines, stored_size(), writers.FILE_BYTES, PANE_KEYS
                        ),
                    )
                    manifest.append(
                        write_pane_files(
                            assign_shards_round_robin(output_df), sinks, root
                        ),
                        batch.name,
                    )
            step.finish(
                panes.groupBy(*WINDOW_KEYS).agg(
                    *(F.max(name).alias(name) for name in PANE_KEYS[len(WINDOW_KEYS) :])
                )
            )

    return [Branch("pane-files", validate_lines(lines, sinks), process_batch)]


def get_pane_manifest(spark: SparkSession, root: str) -> AppendTable:
    """Return the manifest (``PANE_FILES_SCHEMA``) of files that ``write_panes`` has committed under ``root``."""
    return AppendTable(spark, f"{root}/_manifest", PANE_FILES_SCHEMA)


def write_text_stream(
    df: DataFrame,
    text_col: str,
    root: str,
    prefix: str,
    delay_seconds: int,
    num_shards: int | None = None,
    suffix: str = "",
    poll_seconds: float | None = None,
) -> None:
    """Write ``text_col`` from a stream with ``window`` and ``arrival_ts`` columns to per-pane files under ``root``.

    Processes the available data and stops, or runs continuously if ``poll_seconds`` is set.
    Calling it again resumes any open panes.
    """
    lines, sink = route_to_single_sink(df, text_col, prefix, num_shards, suffix)
    run(
        write_panes(lines, sink, root, delay_seconds),
        f"{root}/_checkpoint",
        poll_seconds,
    )
