"""Jobs that plan, write and maintain windowed text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.archive import writers
from lullwatch.archive.named_files import PANE_KEYS
from lullwatch.archive.store import Archive
from lullwatch.functions.clock import DAY, floor_to, utc_date
from lullwatch.functions.payloads import payload_size
from lullwatch.operators import shards, windows
from lullwatch.operators.windows import WINDOW_KEYS
from lullwatch.session import materialize, resolve_output_dir, materialize_partitions
from lullwatch.sources.results import AppendTable, save_snapshot
from lullwatch.sources.tables import TableFiles, read_table, read_tables
from lullwatch.sources.topics import Topic
from lullwatch.streaming.branches import run
from lullwatch.streaming.replay import replay
from lullwatch.streaming.routing import LEDGER_SCHEMA, republish_archive
from lullwatch.streaming.windowed_text import (
    QUARANTINED_LINES_SCHEMA,
    get_pane_manifest,
    write_complete_windows,
    write_panes,
)


def label_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid line the window label used in output file names."""
    return windows.label_windows(*_read_valid_lines_and_sinks(spark, data_dir)).select(
        "line_id", *WINDOW_KEYS, "label"
    )


def shard_windows(
    spark: SparkSession, data_dir: str, rows_per_shard: int = 500
) -> DataFrame:
    """Shard each window's lines round-robin, deriving the shard count from the row count if the sink sets none."""
    valid_lines, _ = _read_valid_lines_and_sinks(spark, data_dir)
    with_shard_counts = shards.fill_shard_counts(
        valid_lines,
        materialize(shards.compute_shard_counts(valid_lines, F.lit(1), rows_per_shard)),
    )
    return shards.assign_shards_round_robin(
        with_shard_counts.select("line_id", *WINDOW_KEYS, "num_shards")
    )


def window_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name and row count of each window's shard files, using ``line_id`` as the shard key."""
    valid_lines, sinks = _read_valid_lines_and_sinks(spark, data_dir)
    return windows.build_file_manifest(
        shards.shard_by_key(valid_lines, F.col("line_id")), sinks
    )


def file_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose files would overwrite each other because file names omit the date and seconds."""
    return windows.find_file_name_collisions(
        *_read_valid_lines_and_sinks(spark, data_dir)
    )


def window_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps between each sink's windows."""
    valid_lines, _ = _read_valid_lines_and_sinks(spark, data_dir)
    return windows.find_coverage_gaps(valid_lines)


def write_windowed_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lines to sharded text files by sink and window, quarantining the invalid ones."""
    output_dir = resolve_output_dir(spark, out_dir)
    lines, sinks = read_tables(spark, data_dir, "window_lines", "file_sinks")
    validated_lines = windows.validate_lines(lines, sinks)
    archive = Archive(spark, f"{output_dir}/archive")
    save_snapshot(
        validated_lines.filter("problem IS NOT NULL"), f"{output_dir}/invalid_lines"
    )
    writers.write_lines(validated_lines.filter("problem IS NULL"), sinks, archive)
    return archive.read().select(
        *WINDOW_KEYS, "label", "shard", F.col("line_text").alias("line")
    )


def stream_windowed_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grace_seconds: int = 600,
) -> DataFrame:
    """Stream lines to the text sink, writing each window's files once, when the window closes."""
    output_dir = resolve_output_dir(spark, out_dir)
    line_files = TableFiles(spark, data_dir, "window_lines")
    sinks = read_table(spark, data_dir, "file_sinks")
    archive = Archive(spark, f"{output_dir}/archive")
    quarantine_table = AppendTable(
        spark, f"{output_dir}/set_aside", QUARANTINED_LINES_SCHEMA
    )
    replay(
        line_files,
        lambda stream: write_complete_windows(
            stream, sinks, archive, quarantine_table, grace_seconds
        ),
        output_dir,
    )
    return writers.window_sizes(archive)


def stream_pane_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delay_seconds: int = 3600,
) -> DataFrame:
    """Write numbered files to the sink's directory each time a window fires, so late lines are never dropped."""
    output_dir = resolve_output_dir(spark, out_dir)
    line_files = TableFiles(spark, data_dir, "window_lines")
    sinks = read_table(spark, data_dir, "file_sinks")
    replay(
        line_files,
        lambda stream: write_panes(stream, sinks, f"{output_dir}/files", delay_seconds),
        output_dir,
    )
    return (
        get_pane_manifest(spark, f"{output_dir}/files")
        .read()
        .groupBy(*PANE_KEYS, "folder")
        .agg(
            *(F.sum(name).alias(name) for name in ("line_count", "byte_count")),
            F.count("*").alias("file_count"),
        )
    )


def archive_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_shards: int = 3
) -> DataFrame:
    """Archive all forwarded payloads as hourly, sharded text files, and return the file manifest."""
    archive = Archive(spark, f"{resolve_output_dir(spark, out_dir)}/archive")
    writers.write_payloads(
        read_table(spark, data_dir, "messages"), archive, num_shards=num_shards
    )
    return archive.manifest().select(
        "window_start_us", "shard", "file_name", "line_count", "byte_count"
    )


def merge_late_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive on-time lines, then merge late lines in daily batches, deduplicating by ``line_id``."""
    valid_lines, sinks = _read_valid_lines_and_sinks(spark, data_dir)
    archive = Archive(spark, f"{resolve_output_dir(spark, out_dir)}/archive")
    arrival_us = F.unix_micros("arrival_ts")
    is_late = arrival_us >= F.col("window_end_us")
    arrival_day_us = floor_to(arrival_us, DAY)
    for batch in [
        valid_lines.filter(~is_late),
        *materialize_partitions(valid_lines.filter(is_late), arrival_day_us),
    ]:
        writers.merge_lines(batch, sinks, archive)

    merge_stats = (
        archive.line_ids()
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.count_if(~is_late).alias("on_time_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.count_distinct(F.when(is_late, F.col("revision"))).alias("revisions"),
        )
    )
    return merge_stats.join(writers.window_sizes(archive), WINDOW_KEYS).select(
        *merge_stats.columns, "byte_count"
    )


def replay_archive(
    spark: SparkSession, archive_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish archived lines as messages, excluding heartbeats, and return totals per window."""
    output_dir = resolve_output_dir(spark, out_dir)
    archive = Archive.existing(spark, archive_dir)
    topic = Topic(
        spark,
        f"{output_dir}/topic",
        "sink_id long, window_start_us long, window_end_us long",
    )
    ledger = AppendTable(spark, f"{output_dir}/read_parts", LEDGER_SCHEMA)
    run([republish_archive(archive, topic, ledger)], f"{output_dir}/checkpoint")
    published_totals = (
        topic.read()
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.count("*").alias("published_count"),
            F.sum(payload_size(F.col("payload"))).alias("published_bytes"),
        )
    )
    read_totals = (
        ledger.read().groupBy(*WINDOW_KEYS).agg(F.sum("lines_read").alias("lines_read"))
    )
    return read_totals.join(published_totals, WINDOW_KEYS, "left").fillna(
        {"published_count": 0, "published_bytes": 0}
    )


def compact_window_files(
    spark: SparkSession, archive_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact an archive's small files by sink and day into a separate archive."""
    daily_archive = Archive(spark, f"{resolve_output_dir(spark, out_dir)}/daily")
    compaction_stats = writers.compact_by_day(
        Archive.existing(spark, archive_dir), daily_archive
    )
    return compaction_stats.join(
        writers.window_sizes(daily_archive), WINDOW_KEYS
    ).select(
        "sink_id",
        utc_date(F.col("window_start_us")).alias("window_day"),
        "source_windows",
        "line_count",
        "byte_count",
        "file_count",
    )


def _read_valid_lines_and_sinks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines, sinks = read_tables(spark, data_dir, "window_lines", "file_sinks")
    return windows.filter_valid_lines(lines, sinks), sinks
