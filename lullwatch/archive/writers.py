"""Populate and maintain archives: write windows, merge new lines, and compact by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.archive.store import Archive, stored_size
from lullwatch.functions.clock import DAY, floor_to
from lullwatch.operators.joins import lookup_join
from lullwatch.operators.messages import decode_payloads, drop_heartbeats
from lullwatch.operators.shards import (
    fill_shard_counts,
    assign_shards_without_shuffle,
    shard_by_key,
    compute_shard_counts,
)
from lullwatch.operators.windows import (
    FILE_NAMING_COLUMNS,
    SINK_KEYS,
    WINDOW_KEYS,
    route_to_single_sink,
    filter_valid_lines,
)
from lullwatch.session import cached, cut_and_measure, materialize

FILE_BYTES = 128 << 20


def write_lines(
    valid: DataFrame, sinks: DataFrame, archive: Archive, batch_name: str | None = None
) -> None:
    """Write the ``valid`` lines to the archive, overwriting the windows they belong to.

    Sinks without a fixed shard count get files of about ``FILE_BYTES``.
    """
    with cached(
        compute_shard_counts(valid, stored_size(), FILE_BYTES)
    ) as shard_counts_df:
        archive.write(
            assign_shards_without_shuffle(fill_shard_counts(valid, shard_counts_df)),
            sinks,
            batch_name,
        )


def write_text(
    rows: DataFrame,
    text_col: str,
    archive: Archive,
    prefix: str,
    num_shards: int | None = None,
    suffix: str = "",
) -> None:
    """Write ``text_col`` as one set of files per ``window`` in ``rows``. Null values are skipped."""
    lines, sink = route_to_single_sink(rows, text_col, prefix, num_shards, suffix)
    write_lines(filter_valid_lines(lines, sink), sink, archive)


def write_payloads(
    messages: DataFrame, archive: Archive, prefix: str = "out", num_shards: int = 3
) -> None:
    """Archive the text of every non-heartbeat message by UTC arrival hour, sharded by message ID.

    Unless the file system supports concatenation, each file is written by a single task, so
    ``num_shards`` should scale with hourly volume.
    """
    if num_shards < 1:
        raise ValueError(f"num_shards must be at least 1, got {num_shards}")
    decoded_df = drop_heartbeats(decode_payloads(messages)).withColumn(
        "window", F.window("arrival_ts", "1 hour")
    )
    lines, sink = route_to_single_sink(decoded_df, "payload_text", prefix, num_shards)
    archive.write(
        shard_by_key(filter_valid_lines(lines, sink), F.col("message_id")).drop(
            "line_id"
        ),
        sink,
    )


def merge_lines(valid: DataFrame, sinks: DataFrame, archive: Archive) -> int:
    """Insert the ``valid`` lines whose ``line_id`` is not yet in the archive, and return the number inserted.

    New lines are appended to as few trailing shards of their window as needed, and only those files are
    rewritten. Existing lines keep their order. A retried line always maps to the same window, so
    deduplication only checks IDs from the windows in ``valid``.
    """
    window_start = F.col("window_start_us")
    affected_windows_df, bounds = cut_and_measure(
        valid.select(*WINDOW_KEYS).distinct(),
        first=F.min(window_start),
        last=F.max(window_start),
    )
    candidate_ids_df = archive.line_ids().filter(
        window_start.between(bounds["first"], bounds["last"])
    )
    existing_ids_df = (
        lookup_join(candidate_ids_df, affected_windows_df, WINDOW_KEYS)
        .select("line_id")
        .distinct()
    )
    deduplicated_df = valid.dropDuplicates(["line_id"]).join(
        existing_ids_df, "line_id", "left_anti"
    )
    new_lines, metrics = cut_and_measure(deduplicated_df, lines=F.count("*"))
    if not metrics["lines"]:
        return 0
    shard_plan_df = materialize(_plan_merge_shards(new_lines, archive.manifest()))
    files = materialize(
        archive.manifest().drop("num_shards").join(shard_plan_df, WINDOW_KEYS)
    )
    first_open_shard = F.col("num_shards") - F.col("open_shards")
    open_shards = F.col("open_shards")
    needs_rewrite = F.col("shard") >= first_open_shard

    # Existing lines change shards only if the sink's shard count has been reduced.
    rewrite_files_df = files.filter(needs_rewrite).withColumn(
        "shard", F.least("shard", F.col("num_shards") - 1)
    )
    sharded_df = lookup_join(
        new_lines.drop("num_shards"), shard_plan_df, WINDOW_KEYS
    ).withColumn("shard", first_open_shard + F.pmod(F.xxhash64("line_id"), open_shards))
    archive.amend(
        sharded_df, sinks, rewritten=rewrite_files_df, kept=files.filter(~needs_rewrite)
    )
    return metrics["lines"]


def compact_by_day(
    source: Archive, target: Archive, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact ``source`` into ``target`` as files of about ``file_bytes`` per sink and UTC day of window start.

    Lines from the same input split stay together and in order. Returns one row per sink and day, with
    its window in ``target`` and the number of ``source_windows`` compacted into it.
    """
    day_start = floor_to(F.col("window_start_us"), DAY)
    daily_df = source.manifest().withColumns(
        {
            "source_window": F.struct("window_start_us", "window_end_us"),
            "window_start_us": day_start,
            "window_end_us": day_start + DAY,
            "num_shards": F.lit(None).cast("int"),
        }
    )
    shard_counts_df = compute_shard_counts(daily_df, F.col("byte_count"), file_bytes)
    lines = source.read(
        fill_shard_counts(daily_df.drop("source_window"), shard_counts_df)
    )
    sinks = daily_df.select(*FILE_NAMING_COLUMNS).dropDuplicates(SINK_KEYS)
    target.write(
        shard_by_key(lines, F.xxhash64("position.file", "position.split")), sinks
    )
    return daily_df.groupBy(*WINDOW_KEYS).agg(
        F.count_distinct("source_window").alias("source_windows")
    )


def window_sizes(archive: Archive) -> DataFrame:
    """Return line, byte and file counts per window for the archive's current files."""
    return (
        archive.manifest()
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("byte_count").alias("byte_count"),
            F.count("*").alias("file_count"),
        )
    )


def _plan_merge_shards(new_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compute each affected window's post-merge ``num_shards`` and how many ``open_shards`` receive new lines."""

    def estimate_file_count(byte_count: Column) -> Column:
        return F.ceil(byte_count / FILE_BYTES).cast("int")

    new_stats_df = new_lines.groupBy(*WINDOW_KEYS).agg(
        F.max("num_shards").alias("fixed"), F.sum(stored_size()).alias("new_bytes")
    )
    existing_stats_df = manifest.groupBy(*WINDOW_KEYS).agg(
        F.max("num_shards").alias("shards"), F.sum("byte_count").alias("bytes")
    )
    num_shards = F.coalesce(
        "fixed",
        F.greatest(
            "shards", estimate_file_count(F.zeroifnull("bytes") + F.col("new_bytes"))
        ),
    )
    return new_stats_df.join(existing_stats_df, WINDOW_KEYS, "left").select(
        *WINDOW_KEYS,
        num_shards.alias("num_shards"),
        F.least(num_shards, estimate_file_count(F.col("new_bytes"))).alias(
            "open_shards"
        ),
    )
