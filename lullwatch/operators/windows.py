"""Validate text lines with sender-assigned time windows, and map those windows to output files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.file_names import folder_name, shard_file_name, window_label
from lullwatch.operators.joins import lookup_join
from lullwatch.operators.timeline import compute_coverage_depth, find_gaps_and_overlaps
from lullwatch.schemas import TIME_WINDOW_TYPE

SINK_KEYS = ["sink_id"]
FILE_NAMING_COLUMNS = ["sink_id", "filename_prefix", "file_suffix"]
WINDOW_KEYS = ["sink_id", "window_start_us", "window_end_us"]


def route_to_single_sink(
    df: DataFrame,
    text_col: str,
    prefix: str,
    num_shards: int | None = None,
    suffix: str = "",
) -> tuple[DataFrame, DataFrame]:
    """Route ``text_col`` of ``df`` to a single sink, and return the lines and sink DataFrames.

    ``df`` needs a ``window`` column as produced by ``F.window``; its other columns are preserved. If it
    has no ``line_id`` column, the id is a hash of the window and text.
    """
    if "window" not in df.columns:
        raise ValueError("rows need a window column, a struct of start and end")
    sink_id = F.lit(0).cast("long")
    sink = df.sparkSession.range(0, 1, numPartitions=1).select(
        sink_id.alias("sink_id"),
        F.lit(prefix).cast("string").alias("filename_prefix"),
        F.lit(num_shards).cast("int").alias("num_shards"),
        F.lit(suffix).alias("file_suffix"),
    )
    line_cols = {
        "line_id": (
            F.col("line_id")
            if "line_id" in df.columns
            else F.xxhash64("window", text_col)
        ),
        "sink_id": sink_id,
        "time_window": F.col("window").cast(TIME_WINDOW_TYPE),
        "line_text": F.col(text_col),
        "arrival_ts": (
            F.col("arrival_ts")
            if "arrival_ts" in df.columns
            else F.lit(None).cast("timestamp")
        ),
    }
    return df.withColumns(line_cols).drop("window"), sink


def validate_lines(lines: DataFrame, sinks: DataFrame) -> DataFrame:
    """Flatten ``time_window``, add the sink's ``num_shards`` and record any validation error in ``problem``.

    ``num_shards`` is null unless the sink configures a positive value. ``lines`` may be a streaming DataFrame.
    Raises ``ValueError`` if the window column is missing, because file names depend on it.
    """
    if "time_window" not in lines.columns:
        raise ValueError(
            "lines need a time_window column, a struct of start_ts and end_ts"
        )
    settings = sinks.select(
        "sink_id",
        configured_num_shards().alias("num_shards"),
        F.lit(True).alias("_listed"),
    )
    start = F.unix_micros("time_window.start_ts")
    end = F.unix_micros("time_window.end_ts")
    validation_error = (
        F.when(F.isnull("_listed"), "unknown_sink")
        .when(F.isnull("line_text"), "no_text")
        .when(start.isNull() | end.isNull(), "no_window")
        .when(start >= end, "empty_window")
    )
    return (
        lookup_join(lines, settings, SINK_KEYS, "left")
        .withColumns(
            {
                "window_start_us": start,
                "window_end_us": end,
                "problem": validation_error,
            }
        )
        .drop("time_window", "_listed")
    )


def filter_valid_lines(lines: DataFrame, sinks: DataFrame) -> DataFrame:
    """Return the lines that pass ``validate_lines``."""
    return validate_lines(lines, sinks).filter(F.isnull("problem")).drop("problem")


def configured_num_shards() -> Column:
    """Return a sink's ``num_shards`` if it is positive, otherwise null (unspecified)."""
    return F.when(F.col("num_shards") > 0, F.col("num_shards"))


def label_windows(lines: DataFrame, sinks: DataFrame) -> DataFrame:
    """Add each line's window ``label``, derived from its sink's filename prefix and the window bounds."""
    prefixes = sinks.select("sink_id", "filename_prefix")
    return (
        lookup_join(lines, prefixes, SINK_KEYS)
        .withColumn("label", _window_label_column())
        .drop("filename_prefix")
    )


def with_file_names(files: DataFrame, sinks: DataFrame) -> DataFrame:
    """Add the sink's ``FILE_NAMING_COLUMNS``, ``folder``, ``label`` and ``file_name`` to each shard file's row."""
    file_name = shard_file_name(
        _window_label_column(),
        F.col("shard"),
        F.col("num_shards"),
        F.col("file_suffix"),
    )
    name_cols = {
        "folder": folder_name(F.col("filename_prefix")),
        "label": _window_label_column(),
        "file_name": file_name,
    }
    return files.join(sinks.select(*FILE_NAMING_COLUMNS), SINK_KEYS).withColumns(
        name_cols
    )


def build_file_manifest(sharded_lines: DataFrame, sinks: DataFrame) -> DataFrame:
    """Return the name and ``row_count`` of each file that the sharded lines would be written to."""
    file_keys = [*WINDOW_KEYS, "shard", "num_shards"]
    files = sharded_lines.groupBy(*file_keys).agg(F.count("*").alias("row_count"))
    return with_file_names(files, sinks).select(
        *file_keys, "folder", "label", "file_name", "row_count"
    )


def find_file_name_collisions(valid_lines: DataFrame, sinks: DataFrame) -> DataFrame:
    """Find paths that multiple windows would write to, and count the rows the last writer would overwrite."""
    file_sets = (
        valid_lines.fillna({"num_shards": 1})
        .groupBy(*WINDOW_KEYS, "num_shards")
        .count()
        .withColumn("shard", F.lit(0))
    )
    last_write_row_count = F.max_by(
        "count", F.struct("window_end_us", "window_start_us", "sink_id")
    )
    return (
        with_file_names(file_sets, sinks)
        .groupBy(F.concat("folder", "file_name").alias("first_path"))
        .agg(
            F.count("*").alias("file_sets"),
            F.count_distinct("sink_id").alias("sink_count"),
            F.sum("count").alias("row_count"),
            (F.sum("count") - last_write_row_count).alias("rows_at_risk"),
        )
        .filter("file_sets > 1")
    )


def find_coverage_gaps(valid_lines: DataFrame) -> DataFrame:
    """Find every maximal ``gap`` or ``overlap`` interval between each sink's windows."""
    windows = (
        valid_lines.select(*WINDOW_KEYS)
        .distinct()
        .toDF("sink_id", "start_us", "end_us")
    )
    return find_gaps_and_overlaps(compute_coverage_depth(windows, SINK_KEYS), SINK_KEYS)


def _window_label_column() -> Column:
    return window_label(
        F.col("filename_prefix"), F.col("window_start_us"), F.col("window_end_us")
    )
