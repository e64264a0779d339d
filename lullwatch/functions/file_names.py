"""Names of windowed text files, such as ``out-10:00-10:05-0-of-3.txt``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lullwatch.functions.clock import hour_minute


def base_name(prefix: Column) -> Column:
    """Return the part of a file name prefix after the last slash, or an empty string for a directory or null."""
    return F.substring_index(_or_empty(prefix), "/", -1)


def folder_name(prefix: Column) -> Column:
    """Return a file name prefix up to and including the last slash, or an empty string if there is no slash."""
    return F.left(
        _or_empty(prefix), F.length(_or_empty(prefix)) - F.length(base_name(prefix))
    )


def window_label(prefix: Column, start_us: Column, end_us: Column) -> Column:
    """Build a ``base-HH:mm-HH:mm`` label. It omits the date and seconds, so it is not unique across windows."""
    return F.concat_ws(
        "-", base_name(prefix), hour_minute(start_us), hour_minute(end_us)
    )


def shard_file_name(
    label: Column, shard: Column, num_shards: Column, suffix: Column
) -> Column:
    """Build a ``label-shard-of-N`` file name with unpadded numbers and an optional suffix."""
    stem = F.concat_ws(
        "-", label, shard.cast("string"), F.lit("of"), num_shards.cast("string")
    )
    return F.concat(stem, _or_empty(suffix))


def sanitize_path_part(text: Column) -> Column:
    """Replace each character in ``text`` that is invalid in a file name with an underscore."""
    return F.regexp_replace(_or_empty(text), r"[/:\\\x00-\x1F]", "_")


def relative_folder(prefix: Column) -> Column:
    """Return ``folder_name`` as a relative path, dropping empty, ``.`` and ``..`` segments to prevent path traversal."""
    segments = F.filter(
        F.split(folder_name(prefix), "/"), lambda segment: ~segment.isin("", ".", "..")
    )
    return F.array_join(
        F.transform(
            segments, lambda segment: F.concat(sanitize_path_part(segment), F.lit("/"))
        ),
        "",
    )


def _or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))
