"""Column expressions for decoding message payloads, measuring their size and detecting heartbeats."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The heartbeat payload and the line terminators recognized by the heartbeat filter.
HEARTBEAT = "dummy"
LINE_BREAKS = (
    "\n",
    "\r",
    "\N{NEXT LINE}",
    "\N{LINE SEPARATOR}",
    "\N{PARAGRAPH SEPARATOR}",
)

REPLACEMENT = "\N{REPLACEMENT CHARACTER}"


def payload_text(payload: Column) -> Column:
    """Decode the payload as UTF-8, replacing each invalid sequence with U+FFFD and null with an empty string."""
    return F.coalesce(F.make_valid_utf8(payload.cast("string")), F.lit(""))


def payload_size(payload: Column) -> Column:
    """Return the size of a binary or string payload in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(payload), F.lit(0)).cast("long")


def is_heartbeat(payload: Column) -> Column:
    """Return whether a binary or string payload is a single line starting with ``HEARTBEAT``. Never null.

    The check compares bytes, so the result is the same before and after decoding.
    """
    text = payload.cast("string")
    has_line_break = reduce(
        operator.or_, (text.contains(line_break) for line_break in LINE_BREAKS)
    )
    return payload.isNotNull() & text.startswith(HEARTBEAT) & ~has_line_break


def is_exact_heartbeat(payload: Column) -> Column:
    """Return whether a payload exactly matches the monitor's own heartbeat. Never null."""
    return payload.cast("string").eqNullSafe(HEARTBEAT)


def is_malformed(payload: Column) -> Column:
    """Return whether the payload contains invalid UTF-8. Never null."""
    return payload.isNotNull() & ~F.is_valid_utf8(payload.cast("string"))


def replacement_count(payload: Column) -> Column:
    """Count the U+FFFD characters introduced by decoding, excluding those already in the payload."""
    return _count_replacements(payload_text(payload)) - _count_replacements(
        payload.cast("string")
    )


def attribute_pairs(attributes: Column) -> Column:
    """Convert an attribute map to sorted ``key=value`` strings, rendering null values as empty."""

    def format_entry(entry: Column) -> Column:
        return F.concat(entry["key"], F.lit("="), F.coalesce(entry["value"], F.lit("")))

    return F.sort_array(F.transform(F.map_entries(attributes), format_entry))


def _count_replacements(text: Column) -> Column:
    removed_bytes = payload_size(text) - payload_size(
        F.replace(text, F.lit(REPLACEMENT))
    )
    return (removed_bytes / len(REPLACEMENT.encode())).cast("long")
