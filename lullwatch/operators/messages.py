"""Stateless monitor transformations for both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.payloads import HEARTBEAT, is_heartbeat, payload_text
from lullwatch.schemas import ATTRIBUTES_TYPE


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` and ``attributes`` with ``payload_text``. Malformed bytes never raise an error."""
    return messages.withColumn("payload_text", payload_text(F.col("payload"))).drop(
        "payload", "attributes"
    )


def drop_heartbeats(texts: DataFrame) -> DataFrame:
    """Filter out rows whose ``payload_text`` is a heartbeat."""
    return texts.filter(~is_heartbeat(F.col("payload_text")))


def encode_messages(texts: DataFrame) -> DataFrame:
    """Replace ``payload_text`` with a UTF-8 encoded ``payload`` and null ``attributes``."""
    message_columns = {
        "payload": F.col("payload_text").cast("binary"),
        "attributes": F.lit(None).cast(ATTRIBUTES_TYPE),
    }
    return texts.withColumns(message_columns).drop("payload_text")


def forward_payloads(messages: DataFrame) -> DataFrame:
    """Return the messages a monitor forwards: non-heartbeat payloads as valid UTF-8, without attributes."""
    return (
        messages.transform(decode_payloads)
        .transform(drop_heartbeats)
        .transform(encode_messages)
    )


def real_messages(messages: DataFrame) -> DataFrame:
    """Return the non-heartbeat messages with their original payload bytes and attributes."""
    return messages.filter(~is_heartbeat(F.col("payload")))


def is_idle() -> Column:
    """Return whether a pane has exactly one message, which is assumed to be the monitor's own heartbeat."""
    return F.col("message_count") == 1


def filter_idle_panes(panes: DataFrame) -> DataFrame:
    """Keep panes with exactly one message, regardless of its payload."""
    return panes.filter(is_idle())


def format_count_messages(panes: DataFrame) -> DataFrame:
    """Emit one message at each pane's close time, containing the message count as a decimal string."""
    return _pane_messages(panes, F.col("message_count").cast("string"))


def make_heartbeats(panes: DataFrame) -> DataFrame:
    """Emit one heartbeat at each pane's close time, regardless of the message count."""
    return _pane_messages(panes, F.lit(HEARTBEAT))


def idle_signals(panes: DataFrame) -> DataFrame:
    """Emit the message ``1`` for each idle pane."""
    return panes.transform(filter_idle_panes).transform(format_count_messages)


def _pane_messages(panes: DataFrame, text: Column) -> DataFrame:
    message_columns = {
        "message_id": F.lit(None).cast("long"),
        "arrival_ts": F.timestamp_micros("pane_close_us"),
        "payload_text": text,
    }
    return encode_messages(panes.withColumns(message_columns))
