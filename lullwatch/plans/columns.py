"""Output column helpers that format timestamps and binary data independently of time zone and terminal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_epoch_micros(prefix: str) -> Column:
    """Convert the timestamp column ``<prefix>_ts`` to epoch microseconds, aliased as ``<prefix>_us``."""
    return F.unix_micros(f"{prefix}_ts").alias(f"{prefix}_us")


def payload_hex() -> Column:
    """Return the payload as an uppercase hex string."""
    return F.hex("payload").alias("payload_hex")


def delivery_columns() -> list[Column]:
    """Return the columns that identify a delivery: message ID, subscription ID and arrival time."""
    return [F.col("message_id"), F.col("subscription_id"), to_epoch_micros("arrival")]
