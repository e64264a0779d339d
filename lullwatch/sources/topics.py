"""Topics: message directories that multiple producers append to and multiple subscribers stream from.

Batches are partitioned into segments by publish time, e.g. ``topic/0002999999/producer.batch/``.
A subscriber lists only the segments from its read position onward, so the
cost of a poll does not grow with the age of the topic.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.schemas import MESSAGES_SCHEMA
from lullwatch.sources.folders import Folder
from lullwatch.sources.results import AppendTable

SEGMENT_SECONDS = 600


class Topic:
    """A directory of messages, each tagged with the name of its producer.

    ``extra_columns`` is a DDL string declaring additional message columns. A subscription
    is the checkpoint of a query that reads ``subscribe()``.
    """

    def __init__(self, spark: SparkSession, path: str, extra_columns: str = "") -> None:
        self.spark = spark
        columns = [
            MESSAGES_SCHEMA.toNullable().toDDL(),
            "producer string",
            extra_columns,
        ]
        self._table = AppendTable(spark, path, ", ".join(filter(None, columns)))
        self._incoming = AppendTable(spark, f"{path}/_incoming", self._table.schema)

    def publish(self, messages: DataFrame, producer: str, batch_name: str) -> bool:
        """Append ``messages`` atomically and return whether the DataFrame was evaluated.

        A retry with the same ``producer`` and ``batch_name`` does not evaluate it again.
        Only ``payload`` is required. The other message columns default to null.
        """
        if "." in producer:
            raise ValueError(f"a producer's name cannot hold a dot, got {producer!r}")
        name = Folder.checked_name(f"{producer}.{batch_name}")
        root = self._table.folder
        if root.has_match(f"[0-9]*/{name}"):
            return False
        # Choose the segment only after the batch is fully written, so a slow write cannot land in a closed segment.
        written = self._incoming.append(self._stamp(messages, producer), name)
        Folder(self.spark, root.child(_format_segment_name(time.time()))).adopt(
            self._incoming.folder.child(name), name
        )
        return written

    def publish_new(
        self, messages: DataFrame, producer: str, keys: Sequence[str]
    ) -> None:
        """Append the messages whose ``keys`` this producer has not already published to the topic."""
        unpublished = self._table.lacking(
            self._stamp(messages, producer), ["producer", *keys]
        )
        self.publish(unpublished, producer, uuid.uuid4().hex)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._table.read()

    def subscribe(self, since: float = 0) -> DataFrame:
        """Stream the messages, skipping segments that ended at or before ``since`` (epoch seconds).

        Externally written batches whose names start with a letter are always read.
        """
        return self._table.stream(
            f"{{[A-Za-z]*,{_build_segment_glob(_format_segment_name(since))}}}"
            if since
            else ""
        )

    def consumed(self, until: float) -> list[str]:
        """Return the segments that ended at or before ``until`` (epoch seconds), for a retention policy to delete.

        Pass the minimum ``get_read_position`` across all subscriptions.
        """
        root = self._table.folder
        return [
            root.child(name)
            for name in root.names()
            if name.isdigit() and name < _format_segment_name(until)
        ]

    def _stamp(self, messages: DataFrame, producer: str) -> DataFrame:
        missing_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in MESSAGES_SCHEMA
            if field.name not in ("payload", *messages.columns)
        }
        return messages.withColumns({**missing_columns, "producer": F.lit(producer)})


def _format_segment_name(epoch_seconds: float) -> str:
    return f"{int(epoch_seconds // SEGMENT_SECONDS):010d}"


def _build_segment_glob(first_segment: str) -> str:
    """Build glob alternatives for same-width numbers >= ``first_segment``: itself, or a prefix plus a greater digit."""
    later_globs = [
        f"{first_segment[:index]}[{int(digit) + 1}-9]*"
        for index, digit in enumerate(first_segment)
        if digit != "9"
    ]
    return ",".join([first_segment, *later_globs])
