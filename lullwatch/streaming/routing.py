"""Streaming message routing: record, fan out, forward or load messages, or republish an archive."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lullwatch.archive.store import Archive
from lullwatch.functions.checks import require_non_null
from lullwatch.functions.json import typed_json_object
from lullwatch.operators.deliveries import MESSAGE_KEY
from lullwatch.operators.messages import (
    drop_heartbeats,
    encode_messages,
    forward_payloads,
    real_messages,
)
from lullwatch.session import cached
from lullwatch.sources.results import AppendTable
from lullwatch.sources.topics import Topic
from lullwatch.streaming.branches import Branch, MicroBatch

LEDGER_SCHEMA = """sink_id long, window_start_us long, window_end_us long, path string, starts_with_mark boolean,
    file_lines long, origin string, first_line long, line_count long, lines_read long"""

# Keep unbounded state on disk in RocksDB rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def record_messages(messages: DataFrame, log: AppendTable) -> Branch:
    """Append every message to ``log`` unchanged."""
    return Branch("record", messages, lambda batch: log.append(batch.rows, batch.name))


def fan_out(
    stream: DataFrame,
    outputs: Sequence[tuple[Callable[[DataFrame], DataFrame], AppendTable]],
) -> Branch:
    """Read each batch once, apply each output's transform, and append the result to its table.

    If a batch fails between writes, the retry skips the tables that already committed it.
    """

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            for transform, table in outputs:
                table.append(transform(batch_df), batch.name)

    return Branch("fan-out", stream, process_batch)


def forward(messages: DataFrame, topic: Topic, producer: str = "forwarder") -> Branch:
    """Publish every non-heartbeat payload to ``topic`` as soon as it is read."""

    def process_batch(batch: MicroBatch) -> None:
        if not batch.rows.isEmpty():
            topic.publish(batch.rows, producer, batch.name)

    return Branch("forward", forward_payloads(messages), process_batch)


def forward_deduplicated(
    messages: DataFrame, topic: Topic, producer: str = "forwarder"
) -> Branch:
    """Like ``forward``, but publish only the first delivery of each message per subscription.

    The state is a delivery count per message, without payloads. It never expires, because a duplicate
    can arrive at any time. A message is new if all its deliveries so far are in the current batch.
    Unlike ``dropDuplicates``, this keeps the earliest delivery and pre-aggregates duplicates before the shuffle.
    """
    deliveries = (
        forward_payloads(messages)
        .drop("attributes")
        .withColumns(require_non_null(["message_id"]))
    )
    delivery_counts = (
        real_messages(messages)
        .groupBy(*MESSAGE_KEY)
        .agg(F.count("*").alias("ever_delivered"))
    )

    def process_batch(batch: MicroBatch) -> bool:
        is_delivery = F.isnull("ever_delivered")
        earliest = F.min(
            F.when(is_delivery, F.struct("arrival_ts", "publish_ts", "payload"))
        )
        is_new = F.count_if(is_delivery) == F.max("ever_delivered")
        deduplicated_df = batch.rows.groupBy(*MESSAGE_KEY).agg(
            earliest.alias("earliest"), is_new.alias("is_new")
        )
        return topic.publish(
            deduplicated_df.filter("is_new").select(*MESSAGE_KEY, "earliest.*"),
            producer,
            batch.name,
        )

    combined_df = deliveries.unionByName(delivery_counts, allowMissingColumns=True)
    return Branch(
        "forward-once", combined_df, process_batch, "update", ROCKSDB_STATE_SETTINGS
    )


def load_json(
    messages: DataFrame, schema: StructType, table: AppendTable, rejects: AppendTable
) -> Branch:
    """Parse non-heartbeat payloads as JSON, appending valid messages to ``table`` and the rest to ``rejects``.

    A valid payload is a JSON object with every field in ``schema``. Types are not coerced. Rejected messages
    keep their raw bytes and attributes, and have a ``status`` of ``not_json`` or ``bad_fields``.
    """
    parsed = F.col("_parsed")
    has_all_fields = reduce(
        operator.and_, (parsed[name].isNotNull() for name in schema.names)
    )
    status = F.when(parsed.isNull(), "not_json").otherwise("bad_fields")

    def select_valid(df: DataFrame) -> DataFrame:
        return df.filter(has_all_fields).withColumns(
            {name: parsed[name] for name in schema.names}
        )

    def select_rejected(df: DataFrame) -> DataFrame:
        return df.filter(~has_all_fields).withColumn("status", status)

    payload_text = F.try_validate_utf8(F.col("payload").cast("string"))
    stream = real_messages(messages).withColumn(
        "_parsed", typed_json_object(payload_text, schema)
    )
    return fan_out(stream, [(select_valid, table), (select_rejected, rejects)])


def republish_archive(
    archive: Archive, topic: Topic, ledger: AppendTable, producer: str = "archive"
) -> Branch:
    """Publish each non-heartbeat line in the archive once, with its sink and window.

    Before publishing, each batch records the file segments it consumes and their line counts in ``ledger``
    (``LEDGER_SCHEMA``). Those segments are skipped if compaction later merges them into another file.
    """

    def process_batch(batch: MicroBatch) -> None:
        line_counts = batch.rows.groupBy("path").agg(F.count("*").alias("file_lines"))
        with cached(archive.manifest().join(line_counts, "path")) as files:
            unread_parts = archive.parts(files).join(
                ledger.read(), "origin", "left_anti"
            )
            lines_read = F.least(
                F.col("file_lines") - F.col("first_line"), "line_count"
            )
            ledger.append(unread_parts.withColumn("lines_read", lines_read), batch.name)

        lines = archive.identify_parts(
            batch.rows, ledger.folder.read([batch.name], ledger.schema)
        )
        messages = encode_messages(
            drop_heartbeats(lines.withColumnRenamed("line_text", "payload_text"))
        )
        topic.publish(messages, producer, batch.name)

    return Branch("republish", archive.stream(), process_batch)
