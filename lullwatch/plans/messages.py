"""Jobs that read, convert, publish and store messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lullwatch.functions.payloads import attribute_pairs, payload_size
from lullwatch.operators import messages as steps
from lullwatch.operators.deliveries import MESSAGE_KEY
from lullwatch.operators.dumps import parse_dump_lines
from lullwatch.operators.payloads import build_payload_upserts
from lullwatch.plans.columns import delivery_columns, to_epoch_micros, payload_hex
from lullwatch.schemas import (
    DUMP_LINES_SCHEMA,
    FORWARDED_COLUMNS,
    MESSAGES_SCHEMA,
    STORED_PAYLOADS_SCHEMA,
)
from lullwatch.session import materialize, resolve_output_dir
from lullwatch.sources.results import AppendTable, VersionedTable
from lullwatch.sources.tables import TableFiles, read_table, stream_table
from lullwatch.sources.topics import Topic
from lullwatch.streaming import routing
from lullwatch.streaming.branches import run
from lullwatch.streaming.replay import replay


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload to text, replacing malformed bytes instead of failing."""
    decoded_df = steps.decode_payloads(read_table(spark, data_dir, "messages"))
    return decoded_df.select(
        *delivery_columns(),
        "payload_text",
        F.length("payload_text").cast("long").alias("char_count"),
    )


def drop_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out heartbeats and return the decoded payloads of the remaining messages."""
    decoded_df = steps.decode_payloads(read_table(spark, data_dir, "messages"))
    return steps.drop_heartbeats(decoded_df).select(*delivery_columns(), "payload_text")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored payload as a message for republishing."""
    return steps.encode_messages(read_table(spark, data_dir, "stored_payloads")).select(
        *MESSAGE_KEY, payload_hex()
    )


def read_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the message stream, preserving raw payloads and attributes. Reruns read only new files."""
    out = resolve_output_dir(spark, out_dir)
    log_table = AppendTable(spark, f"{out}/log", MESSAGES_SCHEMA)
    run(
        [routing.record_messages(stream_table(spark, data_dir, "messages"), log_table)],
        f"{out}/checkpoint",
    )
    return log_table.read().select(
        "message_id",
        "subscription_id",
        to_epoch_micros("publish"),
        to_epoch_micros("arrival"),
        payload_hex(),
        attribute_pairs(F.col("attributes")).alias("attribute_pairs"),
    )


def publish_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_name: str = "initial",
) -> DataFrame:
    """Publish text from two producers to one topic. Writes are idempotent per ``batch_name``."""
    topic = Topic(spark, f"{resolve_output_dir(spark, out_dir)}/topic")
    for producer, id_column, text_column in (
        ("documents", "doc_id", "text"),
        ("window_lines", "line_id", "line_text"),
    ):
        text_df = (
            read_table(spark, data_dir, producer)
            .select(id_column, text_column)
            .toDF("message_id", "payload_text")
        )
        topic.publish(
            steps.encode_messages(text_df.dropna(subset="payload_text")),
            producer,
            batch_name,
        )
    return topic.read().select(
        "producer",
        "message_id",
        payload_size(F.col("payload")).alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_sha256"),
    )


def fan_out(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fan out messages to raw, text and metadata-only sinks, and return totals per branch and subscription."""
    out = resolve_output_dir(spark, out_dir)
    stream = stream_table(spark, data_dir, "messages").drop("attributes")
    delivery_ddl = "message_id long, subscription_id long, arrival_ts timestamp"
    raw_table = AppendTable(spark, f"{out}/raw", f"{delivery_ddl}, payload binary")
    text_table = AppendTable(
        spark, f"{out}/text", f"{delivery_ddl}, payload_text string"
    )
    count_table = AppendTable(spark, f"{out}/count", delivery_ddl)
    outputs = [
        (lambda df: df, raw_table),
        (steps.decode_payloads, text_table),
        (lambda df: df.drop("payload"), count_table),
    ]
    run([routing.fan_out(stream, outputs)], f"{out}/checkpoint")

    branch_dfs = [
        table.read().select(
            F.lit(name).alias("branch"),
            "subscription_id",
            "arrival_ts",
            size.alias("size"),
        )
        for name, table, size in (
            ("raw", raw_table, payload_size(F.col("payload"))),
            ("text", text_table, payload_size(F.col("payload_text"))),
            ("count", count_table, F.lit(0)),
        )
    ]
    return (
        reduce(DataFrame.unionByName, branch_dfs)
        .groupBy("branch", "subscription_id")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("size").alias("byte_count"),
            F.unix_micros(F.max("arrival_ts")).alias("last_arrival_us"),
        )
    )


def forward_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream all non-heartbeat payloads to the downstream topic."""
    out = resolve_output_dir(spark, out_dir)
    topic = Topic(spark, f"{out}/forwarded")
    run(
        [routing.forward(stream_table(spark, data_dir, "messages"), topic)],
        f"{out}/checkpoint",
    )
    return topic.read().select(*delivery_columns(), payload_hex())


def stream_forward_once(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forward non-heartbeat messages, deduplicating per subscription regardless of how late redeliveries arrive."""
    out = resolve_output_dir(spark, out_dir)
    topic = Topic(spark, f"{out}/forwarded")
    message_files = TableFiles(spark, data_dir, "messages", FORWARDED_COLUMNS)
    replay(
        message_files, lambda stream: [routing.forward_deduplicated(stream, topic)], out
    )
    return steps.decode_payloads(topic.read()).select(
        *MESSAGE_KEY, to_epoch_micros("arrival"), "payload_text"
    )


def import_message_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the valid lines of a JSON dump to a topic and quarantine the rest, skipping lines already imported."""
    out = resolve_output_dir(spark, out_dir)
    topic = Topic(spark, f"{out}/topic", "dump_line_id long")
    quarantine = AppendTable(
        spark, f"{out}/quarantine", f"{DUMP_LINES_SCHEMA.toDDL()}, status string"
    )
    parsed_df = materialize(parse_dump_lines(read_table(spark, data_dir, "dump_lines")))
    topic.publish_new(parsed_df.filter("status = 'ok'"), "dump", ["dump_line_id"])
    quarantine.append(
        quarantine.lacking(parsed_df.filter("status != 'ok'"), ["dump_line_id"])
    )

    published_df = topic.read().select(
        "dump_line_id",
        "subscription_id",
        F.lit("ok").alias("status"),
        "message_id",
        to_epoch_micros("publish"),
        payload_hex(),
        F.zeroifnull(F.array_size(F.map_keys("attributes"))).alias("attribute_count"),
    )
    return published_df.unionByName(
        quarantine.read().drop("raw_line"), allowMissingColumns=True
    )


def load_payload_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert non-heartbeat payloads into the payload table, seeding it from ``stored_payloads`` on the first run."""
    table = VersionedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/payloads",
        STORED_PAYLOADS_SCHEMA,
        MESSAGE_KEY,
    )
    if not table.exists():
        table.replace(read_table(spark, data_dir, "stored_payloads"))
    table.upsert(
        build_payload_upserts(read_table(spark, data_dir, "messages"), table.read())
    )
    return table.read().select(
        *MESSAGE_KEY,
        "payload_text",
        to_epoch_micros("first_arrival"),
        to_epoch_micros("last_arrival"),
    )


def load_json_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fields: str = "unit string, reading double, ok boolean",
) -> DataFrame:
    """Stream non-heartbeat JSON payloads into a table, quarantining those that do not match the ``fields`` schema."""
    out = resolve_output_dir(spark, out_dir)
    payload_schema = StructType.fromDDL(fields)
    table = AppendTable(
        spark,
        f"{out}/table",
        f"message_id long, subscription_id long, arrival_ts timestamp, {fields}",
    )
    rejects = AppendTable(
        spark, f"{out}/rejects", f"{MESSAGES_SCHEMA.toDDL()}, status string"
    )
    run(
        [
            routing.load_json(
                stream_table(spark, data_dir, "messages"),
                payload_schema,
                table,
                rejects,
            )
        ],
        f"{out}/checkpoint",
    )
    combined_df = (
        table.read()
        .withColumn("status", F.lit("loaded"))
        .unionByName(rejects.read(), allowMissingColumns=True)
    )
    return combined_df.select(*delivery_columns(), "status", *payload_schema.names)
