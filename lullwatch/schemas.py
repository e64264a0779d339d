"""Input table schemas. Non-nullable columns require a value in every row."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

ATTRIBUTES_TYPE = MapType(StringType(), StringType())

TIME_WINDOW_TYPE = (
    StructType().add("start_ts", TimestampType()).add("end_ts", TimestampType())
)

MESSAGES_SCHEMA = (
    StructType()
    .add("message_id", LongType(), nullable=False)
    .add("subscription_id", LongType(), nullable=False)
    .add("publish_ts", TimestampType(), nullable=False)
    .add("arrival_ts", TimestampType(), nullable=False)
    .add("payload", BinaryType())
    .add("attributes", ATTRIBUTES_TYPE)
)

# Message columns retained when forwarding.
FORWARDED_COLUMNS = [name for name in MESSAGES_SCHEMA.names if name != "attributes"]

SUBSCRIPTIONS_SCHEMA = (
    StructType()
    .add("subscription_id", LongType(), nullable=False)
    .add("subscription_name", StringType(), nullable=False)
    .add("topic_id", LongType())
    .add("delay_seconds", IntegerType())
    .add("signal_topic_id", LongType())
    .add("forward_topic_id", LongType())
)

TOPICS_SCHEMA = (
    StructType()
    .add("topic_id", LongType(), nullable=False)
    .add("topic_name", StringType(), nullable=False)
)

JOB_RUNS_SCHEMA = (
    StructType()
    .add("run_id", LongType(), nullable=False)
    .add("subscription_id", LongType(), nullable=False)
    .add("started_ts", TimestampType(), nullable=False)
    .add("stopped_ts", TimestampType())
    .add("end_state", StringType())
)

STORED_PAYLOADS_SCHEMA = (
    StructType()
    .add("subscription_id", LongType(), nullable=False)
    .add("message_id", LongType(), nullable=False)
    .add("payload_text", StringType(), nullable=False)
    .add("first_arrival_ts", TimestampType(), nullable=False)
    .add("last_arrival_ts", TimestampType(), nullable=False)
)

DUMP_LINES_SCHEMA = (
    StructType()
    .add("dump_line_id", LongType(), nullable=False)
    .add("subscription_id", LongType(), nullable=False)
    .add("raw_line", StringType(), nullable=False)
)

WINDOW_LINES_SCHEMA = (
    StructType()
    .add("line_id", LongType(), nullable=False)
    .add("sink_id", LongType(), nullable=False)
    .add("time_window", TIME_WINDOW_TYPE)
    .add("line_text", StringType())
    .add("arrival_ts", TimestampType(), nullable=False)
)

FILE_SINKS_SCHEMA = (
    StructType()
    .add("sink_id", LongType(), nullable=False)
    .add("filename_prefix", StringType())
    .add("num_shards", IntegerType())
    .add("file_suffix", StringType())
)

FEED_ARRIVALS_SCHEMA = (
    StructType()
    .add("message_id", LongType(), nullable=False)
    .add("subscription_id", LongType(), nullable=False)
    .add("arrival_ts", TimestampType(), nullable=False)
)

PRODUCER_OUTAGES_SCHEMA = (
    StructType()
    .add("outage_id", LongType(), nullable=False)
    .add("subscription_id", LongType(), nullable=False)
    .add("started_ts", TimestampType(), nullable=False)
    .add("ended_ts", TimestampType())
)

# Event timestamps are stored without a time zone. Declaring them as TimestampType reads them as UTC.
EVENTS_SCHEMA = (
    StructType().add("event_id", LongType(), nullable=False).add("ts", TimestampType())
)

DOCUMENTS_SCHEMA = (
    StructType().add("doc_id", LongType(), nullable=False).add("text", StringType())
)

TABLE_SCHEMAS = {
    "messages": MESSAGES_SCHEMA,
    "subscriptions": SUBSCRIPTIONS_SCHEMA,
    "topics": TOPICS_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "stored_payloads": STORED_PAYLOADS_SCHEMA,
    "dump_lines": DUMP_LINES_SCHEMA,
    "window_lines": WINDOW_LINES_SCHEMA,
    "file_sinks": FILE_SINKS_SCHEMA,
    "feed_arrivals": FEED_ARRIVALS_SCHEMA,
    "producer_outages": PRODUCER_OUTAGES_SCHEMA,
    "events": EVENTS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}
