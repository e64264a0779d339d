"""Parse dumps of pulled messages: one JSON object per line, with a base64 payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lullwatch.functions.json import json_object, typed_json_object

DUMP_FIELDS = (
    "messageId string, publishTime string, data string, attributes map<string, string>"
)

_ID_PATTERN = r"\A[0-9]{1,18}\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
)
_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*={0,2}\z"
_BARE_LITERAL_PATTERN = r"\A(true|[0-9][0-9eE+]*)\z"


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into a ``status`` and message fields, which are null unless the status is ``ok``.

    Other statuses identify the first failed check: ``bad_json``, ``bad_id``, ``bad_time`` or ``bad_data``.
    """
    message = F.col("_message")
    data = F.coalesce(message["data"], F.lit(""))
    # A JSON number or ``true`` can also be valid base64. Only those values need an extra JSON type check.
    as_string = typed_json_object(F.col("raw_line"), StructType.fromDDL("data string"))[
        "data"
    ]
    is_base64 = (
        data.rlike(_BASE64_PATTERN)
        & (F.octet_length(data) % 4 == 0)
        & (~data.rlike(_BARE_LITERAL_PATTERN) | as_string.isNotNull())
    )
    fields = {
        "message_id": F.when(
            message["messageId"].rlike(_ID_PATTERN),
            message["messageId"].try_cast("long"),
        ),
        "publish_ts": F.when(
            message["publishTime"].rlike(_TIMESTAMP_PATTERN),
            message["publishTime"].try_cast("timestamp"),
        ),
        "payload": F.when(is_base64, F.unbase64(data)),
        "attributes": _deduplicate_map_keys(message["attributes"]),
    }
    status = (
        F.when(message.isNull(), "bad_json")
        .when(F.isnull("message_id"), "bad_id")
        .when(F.isnull("publish_ts"), "bad_time")
        .when(F.isnull("payload"), "bad_data")
        .otherwise("ok")
    )
    return (
        lines.withColumn(
            "_message", json_object(F.col("raw_line"), StructType.fromDDL(DUMP_FIELDS))
        )
        .withColumns(fields)
        .withColumn("status", status)
        .withColumns(
            {name: F.when(F.col("status") == "ok", F.col(name)) for name in fields}
        )
        .drop("_message")
    )


def _deduplicate_map_keys(map_col: Column) -> Column:
    """Keep the last value for each key, since ``from_json`` can produce maps with duplicate keys."""
    keys = F.map_keys(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    return F.map_from_entries(F.filter(F.map_entries(map_col), is_last_occurrence))
