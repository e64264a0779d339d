import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lullwatch.plans.messages import read_messages
from lullwatch.sources.folders import Folder
from lullwatch.sources.results import AppendTable, VersionedTable
from lullwatch.sources.tables import SchemaMismatchError, read_table, stream_table
from lullwatch.sources.topics import Topic
from tests.compare import collect_sorted_rows
from tests.tables import make_arrow_table, make_message

KEY_VALUE_SCHEMA = "key long, value string"


def make_key_value_df(spark, **keys_by_value):
    return spark.createDataFrame(
        [(key, value) for value, key in keys_by_value.items()], KEY_VALUE_SCHEMA
    )


def test_batch_is_not_visible_until_committed(spark, tmp_path):
    table = AppendTable(spark, tmp_path, KEY_VALUE_SCHEMA)

    def write(staging_path):
        make_key_value_df(spark, a=1).write.parquet(staging_path)
        assert table.read().isEmpty()

    table.folder.commit("first", write)
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    table = AppendTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    with pytest.raises(Exception, match="broken"):
        table.append(
            make_key_value_df(spark, a=1).withColumn(
                "value", F.raise_error("broken").cast("string")
            ),
            "first",
        )
    assert not list(tmp_path.iterdir())


def test_concurrent_writes_keep_only_first_commit(spark, tmp_path):
    table = AppendTable(spark, tmp_path, KEY_VALUE_SCHEMA)

    def slow_write(staging_path):
        make_key_value_df(spark, slow=1).write.parquet(staging_path)
        assert table.append(make_key_value_df(spark, fast=1), "batch")

    assert not table.folder.commit("batch", slow_write)
    assert collect_sorted_rows(table.read()) == [(1, "fast")]


@pytest.mark.parametrize("name", ["", "../up", "a/b", "_hidden", "10:00"])
def test_rejects_hidden_or_path_unsafe_batch_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="must start with"):
        AppendTable(spark, tmp_path, KEY_VALUE_SCHEMA).append(
            make_key_value_df(spark, a=1), name
        )


def test_folder_deletes_only_its_own_retirable_commits(spark, tmp_path):
    (tmp_path / "foreign").mkdir()
    folder = Folder(spark, tmp_path)
    for name, retirable in (("scratch", True), ("foreign", True), ("output", False)):
        folder.commit(name, make_key_value_df(spark, a=1).write.parquet, retirable)
        folder.retire(name)
    assert folder.names() == ["foreign", "output"]


def test_incremental_append_skips_existing_keys_and_keeps_duplicate_new_keys(
    spark, tmp_path
):
    table = AppendTable(spark, tmp_path / "table", KEY_VALUE_SCHEMA)
    table.append(table.lacking(make_key_value_df(spark, a=1), ["key"]))
    table.append(table.lacking(make_key_value_df(spark, b=1, c=2, d=2), ["key"]))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "c"), (2, "d")]


def test_publish_is_idempotent_per_producer(spark, tmp_path):
    topic = Topic(spark, tmp_path)
    payloads_df = spark.createDataFrame([(b"x",)], "payload binary")
    assert topic.publish(payloads_df, "one", "0") and topic.publish(
        payloads_df, "two", "0"
    )
    assert not topic.publish(payloads_df, "one", "0")
    assert collect_sorted_rows(topic.read(), "producer", "payload", "attributes") == [
        ("one", b"x", None),
        ("two", b"x", None),
    ]


def test_rejects_ambiguous_or_null_idempotency_keys(spark, tmp_path):
    topic = Topic(spark, tmp_path)
    payloads_df = spark.createDataFrame([(b"x",)], "payload binary")
    with pytest.raises(ValueError, match="dot"):
        topic.publish(payloads_df, "orders.eu", "1")
    with pytest.raises(Exception, match="a row has no message_id"):
        topic.publish_new(payloads_df, "orders", ["message_id"])
    with pytest.raises(Exception, match="a row has no key"):
        VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"]).upsert(
            make_key_value_df(spark, a=None)
        )


def test_read_returns_latest_upsert_before_and_after_compaction(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], max_changes=3)
    assert table.read().isEmpty()
    table.replace(make_key_value_df(spark, a=1, b=2))
    table.upsert(make_key_value_df(spark, c=2, d=3))
    table.upsert(make_key_value_df(spark, e=3))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "c"), (3, "e")]
    assert not table.superseded()

    table.upsert(make_key_value_df(spark, f=1))
    assert collect_sorted_rows(table.read()) == [(1, "f"), (2, "c"), (3, "e")]
    assert len(table.superseded()) == 4


def test_failed_upsert_leaves_table_readable(spark, tmp_path, crash_once):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    table.replace(make_key_value_df(spark, a=1))
    crash_once("-changes")
    with pytest.raises(OSError, match="staged crash"):
        table.upsert(make_key_value_df(spark, b=1))
    assert collect_sorted_rows(table.read()) == [(1, "a")]


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_rejects_source_with_schema_mismatch(spark, tmp_path, read):
    table = make_arrow_table("messages", [make_message(1, 0)]).drop_columns(
        ["payload", "arrival_ts"]
    )
    pq.write_table(
        table.append_column("payload", pa.array(["text"])),
        tmp_path / "messages.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="arrival_ts should be timestamp but is missing; payload should be binary",
    ):
        read(spark, tmp_path, "messages")


def test_restarted_stream_reads_only_new_files_and_fails_on_missing_columns(
    spark, tmp_path
):
    source_dir = tmp_path / "messages.parquet"
    output_dir = str(tmp_path / "out")
    source_dir.mkdir()
    for message_id in (1, 2):
        pq.write_table(
            make_arrow_table("messages", [make_message(message_id, 0)]),
            source_dir / f"{message_id}.parquet",
        )
        recorded_df = read_messages(spark, tmp_path, output_dir)
    assert collect_sorted_rows(recorded_df, "message_id") == [(1,), (2,)]

    pq.write_table(pa.table({"message_id": [3]}), source_dir / "3.parquet")
    with pytest.raises(StreamingQueryException, match="a row has no subscription_id"):
        read_messages(spark, tmp_path, output_dir)


def test_large_backlog_is_read_in_multiple_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lullwatch.sources.tables.MICRO_BATCH_BYTES", 1)
    (tmp_path / "messages.parquet").mkdir()
    for message_id in range(3):
        pq.write_table(
            make_arrow_table("messages", [make_message(message_id, 0)]),
            tmp_path / f"messages.parquet/{message_id}.parquet",
        )
    assert collect_sorted_rows(
        read_messages(spark, tmp_path, str(tmp_path)), "message_id"
    ) == [(0,), (1,), (2,)]
    assert len(list((tmp_path / "log").iterdir())) == 3
