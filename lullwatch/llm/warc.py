"""Read and write Zstandard-compressed WARC files, deduplicating payloads with revisit records."""

from __future__ import annotations

import base64
import hashlib
import io
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lullwatch.llm.frames import unused_column_name, utf8
from lullwatch.llm.warc_frames import (
    DICTIONARY_FRAME_MAGIC,
    SKIPPABLE_FRAME_MAGIC,
    Record,
    format_record,
    read_records,
    skippable_header,
)
from lullwatch.operators.joins import join_salted, lookup_join
from lullwatch.session import materialize
from lullwatch.sources.folders import Folder

# Spark loads each file into memory whole. Files larger than this are streamed by the task instead.
WHOLE_FILE_BYTES = 64 << 20

_BATCH_BYTES = 4 << 20
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_warc(
    spark: SparkSession,
    path: str,
    fail_on_damage: bool = True,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Read the WARC files at ``path`` (a file, directory or glob) in parallel, returning one row per record.

    Each row has the record's ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to`` and ``url``,
    all ``headers`` keyed by lowercase name, and its block split into ``http_headers`` and ``payload``.
    A corrupt frame, header or length fails the job. If ``fail_on_damage`` is false, it produces a row with an
    ``error`` and no payload instead. Files over ``WHOLE_FILE_BYTES`` must be on a filesystem PyArrow can open.
    """

    def iter_rows(file_batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for file_path, content in (
            row
            for batch in file_batches
            for row in zip(batch["path"].to_pylist(), batch["content"])
        ):
            with _open_archive(file_path, content.as_py()) as stream:
                for record in read_records(stream, max_record_bytes):
                    if record.error and fail_on_damage:
                        raise ValueError(
                            f"{file_path}, byte {record.offset}: {record.error}"
                        )
                    yield _record_to_row(file_path, record)

    def read_partition(
        file_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(file_batches)
        while batch := _take_bytes(
            rows, _BATCH_BYTES, lambda row: 1000 + len(row["payload"] or b"")
        ):
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(path)
    small_files = files.where(F.col("length") <= WHOLE_FILE_BYTES).select(
        "path", "content"
    )
    large_files = files.where(F.col("length") > WHOLE_FILE_BYTES).select(
        "path", F.lit(None).cast("binary")
    )
    return small_files.union(large_files).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced record, or with nulls if it is not in ``records``."""
    temp_cols = {
        name: unused_column_name(records, f"borrowed_{name}") for name in columns
    }
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit)
    revisits = records.where(is_revisit)
    referenced_records = (
        originals.select("record_id", *temp_cols)
        .toDF("refers_to", *temp_cols.values())
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved = join_salted(revisits, referenced_records, ["refers_to"], "left")
    resolved = resolved.withColumns(
        {name: F.col(temp_col) for name, temp_col in temp_cols.items()}
    )
    return originals.unionByName(resolved.drop(*temp_cols.values()))


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to the new directory ``path``, one file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` is written
    as a response and the rest as revisit records. Null HTML becomes an empty payload and a missing URL becomes
    ``about:blank``. The ``Page-ID`` header stores the page ID. ``date`` sets the record date and defaults to now.
    """
    payload = utf8("html")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicate_payloads = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("owner"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    pages_with_owner = lookup_join(
        pages, materialize(duplicate_payloads.drop("copies")), ["content"], "left"
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    frames = pages_with_owner.mapInArrow(
        lambda batches: _encode_frames(batches, timestamp), "frame binary"
    )
    frames.select(F.col("frame").cast("string")).write.options(
        maxRecordsPerFile=0, compression="none"
    ).text(path)
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        folder.adopt(folder.child(name), f"{name.removesuffix('.txt')}.warc.zst")


def _encode_frames(
    pages: Iterable[pa.RecordBatch], timestamp: str
) -> Iterator[pa.RecordBatch]:
    """Encode the Zstandard frames of one file as rows for Spark's text writer.

    The text writer commits files safely on any storage backend, but appends a newline to each row. Each row
    therefore ends with the header of a one-byte skippable frame, so the newline becomes that frame's content.
    """
    records = (
        _format_page(timestamp, **page) for batch in pages for page in batch.to_pylist()
    )
    training_records = _take_bytes(records, _TRAINING_BYTES, len)
    dictionary = _train_dictionary(training_records)
    row_suffix = skippable_header(SKIPPABLE_FRAME_MAGIC, 1)
    frames = map(
        zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress,
        chain(training_records, records),
    )
    if dictionary:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        frames = chain(
            [
                skippable_header(DICTIONARY_FRAME_MAGIC, len(compressed_dict))
                + compressed_dict
            ],
            frames,
        )
    while batch := _take_bytes(frames, _BATCH_BYTES, len):
        yield pa.record_batch([[frame + row_suffix for frame in batch]], ["frame"])


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if there are too few records. The format allows omitting it."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=256, d=8, f=16, steps=1, split_point=0.9
        )
    except zstandard.ZstdError:
        return None


def _format_page(
    timestamp: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    owner: int | None,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{timestamp}/{record_page_id}/{content.hex()}')}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": "" if page_id is None else page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if owner in (None, page_id):
        return format_record(headers, http_headers.encode() + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Refers-To": make_record_id(owner),
        "WARC-Profile": _REVISIT_PROFILE,
    }
    return format_record(headers | revisit_headers, http_headers.encode())


def _open_archive(name: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    filesystem, file_path = FileSystem.from_uri(quote(name, safe=":/@"))
    return io.BufferedReader(filesystem.open_input_file(file_path), 1 << 20)


def _record_to_row(name: str, record: Record) -> dict:
    headers = record.headers
    http_headers = None
    payload = record.block
    if payload is not None and headers.get("content-type", "").startswith(
        "application/http"
    ):
        http_headers, _, payload = payload.partition(b"\r\n\r\n")
    header_values = (
        headers.get(f"warc-{field}")
        for field in ("type", "record-id", "refers-to", "target-uri")
    )
    return dict(
        zip(
            _RECORD_SCHEMA.names,
            (
                name,
                record.offset,
                *header_values,
                headers,
                http_headers,
                payload,
                record.error,
            ),
        )
    )


def _take_bytes(items: Iterator, limit: int, size_fn: Callable[[Any], int]) -> list:
    """Consume and return items until their total size reaches ``limit``."""
    batch = []
    for item in items:
        batch.append(item)
        limit -= size_fn(item)
        if limit <= 0:
            break
    return batch
