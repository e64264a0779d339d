import io
import random
import struct

import duckdb
import pytest
import zstandard
from pyspark.sql import functions as F

from lullwatch.llm import queries, queries_sql, warc
from lullwatch.llm.warc import resolve_revisits, read_warc, write_warc
from lullwatch.llm.warc_frames import read_records
from lullwatch.operators import joins
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_colliding_columns

# All records in this file, including the corrupt ones, are synthetic test data.
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2024-02-29T00:00:00Z\r\n"
    b"WARC-Target-URI: http://a.example/\r\nNote: two\r\n  lines\r\nContent-Length: 9\r\n\r\nab\r\n\r\ncde\r\n\r\n"
)
ZSTD_DICTIONARY = zstandard.train_dictionary(
    2000, [RECORD + random_text(random.Random(n), 30).encode() for n in range(200)]
)


def make_zstd_frame(record):
    """Compress a record into a frame that omits the content size, as a streaming writer would."""
    compressor = zstandard.ZstdCompressor(
        dict_data=ZSTD_DICTIONARY, write_checksum=True, write_content_size=False
    )
    return compressor.compress(record)


def make_archive(*frames, dictionary=ZSTD_DICTIONARY.as_bytes()):
    return b"".join(
        [b"\x5d\x2a\x4d\x18", struct.pack("<I", len(dictionary)), dictionary, *frames]
    )


def parse_records(data):
    return list(read_records(io.BytesIO(data), max_record_bytes=10_000))


@pytest.mark.parametrize(
    "data",
    [
        make_archive(make_zstd_frame(RECORD)),
        make_archive(
            b"\x53\x2a\x4d\x18\x02\0\0\0hi",
            make_zstd_frame(RECORD),
            dictionary=zstandard.compress(ZSTD_DICTIONARY.as_bytes()),
        ),
        zstandard.compress(RECORD),
    ],
    ids=["plain dictionary", "compressed dictionary", "no dictionary"],
)
def test_reads_archives_from_other_writers(data):
    [record] = parse_records(data)
    assert (record.error, record.block, record.headers["note"]) == (
        None,
        b"ab\r\n\r\ncde",
        "two lines",
    )


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (make_zstd_frame(RECORD.replace(b"Length: 9", b"Length: 2")), "Content-Length"),
        (
            make_zstd_frame(RECORD.replace(b"Length: 9", b"Length: -9")),
            "Content-Length",
        ),
        (make_zstd_frame(RECORD[:-1]), "Content-Length"),
        (make_zstd_frame(RECORD * 2), "Content-Length"),
        (make_zstd_frame(RECORD.replace(b"WARC/1.0", b"HTTP/1.0")), "WARC header"),
        (make_zstd_frame(RECORD.replace(b"WARC-Date", b"Date")), "lacks warc-date"),
        (
            make_zstd_frame(RECORD.replace(b"WARC-Target", b"Target")),
            "lacks warc-target-uri",
        ),
        (make_zstd_frame(RECORD.replace(b"Note:", b"Note")), "named field"),
        (make_zstd_frame(RECORD)[:-4] + b"\0\0\0\0", "checksum"),
        (make_zstd_frame(b"\0" * 500_000), "more than 10000"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    corrupt_record, valid_record = parse_records(
        make_archive(damaged, make_zstd_frame(RECORD))
    )
    assert error in corrupt_record.error and corrupt_record.block is None
    assert (valid_record.error, valid_record.offset) == (
        None,
        corrupt_record.offset + len(damaged),
    )


def test_truncated_or_corrupt_frame_never_yields_wrong_data():
    data = make_archive(make_zstd_frame(RECORD))
    frame_offset = len(make_archive())
    for offset in range(frame_offset, len(data)):
        assert offset == frame_offset or [
            bool(record.error) for record in parse_records(data[:offset])
        ] == [True]
        records = parse_records(
            data[:offset] + bytes([data[offset] ^ 0x55]) + data[offset + 1 :]
        )
        assert records and all(
            record.error or record.block == b"ab\r\n\r\ncde" for record in records
        )


def test_read_warc_raises_on_corruption_unless_fail_on_damage_is_false(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        make_archive(make_zstd_frame(RECORD), make_zstd_frame(RECORD)[:20])
    )
    with pytest.raises(Exception, match="cut.warc.zst, byte .* ends inside a frame"):
        read_warc(spark, str(tmp_path)).collect()
    records_df = read_warc(spark, str(tmp_path), fail_on_damage=False)
    assert collect_sorted_rows(records_df, "payload", "error") == [
        (None, "the file ends inside a frame"),
        (b"ab\r\n\r\ncde", None),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_round_trip_preserves_payloads(spark, tmp_path, monkeypatch, configure, large):
    if large:
        monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", 10)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)
    path = f"{tmp_path}/an archive 100%"
    texts = (
        [random_text(rng, 200) for _ in range(200)]
        + ["h" * 1000] * 100
        + ["h" * 999, RECORD.decode(), *EDGE_CASE_TEXTS] * 2
    )
    rows = [
        (page_id, rng.choice([None, "http://a.example/ b\r\nInjected: 1"]), text)
        for page_id, text in enumerate(texts)
    ]
    rows += [rows[299], (None, None, "h" * 1000)]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(2)
    write_warc(with_colliding_columns(pages), path)

    restored_df = resolve_revisits(read_warc(spark, path)).withColumn(
        "page_id", F.col("headers")["page-id"].try_cast("long")
    )
    assert collect_sorted_rows(
        restored_df, "page_id", "payload"
    ) == collect_sorted_rows(pages.selectExpr("page_id", "binary(coalesce(html, ''))"))
    assert restored_df.filter("record_type = 'revisit'").count() == 101
    assert set(collect_sorted_rows(restored_df, "url")) == {
        ("about:blank",),
        ("http://a.example/%20b%0D%0AInjected:%201",),
    }


def test_written_files_start_with_dictionary_and_are_valid_zstandard(spark, tmp_path):
    rows = [
        (page_id, "http://a.example/", random_text(random.Random(page_id), 200))
        for page_id in range(100)
    ]
    write_warc(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
            1
        ),
        f"{tmp_path}/out",
    )
    [data] = [file.read_bytes() for file in tmp_path.glob("out/*.warc.zst")]
    magic, size = struct.unpack("<II", data[:8])
    decoder = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    )
    decompressed = decoder.stream_reader(data, read_across_frames=True).read()
    assert (
        magic == 0x184D2A5D
        and decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(b"\r\n\r\nWARC/1.1\r\n") == 99
    )


def test_archived_pages_matches_reference_sql(spark, corpus_dir):
    expected = duckdb.read_parquet(f"{corpus_dir}/pages.parquet").query(
        "pages", queries_sql.ARCHIVED_PAGES
    )
    result = queries.archived_pages(spark, corpus_dir)
    assert (result.columns, collect_sorted_rows(result)) == (
        expected.columns,
        sorted(expected.fetchall()),
    )
