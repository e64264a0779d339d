import contextlib
import math
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lullwatch.archive import pieces, writers
from lullwatch.archive.store import BYTE_ORDER_MARK, Archive, stored_size
from lullwatch.functions.clock import DAY, HOUR, MINUTE, SECOND
from lullwatch.operators import shards
from lullwatch.operators.windows import WINDOW_KEYS, validate_lines, filter_valid_lines
from lullwatch.plans import files, files_sql
from lullwatch.sources.folders import Folder
from lullwatch.sources.results import AppendTable, VersionedTable
from lullwatch.sources.tables import read_table
from lullwatch.sources.topics import Topic
from lullwatch.streaming.windowed_text import (
    QUARANTINED_LINES_SCHEMA,
    get_pane_manifest,
    write_text_stream,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.tables import SINKS, make_table_df, write_tables

pytestmark = pytest.mark.usefixtures("forced_restarts")

TEN_AM_WINDOW = (10 * HOUR, 10 * HOUR + 5 * MINUTE)
NEXT_DAY_WINDOW = (TEN_AM_WINDOW[0] + DAY, TEN_AM_WINDOW[1] + DAY)
LAST_HOUR_WINDOW = (23 * HOUR, DAY)


def make_line(line_id, text, window=TEN_AM_WINDOW, sink_id=2, arrival_us=0):
    return (line_id, sink_id, window, text, arrival_us)


@pytest.fixture
def sinks(spark):
    return make_table_df(spark, "file_sinks", SINKS)


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, tmp_path / "an archive")


@pytest.fixture
def valid(spark, sinks):
    return lambda *rows: filter_valid_lines(
        make_table_df(spark, "window_lines", rows), sinks
    )


@pytest.fixture
def joined_pieces(configure, monkeypatch):
    """Force small pieces on a file system that supports concat, and record each concatenated file's piece count."""
    configure("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    configure("fs.file.impl.disable.cache", "true")
    configure("spark.sql.files.maxPartitionBytes", "3000")
    monkeypatch.setattr(pieces, "PIECE_BYTES", 2000)
    original_concatenate = Folder.concatenate
    piece_counts = []

    def concatenate_spy(folder, paths, name):
        piece_counts.append(len(paths))
        original_concatenate(folder, paths, name)

    monkeypatch.setattr(Folder, "concatenate", concatenate_spy)
    return piece_counts


def read_archive_files(archive):
    """Return the name and bytes of each current file, reading the contents without Spark."""
    contents = []
    for entry in archive.manifest().collect():
        with open(archive.folder.child(entry.path), "rb") as file:
            contents.append((entry.file_name, file.read()))
        assert (entry.line_count, entry.byte_count) == (
            contents[-1][1].count(b"\n"),
            len(contents[-1][1]),
        )
    return sorted(contents)


def assert_within_shard_counts(archive):
    shards_by_window = defaultdict(list)
    for entry in archive.manifest().collect():
        shards_by_window[
            entry.sink_id, entry.window_start_us, entry.window_end_us, entry.num_shards
        ].append(entry.shard)
    for (*_, num_shards), shard_ids in shards_by_window.items():
        assert len(shard_ids) == len(set(shard_ids) & set(range(num_shards)))


def test_valid_lines_round_trip_through_window_files(spark, data_dir, tmp_path):
    written_df = files.write_windowed_text(spark, data_dir, str(tmp_path))
    assert_matches_sql(written_df.drop("shard"), files_sql.WRITTEN_LINES, data_dir)
    assert_within_shard_counts(Archive(spark, tmp_path / "archive"))


def test_streaming_sink_writes_each_complete_window_once(spark, data_dir, tmp_path):
    written_df = files.stream_windowed_text(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        written_df.drop("file_count"), files_sql.COMPLETE_WINDOW_SIZES, data_dir
    )
    assert_within_shard_counts(Archive(spark, tmp_path / "archive"))
    assert Archive(spark, tmp_path / "archive").superseded().isEmpty()


@pytest.mark.parametrize("failing_output", ["/archive/", "/carried/after-"])
def test_streaming_sink_recovers_from_crash(
    spark, awkward_dir, tmp_path, crash_once, failing_output
):
    crash_once(failing_output, 2)
    with pytest.raises(Exception, match="staged crash"):
        files.stream_windowed_text(spark, awkward_dir, str(tmp_path))
    written_df = files.stream_windowed_text(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        written_df.drop("file_count"), files_sql.COMPLETE_WINDOW_SIZES, awkward_dir
    )
    assert Archive(spark, tmp_path / "archive").superseded().isEmpty()


def test_invalid_lines_are_quarantined_with_reason(spark, tmp_path):
    lines = [
        make_line(1, "x", sink_id=99),
        make_line(2, None),
        make_line(3, "x", None),
        make_line(4, "x", (5, 5)),
    ]
    lines += [
        make_line(5, "x", arrival_us=TEN_AM_WINDOW[1] + 10 * MINUTE),
        make_line(6, "fine"),
    ]
    data_dir = write_tables(tmp_path, window_lines=lines, file_sinks=SINKS)
    expected_invalid = [
        (1, "unknown_sink"),
        (2, "no_text"),
        (3, "no_window"),
        (4, "empty_window"),
    ]

    files.write_windowed_text(spark, data_dir, str(tmp_path / "batch"))
    batch_quarantine = VersionedTable(
        spark, tmp_path / "batch/invalid_lines", QUARANTINED_LINES_SCHEMA
    )
    assert (
        collect_sorted_rows(batch_quarantine.read(), "line_id", "problem")
        == expected_invalid
    )
    files.stream_windowed_text(spark, data_dir, str(tmp_path / "stream"))
    stream_quarantine = AppendTable(
        spark, tmp_path / "stream/set_aside", QUARANTINED_LINES_SCHEMA
    )
    assert collect_sorted_rows(stream_quarantine.read(), "line_id", "problem") == [
        *expected_invalid,
        (5, "late"),
    ]


def test_input_without_window_column_is_rejected(spark, sinks):
    with pytest.raises(ValueError, match="time_window"):
        validate_lines(
            make_table_df(spark, "window_lines", []).drop("time_window"), sinks
        )


@pytest.mark.parametrize(
    ("prefix", "suffix", "width", "names"),
    [
        ("dir/out", "", "5 minutes", ["out-10:00-10:05-0-of-1"] * 2),
        ("dir/", ".log", "5 seconds", ["-10:00-10:00-0-of-1.log"] * 2),
    ],
)
def test_write_text_accepts_any_windowed_dataframe(
    spark, archive, prefix, suffix, width, names
):
    df = spark.createDataFrame(
        [(TEN_AM_WINDOW[0], "a"), (NEXT_DAY_WINDOW[0], "b")], "at long, value string"
    )
    with pytest.raises(ValueError, match="window"):
        writers.write_text(df, "value", archive, prefix)
    windowed_df = df.withColumn("window", F.window(F.timestamp_micros("at"), width))
    writers.write_text(windowed_df, "value", archive, prefix, suffix=suffix)
    assert read_archive_files(archive) == list(zip(names, [b"a\n", b"b\n"]))


def test_shards_are_balanced(spark, data_dir):
    sharded_df = files.shard_windows(spark, data_dir)
    assert_matches_sql(sharded_df.drop("shard"), files_sql.SHARD_COUNTS, data_dir)
    shard_sizes = Counter(
        collect_sorted_rows(sharded_df, *WINDOW_KEYS, "num_shards", "shard")
    )
    window_totals = Counter(collect_sorted_rows(sharded_df, *WINDOW_KEYS))
    for (*window, num_shards, shard), size in shard_sizes.items():
        assert (
            0 <= shard < num_shards
            and size <= 2 * window_totals[tuple(window)] / num_shards + 20
        )


def test_round_robin_balances_duplicates_regardless_of_input_partitioning(valid):
    skewed_df = valid(
        *[make_line(7, "again")] * 9000, *(make_line(i * 24, "x") for i in range(3000))
    )
    with_counts_df = shards.fill_shard_counts(
        skewed_df, shards.compute_shard_counts(skewed_df, F.lit(1), 500)
    )
    assignments = collect_sorted_rows(
        shards.assign_shards_round_robin(with_counts_df), "shard", "line_id"
    )
    assert assignments == collect_sorted_rows(
        shards.assign_shards_round_robin(with_counts_df.repartition(5)),
        "shard",
        "line_id",
    )
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(shard_sizes) == list(range(24)) and max(shard_sizes.values()) < 560


def test_large_file_of_duplicates_is_split_into_balanced_pieces(valid, monkeypatch):
    monkeypatch.setattr(pieces, "PIECE_BYTES", 6000)
    lines_df = valid(
        *[make_line(7, "again")] * 8000, make_line(8, "alone", NEXT_DAY_WINDOW)
    ).withColumn("shard", F.lit(0))
    with pieces.in_pieces(lines_df.repartition(16), stored_size()) as split_df:
        piece_sizes = Counter(collect_sorted_rows(split_df, "line_text", "piece"))
    assert piece_sizes == pytest.approx(
        {("alone", 0): 1} | {("again", piece): 1000 for piece in range(8)}, rel=0.05
    )


def test_large_file_is_concatenated_from_pieces_and_merge_preserves_order(
    joined_pieces, valid, sinks, archive
):
    old_texts = [f"{BYTE_ORDER_MARK}old {i}" for i in range(1000)]
    new_texts = [f"new {i}" for i in range(1000)]
    small_line = make_line(-1, "small", LAST_HOUR_WINDOW)
    writers.write_lines(
        valid(
            small_line,
            *(make_line(line_id, text) for line_id, text in enumerate(old_texts)),
        ),
        sinks,
        archive,
    )
    (name, content_before), small_file = read_archive_files(archive)
    assert (name, sorted(content_before.decode().splitlines())) == (
        "-10:00-10:05-0-of-1.gz",
        sorted(old_texts),
    )
    assert small_file == ("-23:00-00:00-0-of-1.gz", b"small\n")

    writers.merge_lines(
        valid(
            *(make_line(line_id, text) for line_id, text in enumerate(new_texts, 1000))
        ),
        sinks,
        archive,
    )
    (_, content_after), _ = read_archive_files(archive)
    assert content_after.startswith(content_before)
    assert collect_sorted_rows(archive.read(), "line_text") == [
        (text,) for text in sorted([*old_texts, *new_texts, "small"])
    ]
    assert len(joined_pieces) == 2 and min(joined_pieces) > 1


def test_concatenate_rejects_files_outside_active_commit(spark, tmp_path):
    (tmp_path / "mine").write_text("kept")
    with pytest.raises(ValueError, match="not being written"):
        Folder(spark, tmp_path).concatenate(["mine"], "joined")
    assert (tmp_path / "mine").read_text() == "kept"


def test_windows_with_same_file_name_coexist_and_rerun_overwrites_only_its_window(
    valid, sinks, archive
):
    writers.write_lines(
        valid(
            make_line(1, "old"),
            make_line(2, 'a\r\n"b"', NEXT_DAY_WINDOW),
            make_line(3, "", LAST_HOUR_WINDOW),
        ),
        sinks,
        archive,
    )
    writers.write_lines(valid(make_line(1, "new")), sinks, archive)
    assert read_archive_files(archive) == [
        ("-10:00-10:05-0-of-1.gz", b'a\r\n"b"\n'),
        ("-10:00-10:05-0-of-1.gz", b"new\n"),
        ("-23:00-00:00-0-of-1.gz", b"\n"),
    ]
    assert collect_sorted_rows(archive.read(), "line_text") == [
        ("",),
        ('"b"',),
        ("a\r",),
        ("new",),
    ]
    assert collect_sorted_rows(archive.superseded(), "window_start_us") == [
        (TEN_AM_WINDOW[0],)
    ]


def test_large_window_of_duplicates_is_sharded_into_multiple_files(
    valid, sinks, archive, monkeypatch
):
    monkeypatch.setattr(writers, "FILE_BYTES", 1000)
    writers.write_lines(
        valid(*[make_line(1, "123456789")] * 400).repartition(16), sinks, archive
    )
    assert set(collect_sorted_rows(archive.manifest(), "num_shards")) == {(4,)}
    assert len(read_archive_files(archive)) > 1 and archive.read().count() == 400


def test_byte_order_marks_and_line_order_are_preserved_across_input_splits(
    valid, sinks, archive, configure
):
    configure("spark.sql.files.maxPartitionBytes", "200")
    text = "\n".join(f"{BYTE_ORDER_MARK}{i}" for i in range(300))
    writers.merge_lines(valid(make_line(1, text)), sinks, archive)
    writers.merge_lines(valid(make_line(2, "late")), sinks, archive)
    assert read_archive_files(archive) == [
        ("-10:00-10:05-0-of-1.gz", f"{text}\nlate\n".encode())
    ]


def test_merge_rewrites_only_windows_with_new_lines(valid, sinks, archive):
    assert (
        writers.merge_lines(
            valid(
                make_line(1, "a"), make_line(1, "a"), make_line(2, "b", NEXT_DAY_WINDOW)
            ),
            sinks,
            archive,
        )
        == 2
    )
    paths_before = dict(
        collect_sorted_rows(archive.manifest(), "window_start_us", "path")
    )
    late_df = valid(make_line(2, "b", NEXT_DAY_WINDOW), make_line(3, "c"))
    assert writers.merge_lines(late_df, sinks, archive) == 1
    paths_after = dict(
        collect_sorted_rows(archive.manifest(), "window_start_us", "path")
    )
    assert [
        start for start in paths_after if paths_after[start] != paths_before[start]
    ] == [TEN_AM_WINDOW[0]]

    assert writers.merge_lines(late_df, sinks, archive) == 0
    assert (
        dict(collect_sorted_rows(archive.manifest(), "window_start_us", "path"))
        == paths_after
    )
    assert [content for _, content in read_archive_files(archive)] == [
        b"a\nc\n",
        b"b\n",
    ]


def test_small_merge_into_large_window_rewrites_one_file(
    valid, sinks, archive, monkeypatch
):
    monkeypatch.setattr(writers, "FILE_BYTES", 100)
    lines = [make_line(i, f"{i:04d}") for i in range(101)]
    for line_count, file_count, superseded_count in (
        (98, 5, 0),
        (99, 5, 1),
        (101, 6, 1),
    ):
        writers.merge_lines(valid(*lines[:line_count]), sinks, archive)
        assert list(dict(read_archive_files(archive))) == [
            f"-10:00-10:05-{i}-of-{file_count}.gz" for i in range(file_count)
        ]
        assert archive.superseded().count() == superseded_count
    assert collect_sorted_rows(archive.read(), "line_text") == [
        (text,) for *_, text, _ in lines
    ]


def test_merge_reshards_when_sink_shard_count_decreases(valid, sinks, archive):
    lines = [make_line(i, f"{i:02d}", sink_id=3) for i in range(40)]
    writers.write_lines(valid(*lines[1:]), sinks, archive)
    writers.merge_lines(
        valid(lines[0]).withColumn("num_shards", F.lit(2)), sinks, archive
    )
    assert collect_sorted_rows(archive.manifest(), "shard", "num_shards") == [
        (0, 2),
        (1, 2),
    ]
    assert collect_sorted_rows(archive.read(), "line_text") == [
        (text,) for *_, text, _ in lines
    ]


def test_merge_deduplicates_against_lines_written_by_sink(valid, sinks, archive):
    writers.write_lines(valid(make_line(1, "stale")), sinks, archive)
    writers.write_lines(valid(make_line(2, "on time")), sinks, archive)
    assert (
        writers.merge_lines(
            valid(make_line(2, "on time", arrival_us=DAY), make_line(3, "late")),
            sinks,
            archive,
        )
        == 1
    )
    assert [content for _, content in read_archive_files(archive)] == [
        b"on time\nlate\n"
    ]


def test_lines_can_be_merged_again_after_window_overwrite(valid, sinks, archive):
    late_df = valid(make_line(1, "late"), make_line(2, "elsewhere", NEXT_DAY_WINDOW))
    writers.merge_lines(late_df, sinks, archive)
    writers.write_lines(valid(make_line(3, "rewritten")), sinks, archive)
    assert [writers.merge_lines(late_df, sinks, archive) for _ in range(2)] == [1, 0]
    assert [content for _, content in read_archive_files(archive)] == [
        b"elsewhere\n",
        b"rewritten\nlate\n",
    ]


def test_merged_windows_stay_within_their_shard_counts(spark, awkward_dir, tmp_path):
    files.merge_late_lines(spark, awkward_dir, str(tmp_path))
    merged_archive = Archive(spark, tmp_path / "archive")
    assert_within_shard_counts(merged_archive)
    assert set(
        collect_sorted_rows(merged_archive.manifest(), "sink_id", "num_shards")
    ) == {(1, 2), (2, 1), (3, 3), (4, 2), (-5, 1)}


def test_compaction_preserves_all_lines_after_crash_and_rerun(
    spark, valid, sinks, archive, tmp_path, crash_once
):
    rows = [
        make_line(
            i, f"{BYTE_ORDER_MARK}{i % 7}\n", (i * HOUR // 2, (i + 1) * HOUR), 1 + i % 2
        )
        for i in range(60)
    ]
    writers.write_lines(valid(*rows), sinks, archive)
    daily_archive = Archive(spark, tmp_path / "daily")
    crash_once("/daily/", 2)
    writers.compact_by_day(archive, daily_archive, file_bytes=64)
    with pytest.raises(OSError, match="staged crash"):
        writers.compact_by_day(archive, daily_archive)
    assert collect_sorted_rows(
        daily_archive.read(), "sink_id", "line_text"
    ) == collect_sorted_rows(archive.read(), "sink_id", "line_text")
    assert all(
        0 < day.file_count <= math.ceil(day.byte_count / 64)
        for day in writers.window_sizes(daily_archive).collect()
    )

    daily_stats_df = files.compact_window_files(
        spark, archive.folder.path, str(tmp_path)
    )
    assert (
        collect_sorted_rows(
            daily_stats_df, "source_windows", "line_count", "file_count"
        )
        == [(6, 12, 1)] * 2 + [(24, 48, 1)] * 2
    )
    assert collect_sorted_rows(
        daily_archive.read(), "sink_id", "line_text"
    ) == collect_sorted_rows(archive.read(), "sink_id", "line_text")


def test_replay_reads_each_current_file_once(spark, valid, sinks, archive, tmp_path):
    writers.write_lines(valid(make_line(1, "replaced")), sinks, archive)
    writers.write_lines(
        valid(make_line(1, f"{BYTE_ORDER_MARK}dummy\ndummy 2\n\ndummy\r")),
        sinks,
        archive,
    )
    files.replay_archive(spark, archive.folder.path, str(tmp_path))
    writers.write_lines(
        valid(
            make_line(2, "next", NEXT_DAY_WINDOW),
            make_line(3, "dummy", LAST_HOUR_WINDOW),
        ),
        sinks,
        archive,
    )
    totals_df = files.replay_archive(spark, archive.folder.path, str(tmp_path))

    assert collect_sorted_rows(totals_df) == [
        (2, *TEN_AM_WINDOW, 4, 3, 14),
        (2, *LAST_HOUR_WINDOW, 1, 0, 0),
        (2, *NEXT_DAY_WINDOW, 1, 1, 4),
    ]
    assert collect_sorted_rows(
        Topic(spark, tmp_path / "topic").read(), "payload", "attributes"
    ) == [
        (text.encode(), None)
        for text in ("", "dummy\r", "next", f"{BYTE_ORDER_MARK}dummy")
    ]


def test_lines_rewritten_by_merges_are_published_exactly_once(
    spark, valid, sinks, archive, tmp_path, crash_once
):
    texts = [f"{BYTE_ORDER_MARK}{i}\nsame" for i in range(15)]
    lines = [make_line(line_id, text, sink_id=3) for line_id, text in enumerate(texts)]
    writers.write_lines(valid(*lines[:12]), sinks, archive)
    writers.merge_lines(valid(lines[12]), sinks, archive)
    crash_once("/topic/")
    with pytest.raises(Exception, match="staged crash"):
        files.replay_archive(spark, archive.folder.path, str(tmp_path))
    writers.merge_lines(valid(lines[13]), sinks, archive)
    writers.merge_lines(
        valid(lines[14]).withColumn("num_shards", F.lit(1)), sinks, archive
    )

    totals_df = files.replay_archive(spark, archive.folder.path, str(tmp_path))
    assert collect_sorted_rows(totals_df, "lines_read", "published_count") == [(30, 30)]
    published_payloads = collect_sorted_rows(
        Topic(spark, tmp_path / "topic").read(), "payload"
    )
    assert published_payloads == sorted(
        (part.encode(),) for text in texts for part in text.split("\n")
    )


def test_read_opens_only_requested_files(valid, sinks, archive):
    writers.write_lines(
        valid(make_line(1, "wanted"), make_line(2, "other", NEXT_DAY_WINDOW)),
        sinks,
        archive,
    )
    requested_df, excluded_df = (
        archive.manifest().filter(f"window_start_us = {start}")
        for start, _ in (TEN_AM_WINDOW, NEXT_DAY_WINDOW)
    )
    # Deliberately corrupt the excluded file so that reading it would fail checksum verification.
    with open(archive.folder.child(excluded_df.first().path), "wb") as file:
        file.write(b"wrong\n")
    assert collect_sorted_rows(archive.read(requested_df), "line_text") == [("wanted",)]


def test_late_line_batches_do_not_rescan_source(spark, tmp_path, monkeypatch):
    batches = []
    original_merge_lines = writers.merge_lines
    monkeypatch.setattr(
        writers,
        "merge_lines",
        lambda df, *args: batches.append(df) or original_merge_lines(df, *args),
    )
    lines = [make_line(day, str(day), arrival_us=day * DAY) for day in (0, 2, 10, 1)]
    files.merge_late_lines(
        spark,
        write_tables(tmp_path, window_lines=lines, file_sinks=SINKS),
        str(tmp_path),
    )
    assert ["window_lines.parquet" in str(df.inputFiles()) for df in batches] == [
        True,
        False,
        False,
        False,
    ]
    assert (
        read_archive_files(Archive(spark, tmp_path / "archive"))[0][1]
        == b"0\n1\n2\n10\n"
    )


def test_fired_panes_are_written_exactly_once_despite_crash(
    spark, data_dir, tmp_path, crash_once
):
    crash_once("/carried/after-", 2)
    with contextlib.suppress(StreamingQueryException):
        files.stream_pane_files(spark, data_dir, str(tmp_path))
    written_df = files.stream_pane_files(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        written_df.drop("file_count"), files_sql.FIRED_PANE_SIZES, data_dir
    )
    with_sinks_df = written_df.join(
        read_table(spark, data_dir, "file_sinks"), "sink_id"
    )
    assert with_sinks_df.filter("num_shards > 0 AND file_count > num_shards").isEmpty()

    root = tmp_path / "files"
    contents_by_path = {
        str(file.relative_to(root)): file.read_bytes()
        for file in root.glob("**/window=*/*")
    }
    assert collect_sorted_rows(
        get_pane_manifest(spark, root).read(), "path", "line_count", "byte_count"
    ) == sorted(
        (path, content.count(b"\n"), len(content))
        for path, content in contents_by_path.items()
    )


def test_write_text_stream_writes_under_prefix_and_resumes_open_pane(spark, tmp_path):
    source = AppendTable(
        spark, tmp_path / "source", "arrival_ts timestamp, value string"
    )
    root = tmp_path / "a root"

    def append_and_run(**arrival_seconds):
        source.append(
            spark.createDataFrame(
                [(arrival, text) for text, arrival in arrival_seconds.items()],
                ["arrival_ts", "value"],
            )
        )
        windowed_df = source.stream().withColumn(
            "window", F.window(F.timestamp_seconds(F.lit(1)), "5 seconds")
        )
        write_text_stream(
            windowed_df,
            "value",
            root,
            "gs://../my 100%/out",
            delay_seconds=60,
            num_shards=1,
            suffix=".gz",
        )
        window_dir = root / f"gs_/my 100%/sink=0/window=0_{5 * SECOND}"
        return {
            file.name: sorted(file.read_text().split()) for file in window_dir.glob("*")
        }

    assert append_and_run(a=0) == {}
    assert append_and_run(b=59, c=60, d=900) == {
        "out-pane-0-shard-0-of-1.gz": ["a", "b"],
        "out-pane-1-shard-0-of-1.gz": ["c"],
    }
    assert append_and_run(e=960)["out-pane-2-shard-0-of-1.gz"] == ["d"]
