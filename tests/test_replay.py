import os
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lullwatch.functions.clock import HOUR, SECOND
from lullwatch.operators.panes import with_delay
from lullwatch.plans import activity, files, files_sql, messages, monitoring
from lullwatch.sources import folders
from lullwatch.sources.results import AppendTable
from lullwatch.sources.tables import TableFiles
from lullwatch.streaming import replay
from lullwatch.streaming.panes import fire_recorded_panes
from lullwatch.streaming.recorded import list_superseded_state_dirs
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.statements import REFERENCE_SQL
from tests.tables import make_arrow_table, make_message, write_tables

REPLAYING_JOBS = {
    **{
        job: REFERENCE_SQL[job]
        for job in (
            monitoring.monitor_stream,
            monitoring.monitor_subscriptions,
            monitoring.idle_signals,
            monitoring.stream_pane_counts,
            messages.stream_forward_once,
            messages.load_json_payloads,
            activity.stream_window_counts,
            activity.stream_sliding_rates,
            activity.stream_sessions,
            activity.stream_silence_alerts,
        )
    },
    files.stream_windowed_text: files_sql.COMPLETE_WINDOW_SIZES,
    files.stream_pane_files: files_sql.FIRED_PANE_SIZES,
}


@pytest.fixture
def add_file(tmp_path):
    def write_file(name, *seconds):
        path = tmp_path / "the tables/messages.parquet" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(
                "messages", [make_message(second, second) for second in seconds]
            ),
            path,
        )
        return path

    return write_file


@pytest.fixture
def count_panes(spark, tmp_path):
    """Return a function that replays the source files and returns the fired panes and micro-batch count."""
    counts_table = AppendTable(
        spark, tmp_path / "counts", "pane_open_us long, message_count long"
    )

    def job(stream):
        return [
            fire_recorded_panes(
                stream, partial(with_delay, delay_seconds=5), counts_table.append
            )
        ]

    def replay_and_count():
        replay.replay(
            TableFiles(spark, tmp_path / "the tables", "messages"), job, tmp_path
        )
        return [
            (open_us // SECOND, count)
            for open_us, count in collect_sorted_rows(counts_table.read())
        ], len(counts_table.folder.names())

    return replay_and_count


def count_copied_rows(work_dir):
    return sum(
        pq.read_metadata(file).num_rows for file in work_dir.glob("replay/**/*.parquet")
    )


@pytest.mark.parametrize("job", REPLAYING_JOBS)
def test_incremental_replay_matches_single_run(spark, awkward_dir, tmp_path, job):
    data_dir = tmp_path / "tables"
    incremental_tables = ("messages.parquet", "window_lines.parquet")
    data_dir.mkdir()
    for name in set(os.listdir(awkward_dir)) - set(incremental_tables):
        (data_dir / name).symlink_to(f"{awkward_dir}/{name}")
    for part, comparator in enumerate((pc.less, pc.greater_equal)):
        for name in incremental_tables:
            table = pq.read_table(f"{awkward_dir}/{name}")
            (data_dir / name).mkdir(exist_ok=True)
            pq.write_table(
                table.filter(comparator(table["arrival_ts"].cast(pa.int64()), HOUR)),
                data_dir / name / str(part),
            )
        result_df = job(spark, str(data_dir), str(tmp_path / "out"))
    assert_matches_sql(result_df.drop("file_count"), REPLAYING_JOBS[job], awkward_dir)


@pytest.mark.parametrize("batches", [1, 2, 7])
def test_batch_boundaries_do_not_change_panes(
    add_file, count_panes, monkeypatch, batches
):
    monkeypatch.setattr(replay, "MIN_REPLAY_BATCHES", batches)
    add_file("all", 1, 4, 5, 7, 11, 12, 30)
    assert count_panes() == ([(1, 3), (7, 2), (12, 1)], batches)


def test_large_log_replays_in_micro_batches_and_copies_only_out_of_order_rows(
    add_file, count_panes, monkeypatch, tmp_path
):
    file_sizes = [
        add_file(name, *seconds).stat().st_size
        for name, seconds in {
            "c,{1}": [0, 1, 2, 3, 14],
            "b 100%": range(5, 10),
            "a": [10, 11, 12, 13, 4],
        }.items()
    ]
    monkeypatch.setattr(replay, "MICRO_BATCH_BYTES", max(file_sizes))
    assert count_panes() == ([(0, 5), (5, 5)], 3)
    assert count_copied_rows(tmp_path) == 2


def test_new_files_are_read_in_place_regardless_of_modification_time(
    add_file, count_panes, tmp_path
):
    add_file("day=1/a", 0, 1)
    assert count_panes() == ([], 1)
    os.utime(add_file("day=2/a", 2, 9), (0, 0))
    assert count_panes() == count_panes() == ([(0, 3)], 2)
    assert count_copied_rows(tmp_path) == 0


def test_rejects_modified_source_file(spark, tmp_path):
    monitoring.stream_pane_counts(
        spark, write_tables(tmp_path, messages=[make_message(1, 0)]), str(tmp_path)
    )
    with pytest.raises(ValueError, match="messages.parquet has changed"):
        monitoring.stream_pane_counts(
            spark,
            write_tables(tmp_path, messages=[make_message(1, 0), make_message(2, 9)]),
            tmp_path,
        )


def test_stale_state_from_previous_process_is_listed_for_cleanup(
    spark, add_file, count_panes, tmp_path, monkeypatch
):
    for second in range(3):
        monkeypatch.setattr(folders, "_RETIRABLE", set())
        add_file(str(second), second)
        count_panes()
    stale_dirs = list_superseded_state_dirs(spark, f"{tmp_path}/checkpoint")
    assert stale_dirs == [f"{tmp_path}/checkpoint/panes/carried/after-0000000000"]
