import time
from functools import partial
from itertools import accumulate, pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lullwatch.functions.clock import SECOND
from lullwatch.operators.panes import with_delay
from lullwatch.plans import monitoring
from lullwatch.schemas import MESSAGES_SCHEMA
from lullwatch.sources.folders import Folder
from lullwatch.sources.results import AppendTable
from lullwatch.sources.topics import SEGMENT_SECONDS, Topic
from lullwatch.streaming import branches
from lullwatch.streaming.branches import MicroBatch, get_read_position, run
from lullwatch.streaming.monitor import OUTBOX_COLUMNS, Monitor, monitor_all
from lullwatch.streaming.panes import LIVE_PANES_SCHEMA, fire_recorded_panes
from tests.compare import collect_sorted_rows
from tests.tables import make_table_df, make_message, write_tables

PAYLOADS_BY_SECOND = {
    1: b"a",
    4: b"b",
    5: b"c",
    7: b"dummy",
    11: b"d",
    12: b"dummy",
    30: b"e",
}
PANE_COUNTS_SCHEMA = "pane_open_us long, message_count long"


def make_arrivals_df(spark, *seconds):
    return make_table_df(
        spark,
        "messages",
        [
            make_message(second, second, PAYLOADS_BY_SECOND.get(second, b"x"))
            for second in seconds
        ],
    )


def read_published_messages(topic):
    return collect_sorted_rows(topic.read(), F.unix_seconds("arrival_ts"), "payload")


def with_timeout(condition, seconds=60):
    """Wrap ``condition`` so that polling it after the timeout fails the test instead of hanging."""
    deadline = time.monotonic() + seconds

    def check():
        assert time.monotonic() < deadline
        return condition()

    return check


def make_pane_count_job(counts_table):
    return lambda stream: [
        fire_recorded_panes(
            stream, partial(with_delay, delay_seconds=5), counts_table.append
        )
    ]


def test_recorded_monitor_forwards_immediately_and_keeps_open_pane_across_restarts(
    spark, tmp_path
):
    source = Topic(spark, tmp_path / "source")
    monitor = Monitor.in_folder(spark, tmp_path)

    def publish_and_run(*seconds):
        source.publish(make_arrivals_df(spark, *seconds), "test", str(seconds[0]))
        run(monitor.recorded(source.subscribe()), tmp_path / "checkpoint")

    publish_and_run(1, 4)
    assert (
        read_published_messages(monitor.forwarded),
        read_published_messages(monitor.heartbeats),
    ) == ([(1, b"a"), (4, b"b")], [])
    publish_and_run(5, 7)
    assert (
        read_published_messages(monitor.heartbeats),
        read_published_messages(monitor.signals),
    ) == ([(6, b"dummy")], [])
    publish_and_run(11, 12, 30)
    assert read_published_messages(monitor.forwarded) == [
        (1, b"a"),
        (4, b"b"),
        (5, b"c"),
        (11, b"d"),
        (30, b"e"),
    ]
    assert read_published_messages(monitor.heartbeats) == [
        (6, b"dummy"),
        (12, b"dummy"),
        (17, b"dummy"),
    ]
    assert read_published_messages(monitor.signals) == [(17, b"1")]
    assert len(list(tmp_path.glob("export/[0-9]*/*"))) == 1


def test_recorded_clock_rejects_message_without_arrival_time(spark, tmp_path):
    source = Topic(spark, tmp_path / "source")
    counts_table = AppendTable(spark, tmp_path / "counts", PANE_COUNTS_SCHEMA)
    source.publish(make_arrivals_df(spark, 1).drop("arrival_ts"), "test", "0")
    with pytest.raises(StreamingQueryException, match="a row has no arrival_ts"):
        run(
            make_pane_count_job(counts_table)(source.subscribe()),
            tmp_path / "checkpoint",
        )


def test_late_row_counts_in_current_pane_and_old_state_is_cleaned_up(spark, tmp_path):
    source = Topic(spark, tmp_path / "source")
    counts_table = AppendTable(spark, tmp_path / "counts", PANE_COUNTS_SCHEMA)
    batches = [(0, 20), (2,), (40,), (60,)]

    def publish_next_batch():
        completed_batches = len(counts_table.folder.names())
        if completed_batches < len(batches):
            source.publish(
                make_arrivals_df(spark, *batches[completed_batches]),
                "test",
                str(completed_batches),
            )
        return completed_batches == len(batches)

    run(
        make_pane_count_job(counts_table)(source.subscribe()),
        tmp_path / "checkpoint",
        0.05,
        with_timeout(publish_next_batch),
    )
    assert collect_sorted_rows(counts_table.read()) == [
        (0, 1),
        (20 * SECOND, 2),
        (40 * SECOND, 1),
    ]
    assert len(list(tmp_path.glob("checkpoint/panes/carried/after-*"))) == 2


@pytest.mark.parametrize(
    "job",
    [
        monitoring.monitor_stream,
        monitoring.monitor_live,
        monitoring.idle_signals,
        monitoring.stream_pane_counts,
    ],
)
def test_delay_below_one_second_is_rejected_before_any_write(
    spark, awkward_dir, tmp_path, job
):
    with pytest.raises(ValueError, match="delay_seconds"):
        job(spark, awkward_dir, str(tmp_path), delay_seconds=0)
    assert not list(tmp_path.iterdir())


def test_rejected_messages_are_stored_with_reason(spark, tmp_path):
    log = [
        make_message(1, 0, subscription_id=subscription_id, attributes=[("k", "v")])
        for subscription_id in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path,
        messages=log,
        subscriptions=[(1, "fine", 1, 5, 2, 3), (2, "bad", 1, 0, 2, 3)],
    )
    monitoring.monitor_subscriptions(spark, data_dir, str(tmp_path))
    rejects_df = AppendTable(
        spark, tmp_path / "rejects", f"{MESSAGES_SCHEMA.toDDL()}, problem string"
    ).read()
    assert collect_sorted_rows(
        rejects_df, "subscription_id", "problem", "attributes"
    ) == [
        (2, "invalid_delay", {"k": "v"}),
        (3, "unlisted_subscription", {"k": "v"}),
    ]


def test_micro_batch_is_read_once_for_clock_and_panes(spark, tmp_path):
    log_df = make_arrivals_df(spark, *PAYLOADS_BY_SECOND)
    rows_read = spark.sparkContext.accumulator(0)
    counts_table = AppendTable(spark, tmp_path / "counts", PANE_COUNTS_SCHEMA)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    (branch,) = make_pane_count_job(counts_table)(log_df)
    batch_df = branch.stream.mapInArrow(count_rows_read, branch.stream.schema)
    branch.handle(MicroBatch(batch_df, 0, "first", Folder(spark, tmp_path / "state")))
    assert collect_sorted_rows(counts_table.read()) == [
        (SECOND, 3),
        (7 * SECOND, 2),
        (12 * SECOND, 1),
    ]
    assert rows_read.value == len(PAYLOADS_BY_SECOND)


def test_rejected_heartbeat_is_stored_and_advances_clock(spark, tmp_path):
    log = [make_message(1, 0, None)] * 2 + [
        make_message(2, 5, b"dummy"),
        make_message(3, 10, b"dummy", subscription_id=2),
    ]
    data_dir = write_tables(
        tmp_path,
        messages=log,
        subscriptions=[(1, "no settings", None, None, None, None)],
    )
    assert collect_sorted_rows(monitoring.monitor_subscriptions(spark, data_dir)) == [
        (1, "forward", None, 2),
        (1, "heartbeat", None, 2),
        (1, "idle", None, 1),
        (2, "rejected", None, 1),
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_batches_without_monitored_rows_keep_or_fire_open_pane(
    spark, tmp_path, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    outbox = Topic(spark, tmp_path / "outbox", OUTBOX_COLUMNS)
    state = Folder(spark, tmp_path / "state")
    subscriptions_df = make_table_df(
        spark, "subscriptions", [(1, "fine", 1, 5, 2, 3), (2, "bad", 1, 0, 2, 3)]
    )
    _, branch = monitor_all(
        make_arrivals_df(spark),
        subscriptions_df,
        outbox,
        AppendTable(spark, tmp_path / "rejects", MESSAGES_SCHEMA),
    )

    def process_batch(batch_id, *messages):
        batch_df = make_table_df(spark, "messages", messages).select(
            *branch.stream.columns
        )
        branch.handle(MicroBatch(batch_df, batch_id, str(batch_id), state))
        return read_published_messages(outbox)

    assert (
        process_batch(0, make_message(1, 0), make_message(2, 4, subscription_id=3))
        == []
    )
    assert process_batch(1) == []
    assert process_batch(2, make_message(3, 5, subscription_id=2)) == [
        (5, b"1"),
        (5, b"dummy"),
    ]


@pytest.mark.parametrize("seconds", [(1,), tuple(PAYLOADS_BY_SECOND)])
def test_live_monitor_keeps_emitting_signals_while_idle(spark, tmp_path, seconds):
    data_dir = write_tables(
        tmp_path,
        messages=[
            make_message(second, second, PAYLOADS_BY_SECOND[second])
            for second in seconds
        ],
    )
    panes = (
        monitoring.monitor_live(spark, data_dir, str(tmp_path), delay_seconds=2)
        .orderBy("pane_number")
        .collect()
    )

    assert [pane.pane_number for pane in panes] == list(range(1, len(panes) + 1))
    assert all(pane.fired_us - pane.open_us >= 2 * SECOND for pane in panes)
    assert all(earlier.fired_us <= later.open_us for earlier, later in pairwise(panes))
    assert sum(pane.message_count - pane.fed_back for pane in panes) == len(seconds)
    assert all(
        total_fed_back <= prior_pane_count
        for prior_pane_count, total_fed_back in enumerate(
            accumulate(pane.fed_back for pane in panes)
        )
    )
    assert [(pane.idle, pane.fed_back) for pane in panes[-2:]] == [(True, 1)] * 2

    monitor = Monitor.in_folder(spark, tmp_path / "topics")
    assert read_published_messages(monitor.forwarded) == [
        (second, PAYLOADS_BY_SECOND[second])
        for second in seconds
        if PAYLOADS_BY_SECOND[second] != b"dummy"
    ]
    assert monitor.heartbeats.read().count() == len(seconds) + len(panes)
    assert collect_sorted_rows(monitor.signals.read(), "payload") == [(b"1",)] * sum(
        pane.idle for pane in panes
    )


def test_live_monitor_fires_no_panes_on_empty_input(spark, tmp_path):
    assert monitoring.monitor_live(spark, write_tables(tmp_path)).isEmpty()


def test_live_monitor_resumes_open_pane_and_heartbeat_loop_after_restart(
    spark, tmp_path
):
    monitor = Monitor.in_folder(spark, tmp_path, 3)
    pane_log = AppendTable(spark, tmp_path / "panes", LIVE_PANES_SCHEMA)
    monitor.heartbeats.publish(make_arrivals_df(spark, 1, 4, 5), "test", "0")
    checkpoint = tmp_path / "checkpoint"

    # The long poll interval stops the query between micro-batches, so the restart has no batch to replay.
    run(
        monitor.live(pane_log),
        checkpoint,
        86_400,
        with_timeout((checkpoint / "live-panes/commits/0").exists),
    )
    restarted_us = time.time() * SECOND
    assert pane_log.read().isEmpty()
    run(
        monitor.live(pane_log),
        checkpoint,
        0.1,
        with_timeout(lambda: len(pane_log.folder.names()) >= 2),
    )

    opened_before_restart = F.col("pane_open_us") < restarted_us
    assert collect_sorted_rows(
        pane_log.read(),
        "pane_number",
        "message_count",
        "fed_back",
        opened_before_restart,
    ) == [
        (1, 3, 0, True),
        (2, 1, 1, False),
    ]


def test_branch_failure_stops_all_live_monitor_queries(spark, tmp_path, crash_once):
    monitor = Monitor.in_folder(spark, tmp_path, 1)
    monitor.heartbeats.publish(make_arrivals_df(spark, 1), "test", "0")
    crash_once("/export/")
    original_conf = spark.conf.getAll
    with pytest.raises(StreamingQueryException, match="staged crash"):
        run(monitor.live(), tmp_path / "checkpoint", 0.1, with_timeout(lambda: False))
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf


def test_panes_fire_on_time_after_a_day_of_consumed_heartbeats(spark, tmp_path):
    monitor = Monitor.in_folder(spark, tmp_path, 1)
    pane_log = AppendTable(spark, tmp_path / "panes", LIVE_PANES_SCHEMA)
    source = Topic(spark, tmp_path / "source")
    checkpoint = tmp_path / "checkpoint"
    now = int(time.time())
    for second in range(now - 88_000, now - 1600, 5):
        batch_dir = (
            tmp_path
            / f"foo/{second // SEGMENT_SECONDS:010d}/monitor-heartbeats.{second}"
        )
        batch_dir.mkdir(parents=True)
    # This synthetic file is not valid Parquet, so any query that listed it would fail.
    (batch_dir / "part-0").write_text("consumed")
    (checkpoint / f"read-until/{now - 1000}").mkdir(parents=True)

    source.publish(make_arrivals_df(spark, 1, 4), "test", "0")
    monitor.watch(
        checkpoint,
        0.1,
        with_timeout(lambda: len(pane_log.folder.names()) >= 2),
        pane_log,
        source,
    )
    assert collect_sorted_rows(
        pane_log.read(), "pane_number", "message_count", "fed_back"
    )[:2] == [(1, 2, 0), (2, 1, 1)]
    assert (read_published_messages(monitor.forwarded), source.read().count()) == (
        [(1, b"a"), (4, b"b")],
        2,
    )
    assert get_read_position(spark, checkpoint) >= now - branches.CLOCK_SKEW_SECONDS
    assert monitor.heartbeats.consumed(get_read_position(spark, checkpoint))[-1] == str(
        batch_dir.parent
    )


def test_heartbeat_loop_continues_across_periodic_restarts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(branches, "SHIFT_SECONDS", 4)
    monitor = Monitor.in_folder(spark, tmp_path, 3)
    pane_log = AppendTable(spark, tmp_path / "panes", LIVE_PANES_SCHEMA)
    monitor.heartbeats.publish(make_arrivals_df(spark, 1, 4), "test", "0")
    monitor.watch(
        tmp_path / "checkpoint",
        0.1,
        with_timeout(lambda: len(pane_log.folder.names()) >= 2),
        pane_log,
    )
    assert collect_sorted_rows(
        pane_log.read(), "pane_number", "message_count", "fed_back"
    ) == [(1, 2, 0), (2, 1, 1)]


def test_each_branch_runs_in_separate_scheduler_pool(spark, tmp_path):
    source = Topic(spark, tmp_path / "source")
    pools = set()
    source.publish(make_arrivals_df(spark, 1), "test", "0")

    def record_pool(_):
        pools.add(spark.sparkContext.getLocalProperty("spark.scheduler.pool"))

    run(
        [branches.Branch(name, source.subscribe(), record_pool) for name in "ab"],
        tmp_path,
    )
    record_pool(None)
    assert pools == {f"{tmp_path}/a", f"{tmp_path}/b", None}


def test_monitor_chain_drains_in_order_and_recovers_without_data_loss(
    spark, tmp_path, crash_once
):
    data_dir = write_tables(
        tmp_path,
        messages=[
            make_message(1, 0, payload) for payload in (b"ab", b"dummy", None, b"\xff")
        ],
    )
    crash_once("/stage-2/topics/bq_topic/")
    with pytest.raises(StreamingQueryException, match="staged crash"):
        monitoring.drain_monitor_chain(spark, data_dir, str(tmp_path), delay_seconds=1)
    assert not spark.streams.active

    stages = collect_sorted_rows(
        monitoring.drain_monitor_chain(spark, data_dir, str(tmp_path), delay_seconds=1)
    )
    assert [stage[:4] for stage in stages] == [(1, 4, 3, 5), (2, 3, 3, 5)]
    assert all(
        fired_count == heartbeat_count >= 2 and 1 <= idle_count <= fired_count
        for *_, fired_count, heartbeat_count, idle_count in stages
    )
    stage1_last_pane, stage2_last_pane = (
        collect_sorted_rows(
            AppendTable(spark, tmp_path / f"stage-{n}/panes", LIVE_PANES_SCHEMA).read()
        )[-1]
        for n in (1, 2)
    )
    assert stage1_last_pane[2] <= stage2_last_pane[1]
    assert (
        collect_sorted_rows(
            monitoring.drain_monitor_chain(
                spark, data_dir, str(tmp_path), delay_seconds=1
            )
        )
        == stages
    )


def test_monitor_chain_fires_no_panes_on_empty_input(spark, tmp_path):
    assert collect_sorted_rows(
        monitoring.drain_monitor_chain(spark, write_tables(tmp_path))
    ) == [(n, *[0] * 6) for n in (1, 2)]


def test_run_that_only_replays_uncommitted_batch_reports_no_source_poll(
    spark, tmp_path, crash_once
):
    monitor = Monitor.in_folder(spark, tmp_path)
    monitor.heartbeats.publish(make_arrivals_df(spark, 1), "test", "0")
    forwarding_branch, _ = monitor.live()
    crash_once("/bq_topic/")
    with pytest.raises(StreamingQueryException, match="staged crash"):
        run([forwarding_branch], tmp_path)
    assert (
        run(
            [forwarding_branch],
            tmp_path,
            86_400,
            with_timeout(lambda: spark.streams.active[0].lastProgress),
        )
        == 0
    )
