import itertools

import pytest

from lullwatch.functions.clock import SECOND
from lullwatch.schemas import MESSAGES_SCHEMA
from lullwatch.sources.results import AppendTable, VersionedTable
from lullwatch.sources.topics import Topic
from lullwatch.streaming import activity, routing
from lullwatch.streaming.branches import run
from tests.compare import collect_sorted_rows
from tests.tables import make_table_df, make_message


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that publishes a batch of messages, then runs a job from its checkpoint to process them."""
    source = Topic(spark, tmp_path / "source")
    batch_ids = itertools.count()

    def publish_and_run(job, *messages):
        source.publish(
            make_table_df(spark, "messages", messages), "test", str(next(batch_ids))
        )
        run(job(source.subscribe()), tmp_path / "checkpoint")

    return publish_and_run


def make_clock_heartbeat(arrival_seconds):
    """Build a heartbeat on another subscription, used only to advance the stream clock."""
    return make_message(0, arrival_seconds, b"dummy", subscription_id=2)


def test_window_closes_when_late_row_advances_clock_to_deadline(
    spark, tmp_path, deliver
):
    counts = AppendTable(spark, tmp_path / "counts", activity.WINDOW_COUNTS_SCHEMA)
    late_messages = AppendTable(spark, tmp_path / "late", MESSAGES_SCHEMA)

    def job(stream):
        return activity.count_by_window(stream, counts, late_messages)

    deliver(job, make_message(1, 10, b"abc"), make_message(2, 20, published=10**9))
    deliver(job, make_message(3, 179.999999, b"dummy", published=59))
    assert counts.read().isEmpty()
    deliver(job, make_message(4, 180, published=30))
    assert collect_sorted_rows(counts.read()) == [(1, 0, 2, 1, 8)]
    assert collect_sorted_rows(late_messages.read(), "message_id") == [(4,)]
    deliver(job, make_message(5, 31, published=30))
    assert collect_sorted_rows(late_messages.read(), "message_id") == [(4,), (5,)]


def test_rates_are_aggregated_per_minute_before_target_join(
    spark, tmp_path, deliver, monkeypatch
):
    rates = VersionedTable(
        spark, tmp_path / "rates", activity.RATES_SCHEMA, activity.RATE_KEYS
    )
    join_input_counts = []

    def prepare_lookup_spy(targets, on):
        return lambda facts, how: join_input_counts.append(facts.count()) or facts.join(
            targets, on, how
        )

    def job(stream):
        return activity.track_rates(
            stream,
            make_table_df(spark, "subscriptions", [(1, "busy", 1, 5, 2, 3)]),
            rates,
            120,
        )

    monkeypatch.setattr(activity, "prepare_lookup", prepare_lookup_spy)
    deliver(job, *(make_message(i, i / 10) for i in range(1200)))
    deliver(job, make_message(0, 120))
    assert join_input_counts == [2, 1]
    assert [
        count
        for _, count in collect_sorted_rows(
            rates.read(), "window_start_us", "message_count"
        )
    ] == [600, 1200, 601, 1]


def test_session_spans_restarts_and_closes_with_microsecond_precision(
    spark, tmp_path, deliver
):
    sessions = AppendTable(spark, tmp_path / "sessions", activity.SESSIONS_SCHEMA)

    def job(stream):
        return activity.sessionize(stream, sessions)

    deliver(job, make_message(1, 0))
    deliver(job, make_message(2, 4.000002), make_clock_heartbeat(9.000001))
    assert sessions.read().isEmpty()
    deliver(job, make_clock_heartbeat(9.000002))
    assert collect_sorted_rows(sessions.read()) == [(1, 0, 9_000_002, 2, 2)]


def test_silence_alert_fires_on_timeout_and_clears_on_real_message(
    spark, tmp_path, deliver
):
    alerts = VersionedTable(
        spark, tmp_path / "alerts", activity.ALERTS_SCHEMA, activity.ALERT_KEYS
    )

    def job(stream):
        return activity.alert_on_silence(stream, alerts)

    deliver(job, make_message(1, 0), make_clock_heartbeat(59))
    assert alerts.read().isEmpty()
    deliver(job, make_clock_heartbeat(60))
    deliver(job, make_message(2, 70, b"dummy"))
    assert collect_sorted_rows(alerts.read()) == [(1, 60 * SECOND, None)]
    deliver(job, make_message(3, 80))
    assert collect_sorted_rows(alerts.read()) == [(1, 60 * SECOND, 80 * SECOND)]


def test_out_of_order_row_is_counted_without_changing_last_seen_time(
    spark, tmp_path, deliver
):
    activity_stats = VersionedTable(
        spark, tmp_path / "status", activity.ACTIVITY_STATS_SCHEMA, ["subscription_id"]
    )

    def job(stream):
        return activity.track_status(stream, activity_stats)

    deliver(
        job,
        make_message(1, 85),
        make_clock_heartbeat(100),
        make_message(2, 84.999999, subscription_id=3),
    )
    deliver(job, make_message(3, 5))
    status_df = activity.get_current_status(
        activity_stats.read(),
        make_table_df(spark, "subscriptions", [(4, "never read")]),
    )
    assert collect_sorted_rows(
        status_df, "subscription_id", "real_count", "last_real_us", "status"
    ) == [
        (1, 2, 85 * SECOND, "active"),
        (2, 0, None, "idle"),
        (3, 1, 85 * SECOND - 1, "silent"),
        (4, 0, None, "unread"),
    ]


def test_deduplication_state_survives_restart_and_does_not_expire(
    spark, tmp_path, deliver
):
    topic = Topic(spark, tmp_path / "forwarded")

    def job(stream):
        return [routing.forward_deduplicated(stream, topic)]

    deliver(
        job,
        make_message(1, 2, b"second"),
        make_message(1, 1, b"first"),
        make_message(2, 3, b"dummy"),
    )
    deliver(
        job,
        make_message(1, 10**9, b"third"),
        make_message(2, 10**9, b"real"),
        make_message(1, 10**9, b"other", 2),
    )
    assert collect_sorted_rows(topic.read(), "payload") == [
        (b"first",),
        (b"other",),
        (b"real",),
    ]


def test_message_with_only_id_and_payload_is_forwarded_once(spark, tmp_path):
    source = Topic(spark, tmp_path / "source")
    topic = Topic(spark, tmp_path / "forwarded")
    source.publish(
        spark.createDataFrame([(1, b"x")] * 2, "message_id long, payload binary"),
        "test",
        "0",
    )
    run(
        [routing.forward_deduplicated(source.subscribe(), topic)],
        tmp_path / "checkpoint",
    )
    assert collect_sorted_rows(topic.read(), "message_id", "payload") == [(1, b"x")]
