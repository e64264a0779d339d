"""Test boundary conditions and tie-breaking against hand-computed results."""

from datetime import date

import pytest

from lullwatch.functions.clock import DAY, HOUR, MINUTE, SECOND
from lullwatch.plans import audits, files, idleness, traffic
from tests.compare import collect_sorted_rows
from tests.tables import make_message, write_tables

MICROSECOND_IN_SECONDS = 1e-6
HEARTBEAT = b"dummy"


@pytest.fixture
def result(spark, tmp_path):
    return lambda job, **rows: collect_sorted_rows(
        job(spark, write_tables(tmp_path, **rows))
    )


def make_subscription(
    subscription_id, topic=1, delay=None, signals=None, forwards=None
):
    return (subscription_id, "name", topic, delay, signals, forwards)


def make_job_run(run_id, start_seconds, stop_seconds, subscription_id=1):
    return (
        run_id,
        subscription_id,
        round(start_seconds * SECOND),
        stop_seconds and round(stop_seconds * SECOND),
        None,
    )


def make_lines(sink_id, window, *line_ids):
    return [(line_id, sink_id, window, "x", 0) for line_id in line_ids]


def test_file_names_truncate_seconds_and_negative_ids_get_non_negative_shards(result):
    window = (-1, MINUTE - 1)
    rows = make_lines(1, window, -1, 2, 2, 3) + make_lines(2, window, 7)
    assert result(
        files.window_file_manifest,
        window_lines=rows,
        file_sinks=[(1, "a/b/c", 3, ".x"), (2, None, 0)],
    ) == [
        (1, *window, 0, 3, "a/b/", "c-23:59-00:00", "c-23:59-00:00-0-of-3.x", 1),
        (1, *window, 2, 3, "a/b/", "c-23:59-00:00", "c-23:59-00:00-2-of-3.x", 3),
        (2, *window, 0, 1, "", "-23:59-00:00", "-23:59-00:00-0-of-1", 1),
    ]


def test_name_collision_picks_last_write_by_end_then_start_then_sink(result):
    rows = make_lines(2, (2, HOUR), 1) + make_lines(2, (0, HOUR + 1), 2, 2)
    rows += (
        make_lines(1, (1, HOUR + 1), *[3] * 4)
        + make_lines(2, (1, HOUR + 1), *[4] * 8)
        + make_lines(1, (MINUTE, HOUR), 5)
    )
    sinks = [(1, "out", None), (2, "out", 1)]
    assert result(files.file_name_collisions, window_lines=rows, file_sinks=sinks) == [
        ("out-00:00-01:00-0-of-1", 4, 2, 15, 7)
    ]


def test_adjacent_windows_have_no_gap_and_adjacent_overlaps_are_merged(result):
    windows = [(0, 10), (0, 10), (10, 20), (21, 40), (25, 30), (30, 35)]
    rows = [
        row
        for line_id, window in enumerate(windows)
        for row in make_lines(1, window, line_id)
    ]
    actual = result(files.window_coverage_gaps, window_lines=rows, file_sinks=[(1,)])
    assert actual == [(1, 20, 21, "gap"), (1, 25, 35, "overlap")]


def test_idle_signal_audit_assigns_arrival_at_pane_close_to_next_pane(result):
    payloads = {
        0: HEARTBEAT,
        5: b"x",
        10: HEARTBEAT,
        15 - MICROSECOND_IN_SECONDS: b"dummy 2",
        15: HEARTBEAT,
        16: None,
        30: b"x",
    }
    messages = [
        make_message(1, arrival, payload) for arrival, payload in payloads.items()
    ]
    assert result(idleness.idle_signal_audit, messages=messages) == [(1, 5, 1, 2, 1, 1)]


def test_delay_sweep_groups_arrivals_only_when_delay_exceeds_gap(result):
    actual = result(
        idleness.pane_delay_sweep, messages=[make_message(1, 0), make_message(2, 5)]
    )
    two_pane_rows = [(1, d, 2, 2, 1, d) for d in (1, 2, 5)]
    one_pane_rows = [(1, d, 1, 0, 2, d - 2.5) for d in (10, 30, 60, 300)]
    assert actual == two_pane_rows + one_pane_rows


def test_heartbeat_match_interval_includes_pane_close_and_excludes_close_plus_delay(
    result,
):
    messages = [
        make_message(1, 0),
        make_message(9, 5, HEARTBEAT),
        make_message(8, 5, HEARTBEAT),
        make_message(2, 15, HEARTBEAT),
    ]
    messages += [
        make_message(3, 21, b"dummy 2"),
        make_message(4, 25 - MICROSECOND_IN_SECONDS, HEARTBEAT),
    ]
    assert result(idleness.heartbeat_round_trips, messages=messages) == [
        (1, 5 * SECOND, 8, 0),
        (1, 10 * SECOND, None, None),
        (1, 20 * SECOND, 4, 5 * SECOND - 1),
        (1, 26 * SECOND, None, None),
    ]


def test_gap_of_exactly_three_delays_is_not_a_stall(result):
    messages = [
        make_message(1, arrival) for arrival in (100, 115, 130 + MICROSECOND_IN_SECONDS)
    ]
    runs = [
        make_job_run(1, 0, 145 + MICROSECOND_IN_SECONDS),
        make_job_run(2, 0, 130 + MICROSECOND_IN_SECONDS),
        make_job_run(3, 0, 130),
        make_job_run(4, 116, None),
    ]
    assert result(idleness.stalled_heartbeats, messages=messages, job_runs=runs) == [
        (1, 1, 115 * SECOND, 130 * SECOND + 1, True),
        (2, 1, 115 * SECOND, 130 * SECOND + 1, False),
    ]


def test_pane_closing_exactly_at_run_end_still_fires(result):
    messages = [make_message(1, arrival) for arrival in (1, 2, 6)]
    runs = [
        make_job_run(1, 1, 6),
        make_job_run(2, 1, 6 - MICROSECOND_IN_SECONDS),
        make_job_run(3, 1, None),
        make_job_run(4, 2, 2),
        make_job_run(5, 6, None),
    ]
    actual = [
        (run_id, *counts)
        for run_id, _, _, *counts in result(
            idleness.job_run_panes, messages=messages, job_runs=runs
        )
    ]
    assert actual == [
        (1, 2, 1, 0, 0),
        (2, 2, 0, 0, 2),
        (3, 1, 0, 0, 1),
        (4, 0, 0, 0, 0),
        (5, 1, 1, 1, 0),
    ]


def test_duplicate_run_ids_are_aggregated_using_latest_known_end(result):
    messages = [make_message(1, arrival) for arrival in (1, 10, 20)]
    runs = [make_job_run(1, 0, 3), make_job_run(1, 0, 12), make_job_run(1, 0, None)]
    assert (
        result(idleness.job_run_panes, messages=messages, job_runs=runs)
        == [(1, 1, None, 6, 2, 1, 2)] * 3
    )


def test_forwarded_text_matches_from_arrival_to_one_minute_later_inclusive(result):
    arrival_times = {
        b"at once": 10,
        b"too early": 20,
        b"just in time": 30,
        b"too late": 40,
    }
    publish_times = {
        b"at once": 10,
        b"too early": 20 - MICROSECOND_IN_SECONDS,
        b"just in time": 90,
        b"too late": 100 + MICROSECOND_IN_SECONDS,
    }
    messages = [
        make_message(1, times[text], text, subscription_id)
        for subscription_id, times in ((1, arrival_times), (2, publish_times))
        for text in times
    ]
    actual = result(
        audits.reconcile_forwarding,
        messages=messages,
        subscriptions=[make_subscription(1, forwards=2), make_subscription(2, topic=2)],
    )
    assert actual == [(1, 2, 4, 2, 20 * SECOND)]


def test_missing_deliveries_reports_only_consumed_subscriptions_on_same_topic(result):
    deliveries = [
        (7, 3, 1),
        (7, 3, 1),
        (7, 2, 2),
        (8, 1, 1),
        (8, 1, 2),
        (8, 1, 3),
        (7, 0, 5),
        (9, 0, 5),
    ]
    messages = [
        make_message(message_id, arrival, subscription_id=subscription_id)
        for message_id, arrival, subscription_id in deliveries
    ]
    subscriptions = [
        make_subscription(1),
        make_subscription(2),
        make_subscription(3),
        make_subscription(4),
        make_subscription(5, topic=2),
    ]
    assert result(
        audits.missing_deliveries, messages=messages, subscriptions=subscriptions
    ) == [(3, 7, 1, 2, 2 * SECOND)]


def test_backlog_treats_adjacent_intervals_as_disjoint_and_reports_earliest_peak(
    result,
):
    wait_intervals = [
        (1, 0, 2),
        (1, 0, 99),
        (2, 2, 5),
        (3, 4, 6),
        (4, 10, 12),
        (5, 11, 12),
    ]
    messages = [
        make_message(message_id, arrival, published=published)
        for message_id, published, arrival in wait_intervals
    ] + [make_message(1, 1, subscription_id=2)]
    assert result(audits.backlog_peaks, messages=messages) == [
        (1, 2, 4 * SECOND, 8 * SECOND),
        (2, 0, None, 0),
    ]


def test_row_exactly_at_allowed_lateness_is_kept_and_tied_arrivals_are_not_late(result):
    times = [(1, 100), (1, 0), (2, 95), (3, 95 - MICROSECOND_IN_SECONDS), (4, 100)]
    actual = result(
        audits.lateness_profile,
        messages=[
            make_message(1, arrival, published=published)
            for arrival, published in times
        ],
    )
    assert actual == [
        (1, 0, 2, 0.4),
        (1, 5, 1, 0.2),
        (1, 60, 0, 0),
        (1, 600, 0, 0),
        (1, 3600, 0, 0),
    ]


def test_duplicate_row_is_not_counted_as_redelivery(result):
    messages = [
        make_message(1, 0),
        make_message(1, 0),
        make_message(2, 0),
        make_message(2, MICROSECOND_IN_SECONDS),
        make_message(2, 3),
        make_message(1, 9, b"x", 2),
    ]
    assert result(audits.redelivery_report, messages=messages) == [
        (1, 5, 4, 2, 1, 3, 3 * SECOND),
        (2, 1, 1, 1, 0, 1, 0),
    ]


def test_attribute_value_ties_resolve_to_lowest_in_utf8_order(result):
    pairs = [
        ("k", "\N{GRINNING FACE}"),
        ("k", "\N{FULLWIDTH TILDE}"),
        ("k", None),
        ("k", None),
        ("K", None),
        ("", ""),
    ]
    messages = [make_message(1, 0, attributes=[pair]) for pair in pairs] + [
        make_message(1, 0, HEARTBEAT, attributes=[("k", "a")])
    ]
    assert result(audits.stripped_attributes, messages=messages) == [
        ("", 1, 1, 1, ""),
        ("K", 1, 1, 0, None),
        ("k", 4, 1, 2, "\N{FULLWIDTH TILDE}"),
    ]


def test_publish_volume_deduplicates_to_earliest_row_and_starts_day_at_midnight(result):
    midnight = DAY / SECOND
    messages = [
        make_message(1, 5, HEARTBEAT, 1),
        make_message(1, 5, b"tie", 2),
        make_message(2, midnight - MICROSECOND_IN_SECONDS, None),
    ]
    messages += [
        make_message(3, midnight + 1, b"later", 1),
        make_message(3, midnight, b"ab", 2),
    ]
    assert result(
        traffic.topic_publish_volume,
        messages=messages,
        subscriptions=[make_subscription(1), make_subscription(2)],
    ) == [
        (1, date(1970, 1, 1), None, 2, 1, 5, 0.5),
        (1, date(1970, 1, 2), None, 1, 0, 2, 0.0),
    ]


def test_frequent_payload_threshold_is_inclusive(result):
    payloads = [None, b"", b"", *[HEARTBEAT] * 50, *(b"%d" % i for i in range(2997))]
    messages = [make_message(1, 0, payload) for payload in payloads]
    assert result(traffic.frequent_payloads, messages=messages) == [("", 3, 3000)]


def test_adjacent_runs_have_no_gap_and_coverage_intervals_are_half_open(result):
    runs = [
        make_job_run(1, 10, None),
        make_job_run(2, 20, 30),
        make_job_run(3, 25, 40),
        make_job_run(4, 0, 0, subscription_id=2),
    ]
    messages = [
        make_message(message_id, 99, published=published)
        for message_id, published in [
            (1, 0),
            (1, 0),
            (2, 10),
            (3, 25),
            (4, 30),
            (5, -1),
        ]
    ]
    subscriptions = [make_subscription(3, signals=1), make_subscription(4)]
    assert result(
        audits.monitor_coverage_gaps,
        messages=messages,
        job_runs=runs,
        subscriptions=subscriptions,
    ) == [
        (1, 0, 10 * SECOND, "gap", 1),
        (1, 25 * SECOND, 30 * SECOND, "overlap", 1),
        (1, 40 * SECOND, None, "gap", 0),
        (2, 0, None, "gap", 0),
        (3, 0, None, "gap", 0),
    ]


def test_settings_audit_flags_consuming_own_signals_but_not_own_heartbeats(result):
    subscriptions = [
        make_subscription(subscription_id, topic=1, signals=9)
        for subscription_id in (1, 2, 3)
    ] + [make_subscription(0, topic=1), make_subscription(4, 2, 1, 9)]
    subscriptions += [
        make_subscription(5, topic=7, delay=0, signals=7, forwards=7),
        make_subscription(6, None, forwards=1),
    ]
    assert result(
        audits.monitor_settings_audit,
        subscriptions=subscriptions,
        topics=[(1, "a"), (2, "b"), (9, "c")],
    ) == [
        (1, "hears_heartbeats", 2, 2),
        (2, "hears_heartbeats", 2, 1),
        (3, "hears_heartbeats", 2, 1),
        *(
            (5, name, 1, 5)
            for name in "bad_delay forwards_to_itself hears_signals no_signal_topic no_topic".split()
        ),
        (6, "no_signal_topic", 1, 6),
        (6, "no_topic", 1, 6),
    ]
