import random
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lullwatch.functions.clock import DAY, MILLISECOND, SECOND
from lullwatch.operators import crowded_panes, idleness, joins, pane_scan, panes
from tests import brute_force
from tests.compare import collect_sorted_rows

DELAY = 5 * SECOND


def make_log_df(spark, times_by_key):
    rows = [(key, time) for key, times in times_by_key.items() for time in times]
    random.Random(0).shuffle(rows)
    df = spark.createDataFrame(rows, "key string, at long")
    return df.select("key", F.timestamp_micros("at").alias("arrival_ts"))


def expected_panes(times_by_key, rule, *rule_args):
    return sorted(
        (key, *pane)
        for key, times in times_by_key.items()
        for pane in rule(times, *rule_args)
    )


@pytest.fixture(scope="module")
def traffic():
    """Return arrival times by key, in patterns that exercise different block boundary cases."""
    rng = random.Random(7)
    return {
        "dense": [rng.randrange(400 * SECOND) for _ in range(3000)],
        "sparse": [rng.randrange(90_000 * SECOND) for _ in range(200)],
        "whole seconds": [rng.randrange(900) * SECOND for _ in range(1200)],
        "metronome": [tick * 250 * MILLISECOND for tick in range(1500)],
        "in step with heartbeats": [
            tick * 5200 * MILLISECOND + tick % 3 for tick in range(300)
        ],
        "around 1970": [rng.randrange(-300 * SECOND, 300 * SECOND) for _ in range(600)],
        "copies": [3 * SECOND] * 2
        + [4 * SECOND] * 1003
        + [5 * SECOND] * 17
        + [9 * SECOND] * 10,
        "single": [123],
    }


@pytest.fixture(params=["default", "deep"])
def scan_shape(request, monkeypatch, configure):
    """Run the test once with default settings and once with many scan levels, small Arrow batches and salted joins."""
    if request.param == "deep":
        monkeypatch.setattr(pane_scan, "block_widths", lambda size: [3, 9, 27])
        monkeypatch.setattr(joins, "RANGE_PIECE", 7)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
        monkeypatch.setattr(joins, "HEAVY_KEYS", 50)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_panes_differ_from_tumbling_and_session_windows(spark):
    log_df = make_log_df(
        spark, {"only": [second * SECOND for second in (1, 4, 5, 7, 11, 12, 30)]}
    )
    result_df = panes.count_per_pane(log_df).select(
        F.col("pane_open_us") / SECOND, "message_count"
    )
    assert collect_sorted_rows(result_df) == [(1, 3), (7, 2), (12, 1), (30, 1)]


@pytest.mark.parametrize("delay_seconds", [1, 5, 60])
def test_keyed_panes_match_sequential_scan(spark, traffic, scan_shape, delay_seconds):
    result_df = panes.count_per_pane(
        make_log_df(spark, traffic), ["key"], delay_seconds
    )
    assert collect_sorted_rows(result_df) == expected_panes(
        traffic, brute_force.plain_panes, delay_seconds * SECOND
    )


def assert_each_delay_has_its_own_panes(spark, traffic, delays):
    arrivals_df = panes.with_delay(
        panes.tally_arrivals(make_log_df(spark, traffic), ["key"]), max(delays)
    )
    assert collect_sorted_rows(
        panes.aggregate_panes(arrivals_df, ["key"], delays=delays)
    ) == sorted(
        (key, seconds * SECOND, *pane)
        for seconds in set(delays)
        for key, *pane in expected_panes(
            traffic, brute_force.plain_panes, seconds * SECOND
        )
    )


def test_multi_delay_scan_matches_sequential_scan_per_delay(spark, traffic, scan_shape):
    assert_each_delay_has_its_own_panes(spark, traffic, [7, 1, 3, 3])


def test_multi_delay_scan_handles_hot_keys(spark, traffic, monkeypatch):
    monkeypatch.setattr(crowded_panes, "CHECK_FROM_BYTES", 0)
    monkeypatch.setattr(crowded_panes, "MAX_PANE_TIMES", 25)
    assert_each_delay_has_its_own_panes(spark, traffic, [1, 7])


def test_unkeyed_panes_match_sequential_scan(spark, traffic, scan_shape):
    all_times = [time for times in traffic.values() for time in times]
    assert collect_sorted_rows(
        panes.count_per_pane(make_log_df(spark, traffic))
    ) == brute_force.plain_panes(all_times, DELAY)


def test_pane_assignments_match_pane_counts(spark, traffic, scan_shape):
    assigned_df = panes.assign_panes(make_log_df(spark, traffic), ["key"]).select(
        "key", *panes.PANE_COLUMNS
    )
    pane_counts = sorted(
        (*pane, count)
        for pane, count in Counter(collect_sorted_rows(assigned_df)).items()
    )
    assert pane_counts == expected_panes(traffic, brute_force.plain_panes, DELAY)


@pytest.mark.parametrize("capacity", [1, 3, 10])
def test_count_or_time_panes_match_sequential_scan(
    spark, traffic, scan_shape, capacity
):
    result_df = panes.count_or_time_panes(
        make_log_df(spark, traffic), ["key"], max_messages=capacity
    )
    assert collect_sorted_rows(result_df) == expected_panes(
        traffic, brute_force.count_or_time_panes, DELAY, capacity
    )


@pytest.mark.parametrize("echo_millis", [1, 200, 4000])
def test_feedback_panes_match_heartbeat_simulation(
    spark, traffic, scan_shape, echo_millis
):
    result_df = panes.feedback_panes(
        make_log_df(spark, traffic), ["key"], echo_millis=echo_millis
    )
    assert collect_sorted_rows(result_df) == expected_panes(
        traffic, brute_force.feedback_panes, DELAY, echo_millis * MILLISECOND
    )


@pytest.mark.parametrize(("stripes", "batch_size"), [(3, 13), (40, 13), (1000, 10_000)])
def test_hot_key_panes_match_sequential_scan(
    spark, traffic, monkeypatch, configure, stripes, batch_size
):
    monkeypatch.setattr(crowded_panes, "CHECK_FROM_BYTES", 0)
    monkeypatch.setattr(crowded_panes, "MAX_PANE_TIMES", 4)
    monkeypatch.setattr(crowded_panes, "STRIPES", stripes)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    log_df = make_log_df(spark, traffic)

    arrivals_df = panes.with_delay(panes.tally_arrivals(log_df, ["key"]), 5)
    result_rows = panes.aggregate_panes(
        arrivals_df, ["key"], times=F.sum(F.col("arrival_us") * F.col("message_count"))
    ).collect()
    assert sorted(pane[:-1] for pane in result_rows) == expected_panes(
        traffic, brute_force.plain_panes, DELAY
    )
    assert sum(pane.times for pane in result_rows) == sum(map(sum, traffic.values()))
    all_times = [time for times in traffic.values() for time in times]
    assert collect_sorted_rows(
        panes.count_per_pane(log_df, delay_seconds=60)
    ) == brute_force.plain_panes(all_times, 60 * SECOND)


def test_pane_aggregation_handles_duplicate_rows_and_null_measures(spark):
    rows = [
        ("a", 5, -1, 2, None),
        ("a", 5, 3, 1, "x"),
        ("a", 5, 4, 1, None),
        ("b", 2, 3, 1, None),
    ] * 2
    arrivals_df = spark.createDataFrame(
        rows,
        "key string, delay_us long, arrival_us long, message_count long, tag string",
    )
    result_df = panes.aggregate_panes(arrivals_df, ["key"], tag=F.max("tag"))
    assert result_df.columns == ["key", *panes.PANE_COLUMNS, "message_count", "tag"]
    assert collect_sorted_rows(result_df) == [
        ("a", 1, -1, 4, 6, "x"),
        ("a", 2, 4, 9, 2, None),
        ("b", 1, 3, 5, 2, None),
    ]


def test_empty_input_has_no_panes(spark):
    assert panes.count_per_pane(make_log_df(spark, {})).isEmpty()


@pytest.mark.parametrize("times_by_key", [{None: [1]}, {"key": [None]}])
def test_count_per_pane_rejects_null_keys_and_timestamps(spark, times_by_key):
    # Spark adds another exception wrapper when both passes that share a shuffle report the error.
    with pytest.raises((PythonException, Py4JJavaError), match="panes cannot be cut"):
        panes.count_per_pane(make_log_df(spark, times_by_key), ["key"]).collect()


@pytest.mark.parametrize("times_by_key", [{None: [1]}, {"key": [None]}])
def test_delay_sweep_rejects_null_keys_and_timestamps(spark, times_by_key):
    with pytest.raises((PythonException, Py4JJavaError), match="panes cannot be cut"):
        idleness.sweep_delays(
            make_log_df(spark, times_by_key).withColumnRenamed("key", "subscription_id")
        ).collect()


@pytest.mark.parametrize(
    ("seconds", "rows"),
    [([], []), ([-1, -1, 0, 2], [("key", 1, 3, 2, 2, 1.0), ("key", 3, 2, 1, 3, 2.75)])],
)
def test_delay_sweep_counts_duplicates_and_handles_empty_input(spark, seconds, rows):
    log_df = make_log_df(
        spark, {"key": [second * SECOND for second in seconds]}
    ).withColumnRenamed("key", "subscription_id")
    assert collect_sorted_rows(idleness.sweep_delays(log_df, [3, 1])) == rows


def test_max_delay_and_time_range_do_not_overflow(spark, scan_shape):
    times_by_key = {"key": [year * 365 * DAY for year in range(-1900, 8000, 25)]}
    delay_seconds = 2**31 - 1
    result_df = panes.count_per_pane(
        make_log_df(spark, times_by_key), ["key"], delay_seconds
    )
    assert collect_sorted_rows(result_df) == expected_panes(
        times_by_key, brute_force.plain_panes, delay_seconds * SECOND
    )


def test_scan_levels_increase_with_input_size():
    sizes = (0, 1 << 30, 1 << 35, 1 << 40, 100 << 40)
    assert [len(pane_scan.block_widths(size)) for size in sizes] == [1, 1, 4, 5, 8]
    assert all(
        size / pane_scan.block_widths(size)[-1] <= pane_scan.TOP_LEVEL_BYTES
        for size in sizes
    )


def test_plan_for_max_input_size_matches_sequential_scan(spark, traffic, monkeypatch):
    monkeypatch.setattr(pane_scan, "input_bytes", lambda df: 2**63)
    result_df = panes.count_per_pane(make_log_df(spark, traffic), ["key"])
    assert collect_sorted_rows(result_df) == expected_panes(
        traffic, brute_force.plain_panes, DELAY
    )


@pytest.mark.parametrize(
    ("operator", "setting"),
    [
        (panes.count_per_pane, {"delay_seconds": 0}),
        (panes.assign_panes, {"delay_seconds": -5}),
        (panes.count_or_time_panes, {"max_messages": 0}),
        (panes.feedback_panes, {"echo_millis": 0}),
        (panes.feedback_panes, {"echo_millis": 5000}),
    ],
)
def test_invalid_settings_are_rejected(spark, operator, setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        operator(make_log_df(spark, {}), ["key"], **setting)
