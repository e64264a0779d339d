import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lullwatch.functions.clock import DAY, HOUR, MINUTE, SECOND
from lullwatch.operators import joins, timeline
from lullwatch.operators.panes import tally_arrivals
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def times():
    return sorted(
        second * SECOND
        for second in random.Random(2).sample(range(-20_000, 20_000, 10), 900)
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_aggregates_match_sequential_reference(spark, times):
    df = spark.createDataFrame(
        [(key, time) for key in "ab" for time in times], "key string, at long"
    )
    aggregates = {
        "total": timeline.sum_before("at"),
        "last": timeline.max_before("at"),
        "next": timeline.min_after("at"),
    }
    expected_per_key = list(
        zip(times, [0, *accumulate(times)], [None, *times], [*times[1:], None])
    )
    assert collect_sorted_rows(
        timeline.with_running_aggregates(df, ["key"], "at", **aggregates)
    ) == [(key, *row) for key in "ab" for row in expected_per_key]


@pytest.mark.parametrize("length", [10 * SECOND, MINUTE, 4 * MINUTE, 2 * HOUR])
def test_merged_intervals_and_gaps_match_sequential_reference(spark, times, length):
    merged = []
    for time in times:
        start, _, count = (
            merged.pop() if merged and time < merged[-1][1] else (time, None, 0)
        )
        merged.append((start, time + length, count + 2))

    intervals_df = spark.createDataFrame(
        [(time, time + length, 1) for time in times * 2],
        "start_us long, end_us long, n long",
    )
    assert (
        collect_sorted_rows(timeline.merge_intervals(intervals_df, [], ["n"])) == merged
    )
    next_starts = [start for start, _, _ in merged[1:]] + [None]
    expected_gaps = [
        (end - length, next_start)
        for (_, end, _), next_start in zip(merged, next_starts)
    ]
    assert (
        collect_sorted_rows(
            timeline.find_arrival_gaps(
                intervals_df.selectExpr("start_us AS arrival_us"), [], length
            )
        )
        == expected_gaps
    )


def test_dimension_is_broadcast_only_below_size_threshold(
    spark, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    facts_df = spark.range(100).select((F.col("id") % 3).alias("key"))
    for text, strategy in (
        ("short", "BroadcastHashJoin"),
        ("long" * 300, "SortMergeJoin"),
    ):
        joined_df = joins.lookup_join(
            facts_df,
            spark.createDataFrame([(1, text)], "key long, text string"),
            ["key"],
            "left",
        )
        assert strategy in get_physical_plan(joined_df)
        assert (
            collect_sorted_rows(joined_df)
            == [(0, None)] * 34 + [(1, text)] * 33 + [(2, None)] * 33
        )


def test_dimension_with_large_uncompressed_size_is_not_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    spark.range(2000).select(
        F.col("id").alias("key"), F.lit("x" * 10_000).alias("text")
    ).write.parquet(f"{tmp_path}/d")
    dimension_df = spark.read.parquet(f"{tmp_path}/d")
    assert "SortMergeJoin" in get_physical_plan(
        joins.lookup_join(spark.range(10**9).toDF("key"), dimension_df, ["key"])
    )


def test_explode_range_handles_any_length(spark):
    ranges = [(5, 4), (-2, -2), (0, 3 * joins.RANGE_PIECE)]
    ranges_df = spark.createDataFrame(ranges, "first long, last long")
    exploded_df = joins.explode_range(
        ranges_df, F.col("first"), F.col("last"), "n", ["first"]
    )
    assert collect_sorted_rows(exploded_df) == sorted(
        (first, last, n) for first, last in ranges for n in range(first, last + 1)
    )


def test_range_join_matches_points_to_containing_intervals(spark, times):
    rng = random.Random(3)
    lengths = [-HOUR, 0, 1, 10 * SECOND, MINUTE, 7 * MINUTE, HOUR]
    points = [
        (key, time)
        for key in "ab"
        for time in [*rng.choices(times, k=300), -1, 0, None]
    ]
    intervals = [
        (key, start, start + rng.choice(lengths))
        for key in "ac"
        for start in rng.sample(times, 100)
    ]
    intervals += [
        ("a", -DAY, None),
        ("a", 0, None),
        ("a", 0, None),
        ("a", DAY, None),
        ("a", -DAY, 0),
    ]
    joined_df = joins.range_join(
        spark.createDataFrame(points, "key string, at long"),
        spark.createDataFrame(intervals, "key string, start_us long, end_us long"),
        ["key"],
        "at",
    )
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        (key, time, start, end)
        for key, time in points
        for interval_key, start, end in intervals
        if key == interval_key
        and time is not None
        and start <= time
        and (end is None or time < end)
    )


@pytest.mark.parametrize("heavy_above", [3, 1000])
def test_range_join_aggregation_matches_pre_aggregation_for_duplicates_and_nulls(
    spark, monkeypatch, heavy_above
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", heavy_above)
    rows = (
        [("a", 0)] * 5
        + [("a", -1), ("a", HOUR), ("a", HOUR), ("b", 0)]
        + [("a", None), (None, 0)] * 4
    )
    points_df = spark.createDataFrame(rows, "key string, arrival_us long")
    points_df = points_df.withColumn("arrival_ts", F.timestamp_micros("arrival_us"))
    intervals = [
        ("a", 0, None),
        ("a", 0, None),
        ("a", -1, 0),
        ("a", 0, 0),
        ("a", None, None),
        (None, 0, None),
    ]
    intervals_df = spark.createDataFrame(
        intervals, "key string, start_us long, end_us long"
    )
    expected = (
        [("a", -1, 1, -1, 0)]
        + [("a", 0, 5, 0, None)] * 2
        + [("a", HOUR, 2, 0, None)] * 2
    )
    assert (
        collect_sorted_rows(
            joins.range_join(
                points_df, intervals_df, ["key"], "arrival_us", tally_arrivals
            )
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            joins.range_join(
                tally_arrivals(points_df, ["key"]), intervals_df, ["key"], "arrival_us"
            )
        )
        == expected
    )


def test_range_join_does_not_replicate_intervals_into_empty_time_buckets(
    spark, monkeypatch
):
    exploded_dfs = []
    original_explode = joins.explode_range
    monkeypatch.setattr(
        joins,
        "explode_range",
        lambda *args, **kwargs: exploded_dfs.append(original_explode(*args, **kwargs))
        or exploded_dfs[-1],
    )
    points_df = spark.createDataFrame(
        [(1, 0), (1, SECOND), (1, 365 * DAY)], "key long, at long"
    )
    intervals_df = spark.createDataFrame(
        [(1, 0, None)], "key long, start_us long, end_us long"
    )
    assert collect_sorted_rows(
        joins.range_join(points_df, intervals_df, ["key"], "at"), "at"
    ) == [(0,), (SECOND,), (365 * DAY,)]
    assert exploded_dfs[0].count() == 2
