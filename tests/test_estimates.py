"""Test that approximate statistics stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from lullwatch.plans import traffic, traffic_sql
from tests.compare import fetch_sql_rows, collect_sorted_rows


def assert_percentiles(sorted_values, estimates, probabilities):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(sorted_values) - 0.01
            <= probability
            <= upper_rank / len(sorted_values) + 0.01
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = sorted(fetch_sql_rows(traffic_sql.DISTINCT_TRAFFIC, data_dir))
    for actual, expected in zip(
        collect_sorted_rows(traffic.approx_distinct_traffic(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_lag_percentiles_are_within_one_percent_in_rank(spark, data_dir):
    exact_rows = sorted(fetch_sql_rows(traffic_sql.HOURLY_LAGS, data_dir))
    for actual, (hour, lags) in zip(
        collect_sorted_rows(traffic.approx_lag_quantiles(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == (hour, len(lags), lags[-1])
        assert_percentiles(lags, actual[3:], (0.5, 0.95, 0.99))


def test_gap_percentiles_are_within_one_percent_in_rank(spark, data_dir):
    exact_rows = sorted(fetch_sql_rows(traffic_sql.SUBSCRIPTION_GAPS, data_dir))
    for actual, (subscription_id, gaps) in zip(
        collect_sorted_rows(traffic.approx_gap_quantiles(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == (subscription_id, len(gaps))
        assert_percentiles(gaps, actual[2:], (0.5, 0.9, 0.99))
