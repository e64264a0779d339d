import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lullwatch.functions.clock import DAY, HOUR, SECOND
from lullwatch.models import clusters, resumption
from lullwatch.plans import learning, learning_sql
from lullwatch.sources.tables import read_table
from tests.compare import assert_matches_sql, fetch_sql_rows, collect_sorted_rows
from tests.tables import connect_duckdb, make_message, write_tables


def squared_error(predicted, actual):
    return np.square(np.subtract(predicted, actual, dtype=float)).sum()


def test_scores_every_held_out_idle_pane(spark, data_dir, tmp_path):
    scored_df = learning.predict_traffic_resume(spark, data_dir, str(tmp_path))
    held_out_sql = f"SELECT subscription_id, pane_close_us, resumed FROM ({learning_sql.IDLE_PANE_OUTCOMES}) WHERE held_out"
    assert_matches_sql(scored_df.drop("probability"), held_out_sql, data_dir)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(scored_df, "probability")
    )
    assert list(tmp_path.glob("models/*/metadata"))


def test_resumption_model_outperforms_base_rate(spark, data_root):
    data_dir = data_root / "sf0.01"
    base_rate_sql = f"SELECT avg(resumed::INTEGER) FROM ({learning_sql.IDLE_PANE_OUTCOMES}) WHERE in_training"
    [(base_rate,)] = fetch_sql_rows(base_rate_sql, data_dir)
    predicted, actual = zip(
        *collect_sorted_rows(
            learning.predict_traffic_resume(spark, data_dir), "probability", "resumed"
        )
    )
    assert squared_error(predicted, actual) <= 0.9 * squared_error(base_rate, actual)


def test_features_do_not_leak_future_data(spark, awkward_dir):
    log_df = read_table(spark, awkward_dir, "messages")
    cutoff_us = 20 * SECOND

    def collect_features(messages_df):
        examples = (
            resumption.idle_examples(messages_df)
            .where(F.col("pane_close_us") <= cutoff_us)
            .collect()
        )
        return {
            (row.subscription_id, row.pane_close_us): list(row.features)
            for row in examples
        }

    assert collect_features(log_df) and collect_features(log_df) == collect_features(
        log_df.where(F.unix_micros("arrival_ts") < cutoff_us)
    )


def test_forecast_covers_every_known_subscription_and_hour(spark, data_dir):
    forecast_df = learning.forecast_hourly_traffic(spark, data_dir)
    counts_sql = (
        f"SELECT * EXCLUDE (flat_forecast) FROM ({learning_sql.LAST_DAY_COUNTS})"
    )
    assert_matches_sql(forecast_df.drop("forecast_count"), counts_sql, data_dir)
    assert all(
        0 <= count < np.inf
        for (count,) in collect_sorted_rows(forecast_df, "forecast_count")
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_flat_baseline(spark, data_root, scale):
    *_, actual, forecast = zip(
        *collect_sorted_rows(learning.forecast_hourly_traffic(spark, data_root / scale))
    )
    *_, baseline = zip(
        *sorted(fetch_sql_rows(learning_sql.LAST_DAY_COUNTS, data_root / scale))
    )
    assert squared_error(forecast, actual) <= 0.4 * squared_error(baseline, actual)


def test_clusters_are_compact_and_deterministic(spark, data_dir, configure):
    clustered_df = learning.cluster_subscriptions(spark, data_dir)
    assert_matches_sql(
        clustered_df.drop("cluster_id"), learning_sql.TRAFFIC_SHAPES, data_dir
    )
    clustered_pdf = clustered_df.toPandas()
    features = clustered_pdf[list(clusters.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(clustered_pdf.cluster_id).transform("mean")
    assert set(clustered_pdf.cluster_id) <= {0, 1, 2, 3}
    assert squared_error(scaled.values, centroids.values) <= 0.45 * scaled.size

    configure("spark.sql.shuffle.partitions", "3")
    assert collect_sorted_rows(
        learning.cluster_subscriptions(spark, data_dir)
    ) == collect_sorted_rows(clustered_df)


@pytest.mark.parametrize("volumes", [[2], [2, 2, 2], [2, 2, 3, 3]])
def test_one_cluster_per_distinct_feature_vector_when_fewer_than_k(
    spark, tmp_path, volumes
):
    log = [
        make_message(i, i, subscription_id=subscription_id)
        for subscription_id, volume in enumerate(volumes)
        for i in range(volume)
    ]
    clustered_df = learning.cluster_subscriptions(
        spark, write_tables(tmp_path, messages=log)
    )
    assignments = set(collect_sorted_rows(clustered_df, "log_volume", "cluster_id"))
    assert (
        len(assignments)
        == len({cluster_id for _, cluster_id in assignments})
        == len(set(volumes))
    )


def test_flags_injected_outages_and_ignores_benign_gaps(spark, tmp_path):
    rng = random.Random(5)
    end = 3 * 3600
    global_gap = range(5400, 7200)
    gap = range(1000, 1900)
    recovered_id = 1
    unrecovered_id = 2
    stopped_id = 3
    hung_id = 4
    low_volume_id = 5
    log, runs = [], []
    for subscription_id in range(1, 41):
        consumer_downtime = gap if subscription_id in (stopped_id, hung_id) else ()
        outage = {recovered_id: gap, unrecovered_id: range(9000, end)}.get(
            subscription_id, ()
        )
        log += [
            make_message(0, second, b"dummy", subscription_id)
            for second in range(0, end, 20)
            if second not in consumer_downtime
        ]
        for second in rng.sample(
            range(end), 14 if subscription_id == low_volume_id else 900
        ):
            if second not in global_gap and second not in outage:
                log.append(
                    make_message(
                        second,
                        gap.stop if second in consumer_downtime else second,
                        b"x",
                        subscription_id,
                        published=second,
                    )
                )
        run_intervals = (
            [(0, gap.start * SECOND), (gap.stop * SECOND, None)]
            if subscription_id == stopped_id
            else [(0, DAY)]
        )
        runs += [
            (10 * subscription_id + run_index, subscription_id, *interval, None)
            for run_index, interval in enumerate(run_intervals)
        ]
    runs[unrecovered_id - 1] = (20, unrecovered_id, 0, None, None)

    flagged_df = learning.detect_abnormal_silence(
        spark, write_tables(tmp_path, messages=log, job_runs=runs)
    )
    assert collect_sorted_rows(
        flagged_df,
        "subscription_id",
        F.round(F.col("start_us") / SECOND, -2),
        "resumed",
    ) == [
        (recovered_id, 1000, True),
        (unrecovered_id, 9000, False),
    ]


def test_flags_outages_at_any_message_rate_and_ignores_nightly_gaps(spark, tmp_path):
    log = []
    for subscription_id, interval_seconds in enumerate((0.1, 0.5, 2)):
        log += [
            make_message(0, start + offset, b"x", subscription_id)
            for start in (0, 3900)
            for offset in np.arange(0, 300, interval_seconds)
        ]
    office_hours = [
        second
        for second in range(0, 4 * 86_400, 20)
        if 9.2 <= second / 3600 % 24 < 17.1
    ]
    log += [make_message(0, second, b"x", 3) for second in office_hours]
    log += [
        make_message(0, second, b"x", 4)
        for second in office_hours
        if not 60 <= second / 3600 < 61
    ]
    runs = [
        (subscription_id, subscription_id, 0, None, None)
        for subscription_id in range(5)
    ]

    flagged_df = learning.detect_abnormal_silence(
        spark, write_tables(tmp_path, messages=log, job_runs=runs)
    )
    expected = [(subscription_id, 3900 * SECOND) for subscription_id in range(3)] + [
        (4, 61 * HOUR)
    ]
    assert collect_sorted_rows(flagged_df, "subscription_id", "end_us") == expected


def test_flagged_feed_outages_match_operator_tickets(spark, data_root):
    flagged_df = learning.detect_feed_outages(spark, data_root / "sf0.1")
    with connect_duckdb(data_root / "sf0.1") as connection:
        connection.register("flagged", flagged_df.toArrow())
        [(precision, recall, _)] = connection.sql(
            learning_sql.TICKET_AGREEMENT
        ).fetchall()
    assert precision >= 0.9 and recall >= 0.7


@pytest.mark.parametrize(
    "job", [learning.detect_abnormal_silence, learning.detect_feed_outages]
)
def test_single_gap_is_not_flagged(spark, tmp_path, job):
    rows_by_table = {
        "messages": [make_message(1, 0), make_message(2, 9000)],
        "feed_arrivals": [(1, 1, -DAY), (2, 1, 3 * DAY), (3, 2, 0)],
    }
    assert job(
        spark, write_tables(tmp_path, job_runs=[(1, 1, 0, None, None)], **rows_by_table)
    ).isEmpty()
