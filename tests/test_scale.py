"""Tests for the query plan properties that let jobs scale to large, skewed input."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lullwatch import session
from lullwatch.functions.clock import SECOND
from lullwatch.operators import crowded_panes, joins, reconciliation, timeline, topology
from lullwatch.operators.pane_scan import find_anchors
from lullwatch.operators.panes import assign_panes, tally_arrivals, with_delay
from lullwatch.plans import audits, idleness, monitoring, panes, traffic
from tests.tables import make_message, write_tables

NUM_ROWS = 60_000


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df):
    """Return the total shuffle records written when executing ``df``. Adaptive execution must be disabled."""

    def sum_records_written(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_records_written(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_records_written(df._jdf.queryExecution().executedPlan())


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def no_runtime_help(configure):
    """Disable adaptive execution and automatic broadcast joins so that shuffles run as declared."""
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def make_single_key_df(spark, arrival_millis):
    arrival_ts = F.timestamp_millis(arrival_millis).alias("arrival_ts")
    return spark.range(0, NUM_ROWS, numPartitions=32).select(
        (F.col("id") % 1).alias("key"), arrival_ts
    )


def test_hot_key_scan_is_distributed_across_tasks(spark, no_runtime_help):
    arrivals_df = with_delay(
        tally_arrivals(
            make_single_key_df(spark, F.col("id") * 500).repartition("key"), ["key"]
        ),
        5,
    )
    ranked_df = timeline.with_running_aggregates(
        arrivals_df, ["key"], "arrival_us", rank=timeline.sum_before("message_count")
    )
    assert largest_task_share(find_anchors(arrivals_df, ["key"])) < 0.25
    assert largest_task_share(ranked_df.filter("rank >= 0")) < 0.25


def test_join_of_duplicate_rows_is_distributed_across_tasks(
    spark, no_runtime_help, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1000)
    duplicates_df = make_single_key_df(spark, F.col("id") % 1)
    assert largest_task_share(assign_panes(duplicates_df, ["key"])) < 0.4
    assert (
        largest_task_share(
            joins.lookup_join(duplicates_df, spark.range(3).toDF("key"), ["key"])
        )
        < 0.4
    )


def test_pane_scan_reads_one_column_once_and_reuses_exchange(spark, data_root):
    plan = get_final_plan(panes.count_per_pane(spark, data_root / "sf0.01"))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<arrival_ts:timestamp>"]
    assert re.search(r"ReusedExchange .*hashpartitioning\(_block", plan)


def test_hot_key_scan_with_multiple_delays_is_distributed_across_tasks(
    spark, no_runtime_help
):
    arrivals_df = with_delay(
        tally_arrivals(make_single_key_df(spark, F.col("id") * 500), ["key"]), 5
    )
    assert (
        largest_task_share(
            find_anchors(arrivals_df, ["key"], delays_us=[SECOND, 5 * SECOND])
        )
        < 0.25
    )


def test_delay_sweep_shares_shuffle_across_delays(spark, tmp_path, no_runtime_help):
    messages = [
        make_message(message_id, 1000 + message_id / 500) for message_id in range(5000)
    ]
    # Each row is shuffled once for the aggregation and once for the pane scan.
    assert count_shuffled_rows(
        idleness.pane_delay_sweep(spark, write_tables(tmp_path, messages=messages))
    ) < 2.1 * len(messages)


def test_message_aggregation_and_job_run_join_share_one_shuffle(
    spark, tmp_path, no_runtime_help
):
    messages = [
        make_message(message_id, 1000 + message_id / 500) for message_id in range(5000)
    ]
    data_dir = write_tables(
        tmp_path, messages=messages, job_runs=[(1, 1, 0, None, None)]
    )
    # Each row is shuffled once for the join with job runs and once for the pane scan.
    assert count_shuffled_rows(idleness.job_run_panes(spark, data_dir)) < 2.1 * len(
        messages
    )


def test_range_join_aggregates_duplicates_before_shuffle(
    spark, no_runtime_help, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1000)
    duplicates_df = make_single_key_df(spark, F.col("id") % 1).withColumn(
        "arrival_us", F.unix_micros("arrival_ts")
    )
    intervals_df = spark.createDataFrame(
        [(0, 0, None)], "key long, start_us long, end_us long"
    )
    assert (
        count_shuffled_rows(
            joins.range_join(
                duplicates_df, intervals_df, ["key"], "arrival_us", tally_arrivals
            )
        )
        < NUM_ROWS / 100
    )


@pytest.mark.parametrize(
    "job",
    [
        idleness.pane_delay_sweep,
        idleness.job_run_panes,
        monitoring.monitor_subscriptions,
    ],
)
def test_skew_is_ruled_out_without_aggregating_arrivals(
    spark, awkward_dir, monkeypatch, job
):
    checked_dfs = []
    original_check = crowded_panes._crowded
    monkeypatch.setattr(crowded_panes, "CHECK_FROM_BYTES", 0)
    monkeypatch.setattr(
        crowded_panes,
        "_crowded",
        lambda df, keys: checked_dfs.append(df) or original_check(df, keys),
    )
    job(spark, awkward_dir)
    assert ["message_count" in df.columns for df in checked_dfs] == [False]


@pytest.mark.parametrize("job", [idleness.pane_delay_sweep, idleness.job_run_panes])
def test_pane_timestamps_are_not_shuffled_when_only_totals_are_needed(
    spark, awkward_dir, job
):
    plan = get_final_plan(job(spark, awkward_dir))
    partial_aggregates = "\n".join(re.findall(r"HashAggregate.*partial_.*", plan))
    assert "pane_number" in partial_aggregates
    assert not re.search(
        r"keys=\[[^]]*pane_(open|close)_us|pane_open_us", partial_aggregates
    )


@pytest.mark.parametrize(
    "job",
    [
        panes.assign_panes,
        idleness.heartbeat_round_trips,
        idleness.stalled_heartbeats,
        idleness.job_run_panes,
        audits.reconcile_forwarding,
    ],
)
def test_time_based_matching_uses_only_equi_joins(spark, awkward_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_final_plan(job(spark, awkward_dir))
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = session.materialize(spark.range(10)).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_rejects_cluster_without_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)


@pytest.mark.parametrize(
    ("module", "job"),
    [
        (topology, traffic.topic_reach),
        (topology, traffic.forwarding_loops),
        (reconciliation, audits.reconcile_forwarding),
    ],
)
def test_high_degree_topic_join_is_distributed_across_tasks(
    spark, tmp_path, no_runtime_help, monkeypatch, module, job
):
    joined_dfs = []
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(
        module,
        "join_salted",
        lambda *args: joined_dfs.append(joins.join_salted(*args)) or joined_dfs[-1],
    )
    subscriptions = [(key, "spoke", key, None, None, 0) for key in range(1, 1000)] + [
        (0, "hub", 0, None, None, -1)
    ]
    messages = [make_message(key, 0, b"same text", key) for key in range(1000)]
    job(spark, write_tables(tmp_path, subscriptions=subscriptions, messages=messages))
    assert largest_task_share(joined_dfs[0]) < 0.45
