import random

import pytest

from lullwatch.operators import topology
from lullwatch.plans import traffic, traffic_sql
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.tables import make_table_df, write_tables


def make_subscriptions(edges):
    return [
        (subscription_id, "s", source, None, None, target)
        for subscription_id, (source, target) in enumerate(edges)
    ]


def make_cycle_edges(topics):
    return list(zip(topics, [*topics[1:], topics[0]]))


def make_random_edges(seed, num_topics, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_topics), rng.randrange(num_topics)) for _ in range(num_edges)
    ]


GRAPHS = {
    "rings in a row": [
        edge
        for n in range(0, 24, 4)
        for edge in [*make_cycle_edges(range(n, n + 4)), (n, n + 4)]
    ],
    "tails and doubles": [
        *make_cycle_edges(range(-9, 8)),
        (50, 50),
        (50, 0),
        (0, 60),
        (60, 61),
        (1, 2),
        (None, 1),
        (1, None),
    ],
    "ladder without a loop": [
        (topic, topic + step) for topic in range(30) for step in (1, 2)
    ],
    "sparse": make_random_edges(1, 120, 150),
    "dense": make_random_edges(2, 40, 120),
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_reachability_and_cycles_match_reference_sql(spark, tmp_path, graph):
    data_dir = write_tables(tmp_path, subscriptions=make_subscriptions(GRAPHS[graph]))
    assert_matches_sql(
        traffic.topic_reach(spark, data_dir), traffic_sql.TOPIC_REACH, data_dir
    )
    assert_matches_sql(
        traffic.forwarding_loops(spark, data_dir),
        traffic_sql.FORWARDING_LOOPS,
        data_dir,
    )


@pytest.fixture
def steps(monkeypatch):
    """Return a list that records each ``cut_and_measure`` call, one per graph search iteration."""
    calls, original_fn = [], topology.cut_and_measure
    monkeypatch.setattr(
        topology,
        "cut_and_measure",
        lambda df, **kwargs: calls.append(kwargs) or original_fn(df, **kwargs),
    )
    return calls


def test_long_cycle_with_branch_at_every_topic_converges_in_few_iterations(
    spark, steps
):
    edges = [
        *make_cycle_edges(range(1, 1001)),
        *((topic, 0) for topic in range(1, 1001)),
    ]
    cycles_df = topology.find_forwarding_cycles(
        make_table_df(spark, "subscriptions", make_subscriptions(edges))
    )
    assert collect_sorted_rows(cycles_df) == [
        (subscription_id, 1, 1000) for subscription_id in range(1000)
    ]
    assert len(steps) < 50


def test_long_cycle_with_long_incoming_path_converges_in_few_iterations(spark, steps):
    edges = [
        *make_cycle_edges(range(1000, 3000)),
        *((topic, topic + 1) for topic in range(1000)),
    ]
    cycles_df = topology.find_forwarding_cycles(
        make_table_df(spark, "subscriptions", make_subscriptions(edges))
    )
    assert collect_sorted_rows(cycles_df) == [
        (subscription_id, 1000, 2000) for subscription_id in range(2000)
    ]
    assert len(steps) < 20
