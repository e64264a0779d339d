"""The forwarding graph, in which each monitor is an edge from the topic it reads to the topic it forwards to.

Both searches double the distance they cover with every iteration, so a chain of a thousand monitors
takes about ten iterations. Each one is checkpointed, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.operators.joins import join_salted, lookup_join
from lullwatch.session import cut_and_measure, materialize

# The ``scout`` shortcut pointer doubles its distance this many times, to 4,096 edges, before it is reset.
SHORTCUT_SEARCH_STEPS = 12


def build_forwarding_edges(subscriptions: DataFrame) -> DataFrame:
    """Return one edge from ``source`` to ``target`` for each subscription that has both topics."""
    return subscriptions.selectExpr(
        "subscription_id", "topic_id AS source", "forward_topic_id AS target"
    ).dropna()


def compute_topic_reachability(subscriptions: DataFrame) -> DataFrame:
    """Pair each topic with every other topic reachable from it, with the shortest path length as ``hops``.

    Once all shortest paths of up to n hops are known, a longer one of up to 2n hops is a path of
    exactly n hops followed by a known path.
    """
    edges = build_forwarding_edges(subscriptions).filter("source != target")
    paths = edges.select("source", "target", F.lit(1).alias("hops"))
    known_hops = 1
    while True:
        shortest_paths = paths.groupBy("source", "target").agg(
            F.min("hops").alias("hops")
        )
        paths, metrics = cut_and_measure(shortest_paths, longest=F.max("hops"))
        if metrics["longest"] != known_hops:
            return paths.toDF("source_topic_id", "target_topic_id", "hops")
        frontier = paths.filter(F.col("hops") == known_hops).selectExpr(
            "source", "target AS via"
        )
        extended_paths = (
            join_salted(frontier, paths.withColumnRenamed("source", "via"), ["via"])
            .filter("source != target")
            .select("source", "target", (F.col("hops") + known_hops).alias("hops"))
        )
        paths = paths.unionByName(extended_paths)
        known_hops = 2 * known_hops


def find_forwarding_cycles(subscriptions: DataFrame) -> DataFrame:
    """Return the subscriptions on a cycle, with the id and size of their strongly connected component.

    Each topic is coloured by the lowest label it reaches and the lowest that reaches it. Topics in
    a component share a colour, so edges between colours are discarded. Where the two labels are equal
    the colour is a complete component, and the edges of the other colours are searched again.
    """
    edges = build_forwarding_edges(subscriptions)
    cycle_edges = edges.withColumn("loop", F.lit(0).cast("long")).limit(0)
    while True:
        candidate_edges, metrics = cut_and_measure(
            _filter_same_colour_edges(edges), undecided=F.count_if(F.isnull("loop"))
        )
        cycle_edges = cycle_edges.unionByName(
            candidate_edges.filter("loop IS NOT NULL")
        )
        if not metrics["undecided"]:
            break
        edges = candidate_edges.filter("loop IS NULL").drop("loop")
    components = cycle_edges.groupBy("loop").agg(
        F.min("source").alias("loop_id"),
        F.count_distinct("source").alias("loop_topics"),
    )
    return lookup_join(cycle_edges, components, ["loop"]).select(
        "subscription_id", "loop_id", "loop_topics"
    )


def _filter_same_colour_edges(edges: DataFrame) -> DataFrame:
    """Return the edges that may be on a cycle. ``loop`` is the component label, or null if still unresolved."""
    colours = materialize(
        _propagate_min_labels(edges)
        .groupBy("topic")
        .agg(
            F.min(F.when(F.col("forward"), F.col("label"))).alias("ahead"),
            F.min(F.when(~F.col("forward"), F.col("label"))).alias("behind"),
            F.bool_or(F.isnull("junction")).alias("dead_end"),
        )
        .filter(~F.col("dead_end"))
        .drop("dead_end")
    )
    coloured_edges = lookup_join(
        edges, colours.withColumnRenamed("topic", "source"), ["source"]
    )
    same_colour_edges = lookup_join(
        coloured_edges,
        colours.withColumnRenamed("topic", "target"),
        ["target", "ahead", "behind"],
    )
    return same_colour_edges.select(
        *edges.columns,
        F.when(F.col("ahead") == F.col("behind"), F.col("ahead")).alias("loop"),
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Compute the lowest reachable label for each topic and direction.

    A topic takes labels from its neighbours and from two shortcuts whose distance doubles each step (pointer jumping):

    * ``junction`` follows a linear chain to its first branching node, and becomes null at a dead end.
    * ``scout`` also skips branching nodes, so it misses their later label updates. It is reset periodically.
    """
    node_keys = ["forward", "topic"]
    label = F.col("label")
    via = F.col("via")
    neighbours = edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (forward, topic, other)",
        "'link' AS via",
    )
    state = materialize(_initialize_labels(edges))
    step = 0
    while True:
        step += 1
        shortcuts = state.selectExpr(
            *node_keys,
            "stack(3, topic, 'self', junction, 'junction', scout, 'scout') AS (other, via)",
        )
        min_label_neighbour = F.min_by("other", F.when(via == "link", label))
        jump_target = F.min(F.when(via == "scout", F.col("scout")))
        propagation_edges = neighbours.unionByName(shortcuts).filter(
            F.isnotnull("other")
        )
        next_state = (
            join_salted(
                propagation_edges,
                state.withColumnRenamed("topic", "other"),
                ["forward", "other"],
            )
            .groupBy(*node_keys)
            .agg(
                F.min(label).alias("label"),
                F.min(F.when(via == "junction", F.col("junction"))).alias("junction"),
                (
                    jump_target if step % SHORTCUT_SEARCH_STEPS else min_label_neighbour
                ).alias("scout"),
                (F.min(label) < F.min(F.when(via == "self", label))).alias("lowered"),
            )
        )
        state, metrics = cut_and_measure(next_state, lowered=F.count_if("lowered"))
        if not metrics["lowered"]:
            return state


def _initialize_labels(edges: DataFrame) -> DataFrame:
    """Assign each topic a unique label and its initial shortcut pointers in each direction.

    Labels are ids permuted by a hash that is one-to-one on bigints, so the order in which topics
    were numbered cannot slow the search down. Branching nodes sort before all other topics, which keeps
    the linear chains that lead into or out of a cycle from overriding its label.
    """

    def is_branching(neighbour_col: str) -> Column:
        return F.min(neighbour_col) != F.max(neighbour_col)

    def build_shortcuts(neighbour_col: str) -> Column:
        junction = F.when(is_branching(neighbour_col), F.col("topic")).otherwise(
            F.min(neighbour_col)
        )
        return F.struct(
            F.lit(neighbour_col == "next").alias("forward"),
            junction.alias("junction"),
            F.min(neighbour_col).alias("scout"),
        )

    has_in_and_out_edges = (F.count("next") > 0) & (F.count("previous") > 0)
    label_offset = F.when(
        has_in_and_out_edges & (is_branching("next") | is_branching("previous")), 0
    ).otherwise(Decimal(2**64))
    return (
        edges.selectExpr(
            "stack(2, source, target, NULL, target, NULL, source) AS (topic, next, previous)"
        )
        .groupBy("topic")
        .agg(
            (label_offset + F.xxhash64("topic")).alias("label"),
            F.array(*map(build_shortcuts, ("next", "previous"))).alias("ways"),
        )
        .select("topic", "label", F.inline("ways"))
    )
