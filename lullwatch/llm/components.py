"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lullwatch.operators.joins import join_salted
from lullwatch.session import cut_and_measure


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node id in its component.

    ``edge_list`` has two columns of node ids. Each iteration makes every node's smallest neighbour its
    parent and rewires all edges to those parents, which shortens paths geometrically (Liu and Tarjan,
    "Simple concurrent labeling algorithms for connected components", 2019). The algorithm converges
    when every component is a star graph.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = edges.filter(F.col("node") != F.col("root"))
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_parents = join_salted(
            join_salted(edges, parents.toDF("root", "above"), ["root"], "left"),
            parents,
            ["node"],
        )
        src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("above", "root")
        rewired_edges = (
            with_parents.filter(src != dst)
            .groupBy(
                F.greatest(src, dst).alias("larger"), F.least(src, dst).alias("smaller")
            )
            .agg(
                F.bool_or((src != F.col("node")) | F.col("above").isNotNull()).alias(
                    "moved"
                )
            )
        )
        materialized, metrics = cut_and_measure(rewired_edges, moved=F.bool_or("moved"))
        edges = materialized.select(
            F.col("larger").alias("node"), F.col("smaller").alias("root")
        )
        if not metrics["moved"]:
            return edges
