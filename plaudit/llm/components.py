"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.operators.scaling import join_group_aggregates
from plaudit.session import materialize


def _normalize_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.toDF("one", "other").where(F.col("one") != F.col("other"))
    return edges.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    ).distinct()


def find_connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``raw_edges`` has two id columns. Adjacency lists are never collected: each node's minimum neighbour
    is aggregated map-side and joined back. Every iteration is materialized, so losing an executor
    recomputes at most one iteration.
    """
    edges = materialize(_normalize_edges(raw_edges))
    for centre_col in cycle(("high", "low")):
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        node_stats = materialize(
            endpoints.groupBy("node").agg(
                F.min("low").alias("least"), F.count("*").alias("degree")
            )
        )
        if not node_stats.where(
            (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        ).count():
            return edges.toDF("node", "root")
        node_stats = node_stats.withColumnRenamed("node", centre_col)
        edges_with_stats = join_group_aggregates(
            edges, node_stats, [centre_col], F.col("degree"), stored=True
        )
        node_to_relink = (
            F.explode(F.array("high", "low")) if centre_col == "high" else F.col("high")
        )
        edges = materialize(
            _normalize_edges(edges_with_stats.select(node_to_relink, "least"))
        )
