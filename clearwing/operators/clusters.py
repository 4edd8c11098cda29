"""Clusters of the identity graph: cards, ID numbers and phones that records tie together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwing.operators.components import connected_components


def _rank_key(node_type, value):
    # Cards label a component before any other node type; then text order decides.
    return F.struct(F.when(node_type == "card", F.lit(0)).otherwise(F.lit(1)).alias("r"), value.alias("v"),
                    node_type.alias("t"))


def identity_edges(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and undirected edges from rows holding ``card``, ``license`` and ``phone``.

    Nodes: a non-empty card, a non-empty license and an 11-character phone. Each row links
    its nodes pairwise.
    """
    nodes_per_row = rows.select(
        F.filter(
            F.array(
                F.when(F.col("card") != "", F.struct(F.lit("card").alias("t"), F.col("card").alias("v"))),
                F.when(F.col("license") != "", F.struct(F.lit("license").alias("t"), F.col("license").alias("v"))),
                F.when(F.length("phone") == 11, F.struct(F.lit("phone").alias("t"), F.col("phone").alias("v"))),
            ),
            lambda x: x.isNotNull(),
        ).alias("ns")
    ).filter(F.size("ns") > 0)
    nodes = nodes_per_row.select(F.explode("ns").alias("n")).select("n.t", "n.v").distinct()
    # Link every node of a row to the row's first node: a star per row keeps the edge count linear.
    star = nodes_per_row.filter(F.size("ns") > 1).select(F.col("ns")[0].alias("a"), F.explode(F.slice("ns", 2, 3)).alias("b"))
    edges = star.select(F.col("a.t").alias("t1"), F.col("a.v").alias("v1"), F.col("b.t").alias("t2"), F.col("b.v").alias("v2"))
    return nodes, edges.distinct()


def identity_clusters(rows: DataFrame) -> DataFrame:
    """node_type, value and cluster: the smallest card of the node's component, else its smallest value."""
    nodes, edges = identity_edges(rows)
    labels = connected_components(edges.select(_rank_key(F.col("t1"), F.col("v1")).alias("a"),
                                               _rank_key(F.col("t2"), F.col("v2")).alias("b")))
    keyed = nodes.withColumn("node", _rank_key(F.col("t"), F.col("v"))).join(labels, "node", "left")
    return keyed.select(F.col("t").alias("node_type"), F.col("v").alias("value"),
                        F.coalesce("component", "node")["v"].alias("cluster"))
