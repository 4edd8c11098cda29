"""Connected components of an undirected graph held as an edge table.

Alternating large-star and small-star steps: each node hands its larger (then its smaller)
neighbours to the smallest node it knows, until every component is a star around its
smallest node. The number of rounds follows the logarithm of the component size, also for
long chains. Every step is one aggregate and one join, so a node with very many neighbours
is pre-aggregated per task and its join is split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwing.session import work_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One step over edges ``(a, b)`` with ``a > b``: large-star if ``larger``, else small-star."""
    if larger:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges
    least = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    handed = seen.join(least, "a")
    if larger:
        out = handed.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = handed.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return out.filter(F.col("a") != F.col("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has an edge; component is the smallest node reachable.

    Nodes may be of any type that sorts. Self-links and repeated edges are harmless; rows with a
    null end are ignored. Nodes without an edge to another node do not appear.
    """
    work_dir(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    stars = edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    before = _fingerprint(stars)
    while before[0]:
        stars = _star(_star(stars, larger=True), larger=False).checkpoint()
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
