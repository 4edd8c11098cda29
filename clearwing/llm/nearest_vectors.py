"""Nearest neighbours by cosine along shifted space-filling curves.

The vectors are turned at random and their coordinates dealt out to several Hilbert curves, each shifted
by its own offset. Along a curve the vectors are range-partitioned, so a partition holds neighbours; a
query is compared with its own partition and those around it, and the best of all curves are ranked
together. ``share`` is the part of each curve that a query looks at: vectors that form clusters are found
with a small one, vectors without any structure need a large one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwing.llm.bytes import stored
from clearwing.llm.vectors import matrix, usable_vectors

BITS = 6  # per coordinate
BLOCK = 20_000  # vectors or queries handled at once, at most about


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of cell numbers, below ``2**bits`` each, along the Hilbert curve through all cells."""
    x = cells.astype(np.int64).T.copy()
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | row >> bit & 1
    return place


def curve_places(rows: np.ndarray, curves: int, seed: int = 3) -> np.ndarray:
    """Each vector's position on every curve. A curve takes up to ten coordinates of the turned vectors."""
    rng, width = np.random.default_rng(seed), rows.shape[1]
    turned = rows @ np.linalg.qr(rng.normal(size=(width, width)))[0] * np.sqrt(width)
    places = []
    for own in np.array_split(np.arange(max(width, curves)) % width, curves):
        own = own[:60 // BITS]
        # A coordinate is near the standard normal distribution; the offset moves the cells' borders.
        cells = (turned[:, own] + 3 + rng.random(len(own))) / 7 * (1 << BITS)
        places.append(hilbert_index(np.clip(cells, 0, (1 << BITS) - 1), BITS))
    return np.stack(places, 1)


def nearest_vectors(df: DataFrame, queries: Column, k: int = 5, curves: int = 8, share: float = 0.3,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found of each row for which ``queries`` holds.

    ``queries`` is a condition on ``vec_id``. Score is the cosine in double precision; ties go to the
    smaller id. Rows without id and vectors that are null, zero, not finite or of an unusual length take no
    part. Of rows that repeat an id, the one with the least vector counts.
    """
    spark = df.sparkSession
    rows, width = usable_vectors(df, id_column, vector_column)
    rows = rows.filter("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn(
        "asked", F.coalesce(queries, F.lit(False)))
    id_type = df.schema[id_column].dataType.simpleString()
    found = f"query_id {id_type}, vec_id {id_type}, score double"
    if not width:
        return spark.createDataFrame([], found).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    # A query needs at most k + 1 of equal vectors, so no more of them are looked at.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    rows = stored(rows, "vectors")
    candidates = rows.withColumn("n", F.row_number().over(equal)).filter(F.col("n") <= k + 1).drop("n").withColumn("given", F.lit(True))
    offered = candidates.unionByName(rows.filter("asked").withColumn("given", F.lit(False)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = curve_places(matrix(batch.column("vector"), width), curves)
                for curve in range(curves):
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(places), curve, np.int32)),
                                                      pa.array(places[:, curve])], [*batch.schema.names, "curve", "place"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in offered.schema)
    total, asked = offered.agg(F.count("*"), F.count_if(~F.col("given"))).first()
    blocks = max(32, -(-total // BLOCK)) * curves
    # The hash keeps vectors of one place from filling a single partition.
    placed = stored(offered.mapInArrow(place, f"{kinds}, curve int, place bigint").repartitionByRange(
        blocks, "curve", "place", F.xxhash64("vec_id")).withColumn("block", F.spark_partition_id()), "curve-blocks")
    ends = placed.groupBy("curve").agg(F.min("block").alias("first"), F.max("block").alias("last"))
    reach = F.ceil((F.col("last") - F.col("first") + 1) * share / 2).cast("int")
    parts = max(1, -(-asked // BLOCK))
    ask = placed.filter("not given").join(F.broadcast(ends), "curve").select(
        F.col("curve").alias("curve"), F.col("vec_id").alias("query_id"), F.col("vector").alias("vector"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"),
        F.explode(F.sequence(F.greatest("first", F.col("block") - reach), F.least("last", F.col("block") + reach))).alias("block"))
    give = placed.filter("given").select("curve", "vec_id", "vector", "block", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part"))

    def compare(asking: pa.Table, given: pa.Table) -> pa.Table:
        query_ids, ids, scores = [], [], []
        if len(asking) and len(given):
            queries, rows = matrix(asking["vector"], width), matrix(given["vector"], width)
            own, others = asking["query_id"].to_numpy(), given["vec_id"].to_numpy()
            for begin in range(0, len(queries), 256):
                near = queries[begin:begin + 256] @ rows.T
                near[own[begin:begin + 256, None] == others] = -2
                least = np.partition(near, -min(k, len(rows)), 1)[:, -min(k, len(rows))]
                for q, close in enumerate(near >= least[:, None] - 1e-12, begin):
                    close = np.flatnonzero(close & (others != own[q]))
                    score = np.einsum("ij,j->i", rows[close], queries[q])
                    best = np.lexsort((others[close], -score))[:k]
                    query_ids.append(np.full(len(best), own[q]))
                    ids.append(others[close][best])
                    scores.append(score[best])
        joined = [np.concatenate(x) if x else [] for x in (query_ids, ids, scores)]
        return pa.table([pa.array(v, t) for v, t in zip(joined, (given["vec_id"].type, given["vec_id"].type, pa.float64()))],
                        ["query_id", "vec_id", "score"])

    near = ask.groupBy("curve", "block", "part").cogroup(give.groupBy("curve", "block", "part")).applyInArrow(compare, found)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
