"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and holds the vectors whose projection on it exceeds a threshold. Close vectors
fall into common caps, distant ones seldom do. The directions are products of small random codes, one for
each part of the turned vector, so the caps that hold a vector are listed from the codes' partial sums
without trying every direction. Vectors of a cap are compared with each other; a pair that shares several
caps is counted in the first of them only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwing.llm.bytes import stored
from clearwing.llm.vectors import matrix, usable_vectors
from clearwing.operators.components import connected_components

TILE = 2048  # vectors of a cap compared at once with as many others
CAPS = 12  # caps that hold a vector, on average


class CapCodes:
    """Directions made of two codes each, and the threshold that a vector exceeds for ``CAPS`` of them on average."""

    def __init__(self, width: int, codes: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.turn = np.linalg.qr(rng.normal(size=(width, width)))[0] * np.sqrt(width)
        self.halves = np.array_split(np.arange(width), 2)
        self.codes = [_unit(rng.normal(size=(codes, max(1, len(h))))) for h in self.halves]
        sample = _unit(rng.normal(size=(2000, width)))
        self.least = _largest_sum(self._parts(sample), CAPS * len(sample))

    def _parts(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        turned = rows @ self.turn
        return zip(*(turned[:, h] @ c[:, :len(h)].T for h, c in zip(self.halves, self.codes)))

    def caps(self, rows: np.ndarray) -> list[np.ndarray]:
        """For each vector the numbers of all caps that hold it, rising; the nearest four if fewer do."""
        found, codes = [], len(self.codes[0])
        for left, right in self._parts(rows):
            order = np.argsort(-right)
            # Codes of the second half are taken in falling order until the sum falls short.
            counts = np.searchsorted(-right[order], left - self.least, "right")
            if counts.sum() < 4:
                # The four largest sums have their terms among the four largest of each half.
                firsts, seconds = np.argsort(-left)[:4], order[:4]
                sums = (left[firsts][:, None] + right[seconds]).ravel()
                found.append(np.sort((firsts[:, None] * codes + seconds).ravel()[np.argsort(-sums)[:4]]))
                continue
            firsts = np.repeat(np.arange(codes), counts)
            place = np.arange(len(firsts)) - np.repeat(np.cumsum(counts) - counts, counts)
            found.append(np.sort(firsts * codes + order[place]))
        return found


def _largest_sum(parts: Iterable[tuple[np.ndarray, np.ndarray]], place: int) -> float:
    """The ``place``-th largest of all sums of a left and a right term of the same part, of which no more than the largest are held."""
    best = np.full(place, -np.inf)
    for left, right in parts:
        left, right = -np.sort(-left), -np.sort(-right)
        # A sum of the i-th and the j-th largest term has i * j - 1 others that are no smaller.
        counts = np.minimum(np.searchsorted(-right, left - best[0] + 1e-9, "right"), place // np.arange(1, len(left) + 1))
        firsts = np.repeat(np.arange(len(left)), counts)
        seconds = np.arange(len(firsts)) - np.repeat(np.cumsum(counts) - counts, counts)
        best = np.partition(np.concatenate([best, left[firsts] + right[seconds]]), -place)[-place:]
    return float(best[0])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def similar_vectors(df: DataFrame, least: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id)`` for each row of ``df``.

    Rows are linked when the cosine of their vectors is found to be ``least`` or more, computed in double
    precision. n_links counts the other rows linked directly; component_id is the smallest id reachable by
    links, the row's own included. Vectors that are null, zero, not finite or of an unusual length have no
    links. Equal vectors are compared once for all of them. Vectors are told apart by 64-bit hashes.
    """
    spark = df.sparkSession
    rows, width = usable_vectors(df, id_column, vector_column)
    all_rows = df.select(F.col(id_column).alias("vec_id"), F.xxhash64(F.col(vector_column)).alias("node"), F.col(vector_column).alias("vector"))
    if not width:
        return all_rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    distinct = stored(rows.groupBy(F.xxhash64("vector").alias("node")).agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies")), "distinct-vectors")
    # More vectors need narrower caps, so that a cap holds about as many of them.
    codes = CapCodes(width, int(np.clip(np.sqrt(distinct.count() * CAPS / 64), 8, 4096)))
    shared = spark.sparkContext.broadcast(codes)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                caps = shared.value.caps(matrix(part.column("vector"), width))
                row = np.repeat(np.arange(len(caps)), [len(c) for c in caps])
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(caps).astype(np.int64)), *taken.columns, pa.array(
                    [caps[i].tolist() for i in row], pa.list_(pa.int64()))], ["cap", *part.schema.names, "caps"])

    vector = distinct.schema["vector"].dataType.simpleString()
    dealt = stored(distinct.mapInArrow(deal, f"cap bigint, node bigint, vector {vector}, copies bigint, caps array<bigint>"), "caps")
    sizes = dealt.groupBy("cap").agg(F.ceil(F.count("*") / TILE).alias("tiles"), F.count("*").alias("n")).filter("n > 1")
    tiled = dealt.join(sizes.drop("n"), "cap").withColumn("own", F.pmod(F.xxhash64("node"), "tiles")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
    # Each pair of tiles meets once: the lower number comes first.
    tiled = tiled.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))

    def compare(tile: pa.Table) -> pa.Table:
        rows, node, copies = matrix(tile["vector"], width), tile["node"].to_numpy(), tile["copies"].to_numpy()
        across = tile["i"][0].as_py() != tile["j"][0].as_py()
        close = rows @ rows.T >= least - 1e-9
        np.fill_diagonal(close, False)
        if across:
            own = tile["own"].to_numpy()
            close &= own[:, None] != own
        linked = np.flatnonzero(close.any(1))
        close = close[np.ix_(linked, linked)]
        border = np.argwhere(close & (rows[linked] @ rows[linked].T < least + 1e-9))
        close[border[:, 0], border[:, 1]] = np.einsum("ij,ij->i", rows[linked[border[:, 0]]], rows[linked[border[:, 1]]]) >= least
        # Pairs that also share an earlier cap are counted there.
        cap = tile["cap"][0].as_py()
        earlier = [[c for c in tile["caps"][i].as_py() if c < cap] for i in linked.tolist()]
        known = np.unique(np.concatenate([np.zeros(0, np.int64), *[np.array(e, np.int64) for e in earlier]]))
        holds = np.zeros((len(linked), len(known)), np.float32)
        for row, own_caps in enumerate(earlier):
            holds[row, np.searchsorted(known, own_caps)] = 1
        close &= holds @ holds.T == 0
        counts = close @ copies[linked]
        # One link for each vector to its first neighbour here would not join all; the first of each group does.
        first = _groups(close)
        return pa.table([pa.array(node[linked]), pa.array(node[linked[first]]), pa.array(counts.astype(np.int64))], ["node", "near", "links"])

    links = stored(tiled.groupBy("cap", "i", "j").applyInArrow(compare, "node bigint, near bigint, links bigint"), "vector-links")
    groups = connected_components(links, "node", "near").select("node", F.col("component").alias("group"))
    counted = distinct.select("node", "copies").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(
        groups, "node", "left").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                       F.coalesce("group", "node").alias("group"))
    ids = all_rows.select("vec_id", "node").join(counted, "node", "left")
    smallest = ids.filter("group is not null").groupBy("group").agg(F.min("vec_id").alias("smallest"))
    return ids.join(smallest, "group", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("group").isNotNull(), F.col("smallest")).otherwise(F.col("vec_id")).alias("component_id"))


def _groups(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row of its group."""
    first = np.full(len(close), -1)
    for start in range(len(close)):
        if first[start] < 0:
            first[start], edge = start, np.array([start])
            while len(edge):
                edge = np.flatnonzero(close[edge].any(0) & (first < 0))
                first[edge] = start
    return first
