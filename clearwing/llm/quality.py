"""Text quality by a byte-level convolutional network, written in numpy.

Filters a few bytes wide slide over the text's UTF-8 bytes. Overlapping chunks cover the whole text;
the greatest response of a filter in a chunk tells whether its pattern occurs there, and the mean and
the maximum over all chunks are combined into one probability. The first layer sees single bytes, so
a filter is a table of one weight for each place and byte value, and applying it is a look-up.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRIDE, CELL = 2, 64  # bytes between places; places in a cell
CHUNK, STEP = 4, 3  # cells in a chunk; cells between the starts of chunks, so neighbours share one
SLICE = 2048  # cells looked at together, which bounds the memory for long texts


@dataclass
class ByteConvNet:
    """``tables``: weight by place, byte and filter; ``bias``: by filter; ``head``: for means, maxima, size and 1."""

    tables: np.ndarray
    bias: np.ndarray
    head: np.ndarray

    def cells(self, text: bytes) -> tuple[np.ndarray, int]:
        """The text's bytes, repeated to fill whole cells, and the number of cells. An empty text is one space."""
        count = max(1, -(-len(text) // (STRIDE * CELL)))
        return np.resize(np.frombuffer(text or b" ", np.uint8), count * STRIDE * CELL + len(self.tables) - 1), count

    def responses(self, data: np.ndarray, first: int, last: int) -> np.ndarray:
        begin, places = first * STRIDE * CELL, (last - first) * CELL
        out = np.zeros((places, len(self.bias)), np.float32)
        for k, table in enumerate(self.tables):
            out += table[data[begin + k:begin + k + STRIDE * places:STRIDE]]
        return out.reshape(last - first, CELL, -1)

    def pooled(self, text: bytes, places: bool = False):
        """By chunk and filter the greatest response; with ``places``, also the bytes that gave it."""
        data, count = self.cells(text)
        best, at = [], []
        for first in range(0, count, SLICE):
            found = self.responses(data, first, min(count, first + SLICE))
            best.append(found.max(1))
            if places:
                at.append(found.argmax(1) + CELL * np.arange(first, first + len(found))[:, None])
        best = np.concatenate(best)
        starts = np.arange(0, max(1, count - 1), STEP)
        covered = np.minimum(starts[:, None] + np.arange(CHUNK), count - 1)
        chunks = best[covered]
        if not places:
            return chunks.max(1)
        cell = np.take_along_axis(covered, chunks.argmax(1), 1)
        begin = STRIDE * np.take_along_axis(np.concatenate(at), cell, 0)
        return chunks.max(1), data[begin[None] + np.arange(len(self.tables))[:, None, None]]

    def combined(self, chunks: np.ndarray, size: int) -> np.ndarray:
        """Inputs of the head. A short text gives filters fewer places to respond, so its size is one of them."""
        active = np.maximum(chunks + self.bias, 0)
        return np.concatenate([active.mean(0), active.max(0), [np.exp(-size / (STRIDE * CELL)), 1]])

    def score(self, text: str | None) -> float:
        """Probability of label 1; a null text counts as empty."""
        data = (text or "").encode()
        return float(1 / (1 + np.exp(-np.clip(self.combined(self.pooled(data), len(data)) @ self.head, -30, 30))))


def train(texts: list[str], labels: list[int], width: int = 5, filters: int = 12, rounds: int = 12,
          seed: int = 7) -> ByteConvNet:
    """Fit the network to labelled texts by Adam on the log loss, in an order fixed by ``seed``."""
    rng = np.random.default_rng(seed)
    net = ByteConvNet(rng.normal(0, 0.3, (width, 256, filters)).astype(np.float32),
                      np.zeros(filters, np.float32), np.zeros(2 * filters + 2))
    net.head[:-2] = rng.normal(0, 0.3, 2 * filters)
    names = [f.name for f in fields(net)]
    moments = {n: [np.zeros_like(getattr(net, n), dtype=np.float64) for _ in range(2)] for n in names}
    data, step = [t.encode() for t in texts], 0
    for turn in range(rounds):
        rate = 0.02 * (1 - turn / rounds) + 0.001
        order = rng.permutation(len(data))
        for batch in np.split(order, range(32, len(order), 32)):
            slopes = {n: np.zeros_like(getattr(net, n), dtype=np.float64) for n in names}
            for i in batch:
                _add_slopes(net, data[i], labels[i], slopes)
            step += 1
            for n in names:
                slope, (mean, square) = slopes[n] / len(batch) + 1e-4 * getattr(net, n), moments[n]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                weights = getattr(net, n)
                weights -= (rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)).astype(
                    weights.dtype)
    return net


def _add_slopes(net: ByteConvNet, text: bytes, label: int, slopes: dict[str, np.ndarray]) -> None:
    chunks, seen = net.pooled(text, places=True)
    inputs = net.combined(chunks, len(text))
    error = 1 / (1 + np.exp(-np.clip(inputs @ net.head, -30, 30))) - label
    slopes["head"] += error * inputs
    filters = len(net.bias)
    back = np.repeat(error * net.head[None, :filters] / len(chunks), len(chunks), 0)
    back[chunks.argmax(0), np.arange(filters)] += error * net.head[filters:-2]
    back *= chunks + net.bias > 0
    slopes["bias"] += back.sum(0)
    for k in range(len(net.tables)):
        np.add.at(slopes["tables"][k], (seen[k], np.arange(filters)[None]), back)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 2000, id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "quality") -> ByteConvNet:
    """Train on at most ``sample`` labelled documents, half of each label as far as there are enough.

    The sample is drawn by a hash of the id. Ids without a label or with contradictory labels take no
    part. With no or one label only, every text scores that label's share.
    """
    labelled = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.min(label_column).alias("label"), F.max(label_column).alias("other")).filter("label = other and id is not null")
    shares = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    picked = [r for value in (0, 1) for r in labelled.filter(F.col("label") == value)
              .orderBy(F.xxhash64("id"), "id").limit(sample // 2).select("id", "label").collect()]
    if len(shares) < 2:
        net = ByteConvNet(np.zeros((1, 256, 1), np.float32), np.zeros(1, np.float32), np.zeros(4))
        net.head[-1] = {0: -4.0, 1: 4.0}.get(next(iter(shares), None), 0.0)
        return net
    chosen = docs.sparkSession.createDataFrame([tuple(r) for r in picked], labelled.select("id", "label").schema)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen), "id").filter("text is not null").collect()
    rows.sort(key=lambda r: (str(r["id"]), r["text"]))
    net = train([r["text"] for r in rows], [r["label"] for r in rows])
    # The sample holds both labels alike; the constant takes their real shares into account.
    drawn = [max(1, sum(r["label"] == v for r in rows)) for v in (0, 1)]
    net.head[-1] += np.log(shares[1] / shares[0]) - np.log(drawn[1] / drawn[0])
    return net


def quality_score(net: ByteConvNet, text_column: str = "text"):
    """Column: the network's probability, from 0 to 1, that a text carries label 1. Null and empty texts are scored."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([net.score(t.as_py()) for t in texts], pa.float64())

    return score(F.col(text_column))
