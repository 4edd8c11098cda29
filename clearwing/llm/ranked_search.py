"""The best documents for each of many queries, ranked by BM25 in whole numbers.

One pass over the documents collects postings of the terms that any query has, in blocks of neighbouring
documents. A second one searches block by block. Before its queries run, a block gets a list for each pair
of terms that a query holds together: the documents that have both, with the greatest impact of both in one
of them. That is mostly less than the sum of each term's greatest impact, so the pairs' bounds tell earlier
than those of single terms which lists alone can no longer lift a document among the best. Documents
that occur only in such lists are never looked at, and the others are dropped as soon as what is left
cannot suffice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearwing.llm.bytes import portions, stored, text_bytes

#: Bytes of terms, A-Z as a-z; all others become blanks. Every character above U+007F belongs to terms.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))

BLOCK_BYTES = 1 << 23  # text of the documents in a block
TOGETHER = 1 << 18  # terms of the queries searched in one pass; more queries take more passes
SHARES = 64  # parts in which a query's findings are ranked before all of them are


def terms(text: bytes) -> list[bytes]:
    """All runs of letters, digits and characters above U+007F, with A-Z in lower case."""
    return text.translate(_TERMS).split()


@dataclass
class Postings:
    """A block's documents with their impacts: for term t those at ``starts[t]:starts[t + 1]``."""

    starts: np.ndarray
    places: np.ndarray
    impacts: np.ndarray
    highest: np.ndarray  # by term, 0 if it doesn't occur

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.starts[term], self.starts[term + 1])
        return self.places[at], self.impacts[at]

    def joint_maximum(self, a: int, b: int) -> int:
        """The greatest impact of both terms together in a document that has both."""
        (few, own), (many, other) = sorted((self.of(a), self.of(b)), key=lambda x: len(x[0]))
        at = np.minimum(np.searchsorted(many, few), len(many) - 1)
        both = many[at] == few
        return int((own[both] + other[at[both]]).max(initial=0))


def pairs(query: list[int], found: np.ndarray) -> list[tuple[int, ...]]:
    """The query's terms in pairs, frequent ones together, as these meet in most documents and queries."""
    order = sorted((t for t in query if found[t]), key=lambda t: (-found[t], t))
    return [tuple(order[k:k + 2]) for k in range(0, len(order), 2)]


def search_block(block: Postings, units: list[tuple[int, ...]], joint: dict[tuple[int, ...], int], size: int,
                 least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the documents that reach ``least``, and of few others. ``units`` are pairs or single terms."""
    present = [(max(joint.get(unit, 0), *(int(block.highest[t]) for t in unit)), unit) for unit in units]
    present = sorted((p for p in present if p[0]), reverse=True)
    rest = np.cumsum([0, *[bound for bound, _ in reversed(present)]])[::-1].tolist()
    if rest[0] < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    scores, near = np.zeros(size, np.int64), None
    for (_, unit), left in zip(present, rest):
        if near is None and left < least:  # documents without any term so far are out
            near = np.flatnonzero(scores)
        if near is not None:
            near = near[scores[near] + left >= least]
            if not len(near):
                break
        for term in unit:
            places, impacts = block.of(term)
            if near is None:
                scores[places] += impacts
            elif len(places):
                at = np.minimum(np.searchsorted(places, near), len(places) - 1)
                hit = places[at] == near
                scores[near[hit]] += impacts[at[hit]]
    near = np.flatnonzero(scores) if near is None else near
    near = near[scores[near] >= least]
    return near, scores[near]


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
                  query_id_column: str = "item_id", query_text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each row of ``queries`` the ``k`` best documents with a score above 0.

    With N documents that have a term, L terms in all of them and df documents with a term t, t weighs
    ``w = floor(1000 ln((2 N + 2) / (2 df + 1)))``. In a document of n terms with t occurring tf times it adds
    ``w * (10**9 tf // (1000 tf + 20 m))``, where ``m = 50 + 50 n N // L``. Each distinct term of a query
    counts once; equal scores go to the smaller id.

    Null texts have no terms. Documents without an id take no part; rows that repeat an id are documents of
    their own. Queries that repeat an id are searched separately. Ids of documents must be integers.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).filter("doc_id is not null")
    found = [_search_together(docs, block, k, block_bytes) for block in _blocks(queries.select(query_id_column, query_text_column))]
    id_type = queries.schema[query_id_column].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score bigint")
    for part, names in found:
        items = docs.sparkSession.createDataFrame(names, f"query int, item_id {id_type}")
        out = out.unionByName(part.join(items, "query").select("item_id", "rank", "doc_id", "score"))
    return out


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Ids and distinct terms of all queries, in lists of at most about ``TOGETHER`` terms."""
    block, size = [], 0
    for name, text in queries.toLocalIterator():
        own = sorted(set(terms((text or "").encode())))
        if block and size + len(own) > TOGETHER:
            yield block
            block, size = [], 0
        block.append((name, own))
        size += len(own)
    if block:
        yield block


def _search_together(docs: DataFrame, queries: list[tuple], k: int, block_bytes: int) -> tuple[DataFrame, list[tuple]]:
    numbers = {term: n for n, term in enumerate(sorted({t for _, own in queries for t in own}), 1)}
    spark = docs.sparkSession
    index = stored(_index(docs, spark.sparkContext.broadcast(numbers), block_bytes), "postings")
    documents, words = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    found = np.zeros(len(numbers) + 1, np.int64)  # documents by term
    for term, count in index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts")).collect():
        found[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * f + 1))) for f in found.tolist()])
    asked = [pairs([numbers[t] for t in own], found) for _, own in queries]
    shared = spark.sparkContext.broadcast((asked, weights, int(documents), int(words)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights, documents, words = shared.value
        together = {unit for units in asked for unit in units if len(unit) == 2}
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths, own, counts, places, times = (batch[c][row].values.to_numpy() for c in (
                    "ids", "lengths", "terms", "counts", "places", "times"))
                block = _postings(lengths, own, counts, places, times.astype(np.int64), weights, documents, words)
                joint = {(a, b): block.joint_maximum(a, b) for a, b in together if block.highest[a] and block.highest[b]}
                for q, units in enumerate(asked):
                    scores, names = best[q]
                    near, new = search_block(block, units, joint, len(ids), max(1, int(scores[-1]) if len(scores) == k else 1))
                    if len(near):
                        scores, names = np.concatenate([scores, new]), np.concatenate([names, ids[near]])
                        order = np.lexsort((names, -scores))[:k]
                        best[q] = scores[order], names[order]
        if any(len(scores) for scores, _ in best):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [len(s) for s, _ in best])),
                pa.array(np.concatenate([names for _, names in best])), pa.array(np.concatenate([scores for scores, _ in best]))],
                ["query", "doc_id", "score"])

    rows = index.mapInArrow(search, "query int, doc_id bigint, score bigint").withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)))
    best = [F.desc("score"), "doc_id"]
    for keys in (["query", "share"], ["query"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).filter(F.col("rank") <= k)
    kind = docs.schema["doc_id"].dataType
    return rows.select("query", "rank", F.col("doc_id").cast(kind).alias("doc_id"), "score"), [(q, name) for q, (name, _) in enumerate(queries)]


def _postings(lengths, own, counts, places, times, weights, documents, words) -> Postings:
    each = np.zeros(len(weights), np.int64)
    each[own] = counts
    starts = np.concatenate([[0], np.cumsum(each)])
    size = 50 + 50 * lengths.astype(np.int64) * documents // words
    impacts = np.repeat(weights, each) * (10**9 * times // (1000 * times + 20 * size[places]))
    highest = np.zeros(len(weights), np.int64)
    highest[own] = np.maximum.reduceat(impacts, starts[own]) if len(own) else 0
    return Postings(starts, places, impacts, highest)


def _index(docs: DataFrame, numbers, block_bytes: int) -> DataFrame:
    """One row for each block of documents: how many have a term, their terms in all, and the postings of the numbered terms."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value.get
        for batch in portions(batches, "text", block_bytes):
            data, bounds = text_bytes(batch["text"])
            held, lengths = [], []
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = terms(data[begin:end].tobytes())
                lengths.append(len(own))
                held.append(np.array(list(filter(None, map(number, own))), np.int64))
            lengths, asked = np.array(lengths, np.int64), np.array([len(h) for h in held])
            keys, times = np.unique(np.concatenate(held) * len(held) + np.repeat(np.arange(len(held)), asked), return_counts=True)
            term, counts = np.unique(keys // len(held), return_counts=True)
            lists = [batch["doc_id"].cast(pa.int64()), *[pa.array(x.astype(np.int32)) for x in (lengths, term, counts, keys % len(held), times)]]
            yield pa.RecordBatch.from_arrays([pa.array([int(np.count_nonzero(lengths))]), pa.array([int(lengths.sum())]), *[
                pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]],
                ["documents", "words", "ids", "lengths", "terms", "counts", "places", "times"])

    return docs.mapInArrow(collect, "documents bigint, words bigint, ids array<bigint>, lengths array<int>, terms array<int>, "
                                    "counts array<int>, places array<int>, times array<int>")
