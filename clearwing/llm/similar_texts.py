"""Groups of near-duplicate documents: an exact n-gram Jaccard join by prefix filtering.

A text is the set of its n-word shingles. Two sets of similarity t or more share a shingle among the
first ``n - ceil(t n) + 1`` of each, in any order of shingles that is common to all sets; taking rare
ones first makes such meetings rare. Candidates that meet there must also pass filters on their sizes,
on the places where they meet, and on how many classes hold an odd number of shingles in one of them only
(each such class has a shingle that they don't share), before the sets are compared, once per pair.

Texts with equal sets are compared once for all of them. Within a large group of near copies most
pairs need no comparison, since other links already connect them: at first the texts that share a shingle
are compared with two of them only, then those whose groups differ with two others, and at last every pair
whose groups still differ. So no link that could join two groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwing.llm.bytes import CODES, mixed, portions, stored, text_bytes
from clearwing.operators.components import connected_components

RANK_BITS = 18  # shingles are counted in 2**18 classes
SPREAD = 2048  # classes of the last filter at least, a bit for each; larger sets have more
PORTION = 1 << 19  # bytes of text whose sets are made at once
TILE, FEW = 1024, 8  # sets compared at once; sets of a shingle that are compared without the last filter at first

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each run of bytes without white space, A-Z taken as a-z."""
    blank = np.concatenate([[True], _SPACE[data], [True]])
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    lengths = ends - starts
    after = np.cumsum(lengths)
    place = np.arange(after[-1]) - np.repeat(after - lengths, lengths)
    powers = np.cumprod(np.full(lengths.max(), 0xD6E8FEB86659FD93, np.uint64))
    letters = CODES[_LOWER[data[~blank[1:-1]]]] * powers[place]
    return mixed(np.add.reduceat(letters, after - lengths)), starts


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the distinct hashes of its runs of ``words`` words, sorted.

    A text with fewer words has one shingle of all of them; null, empty and blank texts have none.
    """
    data, bounds = text_bytes(texts)
    parts = [(b, e) for b, e in zip(bounds[:-1], bounds[1:])]
    # A blank between texts keeps the last word of one from joining the first of the next.
    joined = np.full(len(data) + len(parts), 32, np.uint8)
    joined[np.arange(len(data)) + np.repeat(np.arange(len(parts)), np.diff(bounds))] = data
    hashes, starts = word_hashes(joined)
    first = np.searchsorted(starts, bounds + np.arange(len(bounds)))
    factors = mixed(np.arange(11, 11 + words, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs += hashes[k:k + len(runs)] * factors[k]
    runs = mixed(runs)
    sets = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= words:
            sets.append(np.unique(runs[begin:end - words + 1]))
        else:
            few = (hashes[begin:end] * factors[:end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
            sets.append(mixed(np.array([few])) if end > begin else np.zeros(0, np.uint64))
    return sets


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a set, by which equal sets are found."""
    total = mixed(shingles ^ np.uint64(0x2545F4914F6CDD1D)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(np.array([total])).view(np.int64)[0])


def _spread(shingles: np.ndarray) -> list[int]:
    """For each class whether it has an odd number of shingles, as bits of 64-bit integers.

    There is a class for each shingle or more: with few classes for many shingles, any two large sets differ in about half of them.
    """
    classes = max(SPREAD, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(classes - 1)).astype(np.int64), minlength=classes)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64).tolist()


def _folded(spread: Column, length: Column) -> Column:
    """A spread as a set with fewer classes has it: ``length`` integers, a power of two."""
    parts = F.transform(F.slice(spread, 1, length), lambda first, k: F.aggregate(
        F.sequence(k + length, F.size(spread) - 1, length), first, lambda bits, other: bits.bitwiseXOR(spread[other])))
    return F.when(F.size(spread) > length, parts).otherwise(spread)


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, text_key, text_set, size, spread)`` for each document, and rows with a slice of each task's shingle counts.

    text_key is a hash of the text as it stands. spread tells for each of some classes whether it has an odd
    number of the set's shingles.
    """
    slices = 1 << 6

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << RANK_BITS, np.int64)
        schema = None
        for batch in portions(batches, "text", PORTION):
            sets = shingle_sets(batch.column("text"), words)
            counts += np.bincount((np.concatenate(sets) >> np.uint64(64 - RANK_BITS)).astype(np.int64), minlength=len(counts))
            rows = [batch.column("doc_id"), batch.column("text_key"), pa.array([set_key(s) for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array([_spread(s) for s in sets], pa.list_(pa.int64())),
                    pa.nulls(len(sets), pa.int32()),
                    pa.nulls(len(sets), pa.list_(pa.int64()))]
            schema = pa.schema(list(zip(("doc_id", "text_key", "text_set", "size", "spread", "part", "counts"), [r.type for r in rows])))
            yield pa.RecordBatch.from_arrays(rows, schema=schema)
        if schema:
            none = [pa.nulls(slices, schema.field(i).type) for i in range(5)]
            yield pa.RecordBatch.from_arrays([*none, pa.array(range(slices), pa.int32()),
                                              pa.array(counts.reshape(slices, -1).tolist(), pa.list_(pa.int64()))], schema=schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        profile, f"doc_id {kind}, text_key bigint, text_set bigint, size bigint, spread array<bigint>, part int, counts array<bigint>")


def _rare_first(profiles: DataFrame) -> np.ndarray:
    """Rank of each class of shingles by how often its members occur in all documents. Always 2**18 numbers."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                sums[part] = sums.get(part, 0) + counts.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tolist() for s in sums.values()],
                                                                                     pa.list_(pa.int64()))], ["part", "counts"])

    partial = profiles.filter("part is not null").select("part", "counts").mapInArrow(total, "part int, counts array<bigint>")
    rows = partial.repartition(8, "part").mapInArrow(total, "part int, counts array<bigint>").collect()
    counts = np.array([n for r in sorted(rows) for n in r["counts"]] or [0] * (1 << RANK_BITS))
    ranks = np.empty(len(counts), np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return ranks


def _ordered(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The set with its class's rank in place of each shingle's leading bits, sorted: rare ones first."""
    low = np.uint64(64 - RANK_BITS)
    return np.sort(ranks[(shingles >> low).astype(np.int64)] << low | shingles & np.uint64((1 << 64 - RANK_BITS) - 1))


def similar_texts(docs: DataFrame, percent: int = 75, words: int = 5, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    Two documents are linked when they share at least ``percent`` of the shingles of both together;
    component_id is the smallest id reachable by links, the document's own included. Texts without
    words are linked with nothing and keep their own id. Rows with a null id link like others, and get
    null if nothing they reach has an id. Rows that repeat an id are judged by their own texts.
    Shingles and sets are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    profiles = stored(_profiles(docs, words), "shingle-profiles")
    ranks = docs.sparkSession.sparkContext.broadcast(_rare_first(profiles))
    own = profiles.filter("part is null").select("doc_id", "text_set", F.col("size").alias("n_shingles"))

    postings = _shared_postings(docs, words, percent, ranks)
    spreads = stored(profiles.filter("part is null and size > 0").select("text_set", "text_key", "size", "spread").dropDuplicates(
        ["text_set"]), "shingle-spreads")
    links = _links(docs, postings, spreads, words, percent)
    groups = connected_components(links).select(F.col("node").alias("text_set"), F.col("component").alias("group"))

    grouped = own.join(groups, "text_set", "left").withColumn("group", F.coalesce("group", "text_set"))
    least = grouped.filter("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def _shared_postings(docs: DataFrame, words: int, percent: int, ranks) -> DataFrame:
    """``(shingle, text_set, size, place)`` of the prefix shingles that several different sets have.

    low and high are such rows of two sets that have the shingle, the same for all that share it; n is the
    number of texts that have it.
    """
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", PORTION):
            found = {set_key(s): s for s in shingle_sets(batch.column("text"), words) if len(s)}
            starts = [_ordered(s, ranks.value)[:len(s) - -(-percent * len(s) // 100) + 1] for s in found.values()]
            taken = [len(s) for s in starts]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([np.zeros(0, np.uint64), *starts]).view(np.int64)),
                pa.array(np.repeat(np.array(list(found), np.int64), taken)),
                pa.array(np.repeat(np.array([len(s) for s in found.values()], np.int32), taken)),
                pa.array(np.concatenate([np.zeros(0, np.int32), *[np.arange(n, dtype=np.int32) for n in taken]]))],
                ["shingle", "text_set", "size", "place"])

    rows = docs.mapInArrow(prefixes, "shingle bigint, text_set bigint, size int, place int")
    same = Window.partitionBy("shingle")
    row = F.struct("text_set", "size", "place")
    shared = rows.withColumn("low", F.min(row).over(same)).withColumn("high", F.max(row).over(same)).withColumn(
        "n", F.count("*").over(same))
    return stored(shared.filter("low.text_set < high.text_set").dropDuplicates(["shingle", "text_set"]), "shingle-postings")


def _links(docs: DataFrame, postings: DataFrame, spreads: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of similar sets that connect all similar sets."""
    compared = stored(_pairs_with_two(postings, spreads, percent), "candidate-pairs")
    links = stored(_verified(compared, _candidate_sets(docs, compared, spreads, words)), "similar-pairs")
    # Up to three sets have all been compared with each other by now.
    rest = postings.filter("n > 3").select("shingle", "text_set", "size", "place")
    for step in (_pairs_with_some, _other_pairs):
        groups = connected_components(links).select(F.col("node").alias("text_set"), F.col("component").alias("group"))
        members = rest.join(groups, "text_set", "left").withColumn("group", F.coalesce("group", "text_set"))
        pairs = stored(step(members, spreads, percent).join(compared, ["a", "b"], "left_anti"), "candidate-pairs")
        links = links.unionByName(stored(_verified(pairs, _candidate_sets(docs, pairs, spreads, words)), "similar-pairs"))
        compared = compared.unionByName(pairs)
    return links


def _need(percent: int):
    """Shingles that sets of sizes x.size and y.size must share."""
    return F.ceil(F.lit(percent) * (F.col("x.size") + F.col("y.size")) / (100 + percent) - F.lit(1e-6))


def _fits(percent: int):
    """Whether two sets that meet in a shingle can be similar, by their sizes and the places where they meet."""
    return ((F.col("x.text_set") != F.col("y.text_set"))
            & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
            & (F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
               + F.least("x.place", "y.place") >= _need(percent)))


def _pair(percent: int):
    return [F.least("x.text_set", "y.text_set").alias("a"), F.greatest("x.text_set", "y.text_set").alias("b"),
            _need(percent).alias("need")]


def _pairs_with_two(members: DataFrame, spreads: DataFrame, percent: int) -> DataFrame:
    """Candidates ``(a, b, need)`` between each shingle's sets and two of them, low and high."""
    x = F.struct("text_set", "size", "place").alias("x")
    met = members.select(x, F.explode(F.array("low", "high")).alias("y")).filter(_fits(percent))
    return _near(met.select(*_pair(percent)).distinct(), spreads)


def _mixed(members: DataFrame) -> DataFrame:
    """The rows of shingles whose sets aren't all in one group, with one of the groups, likely the largest, and the number of sets."""
    same = Window.partitionBy("shingle")
    found = members.withColumn("low", F.min("group").over(same)).withColumn("high", F.max("group").over(same)).withColumn(
        "n", F.count("*").over(same)).withColumn("one", F.min(F.struct(F.xxhash64("shingle", "text_set"), "group")).over(same)["group"])
    return found.filter("low < high").drop("low", "high")


def _pairs_with_some(members: DataFrame, spreads: DataFrame, percent: int) -> DataFrame:
    """Candidates between each shingle's sets outside one group and up to four of that group, drawn anew for each shingle."""
    same = Window.partitionBy("shingle")
    drawn = [F.when(F.col("group") == F.col("one"), F.struct(F.xxhash64(*by).alias("draw"), "text_set", "size", "place"))
             for by in (("shingle", "text_set"), ("text_set", "shingle"))]
    some = F.array(*[least(d).over(same) for d in drawn for least in (F.min, F.max)])
    x = F.struct("text_set", "size", "place").alias("x")
    met = _mixed(members).withColumn("some", some).filter("group != one").select(x, F.explode("some").alias("y")).filter(_fits(percent))
    return _near(met.select(*_pair(percent)).distinct(), spreads)


def _other_pairs(members: DataFrame, spreads: DataFrame, percent: int) -> DataFrame:
    """All candidates whose groups differ: each shingle's sets against those outside one group, likely its largest.

    A shingle with many sets is dealt out as tiles of at most about ``TILE`` by ``TILE`` sets, and there
    the class filter is applied at once. Sets that meet in several shingles in a row are compared in the first.
    """
    before = F.lag("shingle").over(Window.partitionBy("text_set").orderBy("place"))
    mixed = _mixed(members.withColumn("before", before)).withColumn("tiles", F.ceil(F.col("n") / TILE))
    large = mixed.filter(F.col("n") > FEW).join(
        spreads.select("text_set", _folded(F.col("spread"), F.lit(SPREAD // 64)).alias("spread")), "text_set")
    rows = mixed.filter(F.col("n") <= FEW).withColumn("spread", F.lit(None).cast("array<bigint>")).unionByName(large)
    own = F.pmod(F.xxhash64("text_set"), "tiles").alias("own")
    rows = rows.select("*", own, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)).alias("other"))
    columns = ["shingle", "before", "text_set", "size", "place", "group", "spread"]
    x = rows.filter("group != one").select(*columns, F.col("own").alias("i"), F.col("other").alias("j"), F.lit(True).alias("first"))
    y = rows.select(*columns, F.col("other").alias("i"), F.col("own").alias("j"), F.lit(False).alias("first"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if left is None else pa.concat_tables([left, pa.Table.from_batches([batch])])
            key = [rows[c].to_numpy() for c in ("shingle", "i", "j")]
            starts = np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in key], 0)]))
            left = rows.slice(starts[-1])
            yield from _tile_pairs(rows.slice(0, starts[-1]), starts, percent, rows["before"].slice(0, starts[-1]))
        if left is not None:
            yield from _tile_pairs(left, np.array([0, len(left)]), percent, left["before"])

    tiles = x.unionByName(y).repartition("shingle", "i", "j").sortWithinPartitions("shingle", "i", "j")
    pairs = tiles.mapInArrow(compare, "a bigint, b bigint, need bigint").distinct()
    return _near(pairs, spreads)


def _tile_pairs(rows: pa.Table, starts: np.ndarray, percent: int, before: pa.ChunkedArray | None = None) -> Iterator[pa.RecordBatch]:
    """Candidates within each run of rows from one of ``starts`` to the next.

    ``before`` gives the shingle that each row's set has before this one; sets with the same one are left out, as they met there.
    """
    size, place, group, text_set, first = (rows[c].to_numpy() for c in ("size", "place", "group", "text_set", "first"))
    met = np.zeros(len(rows), bool) if before is None else before.is_valid().to_numpy()
    last = np.zeros(len(rows), np.int64) if before is None else before.fill_null(0).to_numpy()
    found = []
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        side = first[begin:end]
        xs, ys = begin + np.flatnonzero(side), begin + np.flatnonzero(~side)
        spread = None
        if len(ys) and rows["spread"][begin].is_valid:
            spread = rows["spread"].slice(begin, end - begin).combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SPREAD // 64)
        for x in xs.tolist():
            need = -(-percent * (size[x].astype(np.int64) + size[ys]) // (100 + percent))
            fits = ((group[ys] != group[x]) & (100 * np.minimum(size[x], size[ys]) >= percent * np.maximum(size[x], size[ys]))
                    & (np.minimum(size[x] - place[x], size[ys] - place[ys]) + np.minimum(place[x], place[ys]) >= need)
                    & ~(met[x] & met[ys] & (last[ys] == last[x])))
            if spread is not None and fits.any():
                near = np.flatnonzero(fits)
                apart = np.bitwise_count(spread[ys[near] - begin] ^ spread[x - begin]).sum(1, dtype=np.int64)
                fits[near] = size[x].astype(np.int64) + size[ys[near]] - apart >= 2 * need[near]
            if fits.any():
                other = text_set[ys[fits]]
                found.append((np.minimum(other, text_set[x]), np.maximum(other, text_set[x]), need[fits]))
    if found:
        # Sets meet in several shingles; what repeats within this batch is left out here.
        pairs = np.unique(np.concatenate([np.stack(f) for f in found], 1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs], ["a", "b", "need"])


def _near(pairs: DataFrame, spreads: DataFrame) -> DataFrame:
    """The pairs that can share enough shingles, given the classes in which they differ."""
    def side(name: str) -> DataFrame:
        return spreads.select(F.col("text_set").alias(name), F.struct("size", "spread").alias("of " + name))

    spread_a, spread_b = F.col("of a.spread"), F.col("of b.spread")
    length = F.least(F.size(spread_a), F.size(spread_b))
    apart = F.aggregate(F.zip_with(_folded(spread_a, length), _folded(spread_b, length), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                        F.lit(0), lambda total, n: total + n)
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.filter(F.col("of a.size") + F.col("of b.size") - apart >= 2 * F.col("need")).select("a", "b", "need")


def _candidate_sets(docs: DataFrame, pairs: DataFrame, spreads: DataFrame, words: int) -> DataFrame:
    """``(text_set, shingles)`` of the sets that occur in pairs."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("text_set")).distinct()
    bits = 1 << 24
    flags = np.zeros(bits, bool)
    marks = spreads.join(needed, "text_set", "left_semi").select((F.col("text_key").bitwiseAND(bits - 1)).cast("int").alias("m")).distinct()
    # At most 2**24 marks, whatever the number of sets; they only spare most other texts the work and the join below.
    flags[marks.toPandas()["m"].to_numpy()] = True
    marked = docs.sparkSession.sparkContext.broadcast(np.packbits(flags))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(marked.value).view(bool)
        chosen = (batch.filter(pa.array(wanted[batch["text_key"].to_numpy() & bits - 1])) for batch in batches)
        for batch in portions(chosen, "text", PORTION):
            found = {set_key(s): s for s in shingle_sets(batch.column("text"), words)}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(
                [s.view(np.int64) for s in found.values()], pa.list_(pa.int64()))], ["text_set", "shingles"])

    rows = docs.select("text", F.xxhash64("text").alias("text_key")).mapInArrow(sets, "text_set bigint, shingles array<bigint>")
    return rows.join(needed, "text_set", "left_semi").dropDuplicates(["text_set"])


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets share at least ``need`` shingles."""
    both = pairs.join(sets.select(F.col("text_set").alias("a"), F.col("shingles").alias("xs")), "a").join(
        sets.select(F.col("text_set").alias("b"), F.col("shingles").alias("ys")), "b")
    return both.filter(F.size(F.array_intersect("xs", "ys")) >= F.col("need")).select("a", "b")


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **how) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest id stays.

    Of rows that repeat both id and text one stays. Rows without an id can't be told apart and all stay.
    """
    groups = similar_texts(docs, id_column=id_column, text_column=text_column, **how)
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("kept id")).distinct()
    again = Window.partitionBy("kept id", F.xxhash64(text_column)).orderBy("kept id")
    first = docs.join(kept, docs[id_column] == F.col("kept id")).withColumn("kept n", F.row_number().over(again))
    return first.filter(F.col("kept n") == 1).drop("kept id", "kept n").unionByName(docs.filter(F.col(id_column).isNull()))
