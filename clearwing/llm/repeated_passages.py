"""Byte passages that a document shares with earlier ones, found with suffix arrays that Spark deals out.

All strings of ``length`` bytes are grouped by an anchor: the least hash among the short strings inside.
Equal strings have equal anchors, so they meet in one task, and neighbouring strings mostly share theirs,
so they travel together as one piece of text. Only anchors that occur in several places travel. A task
merges equal pieces; where different pieces share an anchor, a suffix array of them shows which strings
they have in common and which document has each first.

An exact copy of an earlier text needs no comparison: all of it repeats, and what others share with it they
share with the earlier text too. So of equal texts only the first takes part in all this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwing.llm.bytes import CODES, mixed, portions, stored, text_bytes
from clearwing.llm.suffix_order import suffix_orders
from clearwing.llm.wordpieces import take_runs

GRAM = 18  # bytes of the short strings that serve as anchors
MARK_BITS = 27  # anchors that occur in several places, and texts to compare, are marked in 2**27 bits each
TOGETHER = 64  # pieces in one suffix array
PORTION = 1 << 19


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def anchored_pieces(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Bytes of all texts; for each piece its anchor, first byte, number of strings and row; and where each row's bytes start."""
    data, bounds = text_bytes(texts)
    if len(data) < length:
        return data, *[np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64)], bounds
    grams, width = CODES[data], 1
    for bit in bin(GRAM)[3:]:
        grams = grams[:-width] * np.uint64(0x9E3779B97F4A7C15) + (grams[width:] ^ grams[width:] >> np.uint64(29))
        width *= 2
        if bit == "1":
            grams = grams[:-1] * np.uint64(0xBF58476D1CE4E5B9) + CODES[data[width:width + len(grams) - 1]]
            width += 1
    least = _least(mixed(grams), length - GRAM + 1)
    sizes = np.maximum(np.diff(bounds) - length + 1, 0)
    row = np.repeat(np.arange(len(texts)), sizes)
    at = take_runs(np.arange(len(data)), bounds[:-1], bounds[:-1] + sizes)
    anchors = least[at]
    # A piece also ends after 64 strings, so monotonous text gives many equal pieces instead of a long one.
    new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])]) if len(at) else np.zeros(0, bool)
    begin = np.flatnonzero(new)
    run = np.arange(len(at)) - np.repeat(begin, np.diff(begin, append=len(at)))
    begin = np.flatnonzero(run % 64 == 0)
    # The least of several hashes is small; scrambled again, anchors spread evenly.
    return data, mixed(anchors[begin]), at[begin], np.diff(begin, append=len(at)), row[begin], bounds


def _marked(marks: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (marks[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).view(bool)


def _first_texts(texts: DataFrame) -> np.ndarray:
    """Bits, set for the row of each text that has its smallest id. Always 2**27 bits; others may share a set bit."""
    first = texts.groupBy("text_hash", "text_key", "n_bytes").agg(F.min(F.struct("doc_id", "mark"))["mark"].alias("mark"))
    found = first.groupBy(F.shiftright("mark", 3).alias("at")).agg(
        F.bit_or(F.expr("shiftright(128, mark % 8)")).alias("bits")).toPandas()
    marks = np.zeros(1 << MARK_BITS - 3, np.uint8)
    marks[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy()
    return marks


def _only_marked(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(_marked(marks, batch.column("mark").to_numpy())))


def _repeated_anchors(docs: DataFrame, length: int, compared) -> np.ndarray:
    """Bits, set for each anchor that occurs in several places of the compared texts. Always 2**27 bits."""
    wanted = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(16, max(4, (wanted - 1).bit_length()))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in portions(_only_marked(batches, compared.value), "text", PORTION):
            held.append(anchored_pieces(batch.column("text"), length)[1])
            size += len(held[-1])
            if size > 3_000_000:
                yield from packed(np.concatenate(held))
                held, size = [], 0
        yield from packed(np.concatenate([np.zeros(0, np.uint64), *held]))

    def packed(anchors: np.ndarray) -> Iterator[pa.RecordBatch]:
        each, counts = np.unique(anchors >> np.uint64(16), return_counts=True)
        for values in (each, each[counts > 1]):
            bucket = (values >> np.uint64(48 - bits)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            parts = [np.diff(values[a:b], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()
                     for a, b in zip(cuts, np.append(cuts[1:], len(values)))]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts]), pa.array(
                [zstandard.compress(p, 1) for p in parts], pa.binary())], ["bucket", "anchors"])

    def combine(rows: pa.Table) -> pa.Table:
        values = np.concatenate([np.cumsum(np.ascontiguousarray(np.frombuffer(zstandard.decompress(p.as_py()), np.uint8).reshape(
            8, -1).T).view(np.uint64).ravel(), dtype=np.uint64) for p in rows["anchors"]])
        each, counts = np.unique(values, return_counts=True)
        flags = np.zeros(1 << MARK_BITS - bits, bool)
        flags[(each[counts > 1] >> np.uint64(48 - MARK_BITS)).astype(np.int64) & len(flags) - 1] = True
        return pa.table([rows["bucket"][:1], pa.array([zstandard.compress(np.packbits(flags).tobytes(), 1)], pa.binary())], ["bucket", "marks"])

    sent = docs.mapInArrow(collect, "bucket bigint, anchors binary")
    marks = np.zeros((1 << bits, 1 << MARK_BITS - bits - 3), np.uint8)
    for row in sent.groupBy("bucket").applyInArrow(combine, "bucket bigint, marks binary").toLocalIterator():
        marks[row["bucket"]] = np.frombuffer(zstandard.decompress(row["marks"]), np.uint8)
    return marks.ravel()


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, text_key, first, last)``: bytes of ``docs`` covered by strings that an earlier document has.

    ``docs`` has columns doc_id, text and text_key, which tells rows apart that repeat an id. A string of ``length`` bytes counts when it also starts
    in a document with a smaller doc_id. Runs may overlap.
    """
    context = docs.sparkSession.sparkContext
    text_hash = F.xxhash64("text")
    docs = docs.withColumn("mark", F.pmod(F.xxhash64(text_hash, "doc_id"), F.lit(1 << MARK_BITS)).cast("int"))
    texts = stored(docs.select("doc_id", "text_key", "mark", text_hash.alias("text_hash"), F.octet_length("text").alias("n_bytes")), "text-hashes")
    compared = context.broadcast(_first_texts(texts))
    marks = context.broadcast(_repeated_anchors(docs, length, compared))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(_only_marked(batches, compared.value), "text", PORTION):
            data, anchors, begin, count, row, bounds = anchored_pieces(batch.column("text"), length)
            kept = np.flatnonzero(_marked(marks.value, (anchors >> np.uint64(64 - MARK_BITS)).astype(np.int64)))
            begin, end, row = begin[kept], begin[kept] + count[kept] + length - 1, row[kept]
            sizes = np.concatenate([[0], np.cumsum(end - begin)])
            text = pa.Array.from_buffers(pa.binary(), len(kept), [None, pa.py_buffer(sizes.astype(np.int32)),
                                                                  pa.py_buffer(take_runs(data, begin, end))])
            # Pieces whose anchors agree in 48 bits only are told apart by their text.
            yield pa.RecordBatch.from_arrays([
                pa.array((anchors[kept] >> np.uint64(16)).view(np.int64)), text, batch.column("doc_id").take(pa.array(row)),
                batch.column("text_key").take(pa.array(row)), pa.array((begin - bounds[row]).astype(np.int32))],
                ["anchor", "piece", "doc_id", "text_key", "first"])

    sent = docs.mapInArrow(pieces, f"anchor bigint, piece binary, doc_id {id_type}, text_key int, first int")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            if batch.num_rows:
                rows = pa.Table.from_batches([batch] if left is None else [*left.to_batches(), batch])
                anchor = rows["anchor"].to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))
                left = rows.slice(cut)
                if cut:
                    yield _shared_runs(rows.slice(0, cut), length)
        if left is not None:
            yield _shared_runs(left, length)

    runs = sent.repartition("anchor").sortWithinPartitions("anchor", "piece", "doc_id").mapInArrow(
        compare, f"doc_id {id_type}, text_key int, first int, last int")
    same = ["text_hash", "text_key", "n_bytes"]
    long = texts.filter(F.col("n_bytes") >= length)
    copies = long.join(long.groupBy(*same).agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).filter("n > 1"), same)
    return runs.unionByName(copies.filter("doc_id > least").select("doc_id", "text_key", F.lit(0).alias("first"), F.col("n_bytes").alias("last")))


def _shared_runs(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of bytes that smaller ids have too, for pieces sorted by anchor, text and id, all of each anchor."""
    rows = rows.combine_chunks()
    anchor, ids, first = (rows[c].to_numpy() for c in ("anchor", "doc_id", "first"))
    texts = rows["piece"].combine_chunks().cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    sizes, codes = np.diff(bounds), texts.dictionary_encode().indices.to_numpy()
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (codes[1:] != codes[:-1])])
    distinct = np.flatnonzero(new)  # the first row of each distinct piece has its least id
    piece = np.cumsum(new) - 1
    strings = sizes[distinct] - length + 1
    place = np.cumsum(strings) - strings
    least = np.repeat(ids[distinct], strings)  # by distinct piece and string: the first document that has it
    own = anchor[distinct]
    alike = np.flatnonzero(np.concatenate([[False], own[1:] == own[:-1]]) | np.concatenate([own[1:] == own[:-1], [False]]))
    if len(alike):
        _merge_equal_strings(data, bounds[distinct[alike]], sizes[distinct[alike]], own[alike], place[alike], least, length)
    highest, lowest = np.maximum.reduceat(least, place), np.minimum.reduceat(least, place)
    whole = np.flatnonzero(ids > highest[piece])
    part = np.flatnonzero((ids > lowest[piece]) & (ids <= highest[piece]))
    of, from_, to = [whole], [first[whole]], [first[whole] + sizes[whole]]
    if len(part):
        count = strings[piece[part]]
        row = np.repeat(part, count)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        covered = take_runs(least, place[piece[part]], place[piece[part]] + count) < ids[row]
        same = np.concatenate([[False], row[1:] == row[:-1]])
        begin = np.flatnonzero(covered & ~(same & np.concatenate([[False], covered[:-1]])))
        end = np.flatnonzero(covered & ~np.concatenate([same[1:] & covered[1:], [False]]))
        of.append(row[begin])
        from_.append(first[row[begin]] + offset[begin])
        to.append(first[row[begin]] + offset[end] + length)
    taken = pa.array(np.concatenate(of))
    return pa.RecordBatch.from_arrays([
        rows["doc_id"].combine_chunks().take(taken), rows["text_key"].combine_chunks().take(taken),
        pa.array(np.concatenate(from_).astype(np.int32)), pa.array(np.concatenate(to).astype(np.int32))],
        ["doc_id", "text_key", "first", "last"])


def _merge_equal_strings(data, begin, sizes, anchors, place, least, length) -> None:
    """Give equal strings of pieces that share an anchor the least of their ids, by suffix arrays of the pieces.

    An anchor with many pieces gets several suffix arrays; what each finds distinct is then compared once more.
    """
    change = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    group_begin = np.flatnonzero(change)
    number = np.arange(len(anchors)) - np.repeat(group_begin, np.diff(group_begin, append=len(anchors)))
    starts = np.flatnonzero(number % TOGETHER == 0)
    # Texts of the suffix arrays: pieces with 1 after each and 0 at the end; bytes are raised by 2.
    closing = np.zeros(len(sizes), np.int64)
    closing[np.append(starts[1:], len(sizes)) - 1] = 1
    room = sizes + 1 + closing
    to = np.cumsum(room) - room
    letters = np.ones(int(room.sum()), np.int64)
    letters[(to + sizes + 1)[closing == 1]] = 0
    inside = take_runs(np.arange(len(letters)), to, to + sizes)
    joined = take_runs(data, begin, begin + sizes)
    letters[inside] = joined.astype(np.int64) + 2
    strings = np.full(len(letters), -1)
    count = sizes - length + 1
    strings[take_runs(np.arange(len(letters)), to, to + count)] = take_runs(np.arange(len(least)), place, place + count)
    order = suffix_orders(letters, to[starts])
    order = order[strings[order] >= 0]
    text = np.searchsorted(to[starts], order, "right") - 1
    flat = np.zeros(len(letters) + 8, np.uint8)
    flat[inside] = joined
    words = np.ndarray(len(letters), "<u8", flat, strides=(1,))
    steps = [*range(0, length - 7, 8), length - 8]
    equal = text[1:] == text[:-1]
    for step in steps:
        equal &= words[order[1:] + step] == words[order[:-1] + step]
    classes = np.concatenate([[0], np.cumsum(~equal)])
    heads = np.flatnonzero(np.concatenate([[True], ~equal]))
    found = np.minimum.reduceat(least[strings[order]], heads)
    crowded = np.flatnonzero(np.bincount(np.cumsum(change)[starts] - 1)[np.cumsum(change)[starts[text[heads]]] - 1] > 1)
    if len(crowded):
        at = order[heads[crowded]]
        keys = np.stack([words[at + step] for step in steps], 1)
        _, same = np.unique(keys.view([("", "<u8")] * len(steps)).ravel(), return_inverse=True)
        lowest = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(lowest, same, found[crowded])
        found[crowded] = lowest[same]
    least[strings[order]] = found[classes]


def without_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``repeats``: kept (the bytes left), removed (their number) and spans (runs removed).

    Removes each byte that is covered by ``length`` bytes which also start in a document with a smaller id.
    Strings are judged on the input, not on what is left, and never cross documents. Null texts count as empty.
    Rows without an id are left whole, and take nothing from others. Rows that repeat an id are each compared
    with smaller ids only. Ids must be integers.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    runs = repeated_passages(rows.withColumn("text_key", F.hash("text")).filter("doc_id is not null"), length)
    merged = runs.groupBy(F.col("doc_id").alias("run id"), F.col("text_key").alias("run key")).agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))
    text = F.coalesce(docs[text_column], F.lit(""))
    joined = docs.join(merged, (docs[id_column] == F.col("run id")) & (F.hash(text) == F.col("run key")), "left")
    return joined.select(*[docs[f"`{c}`"] for c in docs.columns if c != "repeats"], _cut(text, F.col("runs")).alias("repeats"))


def _cut(text: Column, runs: Column) -> Column:
    @F.arrow_udf("struct<kept:binary,removed:bigint,spans:bigint>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for text, own in zip(texts, runs):
            data = text.as_py().encode()
            count = total = 0
            if own.is_valid:
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, own.values.field("first").to_numpy(), 1)
                np.add.at(depth, own.values.field("last").to_numpy(), -1)
                gone = np.cumsum(depth)[:-1] > 0
                total, count = int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
                data = np.frombuffer(data, np.uint8)[~gone].tobytes()
            kept.append(data)
            removed.append(total)
            spans.append(count)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                          ["kept", "removed", "spans"])

    return cut(text, runs)


def readable(kept: Column) -> Column:
    """Column: the bytes left of a text as text again, without characters of which a part was removed."""
    @F.arrow_udf("string")
    def text(kept: pa.Array) -> pa.Array:
        return pa.array([None if k is None else k.decode(errors="ignore") for k in kept.to_pylist()], pa.string())

    return text(kept)
