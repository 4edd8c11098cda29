"""Byte-level BPE over a whole corpus: each distinct word is encoded once, wherever it occurs.

Each task splits its texts into words and writes them as blocks: the distinct words, and for every text
the numbers of its words in order. The words of all blocks meet by hash, so that each distinct one is
encoded a single time; its ids go back to the blocks that hold it, and each text is put together by
position. Words and numbers are packed, as one row per word occurrence would outweigh the text itself.
Only words and their ids travel: a block's numbers, the larger part, wait in a file of the shared folder.
Between words stands a byte that no text has.
"""

from __future__ import annotations

import base64
import heapq
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwing.llm.bytes import portions, stored
from clearwing.llm.wordpieces import Splitter, take_runs
from clearwing.session import scratch_path

#: Contractions, then letters, numbers and other signs with the space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_WORDS, BLOCK_BYTES = 150_000, 3 << 22  # distinct words or bytes of text after which a task begins another block


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary file with one base64 token and its id in each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: neighbours whose union has the lowest rank are merged until none is a token.

    A heap of candidate merges over linked parts keeps the time near-linear for very long words.
    """
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))  # of the part that begins here; 0: merged into an earlier one
    before = list(range(-1, len(word) - 1))
    merges = [(ranks[word[i:i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i:i + 2] in ranks]
    heapq.heapify(merges)
    while merges:
        _, at, end = heapq.heappop(merges)
        middle = ends[at]
        if not middle or middle >= len(word) or ends[middle] != end:
            continue
        ends[at], ends[middle] = end, 0
        if end < len(word):
            before[end] = at
            if (rank := ranks.get(word[at:ends[end]])) is not None:
                heapq.heappush(merges, (rank, at, ends[end]))
        if at and (rank := ranks.get(word[before[at]:end])) is not None:
            heapq.heappush(merges, (rank, before[at], end))
    ids, at = [], 0
    while at < len(word):
        ids.append(ranks[word[at:ends[at]]])
        at = ends[at]
    return ids


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed by byte place: most numbers are small."""
    return zstandard.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _blocks(docs: DataFrame, pattern: str, buckets: int, folder: str) -> DataFrame:
    """Rows ``(block, bucket, words)``; the texts of a block are in the file of its name in ``folder``.

    Such a file has rows with the ids, word counts and word numbers of some texts each. Its last row has no ids,
    but the order in which the block's words stand when sorted by bucket. A block without words has one row with null.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, block, known, texts, size = Splitter(pattern).words, None, {}, [], 0
        target, path = FileSystem.from_uri(folder)
        target.create_dir(path, recursive=True)

        def finished() -> Iterator[pa.RecordBatch]:
            words = list(known)
            place = np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), np.int64, len(words))
            order = np.argsort(place, kind="stable")
            schema = texts[0].schema
            last = pa.RecordBatch.from_arrays([pa.nulls(1, schema.types[0]), pa.nulls(1, schema.types[1]), pa.array([_packed(order)])], schema=schema)
            with (target.open_output_stream(f"{path}/{block}") as out,
                  pa.ipc.new_stream(out, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as file):
                for batch in [*texts, last]:
                    file.write_batch(batch)
            cuts = np.flatnonzero(np.diff(place[order], prepend=-1))
            packed = [zstandard.compress(b"\xff".join(words[i].encode() for i in order[begin:end]), 3)
                      for begin, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(words)])]
            rows = max(1, len(packed))
            yield pa.RecordBatch.from_arrays([pa.array([block] * rows), pa.array(place[order][cuts] if packed else [0], pa.int32()),
                                              pa.array(packed or [None], pa.binary())], ["block", "bucket", "words"])

        for batch in portions(batches, "text"):
            if block is None or len(known) > BLOCK_WORDS or size > BLOCK_BYTES:
                if block is not None:
                    yield from finished()
                block, known, texts, size = uuid.uuid4().hex, {}, [], 0
            size += batch.column("text").nbytes
            counts, numbers = [], []
            for text in batch.column("text"):
                words = find(text.as_py() or "")
                counts.append(len(words))
                numbers += [known.setdefault(w, len(known)) for w in words]
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id"))
            texts.append(pa.RecordBatch.from_arrays([ids, pa.array([counts], pa.list_(pa.int32())), pa.array([_packed(np.array(numbers, np.int32))])],
                                                    ["doc_ids", "counts", "numbers"]))
        if block is not None:
            yield from finished()

    return docs.mapInArrow(split, "block string, bucket int, words binary")


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(doc_id, ids)`` for each row: the ids of its whole text, without special tokens. Null and empty texts have none."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = scratch_path(spark, "word-numbers")
    blocks = stored(_blocks(docs, pattern, buckets, folder), "word-blocks")
    shared = spark.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known = None, {}
        for batch in batches:
            for block, bucket, words in zip(*(batch.column(c).to_pylist() for c in ("block", "bucket", "words"))):
                if bucket != current:
                    current, known = bucket, {}
                ids = []
                for word in zstandard.decompress(words).split(b"\xff") if words else []:
                    if word not in known:
                        known[word] = encode_word(word, shared.value)
                    ids.append(known[word])
                yield pa.RecordBatch.from_arrays([
                    pa.array([block]), pa.array([bucket], pa.int32()), pa.array([_packed(np.array([len(i) for i in ids]))]),
                    pa.array([_packed(np.array([n for i in ids for n in i]))])], ["block", "bucket", "lengths", "ids"])

    encoded = blocks.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        encode, "block string, bucket int, lengths binary, ids binary")

    def assemble(words: pa.Table) -> pa.Table:
        words = words.sort_by("bucket")
        flat = np.concatenate([_unpacked(x.as_py()) for x in words["ids"]])
        lengths = np.concatenate([_unpacked(x.as_py()) for x in words["lengths"]])
        target, path = FileSystem.from_uri(folder)
        with target.open_input_stream(f"{path}/{words['block'][0]}") as file:
            *texts, last = pa.ipc.open_stream(file)
        order = _unpacked(last["numbers"][0].as_py())
        ends, starts = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        ends[order] = np.cumsum(lengths)
        starts[order] = np.cumsum(lengths) - lengths
        out = []
        for text in texts:
            numbers = _unpacked(text["numbers"][0].as_py())
            ids = take_runs(flat, starts[numbers], ends[numbers])
            sizes = np.concatenate([[0], np.cumsum((ends - starts)[numbers])])
            bounds = sizes[np.concatenate([[0], np.cumsum(text["counts"][0].values.to_numpy())])]
            out.append(pa.Table.from_arrays([text["doc_ids"][0].values, pa.ListArray.from_arrays(
                bounds.astype(np.int32), pa.array(ids, pa.int32()))], ["doc_id", "ids"]))
        return pa.concat_tables(out)

    return encoded.groupBy("block").applyInArrow(assemble, f"doc_id {id_type}, ids array<int>")


def decode_ids(ranks: dict[bytes, int], ids_column: str = "ids"):
    """Column: the bytes that a list of ids stands for, by the table of each token's bytes."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    flat, ends = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        values = [x.values.to_numpy() for x in ids]
        return pa.array([take_runs(flat, ends[v], ends[v + 1]).tobytes() for v in values], pa.binary())

    return decoded(F.col(ids_column))
