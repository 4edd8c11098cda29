"""Token ids of documents as files of framed binary records, with an index that allows reads in any order.

A record is its payload's length (64 bits), a masked CRC-32C of the length, the payload, and a masked
CRC-32C of the payload, all little-endian: the framing of TFRecord files. The payload is a document's ids
as unsigned integers of 16 bits, or of 32 where the vocabulary needs them. Each task writes its own new
files, and the index, a Parquet table, names only those of tasks that succeeded; a repeated task leaves
no trace in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clearwing.llm.bytes import portions, stored
from clearwing.llm.byte_bpe import PATTERN
from clearwing.llm.checksums import crc32c, masked
from clearwing.llm.wordpieces import Splitter, WordIds, model_ids

HEAD, TAIL = 12, 4  # bytes before and after a payload
FILE_BYTES = 1 << 28  # a file ends after the record that reaches this size
WORDS = 100_000  # a task keeps the ids of about this many words
PORTION = 1 << 19  # bytes of text whose records are made at once
READ_BYTES = 1 << 20  # neighbouring records are read together up to about this size


def framed(payload: np.ndarray, ends: np.ndarray) -> bytes:
    """Records of the payloads that end at ``ends``."""
    starts = np.concatenate([[0], ends[:-1]])
    lengths = (ends - starts).astype("<u8").view(np.uint8)
    eight = np.arange(0, len(lengths), 8)
    heads, tails = (masked(s).astype("<u4").tobytes() for s in (crc32c(lengths, eight, eight + 8), crc32c(payload, starts, ends)))
    sizes, data = lengths.tobytes(), payload.tobytes()
    return b"".join(part for k, (a, b) in enumerate(zip(starts.tolist(), ends.tolist())) for part in (
        sizes[8 * k:8 * k + 8], heads[4 * k:4 * k + 4], data[a:b], tails[4 * k:4 * k + 4]))


def write_token_records(docs: DataFrame, tokenizer: str, end_id: int, folder: str, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Write all texts as token ids in ascending order of their ids; return the index, stored in ``folder`` too.

    ``tokenizer`` is the content of a byte-level tokenizer file without normalizing; special tokens' strings
    are ordinary text. ``end_id`` follows every text, so null and empty texts have a record too. Null ids come
    first, and rows that repeat an id follow one another. ``folder`` must be new, and a place that all
    executors reach by pyarrow: a shared path or an object store.

    Index columns: doc_id, start (tokens of all documents before it), n_tokens, and file, offset and bytes of
    the payload. :func:`read_token_records` reads any rows of it, in any order.
    """
    width = "<u2" if max(end_id, Tokenizer.from_str(tokenizer).get_vocab_size() - 1) < 1 << 16 else "<u4"
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").drop("row")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, path = FileSystem.from_uri(folder)
        words, ids = Splitter(PATTERN).words, WordIds(model_ids(Tokenizer.from_str(tokenizer)), WORDS)
        number, out, size, tokens = 0, None, 0, 0
        for batch in portions(batches, "text", PORTION):
            if out is None:
                # Names rise with the documents' ids.
                name = f"{TaskContext.get().partitionId():08d}-{number:06d}-{uuid.uuid4().hex}.tfrecord"
                target.create_dir(path, recursive=True)
                out, size, tokens, number = target.open_output_stream(f"{path}/{name}"), 0, 0, number + 1
            found = [np.append(ids.ids(words(text.as_py() or "")), end_id) for text in batch.column("text")]
            counts = np.array([len(f) for f in found])
            payload = np.concatenate(found).astype(width).view(np.uint8)
            ends = np.cumsum(counts) * int(width[2])
            out.write(framed(payload, ends))
            frames = np.arange(len(counts)) * (HEAD + TAIL)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(tokens + np.cumsum(counts) - counts), pa.array(counts), pa.array([name] * len(counts)),
                pa.array(size + HEAD + frames + ends - counts * int(width[2])), pa.array(counts * int(width[2]))],
                ["doc_id", "place", "n_tokens", "file", "offset", "bytes"])
            size, tokens = size + int(ends[-1]) + len(counts) * (HEAD + TAIL), tokens + int(counts.sum())
            if size >= FILE_BYTES:
                out.close()
                out = None
        if out is not None:
            out.close()

    kind = docs.schema[id_column].dataType.simpleString()
    written = stored(ordered.mapInArrow(write, f"doc_id {kind}, place bigint, n_tokens bigint, file string, offset bigint, bytes bigint"),
                     "record-index")
    # One row for each file.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = written.groupBy("file").agg(F.sum("n_tokens").alias("total")).select(
        "file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    index = written.join(files, "file").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens",
                                               F.concat(F.lit(folder.rstrip("/") + "/"), "file").alias("file"), "offset", "bytes")
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(index.schema).parquet(f"{folder}/index")


def in_file_order(index: DataFrame) -> DataFrame:
    """The index dealt out by file and sorted by offset, so that each file is read from front to back by one task."""
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartition(parts, "file").sortWithinPartitions("file", "offset")


def read_token_records(index: DataFrame) -> DataFrame:
    """``index`` with a column ``ids``, read from the files in the order and partitions of the given rows.

    Takes any rows of an index: all in file order, a sample, or all in random order for training. Fails if a
    length or a checksum doesn't fit.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = source = None
        for batch in batches:
            files, offsets, sizes = batch["file"].to_pylist(), batch["offset"].to_numpy(), batch["bytes"].to_numpy()
            first = 0
            while first < len(files):
                last, end = first + 1, offsets[first] + sizes[first] + TAIL
                while (last < len(files) and files[last] == files[first] and offsets[last] == end + HEAD
                       and end - offsets[first] < READ_BYTES):
                    end += HEAD + sizes[last] + TAIL
                    last += 1
                if files[first] != name:
                    name = files[first]
                    target, path = FileSystem.from_uri(name)
                    source = target.open_input_file(path)
                begin = offsets[first] - HEAD
                data = np.frombuffer(source.read_at(int(end - begin), int(begin)), np.uint8)
                yield batch.slice(first, last - first).append_column("ids", _payloads(
                    data, offsets[first:last] - begin, sizes[first:last], batch["n_tokens"].slice(first, last - first).to_numpy(), name))
                first = last

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{fields}, ids array<int>")


def _payloads(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, counts: np.ndarray, name: str) -> pa.Array:
    """The ids of checked records whose payloads start at ``starts``."""
    ends = starts + sizes
    fits = len(data) == ends[-1] + TAIL
    if fits:
        heads, tails = (data[at[:, None] + np.arange(size)] for at, size in ((starts - HEAD, HEAD), (ends, TAIL)))
        fits = ((np.ascontiguousarray(heads[:, :8]).view("<u8").ravel() == sizes)
                & (np.ascontiguousarray(heads[:, 8:]).view("<u4").ravel() == masked(crc32c(data, starts - HEAD, starts - HEAD + 8)))
                & (tails.view("<u4").ravel() == masked(crc32c(data, starts, ends)))).all()
    if not fits:
        raise ValueError(f"{name} has damaged records")
    payload = np.concatenate([data[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
    ids = payload.view(f"<u{sizes[0] // counts[0]}").astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids))
