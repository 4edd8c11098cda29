"""One function per job over a folder of tables, taking ``(spark, folder)`` and returning a DataFrame.

Each applies an operator with production parameters to every row of its table and reports, in place of
texts and token lists, their lengths, positions and checksums.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwing.llm import (
    byte_bpe,
    language,
    middle_filling,
    nearest_vectors,
    packing,
    personal_data,
    quality,
    ranked_search,
    repeated_passages,
    similar_texts,
    similar_vectors,
    token_counts,
    token_records,
)
from clearwing.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def group_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate group: five-word shingles, three quarters of them shared."""
    return similar_texts.similar_texts(table(spark, folder, "documents"))


def _written(ids: pa.Array) -> Iterator[memoryview]:
    """Each list of ids as little-endian 32-bit integers."""
    data = memoryview(np.ascontiguousarray(ids.flatten().to_numpy().astype("<u4")).view(np.uint8))
    ends = 4 * np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
    return (data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))


def ids_crc32(ids: Column) -> Column:
    """Column: checksum of each list of ids, written as little-endian 32-bit integers."""
    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array(map(zlib.crc32, _written(ids)), pa.int64())

    return checksum(ids)


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences of at most 4096 tokens, none of them padded."""
    packed = packed_pieces(table(spark, folder, "documents"))
    return packed.select("doc_id", "start", F.size("ids").cast("bigint").alias("length"), ids_crc32(F.col("ids")).alias("ids_crc32"),
                         "doc_tokens", "sequence_id", F.lit(0).cast("bigint").alias("offset"), "bucket")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The training sequences themselves: one row per piece, with its token ids."""
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    packed = packing.pack_documents(docs.select("doc_id", "text"), tokenizer, end_id=2, longest=4096)
    return packed.select("doc_id", "piece.*")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text, learnt from labelled documents outside the held-out part."""
    docs = table(spark, folder, "documents")
    net = quality.fit_quality(docs, table(spark, folder, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def encode_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as byte-level BPE ids and back: their number and the checksums of both directions."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(table(spark, folder, "documents"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), ids_sha256(F.col("ids")).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode_ids(ranks), 256).alias("decoded_sha256"))


def ids_sha256(ids: Column) -> Column:
    """Column: checksum of each list of ids, written as little-endian 32-bit integers."""
    @F.arrow_udf("string")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(x).hexdigest() for x in _written(ids)], pa.string())

    return checksum(ids)


def recount_edited_texts(docs: DataFrame) -> DataFrame:
    """Token counts of texts before and after their ``edits``, encoding only what the edits touch."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    counted = docs.select("doc_id", "text", "edits", token_counts.count_tree(F.col("text"), ranks, byte_bpe.PATTERN).alias("tree"))
    after = token_counts.edited(F.col("text"), F.col("tree"), F.col("edits"), ranks, byte_bpe.PATTERN)
    return counted.select("doc_id", F.col("tree.tokens")[1].alias("tokens_before"), after.alias("after")).select(
        "doc_id", "tokens_before", F.col("after.tree.tokens")[1].alias("n_tokens"), "after.encoded",
        F.sha2("after.text", 256).alias("text_sha256"))


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from documents of known language outside the held-out part."""
    docs = table(spark, folder, "documents")
    chain = language.fit_language(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.text_language(docs, chain, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    return nearest_vectors.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's near-duplicate group: links at a cosine of 0.95 or more, whatever the labels."""
    found = similar_vectors.similar_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how many spans of each strict kind, and where all spans lie."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data.personal_data(docs).alias("found"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["strict"] & (s["kind"] == kind))).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in personal_data.STRICT],
                        F.sha2(places(F.filter("found", lambda s: s["strict"])), 256).alias("base_sha256"),
                        places(F.col("found")).alias("spans"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 bytes and more that documents before it have."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.without_repeats(docs).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        F.col("repeats.removed").alias("n_removed"), F.col("repeats.spans").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"))


def store_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in record files under the shared folder: what a read of these files gives back."""
    index = token_records.write_token_records(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), end_id=2,
                                              folder=scratch_path(spark, "token-records"))
    read = token_records.read_token_records(token_records.in_file_order(index))
    return read.select("doc_id", "start", F.size("ids").cast("bigint").alias("n_tokens"), ids_crc32(F.col("ids")).alias("ids_crc32"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, its parts' lengths, and checksums of the example and of the text restored from it."""
    made = middle_filling.fill_in_middle(table(spark, folder, "documents"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(middle_filling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=50)
