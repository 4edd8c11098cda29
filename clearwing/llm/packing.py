"""Training sequences without padding: each document is cut into pieces whose lengths are powers of two.

A document of n tokens gives ``n // longest`` pieces of the greatest length and one for each bit set
in the rest, longest first. Pieces of one length form a bucket, from which batches are drawn, so a
sequence holds tokens of one document only and none is padded. Each document is handled where it is
read; nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from clearwing.llm.bytes import portions
from clearwing.llm.wordpieces import Splitter, WordIds, is_latin, model_ids

PIECE = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("start", T.LongType()),
                      T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("doc_tokens", T.LongType())])
PORTION = 1 << 20  # bytes of text whose pieces are held at once


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``tokens``, in falling order."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


class LowercaseWords:
    """Ids of whole texts by a tokenizer file whose words don't depend on their neighbours.

    Gives what the tokenizer gives for the text, special tokens' strings being ordinary text. Its
    file must split by one pattern that keeps the matches, after normalizing.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        split = json.loads(tokenizer)["pre_tokenizer"]["pretokenizers"][0]
        if split["type"] != "Split" or not split["invert"]:
            raise ValueError("the tokenizer must keep the matches of one split pattern")
        self._words = Splitter(split["pattern"]["Regex"]).words
        self._ids = WordIds(model_ids(self._tokenizer))

    def encode(self, text: str) -> np.ndarray:
        # Below U+0100 composing changes nothing and lower case is the same for any library.
        plain = text.lower() if is_latin(text) else self._tokenizer.normalizer.normalize_str(text)
        return self._ids.ids(self._words(plain))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096,
                   text_column: str = "text") -> DataFrame:
    """One row per piece: the columns of ``docs`` without the text, and ``piece``.

    ``piece`` is a struct: ``sequence_id`` (unique), ``bucket`` (base-two logarithm of the length),
    ``start`` (the document's tokens before it), ``ids``, and ``doc_tokens`` (the document's length).
    ``tokenizer`` is the content of a tokenizer file; every text is followed by ``end_id``. A null
    or empty text gives one piece that holds only ``end_id``. Repeated rows are packed separately. A
    column of ``docs`` that is itself named ``piece`` is left out.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    kept = [c for c in docs.columns if c not in (text_column, "piece")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = LowercaseWords(tokenizer)
        for batch in portions(batches, text_column, PORTION):
            found = [np.append(words.encode(text.as_py() or ""), end_id).astype(np.int32) for text in batch.column(text_column)]
            own = [np.array(binary_lengths(len(ids), longest)) for ids in found]
            row, lengths = np.repeat(np.arange(len(own)), [len(o) for o in own]), np.concatenate(own)
            piece = pa.StructArray.from_arrays([
                pa.array(np.log2(lengths).astype(np.int32)), pa.array(np.concatenate([np.cumsum(o) - o for o in own])),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(np.concatenate(found))),
                pa.array(np.array([len(ids) for ids in found])[row])], PIECE.names)
            yield pa.RecordBatch.from_arrays([*batch.select(kept).take(pa.array(row)).columns, piece], [*kept, "piece"])

    # An Arrow map and not a column function: Spark runs it once, whatever is done with its result.
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField("piece", PIECE)])
    cut = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_column}`")).mapInArrow(pieces, schema)
    return cut.withColumn("piece", F.struct(F.monotonically_increasing_id().alias("sequence_id"), "piece.*"))
