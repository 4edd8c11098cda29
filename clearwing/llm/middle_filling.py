"""Documents rewritten so that a model learns to fill in a missing middle.

A text is cut at two of its units, a unit being a run of letters A-Z or any other single character. The
cuts are found without looking at single characters: the text's bytes are read as 64-bit words, arithmetic
on whole words marks each byte that ends a unit, and counts of the marks in each word lead to the word
that holds a cut and to the byte within it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwing.llm.bytes import portions, text_bytes
from clearwing.llm.wordpieces import take_runs

MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
CUTS = "struct<units:bigint,first:bigint,second:bigint>"

_EACH = np.uint64(0x0101010101010101)
_TOP = np.uint64(0x8080808080808080)


def _next(marks: np.ndarray) -> np.ndarray:
    """For each byte the mark of the byte after it."""
    after = marks >> np.uint64(8)
    after[:-1] |= marks[1:] << np.uint64(56)
    return after


def unit_ends(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 in little-endian words: top bits of the bytes that end a unit, and of those that begin a character."""
    low = words & ~_TOP | _EACH * np.uint64(32)
    letters = (low + _EACH * np.uint64(0x80 - ord("a"))) & ~(low + _EACH * np.uint64(0x7F - ord("z"))) & ~words & _TOP
    inside = words & ~(words << np.uint64(1)) & _TOP  # second and later bytes of a character
    return _TOP & ~(letters & _next(letters)) & ~_next(inside), _TOP & ~inside


def _nth(marks: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Number of the byte that has the n-th mark of each word, n counting from 1."""
    upto = (marks >> np.uint64(7)) * _EACH  # each byte: marks up to and including it
    reached = (upto | _TOP) - n.astype(np.uint64) * _EACH & _TOP
    return 8 - np.bitwise_count(reached).astype(np.int64)


def cut_places(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of units n, and the characters before its cuts: after ``first % (n + 1)`` and ``second % (n + 1)`` units."""
    data, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    room = sizes // 8 + 1  # at least one byte stays free, so no text runs into the next
    begin = np.cumsum(room) - room
    flat = np.zeros(int(room.sum()) * 8, np.uint8)
    flat[take_runs(np.arange(len(flat)), begin * 8, begin * 8 + sizes)] = data
    ends, chars = unit_ends(flat.view("<u8"))
    used = np.full(len(ends), _TOP)
    used[begin + room - 1] = _TOP & (np.uint64(1) << (sizes % 8 * 8).astype(np.uint64)) - np.uint64(1)
    ends, chars = ends & used, chars & used
    marks, shown = (np.concatenate([[0], np.cumsum(np.bitwise_count(x), dtype=np.int64)]) for x in (ends, chars))
    units = marks[begin + room] - marks[begin]

    def characters(count: np.ndarray) -> np.ndarray:
        wanted = marks[begin] + count
        word = np.minimum(np.searchsorted(marks, wanted) - 1, len(ends) - 1)
        byte = _nth(ends[word], wanted - marks[word])
        upto = chars[word] & ~(np.uint64(0xFFFFFFFFFFFFFF00) << (byte * 8).astype(np.uint64))
        return np.where(count > 0, shown[word] + np.bitwise_count(upto) - shown[begin], 0)

    return units, characters(first % (units + 1)), characters(second % (units + 1))


def _cuts(text: Column, first: Column, second: Column) -> Column:
    @F.arrow_udf(CUTS)
    def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        whole = pa.RecordBatch.from_arrays([texts, first, second], ["text", "first", "second"])
        found = [np.stack(cut_places(b["text"], b["first"].to_numpy(), b["second"].to_numpy())) for b in portions([whole], "text")]
        columns = np.concatenate([np.zeros((3, 0), np.int64), *found], 1)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["units", "first", "second"])

    return cuts(text, first, second)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, text, units, form, prefix_chars, middle_chars, output)`` for each row of ``docs``.

    form is ``psm`` (output: prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` (the text
    itself), each part behind its mark of :data:`MARKS`. Cuts and forms follow from a hash of ``seed`` and
    the id, so a row gives the same output in every run. ``plain_percent`` of the texts stay plain, and so do
    empty texts and those that hold a mark; of the others ``suffix_first_percent`` are ``spm``. A null text
    counts as empty, a null id as an empty one; repeated rows give the same output each time.
    """
    text, hashed = F.coalesce(F.col(text_column), F.lit("")), F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(id_column).cast("string")), 256)
    draws = [F.conv(F.substring(hashed, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.array(*draws).alias("draw"))
    rows = rows.withColumn("cut", _cuts(F.col("text"), F.col("draw")[0], F.col("draw")[1]))
    plain = (F.col("text") == "") | (F.col("draw")[2] % 100 >= 100 - plain_percent)
    for mark in MARKS:
        plain |= F.contains("text", F.lit(mark))
    start, stop = F.least("cut.first", "cut.second").cast("int"), F.greatest("cut.first", "cut.second").cast("int")
    rows = rows.select("doc_id", "text", F.col("cut.units").alias("units"), start.alias("start"), stop.alias("stop"), F.when(plain, "plain").when(
        F.col("draw")[3] % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    before, middle = (F.lit(MARKS[k]) for k in (0, 2))
    prefix = F.concat(before, F.substring("text", F.lit(1), F.col("start")))
    suffix = F.concat(F.lit(MARKS[1]), F.substring("text", F.col("stop") + 1, F.length("text")))
    filled = F.concat(middle, F.substring("text", F.col("start") + 1, F.col("stop") - F.col("start")))
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, filled)).otherwise(
        F.concat(suffix, prefix, filled))
    cut = F.col("form") != "plain"
    return rows.select("doc_id", "text", "units", "form", F.when(cut, F.col("start").cast("bigint")).alias("prefix_chars"),
                       F.when(cut, (F.col("stop") - F.col("start")).cast("bigint")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """Column: the text from which :func:`fill_in_middle` made an output of the given form."""
    def parts(second: str) -> tuple[Column, Column]:
        """The two parts before the middle; ``second`` is the mark between them."""
        one = F.substring(F.substring_index(output, second, 1), len(MARKS[0]) + 1, 1 << 30)
        return one, F.substring_index(F.substring_index(output, second, -1), MARKS[2], 1)

    middle = F.substring_index(output, MARKS[2], -1)
    (prefix, suffix), (last, first) = parts(MARKS[1]), parts(MARKS[0])
    return F.when(form == "plain", output).when(form == "psm", F.concat(prefix, middle, suffix)).otherwise(F.concat(first, middle, last))
