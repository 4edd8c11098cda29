"""Record files, fill-in-the-middle examples and ranked search against plain Python. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clearwing.llm import jobs, middle_filling, ranked_search, token_records
from clearwing.llm.checksums import crc32c
from clearwing.llm.wordpieces import WordIds

PARTS = ["the", "Ab", "Z", " ", "  ", "\n", " a", "'s", "é", "12", "!", "\x85", "中文", "🎉", "{", "@", "`", "[", "<", "P", ">", "<|endoftext|>"]


def made_up(seed, count, most):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, most))) for _ in range(count)]


def documents(spark, rows):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], "doc_id bigint, text string, form string, start int, file string")


def test_checksums_match_the_bitwise_definition():
    def plain(data):
        value = 0xFFFFFFFF
        for byte in data:
            value ^= byte
            for _ in range(8):
                value = value >> 1 ^ (0x82F63B78 if value & 1 else 0)
        return value ^ 0xFFFFFFFF

    rng = random.Random(1)
    strings = [rng.randbytes(n) for n in (0, 1, 2, 3, 4, 5, 63, 64, 65, 128, 129, 1000, 0)]
    ends = np.cumsum([len(s) for s in strings])
    found = crc32c(np.frombuffer(b"".join(strings), np.uint8), ends - [len(s) for s in strings], ends)
    assert found.tolist() == [plain(s) for s in strings]
    assert plain(b"123456789") == 0xE3069283


def test_checksums_take_little_memory():
    data, ends = np.zeros(1 << 22, np.uint8), np.arange(1, 1025) << 12
    tracemalloc.start()
    crc32c(data, ends - (1 << 12), ends)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 4 * len(data)


def test_records_give_back_all_ids_in_any_order(spark, scratch):
    file = jobs.tokenizer_file("byte_bpe_50k.json").decode()
    tokenizer = Tokenizer.from_str(file)
    tokenizer.encode_special_tokens = True
    rows = [*enumerate(made_up(1, 300, 60)), (7, "again"), (7, "again"), (400, ""), (401, None), (None, "no id"), (402, "x y " * 50000)]
    index = token_records.write_token_records(documents(spark, rows).repartition(4), file, 2, os.path.join(scratch, "records"))
    read = sorted(token_records.read_token_records(token_records.in_file_order(index)).collect(), key=lambda r: r["start"])
    want = sorted(((i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows), key=str)
    assert sorted(((r["doc_id"], r["ids"]) for r in read), key=str) == want
    assert [r["start"] for r in read] == np.cumsum([0, *[len(r["ids"]) for r in read[:-1]]]).tolist()
    assert [r["doc_id"] for r in read] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    shuffled = token_records.read_token_records(index.orderBy(F.rand(5))).select("start", "ids").collect()
    assert [r["start"] for r in shuffled] != sorted(r["start"] for r in shuffled)
    assert sorted(map(tuple, shuffled)) == [(r["start"], r["ids"]) for r in read]


def test_damaged_records_are_noticed(spark, scratch):
    file = jobs.tokenizer_file("byte_bpe_50k.json").decode()
    index = token_records.write_token_records(documents(spark, [(1, "some text"), (2, "more")]).coalesce(1), file, 2, os.path.join(scratch, "records"))
    first = index.orderBy("start").first()
    with open(first["file"], "r+b") as data:
        data.seek(first["offset"])
        data.write(b"\xff")
    with pytest.raises(Exception, match="damaged"):
        token_records.read_token_records(index).collect()


def filled(i, text, seed="1"):
    """The example of one document by the plain definition."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{i}".encode() if i is not None else seed.encode()).hexdigest()
    a, b, plain, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return i, len(units), "plain", None, None, text, text
    if order % 100 < 20:
        return i, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return i, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_middles_match_plain_cutting(spark):
    rows = [*enumerate(made_up(2, 1500, 40)), (3, "again"), (2000, "é" * 9000 + "a" * 70000), (2001, None), (2002, ""), (None, "no id at all")]
    made = middle_filling.fill_in_middle(documents(spark, rows))
    back = middle_filling.restored(F.col("output"), F.col("form"))
    found = made.select("doc_id", "units", "form", "prefix_chars", "middle_chars", "output", back).collect()
    assert sorted(map(tuple, found), key=str) == sorted((filled(*row) for row in rows), key=str)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def ranked(docs, queries, k):
    """All documents scored for each query, one by one."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(words(t))) for i, t in docs if i is not None and words(t)]
    total = sum(sum(c.values()) for _, c in held)
    found = Counter(w for _, c in held for w in c)
    out = []
    for name, text in queries:
        scores = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * len(held) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * found[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                                for w in set(words(text)) if c[w]), i))
        out += [(name, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return out


def test_search_matches_scoring_all_documents(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abé1") for _ in range(1 + k // 20)) for k in range(120)]
    text = lambda most: " ".join(rng.choice(vocabulary[:rng.choice([5, 40, 120])]).upper() for _ in range(rng.randint(0, most)))
    docs = [*((i, text(60)) for i in range(900)), *((i, "a b é1") for i in range(900, 960)), (1000, None), (1001, "."), (5, "a b"), (None, "a")]
    queries = [*((i, text(12)) for i in range(30)), (0, "a é1"), (None, "b"), (50, None), (51, "nowhere")]
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id bigint, text string, score int")
    # Small blocks, several for each task.
    found = ranked_search.ranked_search(documents(spark, docs).repartition(3), asked, k=7, block_bytes=3000)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked(docs, queries, 7), key=str)


def test_empty_tables(spark, scratch):
    docs = documents(spark, [])
    asked = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search.ranked_search(docs, asked).count() == 0
    assert ranked_search.ranked_search(documents(spark, [(1, "a")]), asked.limit(0)).count() == 0
    assert middle_filling.fill_in_middle(docs).count() == 0
    index = token_records.write_token_records(docs, jobs.tokenizer_file("byte_bpe_50k.json").decode(), 2, os.path.join(scratch, "records"))
    assert token_records.read_token_records(index).count() == 0


def test_words_kept_while_writing_records_take_little_memory():
    tracemalloc.start()
    words = WordIds(lambda word: [1, 2], token_records.WORDS)
    for k in range(0, 350_000, 1000):
        assert len(words.ids([f"word {n}" for n in range(k, k + 1000)])) == 2000
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 25e6
