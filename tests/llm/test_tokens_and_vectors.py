"""Tokenizing operators against the tokenizers' own libraries, and vector operators against brute force."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clearwing.llm import byte_bpe, jobs, nearest_vectors, packing, similar_vectors, token_counts

PARTS = ["the", " ", "  ", "\n", " a", "'s", "é", "12", "!", "\x1c", "\x85", "中文", "œuvre", "🎉", " Word", "ß", "½", "é"]


def made_up(seed, count, most):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, most))) for _ in range(count)]


def test_bpe_matches_tiktoken_and_decodes(spark):
    ranks = byte_bpe.read_ranks(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*made_up(1, 300, 40), "x" * 20000, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = byte_bpe.encode_texts(docs, ranks).withColumn("bytes", byte_bpe.decode_ids(ranks)).collect()
    assert {r["doc_id"]: r["ids"] for r in found} == {i: encoding.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert all(bytes(r["bytes"]) == (texts[r["doc_id"]] or "").encode() for r in found)


def test_only_words_are_shuffled_for_bpe(spark):
    ranks = byte_bpe.read_ranks(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = spark.createDataFrame([(1, "a word"), (2, ""), (3, None)], "doc_id bigint, text string").repartition(3)
    found = byte_bpe.encode_texts(docs, ranks)
    # Words go to their bucket and their ids back to the block; the texts' word numbers take no part in it.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert {r["doc_id"]: len(r["ids"]) > 0 for r in found.collect()} == {1: True, 2: False, 3: False}


def test_packed_pieces_cover_each_text_once(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [*made_up(2, 100, 300), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    with open(file) as content:
        rows = packing.pack_documents(docs, content.read(), end_id=2, longest=64).select("doc_id", "piece.*").collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert all(len(r["ids"]) == 1 << r["bucket"] <= 64 for r in rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [n for r in own for n in r["ids"]] == ids and {r["doc_tokens"] for r in own} == {len(ids)}
        assert all(ids[r["start"]] == r["ids"][0] for r in own)


def test_packing_tokenizes_once(spark):
    docs = spark.createDataFrame([(1, "a b", 5)], "doc_id bigint, text string, piece int")
    packed = packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json").decode(), end_id=2)
    assert packed.columns == ["doc_id", "piece"]
    plan = packed.filter("piece.start = 0").select(jobs.ids_crc32(F.col("piece.ids")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and plan.count("pieces(") == 1


def test_pipeline_stages_keep_columns_of_any_name(spark):
    # The address and all texts are made up for the test.
    shared = "a passage that is much longer than fifty bytes and stands in both documents"
    rows = [(1, shared + " first", "f1", "r1", "x1", 5), (2, "Ask a@b.com. " + shared, "f2", "r2", "x2", 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, found string, repeats string, row string, n_chars int")
    for stage in (corpus_pipeline.remove_repeats, corpus_pipeline.mask_personal_data):
        docs = stage(spark, docs, "")
        assert docs.schema.simpleString() == "struct<doc_id:bigint,text:string,found:string,repeats:string,row:string,n_chars:int>"
    texts = [shared + " first", "Ask <email>. "]
    assert sorted(map(tuple, docs.collect())) == [(i, t, f, r, x, len(t)) for (i, _, f, r, x, _), t in zip(rows, texts)]


def test_pipeline_ends_with_all_token_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*made_up(4, 5, 300), None]
    rows = corpus_pipeline.pack(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), "").collect()
    for i, text in enumerate(texts):
        ids = [n for r in sorted(rows, key=lambda r: r["start"]) if r["doc_id"] == i for n in r["ids"]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_counts_follow_edits():
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={}, mergeable_ranks=byte_bpe.read_ranks(
        jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    count, rng = lambda text: len(encoding.encode_ordinary(text)), random.Random(3)
    for text in made_up(4, 60, 1500):
        tree = token_counts.CountTree(token_counts.leaves(text), count)
        for new in made_up(len(text), 6, rng.choice([2, 900])):
            start, removed = rng.randint(0, len(text) + 3), rng.choice([0, 1, 5, 900])
            tree.edit(start, removed, new)
            text = text[:start] + new + text[start + removed:]
            assert "".join(tree.parts) == text and tree.tokens[1] == count(text)


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1.5) for i, v in rows],
                                 "vec_id bigint, embedding array<float>, cap double")


def odd_vectors(width):
    return [(9000, None), (9001, [0.0] * width), (9002, [float("nan")] * width), (9003, [None] * width), (9004, [1.0, 2.0])]


def test_cap_threshold_needs_little_memory():
    tracemalloc.start()
    codes = similar_vectors.CapCodes(16, 150)
    assert tracemalloc.get_traced_memory()[1] < 50e6  # all sums would take 360 MB
    tracemalloc.stop()
    rows = np.random.default_rng(1).normal(size=(3000, 16))
    assert 10 < np.mean([len(c) for c in codes.caps(rows / np.linalg.norm(rows, axis=1, keepdims=True))]) < 14
    parts = [(np.array([3.0, 1.0, 2.0]), np.array([0.5, 4.0])), (np.array([2.5, -1.0, 0.0]), np.array([1.0, 1.0]))]
    sums = np.sort(np.concatenate([(a[:, None] + b).ravel() for a, b in parts]))
    assert [similar_vectors._largest_sum(parts, n) for n in range(1, 13)] == sums[::-1].tolist()


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 32))
    rows = [base[k % 40] + 0.03 * rng.normal(size=32) for k in range(400)] + [base[0]] * 50
    rows = np.array(rows, np.float32).astype(float)
    near = (unit := rows / np.linalg.norm(rows, axis=1)[:, None]) @ unit.T >= 0.95
    least = {k: int(np.flatnonzero(near[k])[0]) for k in range(len(rows))}
    found = similar_vectors.similar_vectors(vectors(spark, [*enumerate(rows), *odd_vectors(32)])).collect()
    want = {(k, int(near[k].sum()) - 1, least[k]) for k in least} | {(i, 0, i) for i, _ in odd_vectors(32)}
    assert {tuple(r) for r in found} == want


def test_nearest_vectors_reach_recall(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(3000, 32)).astype(np.float32).astype(float)
    rows[100:110] = rows[50]
    table = vectors(spark, [*enumerate(rows), *odd_vectors(32)])
    found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 50 == 0, k=5).collect()
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    scores = unit[::50] @ unit.T
    scores[np.arange(60), np.arange(60) * 50] = -2
    true = {(q * 50, int(v)) for q, row in enumerate(scores) for v in np.lexsort((np.arange(3000), -row.round(12)))[:5]}
    got = {(r["query_id"], r["vec_id"]) for r in found}
    assert len(found) == 300 and len(true & got) >= 0.9 * len(true)
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 50] == [100, 101, 102, 103, 104]
    assert all(abs(r["score"] - scores[r["query_id"] // 50, r["vec_id"]]) < 1e-12 for r in found)


def test_empty_vectors(spark):
    table = vectors(spark, odd_vectors(2)[:4])
    assert nearest_vectors.nearest_vectors(table, F.col("vec_id") > 0).count() == 0
    assert {tuple(r) for r in similar_vectors.similar_vectors(table).collect()} == {(i, 0, i) for i in range(9000, 9004)}


def test_piece_checksums(spark):
    row = spark.createDataFrame([([1, 2, 3],)], "ids array<int>").select(jobs.ids_crc32(F.col("ids"))).first()
    assert row[0] == zlib.crc32(np.array([1, 2, 3], "<u4").tobytes())
