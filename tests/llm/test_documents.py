"""Operators on documents against brute force over small rows. All texts and personal data are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clearwing.llm import language, personal_data, quality, repeated_passages, similar_texts
from clearwing.llm.suffix_order import suffix_orders

ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one two"), (904, "One  TWO"), (None, "one two"), (905, "é" * 4000)]


def documents(spark, rows):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, text_key int, size string")


def near_copies(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    for group in range(12):
        base = [word() for _ in range(rng.choice([3, 30, 80]))]
        for _ in range(rng.choice([1, 2, 9])):
            own = [word() if rng.random() < 0.025 else w for w in base]
            rows.append((len(rows), " ".join(own)))
    return rows + [(len(rows), rows[0][1]), (2, rows[5][1])]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def drifting_copies(seed):
    """Copies that change a little each time, so that only some pairs of the group are similar."""
    rng = random.Random(seed)
    words = [str(rng.random()) for _ in range(150)]
    rows = []
    for number in range(40):
        words[rng.randrange(150)] = words[rng.randrange(150)] = str(rng.random())
        rows.append((100 + rng.randrange(10**6), " ".join(words)))
    return rows


@pytest.mark.parametrize("make, seed, few, tile", [(near_copies, 1, 64, 1024), (near_copies, 2, 64, 1024), (drifting_copies, 5, 1, 7)])
def test_similar_texts_match_all_pairs(spark, monkeypatch, make, seed, few, tile):
    monkeypatch.setattr(similar_texts, "FEW", few)
    monkeypatch.setattr(similar_texts, "TILE", tile)
    rows = make(seed) + ODD
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    want = sorted(((i, len(s), least[g] if s else i) for (i, _), s, g in zip(rows, sets, group)), key=str)
    assert sorted(map(tuple, similar_texts.similar_texts(documents(spark, rows)).collect()), key=str) == want


def test_class_filter_keeps_all_similar_sets():
    rng = np.random.default_rng(6)
    common = rng.integers(0, 1 << 63, 300, np.uint64)
    sets = [np.unique(np.concatenate([common[:rng.integers(200, 300)], rng.integers(0, 1 << 63, 30, np.uint64)])) for _ in range(60)]
    n = len(sets)
    columns = {"text_set": range(n), "size": [len(s) for s in sets], "place": [0] * n, "group": range(n),
               "spread": [similar_texts._spread(s) for s in sets]}
    sides = [pa.table(columns | {"first": [first] * n}) for first in (True, False)]
    found = similar_texts._tile_pairs(pa.concat_tables(sides), np.array([0, 2 * n]), 75)
    pairs = {(r["a"], r["b"]) for batch in found for r in batch.to_pylist()}
    similar = {(a, b) for b in range(n) for a in range(b)
               if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))}
    assert similar and similar <= pairs and len(pairs) < n * (n - 1) / 2


def test_large_sets_are_told_apart_before_they_are_compared(spark):
    rng = np.random.default_rng(7)
    shingles = rng.integers(0, 1 << 63, 30000, np.uint64)
    # 1 and 2 are similar though one has fewer classes, 3 and 4 have half of their shingles in common, and 5 is like none.
    sets = {1: shingles[:4000], 2: shingles[:4600], 3: shingles[6000:12000], 4: shingles[9000:15000], 5: shingles[20000:25000]}
    spreads = spark.createDataFrame([(k, len(s), similar_texts._spread(s)) for k, s in sets.items()], "text_set bigint, size bigint, spread array<bigint>")
    pairs = [(a, b, -(-75 * (len(sets[a]) + len(sets[b])) // 175)) for b in sets for a in range(1, b)]
    found = similar_texts._near(spark.createDataFrame(pairs, "a bigint, b bigint, need bigint"), spreads)
    assert [(r["a"], r["b"]) for r in found.collect()] == [(1, 2)]


def test_sets_that_share_shingles_in_a_row_are_compared_once():
    shingles, sets = [5, 6, 9], [1, 2]
    rows = [{"text_set": s, "size": 4, "place": k, "group": s, "spread": None, "first": first, "before": shingles[k - 1] if k else None}
            for k in range(3) for first in (True, False) for s in sets]
    table = pa.Table.from_pylist(rows, pa.schema([(c, pa.bool_() if c == "first" else pa.list_(pa.int64()) if c == "spread" else pa.int64())
                                                  for c in rows[0]]))
    found = [sum(b.num_rows for b in similar_texts._tile_pairs(part, np.array([0, 4]), 75, part["before"]))
             for part in (table.slice(4 * k, 4) for k in range(3))]
    assert found == [1, 0, 0]


def test_one_of_each_keeps_columns_and_rows_without_id(spark):
    docs = documents(spark, [(3, "a b c d e f"), (1, "A b c d e f"), (1, "A b c d e f"), (None, "a b c d e f"), (7, None)])
    kept = similar_texts.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [1, 7, None]


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert similar_texts.similar_texts(docs).count() == 0
    assert repeated_passages.without_repeats(docs).count() == 0
    assert docs.select(personal_data.personal_data(docs)).count() == 0


def test_suffix_orders_match_plain_sorting():
    import numpy as np

    rng = random.Random(5)
    for _ in range(60):
        texts = [[rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 40))] + [0] for _ in range(6)]
        starts = np.cumsum([0, *[len(t) for t in texts[:-1]]])
        want = [s + k for s, t in zip(starts, texts) for k in sorted(range(len(t)), key=lambda k: t[k:])]
        assert suffix_orders(np.concatenate(texts), starts).tolist() == want


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(4)
    base = "".join(rng.choice("abc é") for _ in range(300))
    noise = lambda: "".join(rng.choice("xyz") for _ in range(rng.randint(0, 60)))
    rows = [(k, noise() + base[(a := rng.randint(0, 250)):a + rng.randint(0, 90)] + noise()) for k in range(200)]
    rows += [(7, base[:100]), (910, "a" * 3000), (911, "a" * 3100 + "b"), *ODD[:6]]
    rows += [(-k if k % 2 else 1000 + k, rows[k][1]) for k in range(1, 200, 5)] + rows[20:24]
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49 if i is not None else 0):
            first[data[k:k + 50]] = min(i, first.get(data[k:k + 50], i))
    want = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49 if i is not None else 0):
            if first[data[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        want.append((i, sum(gone), len(re.findall(rb"\x01+", gone)), bytes(c for c, g in zip(data, gone) if not g)))
    got = repeated_passages.without_repeats(documents(spark, rows)).select(
        "doc_id", "repeats.removed", "repeats.spans", "repeats.kept").collect()
    assert sorted((r[0], r[1], r[2], bytes(r[3])) for r in got if r[0] is not None) == sorted(w for w in want if w[0] is not None)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def reported(kind, value):
    digits = re.sub("[^0-9]", "", value)
    checksum = sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 13 <= len(digits) <= 19 and not checksum, "phone": 9 <= len(digits) <= 15}[kind]


def test_strict_personal_data_matches_patterns(spark):
    rng = random.Random(2)
    parts = ["a@b.c", "_d@e.f", "1.2.3.4", "256.1.1.1", "4337 1665-9846 4399", "+1 (988) 555-2485", " ", ".", "-", "4111111111111111",
             "5", "@", "é🎉", "+", "(212) 555-1234", "\n", "tel "]
    rows = [(k, "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))) for k in range(500)]
    rows += [(800, "a" * 30000 + " 7" + "1" * 20000), (801, "a@" + "b.c" * 9000), (802, "a-" * 9000 + "@b.c 5"), *ODD]
    docs = documents(spark, rows)
    for r in docs.select("text", personal_data.personal_data(docs).alias("found")).collect():
        want = [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, r["text"] or "") if reported(kind, m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in r["found"] if s["strict"]] == want


def test_masking(spark):
    docs = documents(spark, [(1, "Write to a@b.com or +1 988 555 2485."), (2, "Nothing 12 here"), (3, None)])
    masked = personal_data.masked(F.col("text"), personal_data.personal_data(docs)).alias("masked")
    assert [r["masked"] for r in docs.select("doc_id", masked).sort("doc_id").collect()] == [
        "Write to <email> or <phone>.", "Nothing 12 here", None]


def test_masking_covers_overlapping_spans(spark):
    # Made up for the test, as are the credentials.
    docs = documents(spark, [(1, "Call +1 555 123 4567john@x.com now"), (2, "Log in: password=1.2.3.4:tail99!x then"), (3, "1.2.3.4@x.com")])
    masked = personal_data.masked(F.col("text"), personal_data.personal_data(docs)).alias("masked")
    assert [r["masked"] for r in docs.select("doc_id", masked).sort("doc_id").collect()] == [
        "Call <phone> now", "Log in: <secret> then", "<email>"]


def test_long_credentials_are_found_whole(spark):
    # The credential is made up for the test.
    docs = documents(spark, [(1, f"see token={'eyJ0Zb7.' * 5000} end")])
    spans = docs.select(personal_data.personal_data(docs)).first()[0]
    assert [(s["kind"], s["start"], s["end"]) for s in spans] == [("secret", 4, 40010)]


def test_same_number_is_judged_by_its_context(spark):
    # All numbers and credentials are made up for the test.
    texts = {"call 212 555 0100": 1, "part no 212 555 0100": 0, "call for part no 212 555 0100": 0, "see 212 555 0100": 1,
             "see 000 111 0100": 0, "password: required": 0, "password=k9#Lm27xQ": 1, "card 4111 1111 1111 1112": 0, "+1 212 555 0100": 1}
    docs = documents(spark, list(enumerate([*texts] * 5)))
    found = docs.select("text", F.size(personal_data.personal_data(docs)).alias("n")).distinct().collect()
    assert {r["text"]: r["n"] for r in found} == texts


def test_language_and_quality_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    chain = language.fit_language(docs.filter(~held), sample=300)
    found = docs.filter(held).select("lang", language.text_language(docs, chain, F.col("text")).alias("found")).collect()
    assert sum(r["lang"] == r["found"]["language"] for r in found) > 0.98 * len(found)
    odd = documents(spark, list(enumerate([None, "12 !?", "", "12 €", "…", "★★★", "🎉 👍🏽", "\u00a0", "½ ٣"])))
    assert {tuple(r[0]) for r in odd.select(language.text_language(odd, chain, F.col("text"))).collect()} == {("und", 0.0)}

    net = quality.fit_quality(docs, labels.filter(~held))
    scored = docs.join(labels, "doc_id").filter(held).select("quality", quality.quality_score(net).alias("score")).collect()
    good, bad = ([r["score"] for r in scored if r["quality"] == v] for v in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.95 * len(good) * len(bad)
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.quality_score(net)).collect())


def test_letters_of_all_scripts():
    text = "aé€ ßΩ½日\u0301𝒳🎉٣ª_"
    found = language.letters(np.frombuffer(text.encode(), np.uint8))
    at = np.cumsum([0, *[len(c.encode()) for c in text[:-1]]])
    assert found[at].tolist() == [c.isalpha() for c in text] and found.sum() == found[at].sum()


def test_checksum_of_set_does_not_depend_on_order():
    import numpy as np

    values = np.arange(9, dtype=np.uint64)
    assert similar_texts.set_key(values) == similar_texts.set_key(values[::-1]) != similar_texts.set_key(values[1:])
