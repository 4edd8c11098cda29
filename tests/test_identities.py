"""Hand-worked cases for memo rules, identity lines, one-to-one resolution and report selection.

Names, ID numbers, cards and phones below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from clearwing.functions import layouts as L
from clearwing.operators.identity import (
    card_type_label,
    clean_name,
    clean_phone,
    exclude_cards,
    parse_identity_lines,
    render_identity_line,
    report_cards,
    resolve_pairs,
)
from clearwing.operators.memo import extract_identities
from clearwing.operators.reporting import render_report_line, top_k_per_segment


def settlement_line(merchant: str, tfmemo: str = "", tfmemo1: str = "", card: str = "9900010000000001",
                    bank: str = "0101", card_type: str = "credit") -> str:
    fields = [""] * L.SETTLEMENT_FIELD_COUNT
    fields[0] = "TX1"
    fields[9], fields[11], fields[16], fields[45] = merchant, bank, card, card_type
    fields[57], fields[58] = tfmemo, tfmemo1
    fields[108] = "end"
    return "衚".join(fields)


def run_rules(spark, cases):
    rows = [("f", i, settlement_line(*c)) for i, c in enumerate(cases)]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    kept, rejected = extract_identities(df)
    got = {r["line_no"]: (r["name"], r["license"], r["phone"]) for r in kept.collect()}
    rej = {r["line_no"] for r in rejected.collect()}
    return got, rej


def test_value_is_the_second_piece(spark):
    got, rejected = run_rules(spark, [
        ("020060", "", "a^n:李四:x^c"),          # 0: what follows the second colon is no part of the value
        ("020060", "", "a^n::李四^c"),           # 1: an empty value, so no name
        ("020060", "", "a^n:^c"),               # 2: no value -> rejected
        ("000505", "", "a+b+k::ID1+n:测试+e+f+g"),  # 3: empty ID number
        ("000505", "", "a+b+k:+n:测试+e+f+g"),  # 4: no value -> rejected
    ])
    assert got == {0: ("李四", "", ""), 3: ("测试", "", "")}
    assert rejected == {2, 4}


def test_memo_rules_at_and_below_guard(spark):
    toks17 = ["t%d" % i for i in range(17)]
    toks17[6], toks17[7], toks17[16] = "ID0", "张三", "13800000000"
    cases = [
        ("020068", "", "x^测试^y"),          # 0: name at token 1
        ("020068", "", "x^测试^"),           # 1: trailing empty token dropped -> guard fails
        ("020058", "", "a^b^c^测试^ID1"),    # 2
        ("020058", "", "a^b^c^测试"),        # 3: exactly 4 tokens -> rejected
        ("000505", "", "a+b+k:ID1+n:测试+e+f+g"),  # 4
        ("020137", "n:测试", ""),            # 5: empty tfmemo1 -> absent
        ("020137", "n:测试", "x"),           # 6
        ("020137", "n:", "x"),               # 7: no value -> rejected
        ("020052", "", "^".join(toks17)),    # 8
        ("020052", "", "^".join(toks17[:16])),  # 9: 16 tokens -> guard fails
        ("020060", "", "a^n:李四^c"),        # 10
        ("020060", "", "a^n^c"),             # 11: no colon -> guard fails
        ("020148", "a^b^c^王五^e^ID5^g^h^i^j^k^l", "x"),  # 12
        ("020255", "a^赵六^c^ID6^e^f^g^h", "x"),  # 13
        ("999999", "", "a^b^c"),             # 14: other merchant
        ("020068", "", "x^测试公司^y"),       # 15: company dropped
        ("020068", "", "x^测试测试测^y"),      # 16: five characters dropped
        ("020068", "", "x^测^y"),            # 17: one character kept
    ]
    got, rej = run_rules(spark, cases)
    assert got == {
        0: ("测试", "", ""),
        2: ("测试", "ID1", ""),
        4: ("测试", "ID1", ""),
        6: ("测试", "", ""),
        8: ("张三", "ID0", "13800000000"),
        10: ("李四", "", ""),
        12: ("王五", "ID5", ""),
        13: ("赵六", "ID6", ""),
        17: ("测", "", ""),
    }
    assert rej == {3, 7}


def test_identity_line_and_parse(spark):
    df = spark.createDataFrame([("", "99", "测试", "", "", "prepaid"), ("银行", "", "测试", "ID", "p", "credit")],
                               "bank string, card string, name string, license string, phone string, card_type string")
    lines = df.select(render_identity_line(F.col("bank"), F.col("card"), F.col("name"), F.col("license"),
                                           F.col("phone"), card_type_label(F.col("card_type"))).alias("line"))
    got = [r[0] for r in lines.collect()]
    assert got == ["#99#测试####None", "##测试#ID#p##"]
    parsed = parse_identity_lines(lines)
    assert [r["card"] for r in parsed.collect()] == ["99"]


def test_clean_fields(spark):
    df = spark.createDataFrame([("a测1试", "1380000000"), ("测试", "13800000000")], "n string, p string")
    got = [tuple(r) for r in df.select(clean_name(F.col("n")), clean_phone(F.col("p"))).collect()]
    assert got == [("测试", ""), ("测试", "13800000000")]


def test_resolution_order_and_exclusion(spark):
    pairs = [("c1", "i1"), ("c1", "i2"), ("c2", "i1"), ("c3", "i3"), ("c4", "i3")]
    df = spark.createDataFrame([(c, i, "n", "p") for c, i in pairs], "card string, license string, name string, phone string")
    kept = resolve_pairs(df, ["license", "name", "phone"], ["card", "name", "phone"])
    assert sorted((r["card"], r["license"]) for r in kept.collect()) == [("c2", "i1")]
    report = spark.createDataFrame([("[x]: c4 #name",)], "line string")
    without_c4 = exclude_cards(df, report_cards(report))
    kept = resolve_pairs(without_c4, ["license", "name", "phone"], ["card", "name", "phone"])
    assert sorted((r["card"], r["license"]) for r in kept.collect()) == [("c2", "i1"), ("c3", "i3")]


def test_report_line_layout(spark):
    df = spark.createDataFrame([("990001", "0120", "credit", "16", "9900010000000001", "测试", "13800000000", "ID1")],
                               "s string, b string, t string, l string, c string, n string, p string, i string")
    line = df.select(render_report_line(*[F.col(c) for c in "sbtlcnpi"])).first()[0]
    assert line == ("[990001      |0120    |credit    |16          ]:9900010000000001    #测试" + " " * 16
                    + "#13800000000    #ID1                 #0120    #credit    ")


def test_top_five_keeps_copies(spark):
    lines = [("s", x) for x in ["a", "b", "c", "d", "e", "g", "g"]] + [("t", "z")]
    df = spark.createDataFrame(lines, "segment string, line string")
    top = top_k_per_segment(df).collect()
    got = sorted((r["segment"], r["rank"], r["line"]) for r in top)
    assert got == [("s", 1, "g"), ("s", 2, "g"), ("s", 3, "e"), ("s", 4, "d"), ("s", 5, "c"), ("t", 1, "z")]
