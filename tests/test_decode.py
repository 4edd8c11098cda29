"""Layout tests: literal records with a different value in every field, decoded by offsets."""

from __future__ import annotations

from decimal import Decimal

from clearwing.functions import layouts as L
from clearwing.operators.decode import decode_brand_fee, decode_clearing, decode_dispute, decode_settlement


def build_record(fields, width: int, values: dict, encoding: str | None = None):
    """Place each value at its field's offsets in a space-filled record."""
    buf = bytearray(b" " * width) if encoding else [" "] * width
    for name, start, end, *_ in fields:
        if name not in values:
            continue
        v = values[name]
        if encoding:
            raw = v.encode(encoding)
            assert len(raw) <= end - start
            buf[start:start + len(raw)] = raw
        else:
            assert len(v) <= end - start
            buf[start:start + len(v)] = list(v)
    return bytes(buf) if encoding else "".join(buf)


def distinct_values(fields):
    vals = {}
    for i, (name, start, end, kind, _) in enumerate(fields):
        n = end - start
        if kind == "plain":
            vals[name] = str(100 + i).rjust(n, "0")
        elif kind == "digits":
            vals[name] = ("D" + str(200 + i).rjust(n - 1, "0"))
        else:
            vals[name] = (chr(65 + i % 26) + str(i))[:n]
    return vals


def test_clearing_layout_every_field(spark):
    vals = distinct_values(L.CLEARING_FIELDS)
    ext = build_record(L.CLEARING_FIELDS, 500, vals)
    short = build_record([f for f in L.CLEARING_FIELDS if f[4] == "both"], 299, vals)
    lines = [("f", 1, ext), ("f", 2, short), ("f", 3, ext[:298]), ("f", 4, ext[:300]), ("f", 5, ""),
             ("f", 6, short + "\r")]
    df = spark.createDataFrame(lines, "file_path string, line_no long, line string")
    dec = decode_clearing(df)
    got = {r["line_no"]: r for r in dec.accepted.collect()}
    assert set(got) == {1, 2}
    for name, _, _, kind, layout in L.CLEARING_FIELDS:
        for line_no in (1, 2):
            expect = vals[name]
            if layout == "extended" and line_no == 2:
                expect = ""
            if kind == "plain":
                expect = Decimal(int(expect)) / 100
            elif kind == "digits":
                expect = Decimal(int(expect[1:])) / 100
            assert got[line_no][name] == expect, (name, line_no)
    rejected = {r["line_no"]: (r["reason"], r["length"]) for r in dec.rejected.collect()}
    assert rejected == {3: ("bad_length", 298), 4: ("bad_length", 300), 5: ("bad_length", 0), 6: ("bad_length", 300)}
    assert dec.accepted.count() + dec.rejected.count() == df.count()


def test_clearing_blank_amount_and_processing_code(spark):
    vals = distinct_values(L.CLEARING_FIELDS)
    blank_amount = build_record(L.CLEARING_FIELDS, 500, {**vals, "amt_trans": " " * 12})
    blank_code = build_record(L.CLEARING_FIELDS, 500, {**vals, "processing_code": "1"})
    df = spark.createDataFrame([("f", 1, blank_amount), ("f", 2, blank_code)], "file_path string, line_no long, line string")
    loose = decode_clearing(df)
    assert [r["reason"] for r in loose.rejected.collect()] == ["bad_amount"]
    strict = decode_clearing(df, require_processing_code=True)
    assert sorted(r["reason"] for r in strict.rejected.collect()) == ["bad_amount", "bad_processing_code"]


def test_dispute_bytes_not_characters(spark):
    vals = distinct_values(L.DISPUTE_FIELDS)
    vals["card_accptr_name_loc"] = "测试商户"
    vals["special_billing_type"] = "01"
    ext = build_record(L.DISPUTE_FIELDS, 545, vals, "gbk")
    short = build_record([f for f in L.DISPUTE_FIELDS if f[4] == "both"], 354, vals, "gbk")
    cut = ext[:420]
    df = spark.createDataFrame([("f", 1, ext), ("f", 2, short), ("f", 3, cut)], "file_path string, line_no long, raw binary")
    dec = decode_dispute(df)
    got = {r["line_no"]: r for r in dec.accepted.collect()}
    assert len(ext.decode("gbk")) == 541
    assert got[1]["card_accptr_name_loc"] == "测试商户"
    assert got[1]["special_billing_type"] == "01"
    assert got[1]["account_sett_type"] == vals["account_sett_type"]
    assert got[2]["card_accptr_name_loc"] == ""
    assert got[2]["amt_trans"] == Decimal(int(vals["amt_trans"])) / 100
    assert [(r["reason"], r["length"]) for r in dec.rejected.collect()] == [("bad_length", 420)]


def test_brand_fee_short_lines_rejected(spark):
    line = [" "] * 345
    for (name, s, e), v in zip(L.FEE_ID_PARTS, ["ACQ", "TR1", "0301", "9900", "000000001234", "M1"]):
        line[s:s + len(v)] = list(v)
    line[319:331] = list("C00000000099")
    line = "".join(line)
    df = spark.createDataFrame([("f", 1, line), ("f", 2, line[:330])], "file_path string, line_no long, line string")
    dec = decode_brand_fee(df)
    rows = dec.accepted.collect()
    assert [(r["id"], r["alfee"]) for r in rows] == [("ACQ_TR1_0301_9900_000000001234_M1", Decimal("0.99"))]
    assert dec.rejected.count() == 1


def test_settlement_trailing_empty_fields_accepted(spark):
    full = "衚".join(str(i) for i in range(109))
    empty_tail = "衚".join([str(i) for i in range(100)] + [""] * 9)
    missing = "衚".join(str(i) for i in range(60))
    df = spark.createDataFrame([("f", 1, full), ("f", 2, empty_tail), ("f", 3, missing)],
                               "file_path string, line_no long, line string")
    dec = decode_settlement(df)
    got = {r["line_no"]: r for r in dec.accepted.collect()}
    assert set(got) == {1, 2}
    assert got[1]["data_from"] == "108" and got[2]["data_from"] == ""
    assert got[1]["tfmccode"] == "9"
    assert dec.rejected.count() == 1
