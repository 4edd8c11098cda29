"""BIN matching, label lists, file choice, code labels and prefix profiles on small built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clearwing.operators.bins import describe_card_bins, match_card_bins, rank_bin_shapes, with_bank_code
from clearwing.operators.dimensions import dedupe_dimension, label_list
from clearwing.plans.prefix import profile_prefixes
from clearwing.sources.delivery import select_delivery_files

BIN_COLUMNS = ["the_card_segment", "bank_code", "card_type", "field_3", "field_4", "card_len", "start_pos", "field_7",
               "issuing_institution", "issuing_object", "card_level", "partner", "currency", "medium", "functions",
               "special_func", "south_card"]


def bins_df(spark, rows):
    full = [(seg, bank, "credit", "", "", clen, sp, "", codes, "", "", "", "", "", "", "", south)
            for seg, bank, clen, sp, codes, south in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in BIN_COLUMNS))


def test_bin_priority_is_popularity_not_longest(spark):
    bins = bins_df(spark, [
        ("990001", "B6", "16", "1", "", "1"), ("990002", "B6", "16", "1", "", "0"), ("990003", "B6", "16", "1", "", ""),
        ("99000100", "B8", "16", "1", "", "1"),
    ])
    shapes = {(r["start_pos"], r["seg_len"]): r["priority"] for r in rank_bin_shapes(bins).collect()}
    assert shapes == {(1, 6): 1, (1, 8): 2}
    cards = spark.createDataFrame([("9900010000000001",), ("9900010000000000001",), ("99",)], "card string")
    got = {r["card"]: r["segment"] for r in match_card_bins(cards, bins).collect()}
    assert got == {"9900010000000001": "990001"}
    sums = spark.createDataFrame([("9900010000000001", 5), ("99", 6), ("", 7), (None, 8)], "card string, n int")
    assert sorted(map(tuple, with_bank_code(sums, bins).collect()), key=str) == sorted(
        [("9900010000000001", 5, "B6"), ("99", 6, ""), ("", 7, ""), (None, 8, "")], key=str)


def labels_df(spark, rows):
    return spark.createDataFrame(rows, "list_name string, code string, label string, line_no long")


def test_label_lists_keep_order_and_empty_slots(spark):
    bins = bins_df(spark, [("990001", "0101", "16", "1", "a,x,b", "1"), ("990002", "0102", "16", "1", "", "0")])
    labels = labels_df(spark, [("choose_item", "a", "A ", 1), ("choose_item", "b", "B", 2),
                               ("bank_directory", "0101", "银行", 3)])
    got = {r["row_no"]: r for r in describe_card_bins(bins, labels).collect()}
    assert got[1]["issuing_institution"] == "[A,,B]" and got[1]["bank_name"] == "银行"
    assert got[1]["south_card_text"] == "是"
    assert got[2]["issuing_institution"] == "[]" and got[2]["bank_name"] == "" and got[2]["south_card_text"] == "否"


def test_later_label_wins(spark):
    labels = labels_df(spark, [("area", " 1010 ", "old ", 1), ("area", "1010", "new", 2)])
    assert [tuple(r) for r in label_list(labels, "area", trim=True).collect()] == [("1010", "new")]
    codes = spark.createDataFrame([(1, "d1", "S1", "0200", "00", "1", "00"), (2, "d2", "S2", "0200", "00", "-1", "00")],
                                  "line_no long, description string, tran_code string, message_type string, "
                                  "pos_cond_code string, multiplier string, proc_prefix string")
    dims = {(r["list_name"], r["code"]): r["value"] for r in dedupe_dimension(labels, codes).collect()}
    assert dims[("tran_code", "0200_00_00")] == "d2|S2|-1"
    assert len(dims) == 3


def test_file_choice_prefers_extended_layout(spark):
    t = dt.datetime(2024, 3, 1)
    files = [
        ("/data/delivery/20240301/A/IND24030101ACOMN", 10, t), ("/data/delivery/20240301/A/IND24030101ACOM", 10, t),
        ("/data/delivery/20240301/B/IND24030101ACOMN", 0, t), ("/data/delivery/20240301/B/IND24030101ACOM", 10, t),
        ("/data/delivery/20240301/C/IND24030101ALFEE", 10, t),
        ("/data/delivery/20240301/D/IND24030101ACOMN.bak", 10, t), ("/data/delivery/20240301/D/RPT24030101ACOMN", 10, t),
    ]
    df = spark.createDataFrame(files, "file_path string, size_bytes long, modified_at timestamp")
    got = sorted((r["institution"], r["file_path"].rsplit("/", 1)[-1], r["status"])
                 for r in select_delivery_files(df, kinds=("clearing",)).collect())
    assert got == [("A", "IND24030101ACOMN", "chosen"), ("B", "IND24030101ACOM", "chosen"),
                   ("C", "", "missing"), ("D", "", "missing")]


def test_profile_keeps_largest_count_per_label(spark):
    rows = [("p", "1000", "0100", 3, "东城", "第1分行"), ("p", "1000", "0101", 5, "东城", "第2分行")]
    df = spark.createDataFrame(rows, "prefix string, area string, bank string, count long, area_label string, bank_label string")
    got = profile_prefixes(df).first()
    assert got["count"] == {"东城": 5}
    assert got["bank_desc"] == {"0100": "第1分行", "0101": "第2分行"}
    assert profile_prefixes(df, combine="sum").first()["count"] == {"东城": 8}
    assert df.select(F.sum("count")).first()[0] == 8
