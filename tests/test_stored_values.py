"""Stored settlement rows, their totals, lineage tags and the streamed dispute load against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from clearwing import jobs
from clearwing.functions import layouts as L
from clearwing.sources.tables import Tables

MISSING = ("", "null")


def number(text):
    return 0.0 if text in MISSING else float(text)


def expected_rows(spark, folder):
    """The row that stays for each (account day, id), with its department and other names."""
    t = Tables(spark, folder)
    dims = {(r["dim_name"], r["code"]): r for r in sorted(t.settle_dims.collect(), key=str)}
    stored = {}
    for r in sorted(t.settlement_lines.collect(), key=lambda r: (r["file_path"], r["line_no"])):
        values = r["line"].split("衚")
        if len(values) < len(L.SETTLEMENT_FIELDS):
            continue
        row = dict(zip(L.SETTLEMENT_FIELDS, values))
        try:
            day = dt.datetime.strptime(row["tfacctdt"].strip()[:10], "%Y-%m-%d")
            amounts = {n: number(row[n]) for n in L.SETTLEMENT_DOUBLE_FIELDS}
        except ValueError:
            continue
        name = lambda dim, key, value="name": (dims[dim, row[key]][value] or "") if row[key] and (dim, row[key]) in dims else ""
        stored[f"{day:%Y%m%d}", f"{row['tftxcode']}_{row['tfmccode']}"] = {
            **amounts, "tfacctdt": int(day.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), "department": name("settinfo", "tfmccode", "department"),
            "bill_name": name("merinfo", "tfmccode"), "payer_card_bankname": name("bankinfo", "tfbncode"),
            "term_district_name": name("areainfo", "tfdistcode"), "sett_ins_name": name("settinfo", "tffwdinsid"),
            "ybs_term_id": "" if row["tftermid"] in MISSING else row["tftermid"][:8], "comefrom": "sett"}
    return stored


def test_settlement_rows_and_totals(spark, sf001):
    want = expected_rows(spark, sf001)
    got = jobs.export_settlement(spark, sf001).collect()
    assert len(got) == len(want) > 500
    for row in got:
        own = want[row["esday"], row["id"]]
        assert {name: row[name] for name in own} == own

    totals = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for (day, _), row in want.items():
        total = totals[day, row["department"]]
        for place, value in enumerate((1, row["tftxmony"], row["tfcharge"], row["tfrlmony"])):
            total[place] += value
    found = {(r["esday"], r["department"]): list(r)[2:] for r in jobs.settlement_by_department(spark, sf001).collect()}
    assert found.keys() == totals.keys()
    for key, values in found.items():
        assert values == pytest.approx(totals[key], abs=1e-6)


def test_lineage_tags(spark, sf0001):
    t = Tables(spark, sf0001)
    want = [("settlement", r["file_path"], r["line_no"], "sett") for r in t.settlement_lines.collect()]
    for family, lines in (("clearing", t.clearing_lines), ("dispute", t.dispute_lines)):
        for r in lines.select("file_path", "line_no").collect():
            institution, name = r["file_path"].split("/")[-2:]
            want.append((family, r["file_path"], r["line_no"], f"{institution}_{name}"))
    got = jobs.tag_lineage(spark, sf0001).select("family", "file_path", "line_no", "data_source").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_streamed_disputes_match_the_daily_load(spark, sf001):
    columns = ["day", "id", "amt_trans", "error_cause"]
    streamed = jobs.stream_dispute_load(spark, sf001).select(*columns).collect()
    loaded = jobs.load_disputes(spark, sf001).select(*columns).collect()
    assert len(streamed) > 100
    assert sorted(map(tuple, streamed), key=str) == sorted(map(tuple, loaded), key=str)
