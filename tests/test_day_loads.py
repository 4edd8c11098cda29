"""Daily loads: whole days replaced at once, withdrawn records gone, stops survived, audits and real files.

Journal lines written to files below come from the delivered test tables.
"""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from clearwing.plans import audit as AU
from clearwing.plans import clearing as C
from clearwing.plans import day_loads as DL
from clearwing.plans import disputes as DS
from clearwing.sinks.day_store import DayStore, with_month
from clearwing.sources.tables import Tables
from clearwing.sources.tree import DeliveryTree

KEPT = ["day", "id", "institution", "amt_trans", "data_source"]


def rows(df, columns=KEPT):
    return sorted(map(tuple, df.select(columns).collect()), key=str)


def busiest_days(t, count=2):
    """Days with both a rejected and a stored clearing line, in order."""
    files = C.D.chosen_files(t.delivery_files, "clearing")
    found = C.clearing_records(t).rejected.join(files, "file_path").groupBy("day").count().orderBy(F.desc("count"), "day")
    return sorted(r["day"] for r in found.take(count))


def test_day_versions(spark, scratch):
    store = DayStore(spark, os.path.join(scratch, "store"))
    assert store.read() is None and store.days() == []
    table = with_month(spark.createDataFrame([("20240301", "a"), ("20240301", "b"), ("20240302", "c")], "day string, id string"))
    store.replace(table, ["20240301", "20240302", "20240303"])
    store.replace(table.filter("id = 'b'"), ["20240301"])
    # Written, but not published: the stop that this imitates leaves the days as they were.
    store.write(table.filter("id = 'c'"))
    assert rows(store.read(), ["day", "id"]) == [("20240301", "b"), ("20240302", "c")]
    assert rows(store.read(0), ["id"]) == [("a",), ("b",), ("c",)]
    assert store.read(days=["20240303"]).count() == 0 and store.days() == ["20240301", "20240302", "20240303"]


@pytest.mark.parametrize("kind, load", [("clearing", C.clearing_records), ("dispute", DS.dispute_records)])
def test_load_keeps_all_days_and_rejects(spark, sf001, scratch, kind, load):
    t, made = Tables(spark, sf001), load(Tables(spark, sf001))
    DL.load_days(t, kind, scratch)
    assert rows(DayStore(spark, f"{scratch}/{kind}").read()) == rows(made.accepted)
    rejected = DayStore(spark, f"{scratch}/{kind}_rejected").read()
    assert rows(rejected, ["file_path", "line_no", "reason", "length", "line"]) == rows(made.rejected, ["file_path", "line_no", "reason", "length", "line"])
    missing = DayStore(spark, f"{scratch}/{kind}_missing").read()
    assert rows(missing, ["day", "institution"]) == rows(AU.missing_folders(t, kind), ["day", "institution"])
    columns = ["day", "source_count", "stored_count", "rejected_count", "duplicate_count", "status"]
    assert rows(DayStore(spark, f"{scratch}/{kind}_audit").read(), columns) == rows(AU.audit_delivery(t, kind), columns)


def test_withdrawn_records_disappear_on_reload(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    days = busiest_days(t)
    DL.load_days(t, "clearing", scratch, days)
    store, rejects = DayStore(spark, f"{scratch}/clearing"), DayStore(spark, f"{scratch}/clearing_rejected")
    before = store.read().collect()
    assert rejects.read(days=[days[0]]).count()
    one = next(r for r in before if r["day"] == days[0])
    # The day comes again without one of its records and without those that were rejected.
    bad = rejects.read().select("file_path", "line_no")
    t.clearing_lines = t.clearing_lines.filter(~F.col("line").contains(one["sys_trace_audit_num"]) | ~F.col("line").contains(
        one["primary_acct_num"])).join(bad, ["file_path", "line_no"], "left_anti").cache()
    DL.load_days(t, "clearing", scratch, [days[0]])
    left = {(r["day"], r["id"]) for r in store.read().collect()}
    assert left == {(r["day"], r["id"]) for r in before} - {(one["day"], one["id"])}
    assert rejects.read(days=[days[0]]).count() == 0 and rejects.read(days=[days[1]]).count()


def test_stop_between_writing_and_publishing_keeps_the_old_day(spark, sf0001, scratch, monkeypatch):
    t = Tables(spark, sf0001)
    day = busiest_days(t)[0]
    DL.load_days(t, "clearing", scratch, [day])
    store = DayStore(spark, f"{scratch}/clearing")
    before, publish = rows(store.read()), DayStore.publish

    def stopped(self, *args):
        if self.path == store.path:
            raise KeyboardInterrupt
        return publish(self, *args)

    monkeypatch.setattr(DayStore, "publish", stopped)
    t.clearing_lines = t.clearing_lines.limit(0)
    with pytest.raises(KeyboardInterrupt):
        DL.load_days(t, "clearing", scratch, [day])
    assert before and rows(store.read()) == before


def test_backfill_resumes_after_stop(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    days = busiest_days(t, 4)
    first = DL.backfill(t, "clearing", scratch, days_per_load=1, most_loads=1, order=days[::-1])
    assert first == [days[-1]] and DayStore(spark, f"{scratch}/clearing").days() == first
    assert DL.backfill(t, "clearing", scratch, days_per_load=2, order=days) == days[:-1]
    assert DL.backfill(t, "clearing", scratch, order=days) == []
    assert rows(DayStore(spark, f"{scratch}/clearing").read()) == rows(C.clearing_records(t).accepted.filter(F.col("day").isin(days)))


def test_export_names_index_and_leaves_out_routing(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    day = busiest_days(t)[0]
    DL.load_days(t, "clearing", f"{scratch}/stores", [day], export=f"{scratch}/export")
    lines = [ln for f in glob.glob(f"{scratch}/export/*/part-*") for ln in open(f, encoding="utf-8").read().splitlines()]
    assert len(lines) == 2 * DayStore(spark, f"{scratch}/stores/clearing").read().count()
    action, body = json.loads(lines[0]), json.loads(lines[1])
    assert action["index"]["_index"] == f"acom_{day[:6]}" and action["index"]["_type"] == day
    assert not {"id", "day", "month", "src_file", "src_line", "src_amount"} & set(body)


def test_restating_codes_equals_loading_with_them(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    codes, days = t.txn_codes, busiest_days(t, 3)
    t.txn_codes = codes.filter("line_no % 2 = 1")
    DL.load_days(t, "clearing", scratch, days)
    store = DayStore(spark, f"{scratch}/clearing")
    old = store.latest()
    changes = DL.restate_codes(spark, scratch, codes)
    touched = {r["day"] for r in changes.collect()}
    want = C.clearing_records(Tables(spark, sf0001)).accepted.filter(F.col("day").isin(days))
    assert touched and rows(store.read(), want.columns) == rows(want, want.columns)
    assert {d for d, v in store.latest().versions.items() if v != old.versions[d]} == touched
    assert rows(store.read(old.number), ["amt_trans", "id"]) != rows(store.read(), ["amt_trans", "id"])
    assert DL.restate_codes(spark, scratch, codes).count() == 0


@pytest.mark.parametrize("end", [b"\n", b"\r\n", b"\r"])
def test_real_files_load_like_tables(spark, sf0001, scratch, end):
    t = Tables(spark, sf0001)
    day = busiest_days(t)[0]
    root = f"{scratch}/INDEX of files"  # the choice of files must not see the root's name
    records = {r["file_path"]: [] for r in t.delivery_files.filter(F.col("file_path").contains(f"/{day}/")).collect()}
    for table, column in (("clearing_lines", "line"), ("fee_lines", "line"), ("dispute_lines", "raw")):
        for r in getattr(t, table).filter(F.col("file_path").contains(f"/{day}/")).orderBy("line_no").collect():
            value = r[column]
            records[r["file_path"]].append(value.rstrip("\r").encode() if isinstance(value, str) else bytes(value))
    for path, lines in records.items():
        os.makedirs(os.path.dirname(root + path), exist_ok=True)
        with open(root + path, "wb") as file:
            file.write(b"".join(line + end for line in lines))
    tree = DeliveryTree(spark, f"{root}/data/delivery", t.txn_codes, [day])
    t.clearing_lines = t.clearing_lines.withColumn("line", F.rtrim("line", F.lit("\r")))
    for kind, made in (("clearing", C.clearing_records(t, day)), ("dispute", DS.dispute_records(t, day))):
        DL.load_days(tree, kind, f"{scratch}/stores")
        store = DayStore(spark, f"{scratch}/stores/{kind}")
        assert rows(store.read()) == rows(made.accepted)
        assert DayStore(spark, f"{scratch}/stores/{kind}_rejected").read().count() == made.rejected.count()
