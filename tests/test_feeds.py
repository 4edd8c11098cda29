"""Field profiles, unstored records and delivery volumes against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

from clearwing import jobs
from clearwing.operators.decode import decode_clearing
from clearwing.plans import clearing as C
from clearwing.plans.feeds import TEXT_FIELDS
from clearwing.sources import delivery as D
from clearwing.sources.tables import Tables


def test_field_profiles(spark, sf0001):
    values = defaultdict(Counter)
    for row in C.load_clearing_rows(Tables(spark, sf0001)).collect():
        for field in TEXT_FIELDS:
            values[row["institution"], field][row[field]] += 1
    want = []
    for key, counts in values.items():
        total, empty = sum(counts.values()), counts.pop("", 0)
        top = min(counts, key=lambda v: (-counts[v], v), default=None)
        want.append((*key, total, empty, len(counts), min(counts, default=None), max(counts, default=None), top, counts[top] if top else 0))
    assert sorted(map(tuple, jobs.profile_clearing_fields(spark, sf0001).collect()), key=str) == sorted(want, key=str)


def test_unstored_records(spark, sf001):
    t = Tables(spark, sf001)
    stored = {r["id"] for r in C.load_clearing_rows(t).select("id").collect()}
    chosen = {r["file_path"] for r in D.chosen_files(t.delivery_files, "clearing").collect()}
    lines = defaultdict(list)
    for r in decode_clearing(t.clearing_lines, with_id=True).accepted.select("id", "file_path", "amt_trans").collect():
        lines[r["id"]].append(r)
    want = [(i, min(r["file_path"].split("/")[-3] for r in own), len(own), len({r["file_path"] for r in own}), own[0]["amt_trans"],
             "rejected" if any(r["file_path"] in chosen for r in own) else "file_not_chosen") for i, own in lines.items() if i not in stored]
    assert sorted(map(tuple, jobs.find_unstored_clearing(spark, sf001).collect())) == sorted(want)
    assert {w[-1] for w in want} == {"rejected", "file_not_chosen"}


def test_delivery_volumes(spark, sf001):
    t = Tables(spark, sf001)
    records = defaultdict(Counter)
    for r in jobs.count_file_lines(spark, sf001).collect():
        records[r["kind"], r["institution"]][dt.datetime.strptime(r["day"], "%Y%m%d").date()] += r["records"]
    last = max(dt.datetime.strptime(r["file_path"].split("/")[-3], "%Y%m%d").date() for r in t.delivery_files.collect())
    want = []
    for key, own in records.items():
        first, silent = min((d for d, n in own.items() if n), default=None), 0
        for k in range((last - first).days + 1 if first else 0):
            day = first + dt.timedelta(k)
            n, silent = own[day], 0 if own[day] else silent + 1
            usual = median(own[day - dt.timedelta(b)] for b in range(1, 8)) if k >= 7 else None
            status = "new" if usual is None else "missing" if not n and usual else "low" if 2 * n < usual else "high" if n > 2 * usual else "usual"
            want.append((*key, day.strftime("%Y%m%d"), n, usual, silent, status))
    assert sorted(map(tuple, jobs.monitor_deliveries(spark, sf001).collect())) == sorted(want)
    assert {w[-1] for w in want} >= {"new", "missing", "usual"}
