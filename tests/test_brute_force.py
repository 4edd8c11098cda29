"""Jobs without a SQL statement, checked against brute-force Python on small built rows.

Cards, ID numbers and phones below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clearwing.operators.clusters import identity_clusters
from clearwing.plans import analytics as A
from clearwing.plans import clearing as C
from clearwing.sources.tables import Tables
from clearwing.streaming import windows as W


def test_velocity_matches_brute_force(spark):
    # Card c1: a burst of 6 records over 9 minutes that crosses a bucket edge, then a lone record.
    # Card c2: 4 records in 10 minutes (below the threshold); c3: 5 records at the same second.
    times = {
        "c1": ["0301095500", "0301095800", "0301100000", "0301100200", "0301100330", "0301100400", "0301120000"],
        "c2": ["0301100000", "0301100100", "0301100200", "0301100959"],
        "c3": ["0302000000"] * 5,
    }
    rows = [(card, t) for card, ts in times.items() for t in ts]
    df = spark.createDataFrame(rows, "primary_acct_num string, transmsn_date_time string")
    got = sorted((r[0], r[1], r[2]) for r in A.velocity_alerts(df).collect())

    def sec(t):
        return dt.datetime.strptime("2000" + t, "%Y%m%d%H%M%S")

    expect = set()
    for card, ts in times.items():
        for t in ts:
            n = sum(1 for u in ts if sec(t) <= sec(u) < sec(t) + dt.timedelta(minutes=10))
            if n >= 5:
                expect.add((card, t, n))
    assert got == sorted(expect)
    assert ("c3", "0302000000", 5) in expect


def _components(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for card, lic, phone in rows:
        nodes = [n for n in [("card", card) if card else None, ("license", lic) if lic else None,
                             ("phone", phone) if len(phone) == 11 else None] if n]
        for n in nodes:
            find(n)
        for n in nodes[1:]:
            parent[find(n)] = find(nodes[0])
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        cards = sorted(v for t, v in members if t == "card")
        label = cards[0] if cards else sorted(v for _, v in members)[0]
        for n in members:
            out[n] = label
    return out


def test_identity_clusters_match_union_find(spark):
    rows = [
        ("c9", "L1", "13800000001"), ("c5", "L1", ""), ("c7", "L2", "13800000001"), ("", "L3", "13800000003"),
        ("", "L4", "123"), ("c1", "", ""), ("c8", "L5", ""), ("c8", "L6", ""), ("", "L6", "13800000009"),
    ]
    df = spark.createDataFrame(rows, "card string, license string, phone string")
    got = {(r["node_type"], r["value"]): r["cluster"] for r in identity_clusters(df).collect()}
    assert got == _components(rows)
    assert got[("card", "c9")] == "c5" and got[("license", "L3")] == "13800000003"


def test_approximations_within_bounds(spark, sf001):
    stored = C.load_clearing_rows(Tables(spark, sf001)).cache()
    exact = {r[0]: r[1] for r in stored.groupBy("card_accptr_id").agg(F.countDistinct("primary_acct_num")).collect()}
    for r in A.approx_cards_per_merchant(stored).collect():
        assert abs(r["approx_cards"] - exact[r["card_accptr_id"]]) <= max(1, 0.1 * exact[r["card_accptr_id"]])
    amounts = {}
    for r in stored.select("mchnt_type", "amt_trans").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in A.amount_quantiles_by_mcc(stored).collect():
        vals = sorted(amounts[r["mchnt_type"]])
        n = len(vals)
        assert r["txn_count"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo = sum(1 for v in vals if v < got)
            hi = sum(1 for v in vals if v <= got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
    stored.unpersist()


def test_late_records_brute_force(spark):
    rows = [("20240305", "a", "0303120000"), ("20240305", "b", "0304120000"), ("20240105", "c", "1230120000"),
            ("20240305", "d", "0230120000"), ("20240305", "e", "0229120000")]
    df = spark.createDataFrame(rows, "day string, id string, transmsn_date_time string")
    got = sorted(tuple(r) for r in A.late_records(df).collect())
    assert got == [("20240105", "c", 6), ("20240305", "a", 2), ("20240305", "e", 5)]


def test_window_totals_match_batch(spark):
    rows = [("m1", "0301000100", Decimal("1.00")), ("m1", "0301000959", Decimal("2.00")),
            ("m1", "0301001000", Decimal("4.00")), ("m2", "0301235959", Decimal("-1.50"))]
    df = spark.createDataFrame(rows, "card_accptr_id string, transmsn_date_time string, amt_trans decimal(15,2)")
    got = sorted((r[0], r[1].strftime("%H:%M"), r[2], r[3]) for r in W.window_totals(df).collect())
    assert got == [("m1", "00:00", 2, Decimal("3.00")), ("m1", "00:10", 1, Decimal("4.00")),
                   ("m2", "23:50", 1, Decimal("-1.50"))]


def test_dispute_model_scores_are_calibrated(spark, sf001):
    from clearwing.plans.model import dispute_propensity, holdout_auc

    scored = dispute_propensity(Tables(spark, sf001)).cache()
    stats = scored.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("disputed").cast("double")).alias("rate"),
                                        F.avg("score").alias("mean_score"), F.min("score").alias("lo"),
                                        F.max("score").alias("hi")).collect()
    by_split = {r["split"]: r for r in stats}
    assert set(by_split) == {"train", "holdout"}
    assert all(0.0 <= r["lo"] <= r["hi"] <= 1.0 for r in stats)
    # The training rate is a little lower, as chargebacks after its end aren't known yet.
    assert 0 <= by_split["train"]["rate"] - by_split["train"]["mean_score"] < 0.03
    assert holdout_auc(scored) > 0.7
    assert scored.count() == C.load_clearing_rows(Tables(spark, sf001)).count()
    scored.unpersist()
