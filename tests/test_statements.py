"""Statements, net positions, refunds, protected copies and reconciliation against plain Python over stored rows.

Rows of the reconciliation test are made up.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from clearwing import jobs
from clearwing.functions.protect import decrypt_compat
from clearwing.plans import clearing as C
from clearwing.plans import disputes as DS
from clearwing.plans import reconcile as R
from clearwing.plans.settlement import DEFAULT_KEY
from clearwing.sources.tables import Tables

KEYS = ["acq_inst_id_code", "sys_trace_audit_num", "transmsn_date_time", "primary_acct_num"]


@pytest.fixture(scope="module")
def stored(spark, sf001):
    t = Tables(spark, sf001)
    found = C.clearing_records(t).accepted, DS.load_dispute_rows(t), DS.chargeback_rows(t)
    return [[r.asDict() for r in df.collect()] for df in found]


def matched(disputes, clearing):
    """Each dispute with its clearing record, found by looking at all records of the same transaction."""
    known = defaultdict(list)
    for c in clearing:
        known[tuple(c[k] for k in KEYS)].append(c)
    for d in disputes:
        records = [c for c in known[tuple(d[k] for k in KEYS)] if c["day"] <= d["day"]]
        if records:
            yield d, max(records, key=lambda c: (c["day"], c["id"]))


def test_merchant_statements(spark, sf001, stored):
    clearing, disputes, _ = stored
    days = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0), Decimal(0)])
    for c in clearing:
        day = days[c["card_accptr_id"], c["day"]]
        day[0], day[2], day[3] = day[0] + 1, day[2] + c["amt_trans"], day[3] + c["amt_trans_fee"]
    for d, c in matched(disputes, clearing):
        day = days[c["card_accptr_id"], d["day"]]
        day[1], day[4] = day[1] + 1, day[4] + d["amt_trans"]
    balance, want = defaultdict(Decimal), []
    for (merchant, day), (txns, count, amount, fee, disputed) in sorted(days.items()):
        opening, net = balance[merchant], amount - fee - disputed
        balance[merchant] += net
        want.append((merchant, day, txns, count, opening, amount, fee, disputed, net, balance[merchant]))
    assert sorted(map(tuple, jobs.merchant_statement(spark, sf001).collect())) == want
    assert any(row[3] for row in want)


def test_net_positions_add_up_to_nothing(spark, sf001, stored):
    clearing, disputes, _ = stored
    payments = [(c["day"], c["card_institution_code"], c["acq_inst_id_code"], c["amt_trans"]) for c in clearing]
    payments += [(d["day"], c["acq_inst_id_code"], c["card_institution_code"], d["amt_trans"]) for d, c in matched(disputes, clearing)]
    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for day, payer, payee, amount in payments:
        if amount < 0:
            payer, payee, amount = payee, payer, -amount
        sums[day, payer][1] += amount
        sums[day, payee][0] += amount
    found = jobs.member_net_positions(spark, sf001).collect()
    assert sorted(map(tuple, found)) == sorted((*key, received, paid, received - paid) for key, (received, paid) in sums.items())
    totals = defaultdict(Decimal)
    for r in found:
        totals[r["day"]] += r["net"]
    assert set(totals.values()) == {0}


def test_over_refunded_records(spark, sf001, stored):
    clearing, disputes, chargebacks = stored
    refunds = defaultdict(lambda: [0, 0, Decimal(0)])
    cleared = {(c["day"], c["id"]): abs(c["src_amount"]) for c in clearing}
    for feed, rows in enumerate((disputes, chargebacks)):
        for d, c in matched(rows, clearing):
            own = refunds[c["day"], c["id"]]
            own[feed], own[2] = own[feed] + 1, own[2] + d["amt_trans"]
    want = [(*key, cleared[key], a, b, total, total - cleared[key]) for key, (a, b, total) in refunds.items() if total > cleared[key]]
    assert want and sorted(map(tuple, jobs.find_over_refunded(spark, sf001).collect())) == sorted(want)


def test_protected_journals_join_as_before(spark, sf001, stored):
    clearing, disputes, _ = stored
    found = jobs.protect_stored_journals(spark, sf001)
    assert DEFAULT_KEY not in found._jdf.queryExecution().toString()
    found = found.select("*", decrypt_compat(found["primary_acct_num"], DEFAULT_KEY).alias("clear")).collect()
    plain = {("clearing", c["day"], c["id"]): c for c in clearing} | {("dispute", d["day"], d["id"]): d for d in disputes}
    sealed = {}
    for r in found:
        assert r["primary_acct_num"] in r["id"].split("_")
        sealed[r["family"], r["day"], r["id"].replace(r["primary_acct_num"], r["clear"])] = r
    assert len(found) == len(plain) and set(sealed) == set(plain)
    for key, row in plain.items():
        own = sealed[key]
        assert own["clear"] == row["primary_acct_num"] and own["masked_card"][:6] == row["primary_acct_num"][:6]
        assert (own["input_cardno"] == own["primary_acct_num"]) == (row["input_cardno"] == row["primary_acct_num"])
        assert (own["output_cardno"] is None) == (key[0] == "clearing")


def test_reconciliation_pairs_each_row_once(spark):
    schema = "card string, trace string, reference string, amount decimal(15,2), fee decimal(15,2), day string, id string"

    def side(*rows):
        return spark.createDataFrame([(c, t, r, Decimal(a), Decimal(f), "20240301", i) for c, t, r, a, f, i in rows], schema)

    clearing = side(("c1", "1", "r1", "5.00", "0.10", "a"), ("c1", "1", "r1", "7.00", "0.10", "b"), ("c2", "2", "r2", "9.00", "0.20", "c"),
                    ("c3", "3", "r3", "1.00", "0.00", "d"), ("c4", "4", "r4", "1.00", "0.00", "e"), ("c5", "5", "r5", "2.00", "0.00", "f"))
    dump = side(("c1", "1", "r1", "7.00", "0.10", "u"), ("c1", "1", "r1", "6.00", "0.10", "v"), ("c1", "1", "r1", "5.50", "0.10", "w"),
                ("c2", "2", "r2", "9.00", "0.30", "x"), ("c3", "3", "", "1.00", "0.00", "y"), ("c4", "4", "other", "1.00", "0.00", "z"),
                ("c5", "5", "r5", "3.00", "0.50", "q"))
    got = {(r["clearing_id"], r["settlement_id"]): (r["status"], r["amount_difference"]) for r in R.reconcile_sides(clearing, dump).collect()}
    assert got == {
        ("b", "u"): ("matched", Decimal("0.00")), ("a", "v"): ("amount_differs", Decimal("1.00")), (None, "w"): ("settlement_only", None),
        ("c", "x"): ("fee_differs", Decimal("0.00")), ("d", "y"): ("matched", Decimal("0.00")), ("e", None): ("clearing_only", None),
        (None, "z"): ("settlement_only", None), ("f", "q"): ("amount_and_fee_differ", Decimal("1.00"))}


def test_reconciliation_of_the_feeds(spark, sf001):
    found = jobs.clearing_settlement_reconcile(spark, sf001).cache()
    counts = {r[0]: r[1] for r in found.groupBy("status").count().collect()}
    assert set(counts) >= {"matched", "amount_differs", "fee_differs", "clearing_only", "settlement_only"}
    assert counts["matched"] > 0.8 * sum(counts.values())
    assert found.filter("clearing_id is not null").count() == C.load_clearing_rows(Tables(spark, sf001)).count()
