"""Job steps: rejects per memo rule, missing folders and file listings, staged identities with
quarantine, the sorted identity list and the settlement day store."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from clearwing.operators.memo import extract_identities, rejected_per_rule
from clearwing.plans import audit as AU
from clearwing.plans import identities as ID
from clearwing.plans import settlement as S
from clearwing.plans import stores as ST
from clearwing.sinks.keyed_store import read_store
from clearwing.sources.tables import Tables


def test_rejects_per_rule_and_quarantined_staging(spark, sf001, scratch):
    t = Tables(spark, sf001)
    _, rejected = extract_identities(t.settlement_lines)
    per_rule = {r["rule"]: r["rejected"] for r in rejected_per_rule(rejected).collect()}
    assert sum(per_rule.values()) == rejected.count()
    staging, quarantine = os.path.join(scratch, "ids"), os.path.join(scratch, "q")
    ID.stage_identities_job(spark, sf001, staging, quarantine)
    assert read_store(spark, staging).count() == ID.staged_identities(t).count()
    if per_rule:
        assert read_store(spark, quarantine).count() == sum(per_rule.values())


def test_file_listing_and_missing_folders(spark, sf001):
    t = Tables(spark, sf001)
    when = dt.datetime(2024, 3, 29, 8, 0, tzinfo=dt.timezone.utc)
    listing = AU.file_listing(t, when)
    assert {"file_path", "records", "day", "check_time"} <= set(listing.columns)
    assert listing.select("check_time").distinct().collect()[0][0] == "2024-03-29 08:00:00"
    missing = AU.missing_folders(t, "dispute")
    assert missing.count() > 0
    chosen = listing.filter(F.col("kind") == "dispute").select("day", "institution").distinct()
    assert missing.join(chosen, ["day", "institution"]).count() == 0


def test_identity_list_is_sorted_by_name(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    out = os.path.join(scratch, "list")
    ID.write_identity_list(ID.consolidate(t), out)
    lines = [ln for f in sorted(glob.glob(os.path.join(out, "part-*"))) for ln in open(f, encoding="utf-8").read().splitlines()]
    assert len(lines) == ID.consolidate(t).count()
    names = [ln.split("#")[2] for ln in lines]
    assert names == sorted(names, key=lambda s: s.encode("utf-8"))


def test_settlement_day_store(spark, sf0001, scratch):
    store = os.path.join(scratch, "sett")
    days = S.export_settlement_day_store(spark, sf0001, store)
    stored = read_store(spark, store)
    assert sorted(r[0] for r in stored.select("day").distinct().collect()) == days
    assert stored.count() == stored.select("day", "id").distinct().count()
    assert ST.store_day_summary(stored.withColumn("amt_trans", F.lit(0))).count() == len(days)


def test_settlement_rejects_keep_their_text(spark, sf001):
    t = Tables(spark, sf001)
    made = S.export_settlement_records(t)
    text = {(r["file_path"], r["line_no"]): r["line"] for r in t.settlement_lines.collect()}
    rejected = made.rejected.collect()
    assert {"bad_account_date", "bad_number"} <= {r["reason"] for r in rejected}
    assert all(r["line"] == text[r["file_path"], r["line_no"]] for r in rejected)
    assert "line" not in made.accepted.columns
