"""Jobs that write: quarantine, bulk export, batch-partitioned partials, reports and the audit log."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from clearwing.plans import audit as AU
from clearwing.plans import identities as ID
from clearwing.plans import prefix as P
from clearwing.sinks.keyed_store import read_store
from clearwing.sources.tables import Tables


def test_stage_rerun_replaces_only_its_batch(spark, sf0001, scratch):
    staging = os.path.join(scratch, "partials")
    P.stage_prefix_counts_job(spark, sf0001, staging)
    key = ["batch", "prefix", "area", "bank", "count"]
    before = sorted(map(tuple, read_store(spark, staging).select(*key).collect()))
    batches = sorted({r[0] for r in before})
    assert batches[0].startswith("/data/delivery/")
    one = batches[0]
    lines = Tables(spark, sf0001).clearing_lines.filter(F.col("file_path") == one)
    from clearwing.sinks.keyed_store import overwrite_partitions

    overwrite_partitions(P.count_prefix_area(lines), staging, ["batch"])
    after = read_store(spark, staging)
    assert sorted(map(tuple, after.select(*key).collect())) == before
    profiles = P.build_prefix_profiles_job(spark, sf0001, staging, os.path.join(scratch, "profiles"))
    assert profiles.count() == profiles.select("cardbin").distinct().count()


def test_reports_keep_segments_whole(spark, sf0001, scratch):
    out = os.path.join(scratch, "reports")
    ID.write_reports(spark, sf0001, out)
    parts = sorted(glob.glob(os.path.join(out, "card_name", "part-*")))
    seen = {}
    for i, f in enumerate(parts):
        for line in open(f, encoding="utf-8").read().splitlines():
            seg = line.split("|")[0].lstrip("[").strip()
            assert seen.setdefault(seg, i) == i
    assert len(glob.glob(os.path.join(out, "card_id", "part-*"))) <= 1
    assert len(parts) <= 10


def test_audit_log_appends(spark, sf0001, scratch):
    log = os.path.join(scratch, "audit_log")
    AU.run_audit(spark, sf0001, log, "clearing")
    rows = AU.run_audit(spark, sf0001, log, "dispute")
    kinds = {r[0] for r in rows.select("kind").distinct().collect()}
    assert kinds == {"clearing", "dispute"}
    assert {"success", "fail"} >= {r[0] for r in rows.select("status").distinct().collect()}
