"""Properties of the loads and stores: nothing lost, reloads idempotent, resumable backfill, stream equals batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clearwing.operators.decode import decode_clearing, decode_dispute
from clearwing.plans import clearing as C
from clearwing.plans import stores as ST
from clearwing.sinks.keyed_store import read_store, upsert_keyed
from clearwing.sources import delivery as D
from clearwing.sources.tables import Tables
from clearwing.streaming import loads as SL


def _rows(df, cols=("day", "id", "amt_trans", "alfee", "tran_code")):
    return sorted(tuple(r) for r in df.select(*[F.col(c).cast("string") for c in cols]).collect())


def test_accepted_plus_rejected_equals_selected(spark, sf001):
    t = Tables(spark, sf001)
    cases = (
        ("clearing", t.clearing_lines, lambda df: decode_clearing(df, require_processing_code=True)),
        ("dispute", t.dispute_lines, decode_dispute),
    )
    for kind, lines, decode in cases:
        selected = lines.join(D.chosen_files(t.delivery_files, kind), "file_path")
        result = decode(selected)
        accepted, rejected = result.accepted.count(), result.rejected.count()
        assert accepted + rejected == selected.count()
        assert rejected > 0
    stored = C.clearing_records(t).accepted
    assert stored.count() == stored.select("day", "id").distinct().count()


def test_reload_changes_nothing_and_other_days_untouched(spark, sf0001, scratch):
    store = os.path.join(scratch, "store")
    t = Tables(spark, sf0001)
    days = ST.delivery_days(t)
    assert len(days) >= 2
    for d in days[:2]:
        upsert_keyed(spark, C.clearing_records(t, d).accepted, store)
    before = _rows(read_store(spark, store))
    other = os.path.join(store, f"month={days[1][:6]}", f"day={days[1]}")
    stamps = {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}
    ST.reload_day(spark, sf0001, store, days[0])
    assert _rows(read_store(spark, store)) == before
    assert {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)} == stamps


def test_stream_load_equals_daily_load(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    # Split the journal into several files so the stream sees several micro-batches.
    src = os.path.join(scratch, "lines")
    t.clearing_lines.repartition(4, "file_path").write.parquet(src)
    stream = spark.readStream.schema(t.clearing_lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
    store = os.path.join(scratch, "store")
    SL.run_stream_load(spark, sf0001, "clearing", store, os.path.join(scratch, "ckpt"), os.path.join(scratch, "q"),
                       source=stream)
    assert _rows(read_store(spark, store)) == _rows(C.load_clearing_rows(t))


def test_small_files_arrive_in_one_batch(spark, scratch):
    spark.range(40).repartition(5).write.parquet(os.path.join(scratch, "lines.parquet"))
    for limit, batches in ((None, [40]), (2, [16, 16, 8])):
        sizes = []
        stream = SL.table_stream(spark, scratch, "lines", limit)
        stream.writeStream.foreachBatch(lambda rows, _: sizes.append(rows.count())).trigger(availableNow=True).option(
            "checkpointLocation", os.path.join(scratch, f"progress-{limit}")).start().awaitTermination()
        assert sizes == batches


def test_upsert_computes_the_batch_once(spark, scratch):
    for batch in (1, 2):
        seen = spark.sparkContext.accumulator(0)

        def counted(tables, seen=seen):
            for table in tables:
                seen.add(table.num_rows)
                yield table

        rows = spark.range(6).selectExpr("'202403' AS month", "concat('2024030', id % 2) AS day", "string(id div 4) AS id", "'f' AS src_file",
                                         "id AS src_line", f"{batch} AS n")
        assert upsert_keyed(spark, rows.mapInArrow(counted, rows.schema), os.path.join(scratch, "store")) == ["20240300", "20240301"]
        assert seen.value == 6
        got = read_store(spark, os.path.join(scratch, "store")).select("day", "id", "src_line", "n").collect()
        assert sorted(map(tuple, got)) == [("20240300", "0", 2, batch), ("20240300", "1", 4, batch), ("20240301", "0", 3, batch), ("20240301", "1", 5, batch)]


def test_window_stream_equals_batch_windows(spark, sf0001, scratch):
    from clearwing.streaming import windows as W

    t = Tables(spark, sf0001)
    src = os.path.join(scratch, "lines")
    t.clearing_lines.repartition(3, "file_path").write.parquet(src)
    stream = spark.readStream.schema(t.clearing_lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
    state = os.path.join(scratch, "windows")
    W.run_merchant_windows(spark, sf0001, state, source=stream)
    got = sorted(tuple(r) for r in W.final_totals(spark, state).collect())
    expected = sorted(tuple(r) for r in W.window_totals(C.load_clearing_rows(t)).select(
        "card_accptr_id", "window_start", "txn_count", "amount_total").collect())
    assert got == expected
