"""Reading delivered files directly: line numbers, carriage returns, GBK bytes, delimited files, manifests.

File contents below are made up for the tests.
"""

from __future__ import annotations

import os

from clearwing.sources.text import read_delimited, read_gbk_records, read_manifest_inputs, read_text_lines


def test_line_numbers_across_splits_and_files(spark, scratch):
    a, b = os.path.join(scratch, "IND01ACOMN"), os.path.join(scratch, "IND02ACOMN")
    with open(a, "w", encoding="utf-8") as f:
        f.write("".join(f"line-{i:05d}\n" for i in range(1, 3001)))
    with open(b, "w", encoding="utf-8") as f:
        f.write("x\r\ny\r\nlast-without-end")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_text_lines(spark, [a, b]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r["file_path"]), []).append((r["line_no"], r["line"]))
    first = sorted(by_file["IND01ACOMN"])
    assert first == [(i, f"line-{i:05d}") for i in range(1, 3001)]
    assert sorted(by_file["IND02ACOMN"]) == [(1, "x\r"), (2, "y\r"), (3, "last-without-end")]


def test_gbk_bytes_kept(spark, scratch):
    path = os.path.join(scratch, "IND01AERRN")
    record = "A".ljust(10).encode("gbk") + "测试商户".encode("gbk") + b"  "
    with open(path, "wb") as f:
        f.write(record + b"\n" + record + b"\n")
    rows = read_gbk_records(spark, [path]).collect()
    assert [bytes(r["raw"]) for r in rows] == [record, record]


def test_delimited_and_manifest(spark, scratch):
    dim = os.path.join(scratch, "codes.txt")
    with open(dim, "w", encoding="utf-8") as f:
        f.write("消费衚S22衚0200衚x衚y衚00衚z衚1衚00衚衚\n退货衚S25衚0200衚x衚y衚00衚z衚-1衚20\n")
    rows = read_delimited(spark, [dim], "衚", {"description": 0, "tran_code": 1, "multiplier": 7, "tail": 9}).sort(
        "line_no").collect()
    assert [(r["description"], r["tran_code"], r["multiplier"], r["tail"]) for r in rows] == [
        ("消费", "S22", "1", None), ("退货", "S25", "-1", None)]
    inputs = []
    for name in ("d1", "d2"):
        folder = os.path.join(scratch, name)
        os.makedirs(folder)
        p = os.path.join(folder, "same_name.txt")
        with open(p, "w", encoding="utf-8") as f:
            f.write(f"{name}-a\n{name}-b\n")
        inputs.append(p)
    manifest = os.path.join(scratch, "filelist")
    with open(manifest, "w", encoding="utf-8") as f:
        f.write(f"{inputs[0]}  out1\n{os.path.dirname(inputs[1])}/\tout2\n\n")  # a file and a folder
    got = sorted((r["batch"], r["line"]) for r in read_manifest_inputs(spark, manifest).collect())
    assert got == [("out1", "d1-a"), ("out1", "d1-b"), ("out2", "d2-a"), ("out2", "d2-b")]
