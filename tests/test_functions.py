"""Hand-worked cases for the column functions: money, masks, cipher, times and Java-style text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from clearwing.functions.money import digits_amount, plain_amount
from clearwing.functions.protect import decrypt_compat, encrypt_compat, mask_account, with_cipher_key
from clearwing.functions.text import java_split, jtrim
from clearwing.functions.times import date_time_to_epoch_ms, date_to_epoch_ms

KEY = "0123456789abcdef"


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_plain_and_digits_amounts(spark):
    assert one_col(spark, ["-00000001234", "D00000001234", "000000012345", "", " 00000000100 "], plain_amount) == [
        Decimal("-12.34"), None, Decimal("123.45"), None, Decimal("1.00")]
    assert one_col(spark, ["D00000001234", "-00000001234", "", "C0000000001x"], digits_amount) == [
        Decimal("12.34"), Decimal("12.34"), Decimal("0.00"), Decimal("0.01")]


def test_mask_account(spark):
    got = one_col(spark, ["", "1", "12", "123", "null", "1234567890", "9900010000000001"], mask_account)
    assert got == ["", "1", "*****", "12*****23", "nu*****ll", "123456*****7890", "990001*****0001"]


def test_cipher_vectors_and_round_trip(spark):
    vals = ["", "测试", "9900010000000001"]
    got = one_col(spark, vals, lambda c: encrypt_compat(c, KEY))
    assert got == [
        "92F3E260A3927B6043F3E17F0DB54132",
        "471288A89A5178B11FDCB7697C087D1F",
        "16DD884814138C590D797244FF1885AAD1A9415F2FBFA0508860CB5D08886FD1",
    ]
    back = one_col(spark, got, lambda c: decrypt_compat(c, KEY))
    assert back == vals


def test_key_is_kept_out_of_plans(spark):
    df = with_cipher_key(spark.createDataFrame([("x",)], "v string"), KEY).select(
        encrypt_compat(F.col("v"), F.col("cipher_key")).alias("c"), encrypt_compat(F.col("v"), KEY).alias("same"))
    assert df.filter("c = same").count() == 1
    df = df.select("c")
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert KEY not in plan
    assert KEY.encode().hex() not in plan.lower()


def test_times_in_zone(spark):
    got = one_col(spark, ["2017-07-14", "2017-07-14 00:00:00.0", "2024-02-30", "", "x"],
                  lambda c: date_to_epoch_ms(c, "Asia/Shanghai"))
    assert got[:2] == [1499961600000, 1499961600000]
    assert got[2:] == [None, None, None]
    got = one_col(spark, ["2024-03-01 13:28:19.5", "2024-03-01 13:28:19", "", "null", "2024-03-01", " 2024-03-01 00:00:00.123 "],
                  lambda c: date_time_to_epoch_ms(c, "UTC"))
    assert got == [1709299699500, 1709299699000, 0, 0, None, 1709251200123]


def test_java_split_and_trim(spark):
    sizes = one_col(spark, ["a^b^^", "^^", ""], lambda c: F.size(java_split(c, "^")))
    assert sizes == [2, 0, 1]
    assert one_col(spark, ["\t a b \r\n", "　x"], jtrim) == ["a b", "　x"]
