"""Single rules on small built rows. Card numbers and terminal ids are made up for the tests."""

from pyspark.sql import functions as F

from clearwing.plans.analytics import velocity_alerts
from clearwing.plans.settlement import term_id


def test_impossible_times_do_not_stop_velocity_alerts(spark):
    rows = [("c1", "0301100000")] * 5 + [("c1", "0230100000"), ("c1", "9999999999"), ("c1", None)]
    found = velocity_alerts(spark.createDataFrame(rows, "primary_acct_num string, transmsn_date_time string")).collect()
    assert {tuple(r) for r in found} == {("c1", "0301100000", 5)}


def test_missing_terminal_ids_are_empty(spark):
    rows = spark.createDataFrame([("123456789",), ("null",), ("",), (None,), (" ",)], "t string")
    assert [r[0] for r in rows.select(term_id(F.col("t"))).collect()] == ["12345678", "", "", "", " "]
