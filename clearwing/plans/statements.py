"""What merchants, institutions and single transactions come to once disputes are counted against clearing.

Disputes are matched to their clearing records first, so their money can be booked where the record's was.
All sums are made per task before they are shuffled, so a hot merchant or institution costs one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearwing.functions.money import TOTAL_TYPE
from clearwing.plans.analytics import disputed_records


def _total(column: str):
    return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL_TYPE)


def merchant_statements(clearing: DataFrame, disputes: DataFrame) -> DataFrame:
    """Per merchant and day: clearing amounts and fees, disputed amounts, and the balance carried from day to day.

    A matched dispute counts for its clearing record's merchant, on the day it was delivered. Days without any row are left out.
    """
    found = disputed_records(disputes, clearing, ["day", "id", "amt_trans"], ["card_accptr_id"]).filter("record is not null")
    booked = clearing.select("card_accptr_id", "day", "amt_trans", "amt_trans_fee", F.lit(None).cast("decimal(15,2)").alias("disputed")).unionByName(
        found.select("record.card_accptr_id", "day", F.lit(None).cast("decimal(15,2)").alias("amt_trans"),
                     F.lit(None).cast("decimal(15,2)").alias("amt_trans_fee"), F.col("amt_trans").alias("disputed")))
    days = booked.groupBy("card_accptr_id", "day").agg(
        F.count("amt_trans").alias("txn_count"), F.count("disputed").alias("dispute_count"), _total("amt_trans").alias("amount_total"),
        _total("amt_trans_fee").alias("fee_total"), _total("disputed").alias("disputed_total"))
    net = (F.col("amount_total") - F.col("fee_total") - F.col("disputed_total")).cast(TOTAL_TYPE)
    # One row for each day is left of a merchant, however many transactions it had.
    until = Window.partitionBy("card_accptr_id").orderBy("day")
    closing = F.sum("net").over(until).cast(TOTAL_TYPE)
    return days.withColumn("net", net).withColumn("closing_balance", closing).select(
        "card_accptr_id", "day", "txn_count", "dispute_count", (F.col("closing_balance") - F.col("net")).cast(TOTAL_TYPE).alias("opening_balance"),
        "amount_total", "fee_total", "disputed_total", "net", "closing_balance")


def net_positions(clearing: DataFrame, disputes: DataFrame) -> DataFrame:
    """Per day and institution, what it received and paid: issuers pay acquirers for transactions, acquirers pay back disputes.

    A negative amount is a payment the other way. The net values of a day add up to 0.
    """
    parties = ["card_institution_code", "acq_inst_id_code"]
    found = disputed_records(disputes, clearing, ["day", "id", "amt_trans"], parties).filter("record is not null")
    payments = clearing.select("day", F.col(parties[0]).alias("payer"), F.col(parties[1]).alias("payee"), "amt_trans").unionByName(
        found.select("day", F.col(f"record.{parties[1]}").alias("payer"), F.col(f"record.{parties[0]}").alias("payee"), "amt_trans"))
    amount, back = F.greatest("amt_trans", F.lit(0)), F.greatest(-F.col("amt_trans"), F.lit(0))
    sides = F.array(F.struct(F.col("payer").alias("institution"), back.alias("received"), amount.alias("paid")),
                    F.struct(F.col("payee").alias("institution"), amount.alias("received"), back.alias("paid")))
    return payments.select("day", F.inline(sides)).groupBy("day", "institution").agg(
        _total("received").alias("received"), _total("paid").alias("paid")).withColumn("net", (F.col("received") - F.col("paid")).cast(TOTAL_TYPE))


def over_refunded(clearing: DataFrame, disputes: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Clearing records for which disputes and chargebacks together returned more than was cleared.

    ``clearing`` has the column ``src_amount``, the amount before the transaction code's factor, which is 0 for unknown codes.
    """
    refunds = disputes.withColumn("feed", F.lit("dispute")).unionByName(chargebacks.withColumn("feed", F.lit("chargeback")))
    found = disputed_records(refunds, clearing, ["feed", "day", "id", "amt_trans"], ["src_amount"]).filter("record is not null")
    sums = found.groupBy("record").agg(F.count_if(F.col("feed") == "dispute").alias("disputes"),
                                       F.count_if(F.col("feed") == "chargeback").alias("chargebacks"), _total("amt_trans").alias("refunded"))
    cleared = F.abs("record.src_amount").cast(TOTAL_TYPE)
    return sums.filter(F.col("refunded") > cleared).select(
        "record.day", "record.id", cleared.alias("cleared"), "disputes", "chargebacks", "refunded",
        (F.col("refunded") - cleared).cast(TOTAL_TYPE).alias("excess"))
