"""Analytics over the stored clearing and dispute rows.

Aggregates group with partial (map-side) aggregation, so the hot merchant that carries a
tenth of all lines reaches the shuffle as one partial row per task. Distinct counts are
planned by Spark as a two-level aggregate that first collapses (key, card) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearwing.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from clearwing.operators.bins import with_bank_code
from clearwing.operators.lookups import bank_directory


def total(col: str) -> F.Column:
    return F.sum(col).cast(TOTAL_TYPE)


def daily_totals(stored: DataFrame) -> DataFrame:
    """Per (day, institution, transaction code): count, signed amount, fees and brand fees."""
    return stored.groupBy("day", "institution", "tran_code").agg(
        F.count(F.lit(1)).alias("txn_count"),
        total("amt_trans").alias("amount_total"),
        total("amt_trans_fee").alias("fee_total"),
        total("alfee").alias("alfee_total"),
    )


def merchant_volume(stored: DataFrame) -> DataFrame:
    """Per (merchant, transmission month-day): count, signed amount and distinct cards."""
    return stored.withColumn("txn_mmdd", F.substring("transmsn_date_time", 1, 4)).groupBy(
        "card_accptr_id", "txn_mmdd"
    ).agg(
        F.count(F.lit(1)).alias("txn_count"),
        total("amt_trans").alias("amount_total"),
        F.countDistinct("primary_acct_num").alias("distinct_cards"),
    )


def top_merchants(stored: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the largest total signed amount; ties by merchant id ascending."""
    per = stored.groupBy("card_accptr_id").agg(total("amt_trans").alias("amount_total"),
                                               F.count(F.lit(1)).alias("txn_count"))
    order = [F.col("amount_total").desc(), F.col("card_accptr_id").asc()]
    top = per.orderBy(*order).limit(k)
    # At most k rows remain, so the rank window runs on a bounded set.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "card_accptr_id", "amount_total", "txn_count")


def issuer_volume(stored: DataFrame, card_bins: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Clearing volume per issuing bank found by BIN lookup, with bank names.

    Rows are first reduced to one row per card, and the sums travel through the BIN match.
    """
    per_card = stored.groupBy(F.col("primary_acct_num").alias("card")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amt_trans").alias("amt"))
    banks = bank_directory(code_labels).select(F.col("code").alias("_bc"), F.col("label").alias("_bn"))
    per_bank = with_bank_code(per_card, card_bins).groupBy("bank_code").agg(
        F.sum("n").cast("bigint").alias("txn_count"),
        F.sum("amt").cast(TOTAL_TYPE).alias("amount_total"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_cards"),
    )
    out = per_bank.join(banks, per_bank["bank_code"] == banks["_bc"], "left")
    return out.select("bank_code", F.coalesce("_bn", F.lit("")).alias("bank_name"), "txn_count", "amount_total",
                      "distinct_cards")


def transmission_date(day: F.Column, mmddhhmmss: F.Column) -> F.Column:
    """Month and day of the transmission time in the delivery day's year, or the year before
    when that would fall after the delivery day; null for an invalid month-day."""
    delivery = F.to_date(day, "yyyyMMdd")
    year = F.substring(day, 1, 4).cast("int")
    mmdd = F.substring(mmddhhmmss, 1, 4)
    valid = mmdd.rlike(r"^\d{4}$")
    same = F.try_to_date(F.concat(year.cast("string"), mmdd), "yyyyMMdd")
    prev = F.try_to_date(F.concat((year - 1).cast("string"), mmdd), "yyyyMMdd")
    return F.when(valid, F.when(same > delivery, prev).otherwise(same))


def late_records(stored: DataFrame) -> DataFrame:
    """Stored records delivered two or more days after their transmission date."""
    tx = transmission_date(F.col("day"), F.col("transmsn_date_time"))
    lag = F.datediff(F.to_date("day", "yyyyMMdd"), tx)
    return stored.select("day", "id", lag.cast("int").alias("lag_days")).filter(F.col("lag_days") >= 2)


def approx_cards_per_merchant(stored: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct cards per merchant (relative standard error ``rsd``)."""
    return stored.groupBy("card_accptr_id").agg(
        F.approx_count_distinct("primary_acct_num", rsd).cast("bigint").alias("approx_cards"))


def amount_quantiles_by_mcc(stored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of signed amounts per merchant category code."""
    q = F.percentile_approx("amt_trans", [0.5, 0.95], accuracy)
    return stored.groupBy("mchnt_type").agg(F.count(F.lit(1)).alias("txn_count"), q.alias("q")).select(
        "mchnt_type", "txn_count", F.col("q")[0].cast(AMOUNT_TYPE).alias("p50"),
        F.col("q")[1].cast(AMOUNT_TYPE).alias("p95"))


VELOCITY_SPAN_SECONDS = 600
VELOCITY_MIN_RECORDS = 5


def velocity_alerts(stored: DataFrame, span_seconds: int = VELOCITY_SPAN_SECONDS,
                    min_records: int = VELOCITY_MIN_RECORDS) -> DataFrame:
    """Cards with ``min_records`` or more records in ``[t, t + span)`` for a record time ``t``.

    Times are cut into span-long buckets; each record also joins the bucket before its own
    as look-ahead data, so a window partition is one (card, bucket) pair. A card that
    carries a third of all rows is thereby split by time and never lands in one task.
    """
    ts = F.unix_timestamp(F.try_to_timestamp(F.concat(F.lit("2000"), F.col("transmsn_date_time")), F.lit("yyyyMMddHHmmss")))
    rows = stored.select(F.col("primary_acct_num").alias("card"), F.col("transmsn_date_time").alias("t_text"),
                         ts.alias("t")).filter(F.col("t").isNotNull() & F.col("t_text").rlike(r"^\d{10}$"))
    bucket = F.floor(F.col("t") / span_seconds)
    own = rows.withColumn("bucket", bucket).withColumn("anchor", F.lit(True))
    ahead = rows.withColumn("bucket", bucket - 1).withColumn("anchor", F.lit(False))
    both = own.unionByName(ahead)
    w = Window.partitionBy("card", "bucket").orderBy("t").rangeBetween(0, span_seconds - 1)
    counted = both.withColumn("n", F.count(F.lit(1)).over(w)).filter(F.col("anchor"))
    return counted.filter(F.col("n") >= min_records).select(
        F.col("card").alias("primary_acct_num"), F.col("t_text").alias("window_start"),
        F.col("n").cast("bigint").alias("txn_count")).distinct()


# A dispute repeats these fields of the clearing record that it is about.
DISPUTE_KEYS = ["acq_inst_id_code", "sys_trace_audit_num", "transmsn_date_time", "primary_acct_num"]


def disputed_records(disputes: DataFrame, clearing: DataFrame, keep: list[str], carry: list[str]) -> DataFrame:
    """The columns ``keep`` of each dispute, and ``record``: the clearing record it disputes, or null.

    A dispute is about a record with the same acquirer, trace, time and card on a day not after its own; the
    latest day, then the greatest id, wins. ``record`` has ``day``, ``id`` and the columns ``carry``. ``keep`` must
    tell disputes apart and hold their ``day``.
    """
    asked = disputes.select(*keep, *[F.col(k).alias(f"d_{k}") for k in DISPUTE_KEYS])
    known = clearing.select(*[F.col(k).alias(f"c_{k}") for k in DISPUTE_KEYS], F.struct("day", "id", *carry).alias("record"))
    same = [asked[f"d_{k}"] == known[f"c_{k}"] for k in DISPUTE_KEYS] + [known["record"]["day"] <= asked["day"]]
    return asked.join(known, same, "left").groupBy(*keep).agg(F.max("record").alias("record"))


def match_disputes(disputes: DataFrame, clearing: DataFrame) -> DataFrame:
    """Each stored dispute with the clearing record it disputes, and its share of that record's amount."""
    found = disputed_records(disputes, clearing, ["day", "id", "amt_trans"], ["amt_trans"])
    amount = F.abs("record.amt_trans")
    return found.select(
        "day", "id", F.col("record").isNotNull().alias("matched"), F.col("record.day").alias("clearing_day"),
        F.col("record.id").alias("clearing_id"), F.when(amount != 0, (F.col("amt_trans") / amount).cast("double")).alias("amount_ratio"))


def dispute_rates(disputes: DataFrame, clearing: DataFrame) -> DataFrame:
    """Per clearing merchant: stored rows, rows disputed at least once, and their share."""
    found = disputed_records(disputes, clearing, ["day", "id"], ["card_accptr_id"]).filter("record is not null")
    disputed = found.select("record").distinct().groupBy(F.col("record.card_accptr_id").alias("card_accptr_id")).agg(
        F.count("*").alias("disputed"))
    return clearing.groupBy("card_accptr_id").agg(F.count("*").alias("txn_count")).join(disputed, "card_accptr_id", "left").select(
        "card_accptr_id", "txn_count", F.coalesce("disputed", F.lit(0)).cast("bigint").alias("disputed"),
        (F.coalesce("disputed", F.lit(0)) / F.col("txn_count")).cast("double").alias("rate"))


DAILY_CLEARING_TOTALS_SQL_BODY = """
SELECT day, institution, tran_code, count(*) AS txn_count,
       CAST(sum(amt_trans) AS DECIMAL(25,2)) AS amount_total,
       CAST(sum(amt_trans_fee) AS DECIMAL(25,2)) AS fee_total,
       CAST(sum(alfee) AS DECIMAL(25,2)) AS alfee_total
FROM store GROUP BY day, institution, tran_code
"""

MERCHANT_DAILY_VOLUME_SQL_BODY = """
SELECT card_accptr_id, substring(transmsn_date_time, 1, 4) AS txn_mmdd, count(*) AS txn_count,
       CAST(sum(amt_trans) AS DECIMAL(25,2)) AS amount_total,
       count(DISTINCT primary_acct_num) AS distinct_cards
FROM store GROUP BY 1, 2
"""

TOP_MERCHANTS_SQL_BODY = """
SELECT CAST(row_number() OVER (ORDER BY amount_total DESC, card_accptr_id ASC) AS INTEGER) AS rank,
       card_accptr_id, amount_total, txn_count
FROM (SELECT card_accptr_id, CAST(sum(amt_trans) AS DECIMAL(25,2)) AS amount_total, count(*) AS txn_count
      FROM store GROUP BY card_accptr_id)
QUALIFY rank <= 20
"""

LATE_CLEARING_SQL_BODY = """
SELECT day, id, lag_days FROM (
  SELECT day, id,
         CAST(strptime(day, '%Y%m%d')::DATE - (CASE WHEN same > strptime(day, '%Y%m%d')::DATE THEN prev ELSE same END) AS INTEGER) AS lag_days
  FROM (SELECT day, id,
               TRY_CAST(try_strptime(substring(day, 1, 4) || substring(transmsn_date_time, 1, 4), '%Y%m%d') AS DATE) AS same,
               TRY_CAST(try_strptime(CAST(CAST(substring(day, 1, 4) AS INTEGER) - 1 AS VARCHAR) || substring(transmsn_date_time, 1, 4), '%Y%m%d') AS DATE) AS prev
        FROM store WHERE regexp_matches(substring(transmsn_date_time, 1, 4), '^[0-9]{4}$'))
) WHERE lag_days >= 2
"""

ISSUER_BANK_VOLUME_SQL_BODY = """
, shapes AS (
  SELECT TRY_CAST(start_pos AS INTEGER) AS sp, length(the_card_segment) AS sl, count(*) AS n FROM card_bins GROUP BY 1, 2
),
ranked AS (SELECT sp, sl, row_number() OVER (ORDER BY n DESC, sl DESC, sp ASC) AS pr FROM shapes WHERE sp IS NOT NULL),
cards AS (SELECT DISTINCT primary_acct_num AS card FROM store WHERE primary_acct_num <> ''),
cand AS (
  SELECT c.card, r.pr, b.bank_code
  FROM cards c
  JOIN ranked r ON length(c.card) >= r.sp + r.sl - 1
  JOIN card_bins b ON TRY_CAST(b.start_pos AS INTEGER) = r.sp AND length(b.the_card_segment) = r.sl
                  AND substring(c.card, r.sp, r.sl) = b.the_card_segment
                  AND TRY_CAST(b.card_len AS INTEGER) = length(c.card)
),
best AS (
  SELECT card, min(bank_code) AS bank_code FROM cand
  WHERE (card, pr) IN (SELECT card, min(pr) FROM cand GROUP BY card)
  GROUP BY card
),
banks AS (SELECT code, arg_max(label, line_no) AS label FROM code_labels WHERE list_name = 'bank_directory' GROUP BY code),
per_bank AS (
  SELECT COALESCE(b.bank_code, '') AS bank_code, count(*) AS txn_count,
         CAST(sum(s.amt_trans) AS DECIMAL(25,2)) AS amount_total,
         count(DISTINCT s.primary_acct_num) AS distinct_cards
  FROM store s LEFT JOIN best b ON s.primary_acct_num = b.card
  GROUP BY 1
)
SELECT p.bank_code, COALESCE(k.label, '') AS bank_name, p.txn_count, p.amount_total, p.distinct_cards
FROM per_bank p LEFT JOIN banks k ON p.bank_code = k.code
"""

CARD_VELOCITY_SQL_BODY = """
, timed AS (
  SELECT primary_acct_num, transmsn_date_time,
         try_strptime('2000' || transmsn_date_time, '%Y%m%d%H%M%S') AS ts
  FROM store WHERE regexp_matches(transmsn_date_time, '^[0-9]{10}$')
), counted AS (
  SELECT primary_acct_num, transmsn_date_time,
         count(*) OVER (PARTITION BY primary_acct_num ORDER BY ts
                        RANGE BETWEEN CURRENT ROW AND INTERVAL 599 SECONDS FOLLOWING) AS n
  FROM timed WHERE ts IS NOT NULL
)
SELECT DISTINCT primary_acct_num, transmsn_date_time AS window_start, n AS txn_count FROM counted WHERE n >= 5
"""

