"""Runnable jobs: each takes a Spark session and the folder holding the delivered tables.

Every job reads the whole tables it names (or data Spark derives from them) and returns a
DataFrame; jobs that maintain a store write it under the session's shared work folder
(``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwing.functions.money import AMOUNT_TYPE
from clearwing.functions.text import jtrim
from clearwing.operators import clusters as CL
from clearwing.operators.bins import describe_card_bins, match_card_bins, rank_bin_shapes
from clearwing.operators.decode import decode_brand_fee as _decode_brand_fee
from clearwing.operators.decode import decode_dispute as _decode_dispute
from clearwing.operators.decode import decode_settlement
from clearwing.operators.dimensions import dedupe_dimension as _dedupe_dimension
from clearwing.operators.identity import (
    card_type_label,
    clean_name,
    clean_phone,
    exclude_cards,
    parse_identity_lines,
    report_cards,
    resolve_pairs,
    south_card_label,
)
from clearwing.operators.memo import extract_identities
from clearwing.operators.reporting import top_k_per_segment
from clearwing.plans import analytics as A
from clearwing.plans import audit as AU
from clearwing.plans import clearing as C
from clearwing.plans import day_loads as DL
from clearwing.plans import disputes as DS
from clearwing.plans import feeds as FE
from clearwing.plans import identities as ID
from clearwing.plans import lineage as LN
from clearwing.plans import prefix as P
from clearwing.plans import protection as PR
from clearwing.plans import settlement as S
from clearwing.plans import statements as SM
from clearwing.plans import stores as ST
from clearwing.session import scratch_path
from clearwing.sinks.day_store import DayStore
from clearwing.sources import delivery as D
from clearwing.sources.tables import Tables
from clearwing.streaming import loads as SL
from clearwing.streaming import windows as SW

# ---------------------------------------------------------------- delivery tree


def select_delivery_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery folder, the clearing and dispute journals to load, and folders with neither layout."""
    return D.select_delivery_files(Tables(spark, base_dir).delivery_files)


def pair_fee_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each chosen clearing journal with the brand-fee files of its folder."""
    return D.pair_fee_files(Tables(spark, base_dir).delivery_files)


def count_file_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record count of each chosen journal file."""
    return AU.count_file_lines(Tables(spark, base_dir))


# ---------------------------------------------------------------- decoding


def decode_clearing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clearing line of both widths decoded into typed columns (rejects are kept apart)."""
    return C.decode_clearing_lines(Tables(spark, base_dir)).accepted


def decode_brand_fee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand-fee lines as (file, id, fee), the later line winning per id within a file."""
    fees = _decode_brand_fee(Tables(spark, base_dir).fee_lines).accepted
    return fees.groupBy("file_path", "id").agg(F.max_by("alfee", "line_no").alias("alfee"))


def decode_dispute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dispute record of both widths decoded from GBK bytes (rejects are kept apart)."""
    return _decode_dispute(Tables(spark, base_dir).dispute_lines).accepted


def route_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undecodable journal lines summarized per family, file, reason and length."""
    t = Tables(spark, base_dir)
    rej = C.decode_clearing_lines(t).rejected.withColumn("family", F.lit("clearing")).unionByName(
        _decode_dispute(t.dispute_lines).rejected.withColumn("family", F.lit("dispute")))
    return rej.groupBy("family", "file_path", "reason", F.col("length").cast("int").alias("length")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no"))


def normalize_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clearing money slices as decimals, with non-numeric plain amounts flagged."""
    return C.normalized_amounts(Tables(spark, base_dir))


def derive_record_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record ids of clearing, dispute and settlement rows."""
    return LN.record_keys(Tables(spark, base_dir))


def tag_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source tag of every journal line and settlement row."""
    return LN.lineage_tags(Tables(spark, base_dir))


# ---------------------------------------------------------------- lookups


def dedupe_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup lists reduced to one row per code, the later line winning."""
    t = Tables(spark, base_dir)
    return _dedupe_dimension(t.code_labels, t.txn_codes)


def join_txn_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded clearing lines with transaction descriptions, codes and signed amounts."""
    return C.txn_code_rows(Tables(spark, base_dir))


def join_brand_fee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded clearing lines with the brand fee of their delivery folder."""
    return C.brand_fee_rows(Tables(spark, base_dir))


def enrich_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement rows with district, bank, merchant, institution and department names."""
    return S.enriched_names(Tables(spark, base_dir))


def rank_bin_shapes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """BIN table shapes with their matching priority."""
    return rank_bin_shapes(Tables(spark, base_dir).card_bins)


def join_card_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    """The BIN row of each distinct clearing card."""
    t = Tables(spark, base_dir)
    cards = t.clearing_lines.filter(F.length("line").isin(299, 500)).select(
        jtrim(F.substring("line", 43, 19)).alias("card"))
    return match_card_bins(cards, t.card_bins)


def describe_card_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    """BIN rows with label lists, bank names and south-card text."""
    t = Tables(spark, base_dir)
    return describe_card_bins(t.card_bins, t.code_labels)


def join_code_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged prefix counts with area and bank labels."""
    t = Tables(spark, base_dir)
    merged = P.merge_partial_counts(P.count_prefix_area(t.clearing_lines))
    return P.labelled_counts(merged, t.code_labels).select("prefix", "area", "bank", "count", "area_label", "bank_label")


def exclude_reported_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consolidated identity lines whose card is not in the card-and-name report."""
    t = Tables(spark, base_dir)
    identities = ID.identity_list(t)
    lines = identities.withColumn("card", F.get(F.split("line", "#"), 1))
    return exclude_cards(lines, report_cards(ID.report_card_name_rows(t, identities))).select("line")


# ---------------------------------------------------------------- settlement columns


def mask_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement card and account numbers masked."""
    return S.masked_accounts(decode_settlement(Tables(spark, base_dir).settlement_lines).accepted)


def encrypt_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensitive settlement text encrypted as upper-case hex (key kept out of plans)."""
    return S.encrypted_columns(decode_settlement(Tables(spark, base_dir).settlement_lines).accepted)


def default_missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement numbers defaulted to 0 and remark fields to "0" when missing."""
    return S.defaulted_values(decode_settlement(Tables(spark, base_dir).settlement_lines).accepted)


def normalize_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement account dates and times as epoch milliseconds (UTC)."""
    return S.normalized_times(decode_settlement(Tables(spark, base_dir).settlement_lines).accepted)


def export_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement rows as stored: typed, defaulted, masked, encrypted and enriched, one per (esday, id)."""
    rows = S.export_settlement_records(Tables(spark, base_dir)).accepted
    return rows.drop("file_path", "line_no", "month", "day")


def settlement_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement totals per account day and department."""
    return S.totals_by_department(Tables(spark, base_dir))


def recode_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report labels of settlement card types and BIN south-card flags."""
    t = Tables(spark, base_dir)
    memos = decode_settlement(t.settlement_lines).accepted.select(
        jtrim("card_type").alias("code")).distinct()
    types = memos.select(F.lit("card_type").alias("source"), "code", card_type_label(F.col("code")).alias("label"))
    south = t.card_bins.select(F.col("south_card").alias("code")).distinct().select(
        F.lit("south_card").alias("source"), "code", south_card_label(F.col("code")).alias("label"))
    return types.unionByName(south)


# ---------------------------------------------------------------- identities


def project_settlement_memo(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six memo-related settlement fields, trimmed."""
    from clearwing.operators.memo import memo_projection
    accepted, _ = memo_projection(Tables(spark, base_dir).settlement_lines)
    return accepted


def extract_memo_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, ID number and phone from settlement memos by merchant rule."""
    identities, _ = extract_identities(Tables(spark, base_dir).settlement_lines)
    return identities.select("file_path", "line_no", "rule", "name", "license", "phone")


def clean_identity_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identity names reduced to CJK characters and phones kept only at 11 characters."""
    identities, _ = extract_identities(Tables(spark, base_dir).settlement_lines)
    return identities.select("file_path", "line_no", clean_name(F.col("name")).alias("clean_name"),
                             clean_phone(F.col("phone")).alias("clean_phone"))


def stage_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identities per settlement file (batch)."""
    return ID.staged_identities(Tables(spark, base_dir))


def consolidate_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """One deduplicated, labelled identity list sorted by name."""
    return ID.consolidate(Tables(spark, base_dir))


def resolve_card_id_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identities whose card maps to one ID tuple and whose ID maps to one card tuple."""
    ids = parse_identity_lines(ID.identity_list(Tables(spark, base_dir)))
    ids = ids.filter((F.length("card") > 0) & (F.length("license") >= 15))
    return resolve_pairs(ids, ["license", "name", "phone"], ["card", "name", "phone"]).select(
        "card", "license", "name", "phone")


def ambiguous_card_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards with several ID numbers, and ID numbers with several cards."""
    identities, _ = extract_identities(Tables(spark, base_dir).settlement_lines)
    pairs = identities.filter((F.col("card") != "") & (F.col("license") != "")).select("card", "license").distinct()
    cards = pairs.groupBy("card").agg(F.count(F.lit(1)).alias("partners")).filter("partners >= 2").select(
        F.lit("card").alias("side"), F.col("card").alias("value"), "partners")
    ids = pairs.groupBy("license").agg(F.count(F.lit(1)).alias("partners")).filter("partners >= 2").select(
        F.lit("license").alias("side"), F.col("license").alias("value"), "partners")
    return cards.unionByName(ids)


def identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards, ID numbers and phones grouped into connected clusters."""
    identities, _ = extract_identities(Tables(spark, base_dir).settlement_lines)
    return CL.identity_clusters(identities.select("card", "license", "phone"))


def render_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identities matched to BINs rendered as fixed-layout report lines."""
    return ID.card_name_lines(Tables(spark, base_dir)).select("segment", "card", "line")


def top_k_per_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five greatest report lines per BIN segment."""
    lines = ID.card_name_lines(Tables(spark, base_dir)).select("segment", "line")
    return top_k_per_segment(lines).select("segment", F.col("rank").cast("int").alias("rank"), "line")


def report_card_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five card-and-name lines per BIN segment."""
    t = Tables(spark, base_dir)
    return ID.report_card_name_rows(t, ID.identity_list(t))


def report_card_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five one-to-one card and ID lines per BIN segment."""
    return ID.report_card_id_rows(Tables(spark, base_dir))


def report_card_name_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five one-to-one card, name and ID lines per BIN segment."""
    return ID.report_card_name_id_rows(Tables(spark, base_dir))


# ---------------------------------------------------------------- prefix profiles


def stage_prefix_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partial counts per delivered file, prefix, area and bank."""
    return P.count_prefix_area(Tables(spark, base_dir).clearing_lines)


def build_prefix_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One labelled profile per card prefix."""
    t = Tables(spark, base_dir)
    return P.build_profiles(P.count_prefix_area(t.clearing_lines), t.code_labels)


# ---------------------------------------------------------------- loads and stores


def load_clearing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clearing rows as the daily load stores them, over every delivery day."""
    return C.load_clearing_rows(Tables(spark, base_dir))


def load_disputes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dispute rows as the daily load stores them, over every delivery day."""
    return DS.load_dispute_rows(Tables(spark, base_dir))


def sink_keyed_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every day, reload the first day as a newer batch, and report rows per day."""
    t = Tables(spark, base_dir)
    store = scratch_path(spark, "clearing-store")
    ST.overwrite_partitions(C.clearing_records(t).accepted, store)
    days = ST.delivery_days(t)
    if days:
        ST.reload_day(spark, base_dir, store, days[0])
    return spark.read.parquet(store).groupBy(F.col("day").cast("string").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"))


def resume_clearing_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every delivery day that the store doesn't hold yet, a week at a time, then summarize the store per day."""
    stores = scratch_path(spark, "clearing-backfill")
    DL.backfill(Tables(spark, base_dir), "clearing", stores)
    return ST.store_day_summary(DayStore(spark, f"{stores}/clearing").read())


def audit_clearing_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily clearing completeness: source records against stored rows."""
    return AU.audit_delivery(Tables(spark, base_dir), "clearing")


def audit_dispute_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily dispute completeness: source records against stored rows."""
    return AU.audit_delivery(Tables(spark, base_dir), "dispute")


def reconcile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (kind, day): source records against stored rows."""
    return AU.reconcile(Tables(spark, base_dir))


# ---------------------------------------------------------------- analytics


def daily_clearing_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals per institution and transaction code."""
    return A.daily_totals(C.load_clearing_rows(Tables(spark, base_dir)))


def merchant_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant and transmission month-day: count, amount and distinct cards."""
    return A.merchant_volume(C.load_clearing_rows(Tables(spark, base_dir)))


def top_merchants_by_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty merchants with the largest signed amount."""
    return A.top_merchants(C.load_clearing_rows(Tables(spark, base_dir)))


def issuer_bank_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clearing volume per issuing bank found by BIN lookup."""
    t = Tables(spark, base_dir)
    return A.issuer_volume(C.load_clearing_rows(t), t.card_bins, t.code_labels)


def unmatched_brand_fees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand-fee records matching no chosen clearing line of their folder."""
    return C.unmatched_fees(Tables(spark, base_dir))


def match_disputes_to_clearing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored dispute linked to the clearing record it disputes."""
    t = Tables(spark, base_dir)
    return A.match_disputes(DS.load_dispute_rows(t), C.load_clearing_rows(t))


def dispute_rate_by_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant, the share of stored clearing rows later disputed."""
    t = Tables(spark, base_dir)
    return A.dispute_rates(DS.load_dispute_rows(t), C.load_clearing_rows(t))


def duplicate_clearing_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clearing ids delivered more than once."""
    return C.duplicate_ids(Tables(spark, base_dir))


def late_clearing_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored clearing records delivered two or more days after transmission."""
    return A.late_records(C.load_clearing_rows(Tables(spark, base_dir)))


def approx_distinct_cards_per_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct cards per merchant."""
    return A.approx_cards_per_merchant(C.load_clearing_rows(Tables(spark, base_dir)))


def approx_amount_quantiles_by_mcc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of amounts per merchant category."""
    return A.amount_quantiles_by_mcc(C.load_clearing_rows(Tables(spark, base_dir)))


def card_velocity_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards with five or more records within ten minutes."""
    return A.velocity_alerts(C.load_clearing_rows(Tables(spark, base_dir)))


def dispute_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dispute likelihood of every stored clearing row, learned on earlier days and scored on later ones."""
    from clearwing.plans.model import dispute_propensity

    return dispute_propensity(Tables(spark, base_dir))


def clearing_settlement_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement lines assigned to the clearing records of the same transactions, with what differs."""
    from clearwing.plans.reconcile import clearing_settlement_reconcile as reconcile

    return reconcile(Tables(spark, base_dir))


def profile_clearing_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each institution fills the text fields of its stored clearing records."""
    return FE.field_profiles(C.load_clearing_rows(Tables(spark, base_dir)))


def find_unstored_clearing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clearing records that were delivered in some file but never stored."""
    t = Tables(spark, base_dir)
    return FE.unstored_records(t, C.load_clearing_rows(t))


def monitor_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each institution's daily journal volume against its own recent days."""
    return FE.delivery_volumes(Tables(spark, base_dir))


def merchant_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily statement of each merchant, with the balance carried from day to day."""
    t = Tables(spark, base_dir)
    return SM.merchant_statements(C.load_clearing_rows(t), DS.load_dispute_rows(t))


def member_net_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each institution received and paid per delivery day."""
    t = Tables(spark, base_dir)
    return SM.net_positions(C.load_clearing_rows(t), DS.load_dispute_rows(t))


def find_over_refunded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clearing records for which disputes and chargebacks together returned more than was cleared."""
    t = Tables(spark, base_dir)
    return SM.over_refunded(C.clearing_records(t).accepted, DS.load_dispute_rows(t), DS.chargeback_rows(t))


def protect_stored_journals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both journals copied with all card numbers encrypted: ids and cards of the copy, and masked cards."""
    t, stores = Tables(spark, base_dir), scratch_path(spark, "protected-journals")
    parts = []
    for family, rows in (("clearing", C.clearing_records(t).accepted), ("dispute", DS.dispute_records(t).accepted)):
        copy = DayStore(spark, f"{stores}/{family}")
        PR.store_protected(rows, copy, S.DEFAULT_KEY)
        parts.append(copy.read().withColumn("family", F.lit(family)))
    clearing, disputes = parts
    columns = ["family", "day", "id", "primary_acct_num", "input_cardno", "output_cardno", "masked_card"]
    return clearing.withColumn("output_cardno", F.lit(None).cast("string")).select(columns).unionByName(disputes.select(columns))


# ---------------------------------------------------------------- streaming


def stream_clearing_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clearing lines loaded as a stream into the day-keyed store."""
    root = scratch_path(spark, "clearing-stream")
    store = os.path.join(root, "store")
    SL.run_stream_load(spark, base_dir, "clearing", store, os.path.join(root, "checkpoint"),
                       os.path.join(root, "quarantine"))
    return spark.read.parquet(store).select(F.col("day").cast("string").alias("day"), "id",
                                            F.col("amt_trans").cast(AMOUNT_TYPE), "alfee", "tran_code")


def stream_dispute_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dispute records loaded as a stream into the day-keyed store."""
    root = scratch_path(spark, "dispute-stream")
    store = os.path.join(root, "store")
    SL.run_stream_load(spark, base_dir, "dispute", store, os.path.join(root, "checkpoint"),
                       os.path.join(root, "quarantine"))
    return spark.read.parquet(store).select(F.col("day").cast("string").alias("day"), "id", "amt_trans", "error_cause")


def stream_merchant_window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant, ten-minute window totals over the streamed clearing journal."""
    root = scratch_path(spark, "merchant-windows")
    SW.run_merchant_windows(spark, base_dir, root)
    return SW.final_totals(spark, root)


# DuckDB statement of the label recoding, over ``settlement_lines`` and ``card_bins``.
RECODE_LABELS_SQL = r"""
SELECT DISTINCT 'card_type' AS source, code,
       CASE code WHEN 'credit' THEN '信用卡' WHEN 'debit' THEN '借记卡' ELSE 'None' END AS label
FROM (SELECT regexp_replace(string_split(line, '衚')[46], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS code
      FROM settlement_lines WHERE len(string_split(line, '衚')) >= 109)
UNION ALL
SELECT DISTINCT 'south_card', south_card, CASE WHEN south_card = '1' THEN '是' ELSE '否' END FROM card_bins
"""

