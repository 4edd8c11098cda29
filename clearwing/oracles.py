"""Independent DuckDB statements of what some jobs return, used to test the Spark plans.

Each statement reads the delivered tables as views under their own names. They restate
the rules directly in SQL and share no code with the Spark decoders.
"""

from __future__ import annotations

from pathlib import Path

from clearwing.jobs import RECODE_LABELS_SQL
from clearwing.operators.bins import RANK_BIN_SHAPES_SQL
from clearwing.operators.dimensions import DEDUPE_DIMENSION_SQL
from clearwing.plans.audit import COUNT_FILE_LINES_SQL
from clearwing.plans.clearing import DECODE_BRAND_FEE_SQL, DUPLICATE_CLEARING_IDS_SQL, UNMATCHED_BRAND_FEES_SQL
from clearwing.plans.prefix import BUILD_PREFIX_PROFILES_SQL, JOIN_CODE_LABELS_SQL, STAGE_PREFIX_COUNTS_SQL
from clearwing.plans.settlement import ENRICH_SETTLEMENT_SQL, MASK_ACCOUNTS_SQL
from clearwing.sources.delivery import PAIR_FEE_FILES_SQL, SELECT_DELIVERY_FILES_SQL
from clearwing.plans.analytics import (
    CARD_VELOCITY_SQL_BODY,
    DAILY_CLEARING_TOTALS_SQL_BODY,
    ISSUER_BANK_VOLUME_SQL_BODY,
    LATE_CLEARING_SQL_BODY,
    MERCHANT_DAILY_VOLUME_SQL_BODY,
    TOP_MERCHANTS_SQL_BODY,
)

_PLANS = Path(__file__).parent / "plans"


def _sql(name: str) -> str:
    return (_PLANS / f"{name}.sql").read_text(encoding="utf-8")


def clearing_store_sql() -> str:
    """Rows the clearing load stores, over every delivery day."""
    return _sql("load_clearing")


def _over_store(body: str) -> str:
    return f"WITH store AS (\n{clearing_store_sql()}\n)\n{body}"


def _with_store(ctes_and_body: str) -> str:
    return f"WITH store AS (\n{clearing_store_sql()}\n)\n{ctes_and_body}"


def _dispute_match_sql() -> str:
    return _sql("match_disputes_to_clearing").replace("__STORE__", clearing_store_sql())


def _dispute_rate_sql() -> str:
    """Per clearing merchant: stored rows, rows matched by a dispute, and their share."""
    return f"""WITH st AS (
{clearing_store_sql()}
), mt AS (
{_dispute_match_sql()}
), hit AS (SELECT DISTINCT clearing_day AS day, clearing_id AS id FROM mt WHERE matched)
SELECT s.card_accptr_id, count(*) AS txn_count, count(h.id) AS disputed,
       CAST(count(h.id) AS DOUBLE) / count(*) AS rate
FROM st s LEFT JOIN hit h ON s.day = h.day AND s.id = h.id
GROUP BY s.card_accptr_id
"""


def _memo_sql(select: str) -> str:
    return f"WITH ids AS (\n{_sql('memo_identities')}\n)\n{select}"


def _consolidated_sql() -> str:
    return oracle_statements_base()["consolidate_identities"]


def _render_sql(source: str, show_phone: bool) -> str:
    """BIN-matched report lines for rows (card, clean_name, license, phone) of ``source``."""
    phone = "CASE WHEN length(p.phone) = 11 THEN p.phone ELSE '' END" if show_phone else "''"
    return f"""WITH parsed AS (
{source}
), shapes AS (
  SELECT TRY_CAST(start_pos AS INTEGER) AS sp, length(the_card_segment) AS sl, count(*) AS n FROM card_bins GROUP BY 1, 2
), ranked AS (
  SELECT sp, sl, row_number() OVER (ORDER BY n DESC, sl DESC, sp ASC) AS pr FROM shapes WHERE sp IS NOT NULL
), cards AS (SELECT DISTINCT card FROM parsed), cand AS (
  SELECT c.card, r.pr, b.the_card_segment AS segment, b.bank_code, b.card_type, b.card_len, b.start_pos
  FROM cards c JOIN ranked r ON length(c.card) >= r.sp + r.sl - 1
  JOIN card_bins b ON TRY_CAST(b.start_pos AS INTEGER) = r.sp AND length(b.the_card_segment) = r.sl
                  AND substring(c.card, r.sp, r.sl) = b.the_card_segment
                  AND TRY_CAST(b.card_len AS INTEGER) = length(c.card)
), best AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY card ORDER BY pr, segment, bank_code, card_type, card_len, start_pos) = 1
)
SELECT b.segment, p.card, p.clean_name,
       '[' || rpad(b.segment, CAST(greatest(12, length(b.segment)) AS INTEGER), ' ')
       || '|' || rpad(b.bank_code, CAST(greatest(8, length(b.bank_code)) AS INTEGER), ' ')
       || '|' || rpad(b.card_type, CAST(greatest(10, length(b.card_type)) AS INTEGER), ' ')
       || '|' || rpad(b.card_len, CAST(greatest(12, length(b.card_len)) AS INTEGER), ' ')
       || ']:' || rpad(p.card, CAST(greatest(20, length(p.card)) AS INTEGER), ' ') || '#' || p.clean_name
       || repeat(' ', greatest(20 - 2 * length(p.clean_name), 0)) || '#'
       || rpad({phone}, CAST(greatest(15, length({phone})) AS INTEGER), ' ')
       || '#' || rpad(p.license, CAST(greatest(20, length(p.license)) AS INTEGER), ' ')
       || '#' || rpad(b.bank_code, CAST(greatest(8, length(b.bank_code)) AS INTEGER), ' ')
       || '#' || rpad(b.card_type, CAST(greatest(10, length(b.card_type)) AS INTEGER), ' ') AS line
FROM parsed p JOIN best b ON p.card = b.card
"""


def _id_report_sql(cons: str, exclusion_top: str, card_values: str, id_values: str, show_phone: bool,
                   min_name: int) -> str:
    """A one-to-one report: exclusion, card pass, ID pass, BIN match, distinct lines, top five."""
    jt = "regexp_replace({}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    source = f"""  WITH cons AS (
{cons}
  ), reported AS (
    SELECT DISTINCT {jt.format("split_part(substring(line, position(':' IN line) + 1), '#', 1)")} AS card
    FROM ({exclusion_top}) WHERE position(':' IN line) > 0
  ), ids AS (
    SELECT p[2] AS card, p[4] AS license, p[3] AS name, p[5] AS phone
    FROM (SELECT CASE WHEN rtrim(line, '#') = '' AND line <> '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(line, '#'), '#') END AS p FROM cons)
    WHERE len(p) = 7 AND length(p[2]) > 0 AND length(p[4]) >= 15 AND p[2] NOT IN (SELECT card FROM reported)
  ), by_card AS (
    SELECT * FROM ids WHERE card IN (SELECT card FROM ids GROUP BY card HAVING count(DISTINCT ({card_values})) = 1)
  ), pairs AS (
    SELECT * FROM by_card WHERE license IN (
      SELECT license FROM by_card GROUP BY license HAVING count(DISTINCT ({id_values})) = 1)
  )
  SELECT card, regexp_replace({jt.format('name')}, '[^一-龥]', '', 'g') AS clean_name, license, phone FROM pairs"""
    lines = f"SELECT DISTINCT segment, line FROM ({_render_sql(source, show_phone)}) WHERE length(clean_name) >= {min_name}"
    return f"""SELECT segment, line, rank FROM (
  SELECT segment, line, CAST(row_number() OVER (PARTITION BY segment ORDER BY line DESC) AS INTEGER) AS rank
  FROM ({lines}) QUALIFY rank <= 5)"""


def _card_name_lines_sql() -> str:
    """Consolidated lines matched to BINs and rendered, before the per-segment top five."""
    jt = "regexp_replace({}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return f"""WITH cons AS (
{_consolidated_sql()}
), parsed AS (
  SELECT p[2] AS card, regexp_replace({jt.format('p[3]')}, '[^一-龥]', '', 'g') AS clean_name,
         p[4] AS license, p[5] AS phone
  FROM (SELECT CASE WHEN rtrim(line, '#') = '' AND line <> '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, '#'), '#') END AS p FROM cons)
  WHERE len(p) = 7 AND length({jt.format('p[2]')}) > 0
), shapes AS (
  SELECT TRY_CAST(start_pos AS INTEGER) AS sp, length(the_card_segment) AS sl, count(*) AS n FROM card_bins GROUP BY 1, 2
), ranked AS (
  SELECT sp, sl, row_number() OVER (ORDER BY n DESC, sl DESC, sp ASC) AS pr FROM shapes WHERE sp IS NOT NULL
), cards AS (SELECT DISTINCT card FROM parsed), cand AS (
  SELECT c.card, r.pr, b.the_card_segment AS segment, b.bank_code, b.card_type, b.card_len, b.start_pos
  FROM cards c JOIN ranked r ON length(c.card) >= r.sp + r.sl - 1
  JOIN card_bins b ON TRY_CAST(b.start_pos AS INTEGER) = r.sp AND length(b.the_card_segment) = r.sl
                  AND substring(c.card, r.sp, r.sl) = b.the_card_segment
                  AND TRY_CAST(b.card_len AS INTEGER) = length(c.card)
), best AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY card ORDER BY pr, segment, bank_code, card_type, card_len, start_pos) = 1
)
SELECT b.segment, p.card, p.clean_name,
       '[' || rpad(b.segment, CAST(greatest(12, length(b.segment)) AS INTEGER), ' ') || '|' || rpad(b.bank_code, CAST(greatest(8, length(b.bank_code)) AS INTEGER), ' ')
       || '|' || rpad(b.card_type, CAST(greatest(10, length(b.card_type)) AS INTEGER), ' ') || '|' || rpad(b.card_len, CAST(greatest(12, length(b.card_len)) AS INTEGER), ' ')
       || ']:' || rpad(p.card, CAST(greatest(20, length(p.card)) AS INTEGER), ' ') || '#' || p.clean_name
       || repeat(' ', greatest(20 - 2 * length(p.clean_name), 0)) || '#'
       || rpad(CASE WHEN length(p.phone) = 11 THEN p.phone ELSE '' END, CAST(greatest(15, length(CASE WHEN length(p.phone) = 11 THEN p.phone ELSE '' END)) AS INTEGER), ' ')
       || '#' || rpad(p.license, CAST(greatest(20, length(p.license)) AS INTEGER), ' ') || '#' || rpad(b.bank_code, CAST(greatest(8, length(b.bank_code)) AS INTEGER), ' ')
       || '#' || rpad(b.card_type, CAST(greatest(10, length(b.card_type)) AS INTEGER), ' ') AS line
FROM parsed p JOIN best b ON p.card = b.card
WHERE length(p.clean_name) >= 2
"""


def oracle_statements() -> dict[str, str]:
    statements = oracle_statements_base()
    lines = _card_name_lines_sql()
    statements["render_report_lines"] = f"SELECT segment, card, line FROM ({lines})"
    top = f"""SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY line DESC) AS INTEGER) AS rank, line
              FROM ({lines}) QUALIFY rank <= 5"""
    statements["top_k_per_bin"] = top
    statements["report_card_name"] = f"SELECT segment, line, rank FROM ({top})"
    cons = _consolidated_sql()
    statements["resolve_card_id_pairs"] = f"""WITH cons AS (
{cons}
), ids AS (
  SELECT p[2] AS card, p[4] AS license, p[3] AS name, p[5] AS phone
  FROM (SELECT CASE WHEN rtrim(line, '#') = '' AND line <> '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, '#'), '#') END AS p FROM cons)
  WHERE len(p) = 7 AND length(p[2]) > 0 AND length(p[4]) >= 15
), by_card AS (
  SELECT * FROM ids WHERE card IN (
    SELECT card FROM ids GROUP BY card HAVING count(DISTINCT (license, name, phone)) = 1)
)
SELECT card, license, name, phone FROM by_card WHERE license IN (
  SELECT license FROM by_card GROUP BY license HAVING count(DISTINCT (card, name, phone)) = 1)
"""
    by_id = _id_report_sql(cons, top, "license, name, phone", "card, name, phone", True, 0)
    statements["report_card_id"] = by_id
    statements["report_card_name_id"] = _id_report_sql(cons, by_id, "name, license", "card, name", False, 2)
    statements["exclude_reported_cards"] = f"""WITH cons AS (
{cons}
), reported AS (
  SELECT DISTINCT regexp_replace(split_part(substring(line, position(':' IN line) + 1), '#', 1),
                                 '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS card
  FROM ({top}) WHERE position(':' IN line) > 0
)
SELECT line FROM cons WHERE string_split(line, '#')[2] NOT IN (SELECT card FROM reported)
"""
    return statements


def oracle_statements_base() -> dict[str, str]:
    return {
        "load_clearing": clearing_store_sql(),
        "daily_clearing_totals": _over_store(DAILY_CLEARING_TOTALS_SQL_BODY),
        "merchant_daily_volume": _over_store(MERCHANT_DAILY_VOLUME_SQL_BODY),
        "top_merchants_by_amount": _over_store(TOP_MERCHANTS_SQL_BODY),
        "late_clearing_records": _over_store(LATE_CLEARING_SQL_BODY),
        "issuer_bank_volume": _with_store(ISSUER_BANK_VOLUME_SQL_BODY),
        "card_velocity_alerts": _with_store(CARD_VELOCITY_SQL_BODY),
        "select_delivery_files": SELECT_DELIVERY_FILES_SQL,
        "pair_fee_files": PAIR_FEE_FILES_SQL,
        "count_file_lines": COUNT_FILE_LINES_SQL,
        "stage_prefix_counts": STAGE_PREFIX_COUNTS_SQL,
        "join_code_labels": JOIN_CODE_LABELS_SQL,
        "build_prefix_profiles": BUILD_PREFIX_PROFILES_SQL,
        "rank_bin_shapes": RANK_BIN_SHAPES_SQL,
        "dedupe_dimension": DEDUPE_DIMENSION_SQL,
        "mask_accounts": MASK_ACCOUNTS_SQL,
        "enrich_settlement": ENRICH_SETTLEMENT_SQL,
        "decode_brand_fee": DECODE_BRAND_FEE_SQL,
        "duplicate_clearing_ids": DUPLICATE_CLEARING_IDS_SQL,
        "unmatched_brand_fees": UNMATCHED_BRAND_FEES_SQL,
        "recode_labels": RECODE_LABELS_SQL,
        "decode_clearing": _sql("decode_clearing"),
        "normalize_amounts": _sql("normalize_amounts"),
        "join_txn_code": _sql("join_txn_code"),
        "join_brand_fee": _sql("join_brand_fee"),
        "default_missing_values": _sql("default_missing_values"),
        "route_rejects": _sql("route_rejects"),
        "audit_clearing_delivery": _sql("audit_clearing_delivery"),
        "audit_dispute_delivery": _sql("audit_dispute_delivery"),
        "reconcile_counts": _sql("reconcile_counts"),
        "match_disputes_to_clearing": _dispute_match_sql(),
        "dispute_rate_by_merchant": _dispute_rate_sql(),
        "project_settlement_memo": _sql("project_settlement_memo"),
        "normalize_times": _sql("normalize_times"),
        "join_card_bin": (Path(__file__).parent / "operators" / "join_card_bin.sql").read_text(encoding="utf-8"),
        "describe_card_bin": (Path(__file__).parent / "operators" / "describe_card_bin.sql").read_text(encoding="utf-8"),
        "consolidate_identities": _memo_sql(
            ", d AS (SELECT DISTINCT bank, card, name, license, phone, card_type FROM ids), "
            "banks AS (SELECT code, arg_max(label, line_no) AS label FROM code_labels "
            "WHERE list_name = 'bank_directory' GROUP BY code) "
            "SELECT CASE WHEN d.card <> '' THEN coalesce(b.label, '') ELSE '' END || '#' || d.card || '#' || d.name "
            "|| '#' || d.license || '#' || d.phone || '##' || CASE WHEN d.card = '' THEN '' "
            "WHEN d.card_type = 'credit' THEN '信用卡' WHEN d.card_type = 'debit' THEN '借记卡' ELSE 'None' END AS line, "
            "d.name FROM d LEFT JOIN banks b ON d.bank = b.code"),
        "extract_memo_identity": _memo_sql("SELECT file_path, line_no, rule, name, license, phone FROM ids"),
        "clean_identity_fields": _memo_sql(
            "SELECT file_path, line_no, regexp_replace(name, '[^一-龥]', '', 'g') AS clean_name, "
            "CASE WHEN length(phone) = 11 THEN phone ELSE '' END AS clean_phone FROM ids"),
        "stage_identities": _memo_sql(
            "SELECT file_path AS batch, bank, card, name, license, phone, card_type FROM ids"),
        "ambiguous_card_identities": _memo_sql(
            "SELECT 'card' AS side, card AS value, count(DISTINCT license) AS partners FROM ids "
            "WHERE card <> '' AND license <> '' GROUP BY card HAVING count(DISTINCT license) >= 2 "
            "UNION ALL SELECT 'license', license, count(DISTINCT card) FROM ids "
            "WHERE card <> '' AND license <> '' GROUP BY license HAVING count(DISTINCT card) >= 2"),
    }
