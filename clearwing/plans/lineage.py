"""Record keys and lineage tags for all three feed families."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwing.functions import layouts as L
from clearwing.operators.decode import clearing_record_id, decode_settlement, dispute_record_id
from clearwing.plans.settlement import settlement_id, term_id
from clearwing.session import enable_legacy_charsets
from clearwing.sources import delivery as D
from clearwing.sources.tables import Tables


def record_keys(t: Tables) -> DataFrame:
    """Ids that key stored rows: clearing and dispute ids from trimmed raw slices, settlement
    ``tftxcode_tfmccode`` untrimmed (with the 8-character terminal id)."""
    enable_legacy_charsets(t.spark)
    width = F.length("line")
    clearing = t.clearing_lines.filter(width.isin(L.CLEARING_SHORT_WIDTH, L.CLEARING_EXTENDED_WIDTH)).select(
        F.lit("clearing").alias("family"), "file_path", "line_no", clearing_record_id(F.col("line")).alias("id"),
        F.lit("").alias("ybs_term_id"))
    octets = F.octet_length("raw")
    disputes = t.dispute_lines.filter(octets.isin(L.DISPUTE_SHORT_WIDTH, L.DISPUTE_EXTENDED_WIDTH)).select(
        F.lit("dispute").alias("family"), "file_path", "line_no", dispute_record_id(F.col("raw")).alias("id"),
        F.lit("").alias("ybs_term_id"))
    sett = decode_settlement(t.settlement_lines).accepted
    settlement = sett.select(F.lit("settlement").alias("family"), "file_path", "line_no",
                             settlement_id(sett).alias("id"), term_id(F.col("tftermid")).alias("ybs_term_id"))
    return clearing.unionByName(disputes).unionByName(settlement)


def lineage_tags(t: Tables) -> DataFrame:
    """``<institution>_<file name>`` for journal lines, ``sett`` for settlement rows."""
    journal = [
        t.clearing_lines.select(F.lit("clearing").alias("family"), "file_path", "line_no"),
        t.dispute_lines.select(F.lit("dispute").alias("family"), "file_path", "line_no"),
    ]
    out = journal[0].unionByName(journal[1]).withColumn("data_source", D.data_source(F.col("file_path")))
    sett = t.settlement_lines.select(F.lit("settlement").alias("family"), "file_path", "line_no",
                                     F.lit("sett").alias("data_source"))
    return out.unionByName(sett)
