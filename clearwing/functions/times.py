"""Dates and times of the settlement dump, converted to epoch milliseconds in a given zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clearwing.functions.text import jtrim

DATE_PREFIX = r"^(\d{4})-(\d{2})-(\d{2})"
DATE_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,3}))?$"


def _int(col: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(col, pattern, group).try_cast("int")


def date_to_epoch_ms(col: Column, zone: str = "UTC") -> Column:
    """Leading ``yyyy-MM-dd`` of the trimmed text, midnight in ``zone``, as epoch ms.

    Missing, unparsable or impossible dates (such as 30 February) give null.
    """
    text = jtrim(col)
    has = text.rlike(DATE_PREFIX)
    ts = F.try_make_timestamp(
        _int(text, DATE_PREFIX, 1), _int(text, DATE_PREFIX, 2), _int(text, DATE_PREFIX, 3),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"), F.lit(zone),
    )
    return F.when(has, F.unix_millis(ts))


def date_time_to_epoch_ms(col: Column, zone: str = "UTC") -> Column:
    """Trimmed ``yyyy-MM-dd HH:mm:ss`` with an optional 1-3 digit fraction (``.5`` is 500 ms) as epoch ms.

    ``""`` or the text ``null`` (or a null value) give 0; unparsable text gives null.
    """
    text = jtrim(col)
    missing = col.isNull() | (text == "") | (text == "null")
    fraction = F.rpad(F.regexp_extract(text, DATE_TIME, 7), 3, "0").try_cast("int")
    seconds = (_int(text, DATE_TIME, 6) + fraction / F.lit(1000)).cast("decimal(8,6)")
    ts = F.try_make_timestamp(
        _int(text, DATE_TIME, 1), _int(text, DATE_TIME, 2), _int(text, DATE_TIME, 3),
        _int(text, DATE_TIME, 4), _int(text, DATE_TIME, 5), seconds, F.lit(zone),
    )
    return F.when(missing, F.lit(0).cast("bigint")).when(text.rlike(DATE_TIME), F.unix_millis(ts))
