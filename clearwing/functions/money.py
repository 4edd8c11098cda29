"""Money fields of the journals: minor units in fixed-width text, typed as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clearwing.functions.text import jtrim

AMOUNT_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(25,2)"


def plain_amount(raw: Column) -> Column:
    """Trimmed text read as a signed number of minor units, / 100; null when it is not a number."""
    number = jtrim(raw).try_cast("decimal(38,6)")
    return (number / F.lit(100)).try_cast(AMOUNT_TYPE)


def digits_amount(raw: Column) -> Column:
    """Every non-digit (sign letters and ``-`` included) dropped, / 100; nothing left gives 0."""
    digits = F.regexp_replace(raw, "[^0-9]", "")
    number = F.when(digits == "", F.lit(0).cast("decimal(38,0)")).otherwise(digits.try_cast("decimal(38,0)"))
    return (number / F.lit(100)).try_cast(AMOUNT_TYPE)


def amount(raw: Column, kind: str) -> Column:
    """Typed amount of a ``plain`` or ``digits`` field."""
    if kind == "plain":
        return plain_amount(raw)
    if kind == "digits":
        return digits_amount(raw)
    raise ValueError(f"not a money kind: {kind}")
