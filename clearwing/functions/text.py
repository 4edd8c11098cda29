"""Text helpers that reproduce the feeds' Java string conventions with native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set a Java-style trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def jtrim(col: Column | str) -> Column:
    """Trim every character up to U+0020 from both ends (Spark's trim removes only spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def slice_text(col: Column | str, start: int, end: int) -> Column:
    """Zero-based, half-open character slice ``[start, end)``; past the end gives ``""``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, start + 1, end - start)


def slice_bytes(col: Column | str, start: int, end: int) -> Column:
    """Zero-based, half-open byte slice of a binary column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, start + 1, end - start)


def split_regex(sep: str) -> str:
    """A regex matching one literal separator character."""
    return "\\" + sep if sep in "^+.|*?$()[]{}\\" else sep


def java_split(col: Column, separator: str | Column, separator_regex: str | Column | None = None) -> Column:
    """Split on a one-character separator like Java's ``String.split``: trailing empty tokens are dropped.

    Text made only of separators has no tokens; empty text has one empty token. Trailing
    separators are stripped with ``rtrim`` rather than a regex, which keeps the cost linear.
    """
    sep = F.lit(separator) if isinstance(separator, str) else separator
    if separator_regex is None:
        separator_regex = split_regex(separator)
    stripped = F.rtrim(col, sep)
    return F.when((stripped == "") & (col != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, separator_regex)
    )


def token(arr: Column, index: int) -> Column:
    """Zero-based token of an array, or null when absent."""
    return F.get(arr, index)


def cjk_only(col: Column) -> Column:
    """Keep only characters U+4E00 to U+9FA5, in order."""
    return F.regexp_replace(col, "[^一-龥]", "")
