"""Protecting sensitive columns: masking and deterministic encryption, both as native expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASK = "*****"
# Initialisation vector of the compatible cipher mode: sixteen ASCII "0" characters.
COMPAT_IV_HEX = "30" * 16


def mask_account(col: Column) -> Column:
    """Keep leading and trailing characters of an account number.

    Length 0 or 1: unchanged. 2: ``*****``. 3 to 9: first 2, ``*****``, last 2.
    10 or more: first 6, ``*****``, last 4.
    """
    n = F.length(col)
    return (
        F.when(n <= 1, col)
        .when(n == 2, F.lit(MASK))
        .when(n <= 9, F.concat(F.substring(col, 1, 2), F.lit(MASK), F.substring(col, -2, 2)))
        .otherwise(F.concat(F.substring(col, 1, 6), F.lit(MASK), F.substring(col, -4, 4)))
    )


def compat_key_bytes(key: str) -> bytes:
    """The key as 16 bytes: UTF-8, zero-padded or cut."""
    raw = key.encode("utf-8")[:16]
    return raw + b"\x00" * (16 - len(raw))


def with_cipher_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the key in a column ``cipher_key``.

    The key travels as data of a one-row table, so plans, explain output, settings and event
    logs show the column's name only.
    """
    row = df.sparkSession.createDataFrame([(bytearray(compat_key_bytes(key)),)], "cipher_key binary")
    return df.crossJoin(F.broadcast(row))


def _key_column(key: str | Column) -> Column:
    return key if isinstance(key, Column) else F.lit(compat_key_bytes(key))


def encrypt_compat(col: Column, key: str | Column) -> Column:
    """AES-128-CBC with PKCS#7 padding over UTF-8 text, as upper-case hex of the ciphertext alone.

    The IV is fixed, so equal inputs give equal outputs: a compatibility mode for stores that
    join on encrypted values, not a general-purpose cipher. Spark prepends the IV to its
    output; those 16 bytes are cut off. A key given as text shows in plans: use the column of
    :func:`with_cipher_key` for real ones.
    """
    iv = F.unhex(F.lit(COMPAT_IV_HEX))
    sealed = F.aes_encrypt(F.encode(col, "UTF-8"), _key_column(key), F.lit("CBC"), F.lit("PKCS"), iv)
    return F.upper(F.hex(F.substring(sealed, 17, 1 << 30)))


def decrypt_compat(col: Column, key: str | Column) -> Column:
    """Inverse of :func:`encrypt_compat`."""
    sealed = F.concat(F.unhex(F.lit(COMPAT_IV_HEX)), F.unhex(col))
    return F.decode(F.aes_decrypt(sealed, _key_column(key), F.lit("CBC"), F.lit("PKCS")), "UTF-8")
