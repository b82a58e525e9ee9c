"""Byte codecs for row keys and cell values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def utf8_bytes(text: Column) -> Column:
    """UTF-8 bytes of a string (null stays null)."""
    return text.cast("binary")


def utf8_text(data: Column) -> Column:
    """Bytes decoded as UTF-8, null when null or not valid UTF-8.

    A non-null result re-encodes to exactly the original bytes.
    """
    return F.try_validate_utf8(data.cast("string"))


def int32_be(value: Column) -> Column:
    """4-byte big-endian two's complement of a 32-bit integer (1 -> 00000001,
    -1 -> FFFFFFFF); null when null."""
    masked = value.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(masked), 8, "0"))


def decimal_int32(text: Column) -> Column:
    """The value of an optional minus sign and decimal digits within signed
    32-bit range, else null."""
    ok = text.rlike(r"^-?[0-9]+\z")
    return F.when(ok, text.try_cast("decimal(38,0)").try_cast("int"))
