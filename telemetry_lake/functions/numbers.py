"""Parsing numbers written by people into control files.

Digits of any script count: the translation table is built from the Unicode database (every
character of category Nd with its digit value), so no table is written out by hand.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digit_table() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp >= 128 and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


NON_ASCII_DIGITS, ASCII_DIGITS = _digit_table()

DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_NUMBER = r"^[+-]?(?i)(nan|inf|infinity)$"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def normalise(raw: Column) -> Column:
    """Trim Unicode white space and map digits of every script to ASCII."""
    trimmed = F.regexp_replace(raw, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.translate(trimmed, NON_ASCII_DIGITS, ASCII_DIGITS)


def parse_decimal(raw: Column) -> Column:
    """A decimal number (sign, fraction, exponent, NaN, Infinity) as double; null when it does not parse."""
    t = normalise(raw)
    special = F.lower(F.regexp_replace(t, r"^[+-]", ""))
    negative = t.startswith("-")
    value_special = (
        F.when(special == "nan", F.lit(float("nan")))
        .when(negative, F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double")).when(t.rlike(SPECIAL_NUMBER), value_special)


def parse_whole(raw: Column) -> Column:
    """A whole number as double (so one column can hold any setting); null when it does not parse."""
    t = normalise(raw)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("decimal(38,0)").cast("double"))


def clamp_setting(value: Column) -> Column:
    """Negative and NaN values become 0; null stays null (it means "did not parse")."""
    return F.when(value.isNull(), value).when(F.isnan(value) | (value < 0), F.lit(0.0)).otherwise(value)
