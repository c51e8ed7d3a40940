"""Identifier and code clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_left(c: Column, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width`` only when shorter; longer text is left whole."""
    return F.when(F.length(c) < width, F.lpad(c, width, fill)).otherwise(c)


def renewal_id(raw: Column) -> Column:
    """Renewal submission id: zero-padded to 10 characters."""
    return pad_left(raw, 10)


def new_business_id(raw: Column) -> Column:
    """New-business id: padded to 11 characters, then without its first one."""
    return F.substring(pad_left(raw, 11), 2, 1 << 30)


def clean_conviction_code(code: Column) -> Column:
    """A code with a dash suffix keeps the part before the dash, without spaces."""
    return F.when(code.contains("-"),
                  F.regexp_replace(F.substring_index(code, "-", 1), " ", "")).otherwise(code)


def response_rn_raw(file_name: Column) -> Column:
    """Second dot-separated part of a response file name."""
    return F.split_part(file_name, F.lit("."), F.lit(2))
