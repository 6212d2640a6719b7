"""Customer keys: a prefix letter followed by a decimal number, such as ``S7``."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def format_key(number: Column, prefix: str = "S") -> Column:
    """``7`` -> ``"S7"``."""
    return F.concat(F.lit(prefix), number.cast("string"))


def parse_key(key: Column, prefix: str = "S") -> Column:
    """``"S7"`` -> ``7``; NULL for anything else (case, spaces, empty number,
    more than 64 bits). ``try_cast`` keeps a bad key from failing a job under
    ANSI mode."""
    digits = F.substring(key, len(prefix) + 1, 1 << 30)
    return F.when(key.rlike("^" + prefix + r"[0-9]+\z"), digits.try_cast("bigint"))
