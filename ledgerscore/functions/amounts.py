"""Lenient base-unit amount conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_token_units(raw: Column | str, decimals: int = 18) -> Column:
    """Convert a raw base-unit amount to whole tokens with the lenient character-filter rule.

    Only the ASCII digits and dots of the text are kept; if what remains is a decimal number
    (at least one digit, at most one dot) it is divided by 10**decimals, otherwise the result
    is 0.0. Signs, exponents, separators and letters are dropped before reading, so the result
    is never negative and never an error. Every asset uses the same divisor.
    """
    col = F.col(raw) if isinstance(raw, str) else raw
    kept = F.regexp_replace(col.cast("string"), r"[^0-9.]", "")
    readable = kept.rlike(r"^[0-9]*\.?[0-9]*$") & kept.rlike(r"[0-9]")
    value = F.when(readable, kept.try_cast("double") / F.lit(10.0 ** decimals))
    return F.coalesce(value, F.lit(0.0))
