"""Numeric sanitising and clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize(col: Column | str) -> Column:
    """Null, NaN and infinite values become 0; other values pass through unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def clip(col: Column, lo: float, hi: float) -> Column:
    """min(max(col, lo), hi); inputs are expected to be sanitised first."""
    return F.least(F.greatest(col, F.lit(float(lo))), F.lit(float(hi)))
