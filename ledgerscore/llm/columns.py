"""Column names out of the way of working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(rows: DataFrame) -> list[Column]:
    """All columns of `rows` under numbered names, which no working column has."""
    return [rows[f"`{c}`"].alias(f"given{i}") for i, c in enumerate(rows.columns)]


def brought_back(rows: DataFrame, replaced: tuple[str, ...] = ()) -> list[Column]:
    """The columns of `rows` by their own names again, without those that new ones replace."""
    return [F.col(f"given{i}").alias(c) for i, c in enumerate(rows.columns) if c.lower() not in replaced]
