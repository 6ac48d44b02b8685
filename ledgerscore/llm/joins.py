"""A join against a table that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it has at most `rows` rows.

    A larger table is returned as it is, and the optimizer joins it with a shuffle.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
