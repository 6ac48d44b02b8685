"""Connected components of a link table, as a loop of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node with the smallest node it can reach: columns `node`, `component`.

    `links` has two columns of the same orderable type, in any direction; repeated links and
    links of a node to itself change nothing. Every round attaches the neighbours of a node to
    the smallest of them, first for larger neighbours and then for smaller ones, until all nodes
    hang on their smallest one. Rounds grow with the logarithm of a component's width. Each
    round's table is checkpointed, so a lost executor repeats one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct().checkpoint()
    before = None
    while before != (state := stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()):
        before = state
        stars = _attach_smaller(_attach_larger(stars)).checkpoint()
    return stars.select("node", F.col("low").alias("component"))


def _attach_larger(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = both.groupBy("node").agg(F.min("low").alias("root")).select("node", F.least("node", "root").alias("root"))
    moved = stars.select(F.col("low").alias("node"), F.col("node").alias("larger")).join(lowest, "node")
    return moved.select(F.col("larger").alias("node"), F.col("root").alias("low")).distinct()


def _attach_smaller(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    lowest = stars.groupBy("node").agg(F.min("low").alias("root"))
    moved = stars.join(lowest, "node").where(F.col("low") != F.col("root")).select(F.col("low").alias("node"), "root")
    return moved.unionByName(lowest).select("node", F.col("root").alias("low")).distinct()
