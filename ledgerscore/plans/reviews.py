"""Reviews of the scores: do they foretell liquidation, and what do split or repeated records do to them?"""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.operators import features as feat_ops
from ledgerscore.operators import normalize, report
from ledgerscore.plans import scoring
from ledgerscore.plans.histories import rule_scores
from ledgerscore.session import ensure_checkpoint_dir


def backtest(tx: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per score band, how many wallets were liquidated from `cutoff` on.

    Rows before the cutoff alone give the scores: the rule score and, with models fitted on these
    wallets, the learned score. Later rows only tell who was liquidated. Wallets without an earlier
    row are left out; every band is listed.
    """
    earlier = F.col("ts") < F.lit(cutoff)
    run = scoring.final_scores(scoring.compute_features(tx.filter(earlier)))
    liquidated = tx.filter(~earlier & (F.col("action") == feat_ops.LIQUIDATION)).select("wallet", F.lit(1).alias("_liquidated")).distinct()
    scored = (scoring.model_free(run.features).scores.select("wallet", F.col("final_score").alias("rule"))
              .join(run.scores.select("wallet", F.col("final_score").alias("final")), "wallet").join(liquidated, "wallet", "left"))
    both = scored.select("_liquidated", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), report.band_of(F.col(kind)).alias("band_no")) for kind in ("rule", "final")])))
    empty = tx.sparkSession.range(10).select(F.lit(None).cast("int").alias("_liquidated"), F.lit("none").alias("kind"), F.col("id").cast("int").alias("band_no"))
    columns = []
    for kind in ("rule", "final"):
        wallets, hits = F.count_if(F.col("kind") == kind), F.count_if((F.col("kind") == kind) & F.col("_liquidated").isNotNull())
        columns += [wallets.alias(f"{kind}_wallets"), hits.alias(f"{kind}_liquidated"), F.when(wallets > 0, hits / wallets).alias(f"{kind}_rate")]
    names = F.array(*[F.lit(b) for b in report.BAND_NAMES])
    return both.unionByName(empty).groupBy("band_no").agg(*columns).orderBy("band_no").withColumn("band", F.get(names, "band_no")).select(
        "band", *[f"{kind}_{c}" for kind in ("rule", "final") for c in ("wallets", "liquidated", "rate")])


def split_wallets(tx: DataFrame) -> DataFrame:
    """Addresses that occur in several spellings, with their scores apart and joined.

    Spellings differ in the case of A-Z and in spaces around the address.
    """
    address = F.translate(F.trim("wallet"), string.ascii_uppercase, string.ascii_lowercase)
    spelled = tx.withColumn("address", address)
    several = (spelled.groupBy("address", "wallet").agg(F.count(F.lit(1)).alias("events"))
               .groupBy("address").agg(F.count(F.lit(1)).alias("spellings"), F.sum("events").alias("events")).filter("spellings > 1"))
    rows = spelled.join(several.select("address"), "address", "left_semi")
    apart = rule_scores(rows.drop("address")).withColumn("address", address).groupBy("address").agg(
        F.min("final_score").alias("lowest_score"), F.max("final_score").alias("highest_score"))
    joined = rule_scores(rows.drop("wallet").withColumnRenamed("address", "wallet")).withColumnsRenamed({"wallet": "address", "final_score": "joined_score"})
    return several.join(apart, "address").join(joined, "address")


def redelivery_impact(raw: DataFrame) -> DataFrame:
    """Wallets with records that were delivered more than once: their scores with and without the copies.

    Copies are rows that are equal in every column.
    """
    # A digest stands for the columns that cleaning drops. JSON tells nulls apart, the values all digits.
    digest = F.xxhash64(F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}), *raw.columns)
    marked = normalize.clean_protocol_log(raw.withColumn("record_id", F.struct("record_id", digest.alias("digest"))))
    copies = marked.groupBy(*marked.columns).agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1")
    ensure_checkpoint_dir(raw.sparkSession)
    extra = copies.groupBy("wallet").agg(F.sum(F.col("_copies") - 1).alias("extra_rows")).checkpoint()

    def scores(rows: DataFrame, name: str) -> DataFrame:
        return rule_scores(rows.withColumn("seq", F.col("seq.record_id"))).withColumnRenamed("final_score", name)

    affected = marked.join(extra.select("wallet"), "wallet", "left_semi")
    return extra.join(scores(affected, "score_as_delivered"), "wallet").join(scores(affected.distinct(), "score_once"), "wallet")


def asset_breakdown(tx: DataFrame) -> DataFrame:
    """Rows and volume per wallet and asset, with the asset's share of all rows of the wallet.

    Rows without an asset count towards the whole but have no row of their own.
    """
    counted = tx.groupBy("wallet", "reserve").agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("volume"))
    totals = counted.groupBy("wallet").agg(F.sum("events").alias("_all"))
    return counted.filter(F.col("reserve").isNotNull()).join(totals, "wallet").withColumn("share", F.col("events") / F.col("_all")).drop("_all")


def asset_breakdown_sql(transactions_sql: str) -> str:
    """DuckDB statement for the same table from a transaction query, used as a check."""
    return f"""
SELECT wallet, reserve, CAST(count(*) AS BIGINT) AS events, sum(amount) AS volume, count(*) / any_value(n) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY wallet) AS n FROM ({transactions_sql})) WHERE reserve IS NOT NULL GROUP BY wallet, reserve
"""
