"""Looking ahead: a forecast of liquidations, and signs that saved models no longer fit the wallets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.cleaning import clip
from ledgerscore.operators import features as feat_ops
from ledgerscore.operators import ordering, refine, rules

#: Many shallow trees on some of the features each: liquidations are rare, so deep trees learn single wallets.
FOREST = dict(maxDepth=6, minInstancesPerNode=10, featureSubsetStrategy="onethird")
#: The least share of wallets that a range of values counts with.
LEAST_SHARE = 0.0001


def _liquidated(tx: DataFrame, start: dt.datetime, days: int) -> DataFrame:
    """Wallets liquidated in the days from `start` on."""
    in_time = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(start + dt.timedelta(days=days)))
    return tx.filter(in_time & (F.col("action") == feat_ops.LIQUIDATION)).select("wallet").distinct().withColumn("liquidated", F.lit(True))


def liquidation_forecast(tx: DataFrame, learn_from: dt.datetime, forecast_from: dt.datetime, days: int = 61) -> DataFrame:
    """The chance that each wallet is liquidated within `days` of `forecast_from`, and whether it was.

    A forest learns from the wallets as they stood at `learn_from` and from their liquidations in the
    days after it, which must be over by `forecast_from`. Nothing later has a part in a probability.
    """
    if learn_from + dt.timedelta(days=days) > forecast_from:
        raise ValueError("the days to learn from must be over when the forecast starts")

    def wallets(start: dt.datetime) -> DataFrame:
        feats = feat_ops.wallet_features(tx.filter(F.col("ts") < F.lit(start)))
        return feats.join(_liquidated(tx, start, days), "wallet", "left").fillna(False, ["liquidated"])

    forest = refine.fit_forest(wallets(learn_from), feat_ops.FEATURE_COLUMNS, "liquidated", **FOREST)
    now = wallets(forecast_from).persist()
    chance = refine.predict(forest, now, feat_ops.FEATURE_COLUMNS).select("wallet", clip(F.col("ml_score"), 0, 1).alias("probability"))
    scores = rules.base_scores(now).select("wallet", rules.round_score(F.col("base_score")).alias("final_score"))
    return chance.join(scores, "wallet").join(now.select("wallet", "liquidated"), "wallet")


def feature_drift(fitted: DataFrame, scored: DataFrame) -> DataFrame:
    """How far each feature of the scored wallets has moved from the wallets that models were fitted on.

    `psi` is the population stability index over ranges that each hold about a tenth of the fitted
    wallets: 0 for equal groups, and from about 0.25 on a reason to fit again. Values are compared
    with nine significant digits.
    """
    def values(feats: DataFrame, side: str) -> DataFrame:
        each = F.array(*[F.struct(F.lit(c).alias("feature"), F.format_string("%.8e", F.col(c).cast("double")).cast("double").alias("value"))
                         for c in feat_ops.FEATURE_COLUMNS])
        return feats.select(F.lit(side).alias("side"), F.inline(each))

    both = values(fitted, "fitted").unionByName(values(scored, "scored"))
    ranked = ordering.positions(both, ["side", "feature"], "value")
    tenths = F.sequence(F.lit(1), F.lit(9))
    is_cut = F.exists(tenths, lambda k: (10 * F.col("_first") < k * F.col("_n")) & (k * F.col("_n") <= 10 * (F.col("_first") + F.col("_count"))))
    cuts = ranked.filter((F.col("side") == "fitted") & is_cut).groupBy("feature").agg(F.collect_set("value").alias("cuts"))

    # One row of at most nine cuts for each feature.
    place = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))

    def share(side: str) -> F.Column:
        own = F.col("side") == side
        return F.sum(F.when(own, F.col("_count"))) / F.max(F.when(own, F.col("_n")))

    ranges = ranked.join(F.broadcast(cuts), "feature").groupBy("feature", place.alias("range")).agg(
        *(F.greatest(share(side), F.lit(LEAST_SHARE)).alias(side) for side in ("fitted", "scored")))
    psi = ranges.groupBy("feature").agg(F.sum((F.col("scored") - F.col("fitted")) * F.log(F.col("scored") / F.col("fitted"))).alias("psi"))
    middle = ordering.quantiles(both, ["side", "feature"], "value", {"median": 0.5})
    medians = middle.groupBy("feature").agg(*(F.max(F.when(F.col("side") == side, F.col("median"))).alias(f"{side}_median") for side in ("fitted", "scored")))
    return psi.join(medians, "feature")
