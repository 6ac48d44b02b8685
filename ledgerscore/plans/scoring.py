"""The scoring run: transactions to features, rule score, outlier penalty, forest blend and reports."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.cleaning import clip
from ledgerscore.operators import features as feat_ops
from ledgerscore.operators import isolation, ordering, refine, report, rules, scaling

# Inputs of outlier detection, in order.
ANOMALY_INPUTS = ["avg_daily_transactions", "volume_coefficient_variation", "consecutive_same_actions",
                  "very_short_intervals", "liquidation_frequency", "reserve_concentration"]
ANOMALY_PENALTY = 200.0


@dataclass
class ScoringResult:
    """Every stage of a scoring run; the feature table is persisted and shared by all stages."""

    features: DataFrame
    scores: DataFrame
    model: Optional[object] = None
    cached: list = field(default_factory=list)

    def release(self) -> None:
        """Drop the cached intermediate tables of this run (the feature table included)."""
        for df in [self.features, *self.cached]:
            df.unpersist()

    def ranking(self) -> DataFrame:
        """Wallet and final_score, best first."""
        return (self.scores.select("wallet", "final_score")
                .orderBy(F.col("final_score").desc(), F.col("wallet")))

    def scored_features(self) -> DataFrame:
        """Final score next to the wallet features, the input of the reports."""
        return self.scores.select("wallet", "final_score").join(self.features, "wallet")

    def analysis(self) -> DataFrame:
        return report.analysis_document(report.score_summary(self.scored_features()))


def compute_features(tx: DataFrame, order_cols=feat_ops.DEFAULT_ORDER, approx_medians: bool = False,
                     hot_rows: int = ordering.DEFAULT_HOT_ROWS) -> DataFrame:
    """The wallet feature table, persisted because every later stage reads it."""
    return feat_ops.wallet_features(tx, order_cols, approx_medians=approx_medians,
                                    hot_rows=hot_rows).persist(StorageLevel.MEMORY_AND_DISK)


def penalized_scores(features: DataFrame, anomaly: bool = True, approx_quartiles: bool = False,
                     n_trees: int = 100, seed: int = 42, contamination: float = 0.1,
                     scaled: Optional[DataFrame] = None) -> DataFrame:
    """wallet, base_score, anomaly_score, is_anomaly and penalized_score (not clipped again).

    `scaled` may pass robust-scaled features computed earlier; each column is scaled with its
    own statistics, so the outlier inputs are simply its six columns.
    """
    base = rules.base_scores(features)
    if anomaly:
        if scaled is not None:
            inputs = scaled.select("wallet", *ANOMALY_INPUTS)
        else:
            inputs = scaling.robust_scale(features, ANOMALY_INPUTS, approx=approx_quartiles)
        flags = isolation.anomaly_scores(inputs, ANOMALY_INPUTS, n_trees=n_trees, seed=seed,
                                         contamination=contamination)
        out = base.join(flags, "wallet")
    else:
        out = base.withColumn("anomaly_score", F.lit(None).cast("double")).withColumn("is_anomaly", F.lit(False))
    penalty = F.when(F.col("is_anomaly"), F.lit(ANOMALY_PENALTY)).otherwise(F.lit(0.0))
    return out.withColumn("penalized_score", F.col("base_score") - penalty)


def final_scores(features: DataFrame, anomaly: bool = True, refine_scores: bool = True,
                 rf_params: Optional[dict] = None, max_memory_mb: int = refine.DEFAULT_MAX_MEMORY_MB, seed: int = 42) -> ScoringResult:
    """All stages per wallet: base_score, is_anomaly, penalized_score, ml_score and final_score.

    Without refinement the final score is the rounded penalised score; without outlier
    detection nobody is penalised. A model that cannot be fitted raises instead of silently
    switching method.
    """
    scaled_all = scaling.robust_scale(features, feat_ops.FEATURE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    pen = penalized_scores(features, anomaly=anomaly, seed=seed,
                           scaled=scaled_all).persist(StorageLevel.MEMORY_AND_DISK)
    if not refine_scores:
        scores = pen.select("wallet", "base_score", "is_anomaly", "penalized_score",
                            F.lit(None).cast("double").alias("ml_score"),
                            rules.round_score(F.col("penalized_score")).alias("final_score"))
        return ScoringResult(features, scores, cached=[scaled_all, pen])
    scaled = scaled_all.join(pen.select("wallet", "penalized_score"), "wallet")
    model = refine.fit_forest(scaled, feat_ops.FEATURE_COLUMNS, "penalized_score", max_memory_mb=max_memory_mb,
                              seed=seed, **(rf_params or {}))
    ml = refine.predict(model, scaled, feat_ops.FEATURE_COLUMNS)
    blend = (F.lit(refine.BLEND_RULE_WEIGHT) * F.col("penalized_score")
             + F.lit(refine.BLEND_FOREST_WEIGHT) * F.col("ml_score"))
    scores = pen.join(ml, "wallet").select(
        "wallet", "base_score", "is_anomaly", "penalized_score", "ml_score",
        F.bround(clip(blend, 0, 1000), 0).cast("int").alias("final_score"))
    return ScoringResult(features, scores, model, cached=[scaled_all, pen])


def model_free(features: DataFrame) -> ScoringResult:
    """Scores with the outlier and refinement stages switched off: the rounded rule score."""
    scores = rules.base_scores(features).select(
        "wallet", "base_score", F.lit(False).alias("is_anomaly"), F.col("base_score").alias("penalized_score"),
        F.lit(None).cast("double").alias("ml_score"), rules.round_score(F.col("base_score")).alias("final_score"))
    return ScoringResult(features, scores)
