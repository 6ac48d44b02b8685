"""Scoring models that are fitted once, saved, and then score any wallets.

A folder holds all that scoring needs: the quartiles of every feature, the nodes of the outlier trees
with the score above which a wallet counts as an outlier, and the refinement forest. A wallet's row
depends on nothing but its features and this folder, so scores of different runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions.cleaning import clip
from ledgerscore.operators import features as feat_ops
from ledgerscore.operators import isolation, ordering, refine, rules, scaling
from ledgerscore.plans import scoring

CONTAMINATION = 0.1


def fit_models(features: DataFrame, folder: str) -> None:
    """Fit all models on the wallets of `features` and save them in a new folder.

    Fails when a model cannot be fitted. The forest is saved last; without it a folder can't be used.
    """
    spark = features.sparkSession
    scaling.feature_quartiles(features, feat_ops.FEATURE_COLUMNS).write.parquet(os.path.join(folder, "quartiles"))
    scaled = scaling.apply_scaling(features, feat_ops.FEATURE_COLUMNS, spark.read.parquet(os.path.join(folder, "quartiles"))).persist()
    trees = isolation.fit(scaled, scoring.ANOMALY_INPUTS)
    spark.createDataFrame(trees.nodes, isolation.NODE_SCHEMA).write.parquet(os.path.join(folder, "outlier_trees"))
    scores = isolation.score(trees, scaled)
    cut = ordering.quantiles(scores.select("anomaly_score"), [], "anomaly_score", {"cut": 1 - CONTAMINATION})
    cut.select("cut", F.lit(trees.psi).alias("psi"), F.lit(trees.n_trees).alias("trees")).write.parquet(os.path.join(folder, "outlier_cut"))
    labels = _penalized(spark, features, scaled, folder).select("wallet", "penalized_score")
    forest = refine.fit_forest(scaled.join(labels, "wallet"), feat_ops.FEATURE_COLUMNS, "penalized_score")
    forest.save(os.path.join(folder, "forest"))
    scaled.unpersist()


def _penalized(spark: SparkSession, features: DataFrame, scaled: DataFrame, folder: str) -> DataFrame:
    """Rule scores less the outlier penalty, by the saved trees and cut."""
    cut = spark.read.parquet(os.path.join(folder, "outlier_cut")).first()
    # The trees have a bounded number of nodes, whatever the number of wallets.
    nodes = spark.read.parquet(os.path.join(folder, "outlier_trees")).toPandas()
    trees = isolation.IsolationForestModel(nodes, scoring.ANOMALY_INPUTS, cut.psi, cut.trees)
    flags = isolation.score(trees, scaled).select("wallet", (F.col("anomaly_score") > cut.cut).alias("is_anomaly"))
    penalty = F.when(F.col("is_anomaly"), F.lit(scoring.ANOMALY_PENALTY)).otherwise(F.lit(0.0))
    return rules.base_scores(features).join(flags, "wallet").withColumn("penalized_score", F.col("base_score") - penalty)


def score_wallets(features: DataFrame, folder: str) -> DataFrame:
    """All stages of the score for the wallets of `features`, by the models saved in `folder`."""
    spark = features.sparkSession
    scaled = scaling.apply_scaling(features, feat_ops.FEATURE_COLUMNS, spark.read.parquet(os.path.join(folder, "quartiles")))
    forest = RandomForestRegressionModel.load(os.path.join(folder, "forest"))
    predicted = refine.predict(forest, scaled, feat_ops.FEATURE_COLUMNS)
    blend = F.lit(refine.BLEND_RULE_WEIGHT) * F.col("penalized_score") + F.lit(refine.BLEND_FOREST_WEIGHT) * F.col("ml_score")
    return _penalized(spark, features, scaled, folder).join(predicted, "wallet").select(
        "wallet", "base_score", "is_anomaly", "penalized_score", "ml_score", F.bround(clip(blend, 0, 1000), 0).cast("int").alias("final_score"))
