"""Score refinement with a regression forest, blending, and feature importances.

The forest learns the penalised rule score from the robust-scaled features and predicts the
same wallets it was trained on; it smooths the rule score rather than predicting default.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# With three rows on each side of a split, every node that is split has at least six, and so the five
# that a split asks for.
RF_DEFAULTS = dict(numTrees=100, maxDepth=10, minInstancesPerNode=3, featureSubsetStrategy="all", cacheNodeIds=True,
                   subsamplingRate=1.0, bootstrap=True, maxBins=32, seed=42)

BLEND_RULE_WEIGHT = 0.7
BLEND_FOREST_WEIGHT = 0.3


class RefinementFailed(RuntimeError):
    """Raised when the refinement forest cannot be fitted or applied."""


# Every training partition shuffles the statistics of all nodes of all trees, however few wallets it
# holds. So small tables get a partition for every 2,000 wallets, up to as many as keep a small cluster
# busy, and more only where those would grow too large. The number depends on nothing but the wallets,
# because the bootstrap draws and so the scores depend on the partitions.
ROWS_PER_PARTITION = 2_000
SMALL_PARTITIONS = 12
MOST_ROWS_PER_PARTITION = 500_000
DEFAULT_MAX_MEMORY_MB = 64


def training_partitions(rows: int) -> int:
    """The number of partitions in which a forest is fitted on so many wallets."""
    return max(1, min(math.ceil(rows / ROWS_PER_PARTITION), SMALL_PARTITIONS), math.ceil(rows / MOST_ROWS_PER_PARTITION))


def _training_frame(scaled: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="error")
    n = training_partitions(scaled.count())
    # Hash-partition and sort by wallet so that bootstrap draws, which depend on partition
    # contents and order, repeat for a fixed seed.
    ordered = scaled.repartition(n, "wallet").sortWithinPartitions("wallet")
    return assembler.transform(ordered).select("wallet", "_x", F.col(label).cast("double").alias("_y"))


def fit_forest(scaled: DataFrame, features: Sequence[str], label: str, max_memory_mb: int = DEFAULT_MAX_MEMORY_MB,
               **params) -> RandomForestRegressionModel:
    """Fit the regression forest; `params` override the defaults in RF_DEFAULTS."""
    cfg = {**RF_DEFAULTS, **params}
    rf = RandomForestRegressor(featuresCol="_x", labelCol="_y", predictionCol="ml_score",
                               maxMemoryInMB=max_memory_mb, **cfg)
    try:
        return rf.fit(_training_frame(scaled, features, label))
    except Exception as exc:
        raise RefinementFailed(f"refinement forest could not be fitted: {exc}") from exc


def predict(model: RandomForestRegressionModel, scaled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Wallet and ml_score, the forest's prediction for every wallet."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="error")
    return model.transform(assembler.transform(scaled)).select("wallet", "ml_score")


def feature_importance(spark: SparkSession, model: RandomForestRegressionModel, features: Sequence[str],
                       top: int = 10) -> DataFrame:
    """The `top` features by impurity importance, rank 1 the largest; ties ordered by name.

    The importances are a property of the fitted model (one number per feature), so they are
    read from it directly rather than computed from data.
    """
    values = model.featureImportances.toArray().tolist()
    pairs = sorted(zip(features, values), key=lambda p: (-p[1], p[0]))[:top]
    rows = [(i + 1, name, float(v)) for i, (name, v) in enumerate(pairs)]
    schema = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(rows, schema)
