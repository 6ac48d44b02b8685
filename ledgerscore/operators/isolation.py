"""Isolation-forest outlier detection (Liu, Ting and Zhou, ICDM 2008) as Spark jobs.

Fit: each tree gets psi = min(256, m) wallets drawn without replacement, chosen as the psi
smallest values of a seeded hash of (seed, tree, wallet). The hash is pre-filtered inside each
wallet's row, so the trees-times-wallets expansion is never materialised or shuffled. Every
tree is grown from its own bounded sample in `applyInPandas`.

Score: the node table has at most trees * (2**(depth+1) - 1) rows whatever the data size, so
it is collected and broadcast, and every wallet descends all trees in `mapInPandas` without a
shuffle. Path length is depth + c(leaf size); the score is 2 ** (-mean path / c(psi)).

Cut: wallets scoring strictly above the exact 0.9-quantile of all scores are flagged, so tied
scores share a label and at most ceil(10%) of wallets are flagged.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from ledgerscore.operators import ordering

# Ship this module's functions and classes to Python workers by value, so executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
])


def average_path(k: float) -> float:
    """c(k): average unsuccessful-search path length in a binary search tree of k points."""
    if k <= 1:
        return 0.0
    if k == 2:
        return 1.0
    return 2.0 * (math.log(k - 1) + EULER_GAMMA) - 2.0 * (k - 1) / k


def _hash_unit(seed: int, tree, key) -> F.Column:
    """A uniform value in [0, 1) from a 64-bit hash of (seed, tree, key); same on every executor."""
    h = F.xxhash64(F.lit(seed), tree, key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def tree_samples(inputs: DataFrame, key: str, n_trees: int, psi: int, m: int, seed: int,
                 slack: float = 1.0) -> DataFrame:
    """(tree, key, features...) rows: the psi keys with the smallest hash for every tree.

    Only pairs whose hash falls below a cut-off are exploded; the cut-off keeps about psi plus a
    wide margin per tree, and `slack` widens it when a tree came out short.
    """
    p = min(1.0, slack * (psi + 8.0 * math.sqrt(psi) + 64.0) / max(m, 1))
    trees = F.sequence(F.lit(0), F.lit(n_trees - 1))
    cand = F.filter(F.transform(trees, lambda t: F.struct(t.alias("tree"), _hash_unit(seed, t, F.col(key)).alias("u"))),
                    lambda x: x.getField("u") < F.lit(p))
    exploded = inputs.select("*", F.explode(cand).alias("_c")).select(
        F.col("_c.tree").alias("tree"), F.col("_c.u").alias("_u"), *inputs.columns)
    w = Window.partitionBy("tree").orderBy("_u", key)
    return exploded.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi).drop("_r", "_u")


def _grow(seed: int, features: Sequence[str], key: str, max_depth: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(key, kind="mergesort")
        x = pdf[list(features)].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        rows = []
        stack = [(0, np.arange(len(x)), 0)]
        next_id = 1
        while stack:
            node, idx, depth = stack.pop()
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            varying = np.flatnonzero(hi > lo)
            if depth >= max_depth or len(idx) <= 1 or len(varying) == 0:
                rows.append((tree, node, -1, float("nan"), -1, -1, len(idx), depth))
                continue
            f = int(varying[rng.integers(len(varying))])
            # The draw can round down to the lower end; the next number up leaves rows on both sides.
            thr = max(float(rng.uniform(lo[f], hi[f])), float(np.nextafter(lo[f], np.inf)))
            go_left = sub[:, f] < thr
            left, right = next_id, next_id + 1
            next_id += 2
            rows.append((tree, node, f, thr, left, right, len(idx), depth))
            stack.append((right, idx[~go_left], depth + 1))
            stack.append((left, idx[go_left], depth + 1))
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])
    return grow


class IsolationForestModel:
    """Grown trees as flat node arrays, small enough to broadcast."""

    def __init__(self, nodes: pd.DataFrame, features: Sequence[str], psi: int, n_trees: int):
        self.nodes = nodes
        self.features = list(features)
        self.psi = psi
        self.n_trees = n_trees
        width = int(nodes["node"].max()) + 1 if len(nodes) else 1
        shape = (n_trees, width)
        self.feature = np.full(shape, -1, dtype=np.int64)
        self.threshold = np.zeros(shape)
        self.left = np.zeros(shape, dtype=np.int64)
        self.right = np.zeros(shape, dtype=np.int64)
        self.leaf_path = np.zeros(shape)
        t, n = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
        self.feature[t, n] = nodes["feature"].to_numpy()
        self.threshold[t, n] = nodes["threshold"].fillna(0.0).to_numpy()
        self.left[t, n] = nodes["left"].to_numpy()
        self.right[t, n] = nodes["right"].to_numpy()
        self.leaf_path[t, n] = nodes["depth"].to_numpy() + np.array([average_path(s) for s in nodes["size"]])

    def arrays(self) -> dict:
        """The node arrays as a plain dict, the form that is broadcast to executors."""
        return {"feature": self.feature, "threshold": self.threshold, "left": self.left,
                "right": self.right, "leaf_path": self.leaf_path}

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees."""
        return mean_path_length(self.arrays(), x)


def mean_path_length(nodes: dict, x: np.ndarray) -> np.ndarray:
    """Mean path length of each row of x over all trees of the node arrays."""
    feature, threshold, left, right, leaf_path = (nodes["feature"], nodes["threshold"], nodes["left"],
                                                  nodes["right"], nodes["leaf_path"])
    n_trees = feature.shape[0]
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for t in range(n_trees):
        node = np.zeros(len(x), dtype=np.int64)
        while True:
            f = feature[t, node]
            inner = f >= 0
            if not inner.any():
                break
            go_left = x[rows, np.where(inner, f, 0)] < threshold[t, node]
            nxt = np.where(go_left, left[t, node], right[t, node])
            node = np.where(inner, nxt, node)
        total += leaf_path[t, node]
    return total / max(n_trees, 1)


def fit(inputs: DataFrame, features: Sequence[str], key: str = "wallet", n_trees: int = 100,
        max_samples: int = 256, seed: int = 42) -> IsolationForestModel:
    """Grow the forest on the wallets of `inputs` (key plus numeric feature columns)."""
    m = inputs.count()
    if m == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    psi = min(max_samples, m)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    data = inputs.select(key, *[F.col(c).cast("double").alias(c) for c in features])
    slack = 1.0
    while True:
        sample = tree_samples(data, key, n_trees, psi, m, seed, slack)
        per_tree = sample.groupBy("tree").count()
        complete = per_tree.filter(F.col("count") == psi).count()
        if complete == n_trees:
            break
        slack *= 2.0
    nodes = sample.groupBy("tree").applyInPandas(_grow(seed, features, key, max_depth), NODE_SCHEMA)
    # At most n_trees * (2 ** (max_depth + 1) - 1) rows, independent of the number of wallets.
    return IsolationForestModel(nodes.toPandas(), features, psi, n_trees)


def score(model: IsolationForestModel, inputs: DataFrame, key: str = "wallet") -> DataFrame:
    """Key and anomaly_score = 2 ** (-mean path length / c(psi)) for every row of inputs."""
    spark = inputs.sparkSession
    shared = spark.sparkContext.broadcast(model.arrays())
    norm = average_path(model.psi)
    feats = list(model.features)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes = shared.value
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            if norm > 0:
                s = np.power(2.0, -mean_path_length(nodes, x) / norm)
            else:
                s = np.full(len(x), 0.5)
            yield pd.DataFrame({key: pdf[key], "anomaly_score": s})

    data = inputs.select(key, *[F.col(c).cast("double").alias(c) for c in feats])
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("anomaly_score", T.DoubleType())])
    return data.mapInPandas(apply, schema)


def flag_outliers(scores: DataFrame, contamination: float = 0.1) -> DataFrame:
    """Add is_anomaly: score strictly above the exact (1 - contamination)-quantile of all scores."""
    cut = ordering.quantiles(scores.select("anomaly_score"), [], "anomaly_score", {"_cut": 1.0 - contamination})
    return (ordering.attach_row(scores, cut)
            .withColumn("is_anomaly", F.coalesce(F.col("anomaly_score") > F.col("_cut"), F.lit(False)))
            .drop("_cut"))


def anomaly_scores(inputs: DataFrame, features: Sequence[str], key: str = "wallet", n_trees: int = 100,
                   max_samples: int = 256, seed: int = 42, contamination: float = 0.1) -> DataFrame:
    """Key, anomaly_score and is_anomaly for every row of inputs."""
    model = fit(inputs, features, key, n_trees, max_samples, seed)
    return flag_outliers(score(model, inputs, key), contamination)
