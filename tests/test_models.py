"""Outlier detection, robust scaling and the refinement forest: exact statistics and model laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscore.operators import isolation, ordering, scaling
from ledgerscore.plans import scoring
from ledgerscore.operators import features as feat_ops
from ledgerscore.operators import normalize
from ledgerscore.sources.tables import read_protocol_txns

COLS = ["a", "b", "c"]


def _points(spark, n=300, planted=6, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, size=(n, 3))
    x[:planted] += 12.0
    rows = [(f"w{i:04d}", *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "wallet string, a double, b double, c double")


def test_robust_scale_matches_numpy(spark):
    df = _points(spark).withColumn("c", F.round("c", 0))
    got = scaling.robust_scale(df, COLS).toPandas().sort_values("wallet")
    pdf = df.toPandas().sort_values("wallet")
    for c in COLS:
        q1, q2, q3 = np.percentile(pdf[c], [25, 50, 75])
        d = (q3 - q1) or 1.0
        assert np.allclose(got[c].to_numpy(), (pdf[c].to_numpy() - q2) / d, rtol=1e-12, atol=1e-12)


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(f"w{i}", 3.0) for i in range(9)], "wallet string, a double")
    assert {r.a for r in scaling.robust_scale(df, ["a"]).collect()} == {0.0}


def test_quantiles_of_mostly_equal_values(spark):
    """19 of 20 values are equal, also in a group of its own; they count each time but travel as one row."""
    rng = np.random.default_rng(4)
    values = np.where(rng.random(20_000) < 0.95, 0.0, rng.normal(0, 3, 20_000))
    rows = spark.createDataFrame([("all" if i % 3 else "some", float(v)) for i, v in enumerate(values)] + [("some", None)], "g string, x double")
    got = {r.g: (r.low, r.mid, r.top) for r in ordering.quantiles(rows, ["g"], "x", {"low": 0.01, "mid": 0.5, "top": 0.987}, 8).collect()}
    for group, own in (("all", np.arange(20_000) % 3 > 0), ("some", np.arange(20_000) % 3 == 0)):
        assert got[group] == pytest.approx(np.percentile(values[own], [1, 50, 98.7]), abs=1e-12)
    ranked = ordering.positions(rows.dropna(), ["g"], "x", 8)
    assert ranked.count() == rows.dropna().distinct().count() < 1_300
    assert ranked.agg(F.sum("_count")).first()[0] == 20_000


def test_isolation_forest_laws(spark):
    df = _points(spark)
    out = isolation.anomaly_scores(df, COLS, n_trees=50, seed=42).toPandas()
    m = len(out)
    flagged = out[out.is_anomaly]
    assert len(flagged) <= math.ceil(0.1 * m)
    assert flagged.anomaly_score.min() > out[~out.is_anomaly].anomaly_score.max()
    planted = {f"w{i:04d}" for i in range(6)}
    assert planted <= set(flagged.wallet)
    assert ((out.anomaly_score > 0) & (out.anomaly_score < 1)).all()
    again = isolation.anomaly_scores(df.repartition(5), COLS, n_trees=50, seed=42).toPandas()
    merged = out.merge(again, on="wallet")
    assert np.allclose(merged.anomaly_score_x, merged.anomaly_score_y)


def test_single_wallet_is_never_flagged(spark):
    df = spark.createDataFrame([("solo", 1.0, 2.0, 3.0)], "wallet string, a double, b double, c double")
    row = isolation.anomaly_scores(df, COLS, n_trees=10).first()
    assert row.is_anomaly is False


def test_average_path_length():
    assert isolation.average_path(1) == 0 and isolation.average_path(2) == 1
    assert isolation.average_path(256) == pytest.approx(2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_final_score_laws(spark, tables_root):
    tx = normalize.clean_protocol_log(read_protocol_txns(spark, f"{tables_root}/sf0.001"))
    feats = scoring.compute_features(tx)
    run = scoring.final_scores(feats, rf_params={"numTrees": 20})
    s = run.scores.toPandas()
    m = len(s)
    assert s.is_anomaly.sum() <= math.ceil(0.1 * m)
    pen = np.where(s.is_anomaly, s.base_score - 200, s.base_score)
    assert np.allclose(s.penalized_score, pen)
    assert (s.ml_score >= s.penalized_score.min() - 1e-9).all() and (s.ml_score <= s.penalized_score.max() + 1e-9).all()
    blend = np.clip(0.7 * s.penalized_score + 0.3 * s.ml_score, 0, 1000)
    assert (np.abs(blend - s.final_score) <= 0.5 + 1e-9).all()
    assert s.final_score.between(0, 1000).all()
    from ledgerscore.operators import refine
    imp = refine.feature_importance(spark, run.model, feat_ops.FEATURE_COLUMNS).toPandas()
    assert list(imp["rank"]) == list(range(1, 11)) and imp.importance.is_monotonic_decreasing
    assert imp.importance.sum() <= 1 + 1e-9 and set(imp.feature) <= set(feat_ops.FEATURE_COLUMNS)
    again = scoring.final_scores(feats, rf_params={"numTrees": 20}).scores.toPandas()
    assert s.sort_values("wallet").final_score.tolist() == again.sort_values("wallet").final_score.tolist()


def test_model_free_switches(spark, tables_root):
    tx = normalize.clean_protocol_log(read_protocol_txns(spark, f"{tables_root}/sf0.001"))
    feats = scoring.compute_features(tx)
    run = scoring.final_scores(feats, anomaly=False, refine_scores=False)
    s = run.scores.toPandas()
    assert not s.is_anomaly.any() and (s.penalized_score == s.base_score).all() and s.ml_score.isna().all()


def test_training_partitions_do_not_grow_with_every_few_wallets():
    """Each partition shuffles the statistics of the whole forest."""
    from ledgerscore.operators import refine
    assert [refine.training_partitions(n) for n in (0, 2_000, 6_000, 600_000, 3_600_000, 60_000_000)] == [1, 1, 3, 12, 12, 120]


@pytest.mark.parametrize("n", [1, 2, 696, 1000, 20_001])
def test_quantiles_of_small_and_large_groups_are_exact(spark, n):
    rows = spark.range(n).select((F.col("id") * 7 % 5000).cast("double").alias("x"))
    got = ordering.quantiles(rows, [], "x", {"low": 0.25, "high": 0.9}).first()
    assert np.allclose(got, np.percentile(np.arange(n) * 7 % 5000, [25, 90]), rtol=1e-12)
