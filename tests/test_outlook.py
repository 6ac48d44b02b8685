"""The forecast of liquidations and the drift of features."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscore import jobs
from ledgerscore.operators import features as feat_ops
from ledgerscore.plans import outlook

LEARN, FORECAST = dt.datetime(2021, 6, 1), dt.datetime(2021, 8, 1)


def test_liquidated_wallets_get_higher_chances(spark, sf001):
    tx = jobs.load_transactions(spark, sf001).persist()
    rows = outlook.liquidation_forecast(tx, LEARN, FORECAST).toPandas()
    hit, spared = rows[rows.liquidated].probability.to_numpy(), rows[~rows.liquidated].probability.to_numpy()
    higher = np.mean((hit[:, None] > spared) + 0.5 * (hit[:, None] == spared))
    assert len(hit) >= 25 and higher >= 0.75
    assert rows.probability.between(0, 1).all()
    past = outlook.liquidation_forecast(tx.filter(F.col("ts") < F.lit(FORECAST)), LEARN, FORECAST).toPandas()
    assert not past.liquidated.any()
    assert past.set_index("wallet").probability.to_dict() == pytest.approx(rows.set_index("wallet").probability.to_dict())
    with pytest.raises(ValueError):
        outlook.liquidation_forecast(tx, LEARN, LEARN)


def test_drift_against_plain_python(spark, tables_root):
    feats = jobs.wallet_features(spark, f"{tables_root}/sf0.001").persist()
    part = feats.filter("days_active > 20")
    got = {r.feature: r for r in outlook.feature_drift(feats, part).collect()}
    assert got.keys() == set(feat_ops.FEATURE_COLUMNS)
    fitted, scored = feats.toPandas(), part.toPandas()
    for name, row in got.items():
        old, new = (np.array(sorted(float(f"{v:.8e}") for v in side[name])) for side in (fitted, scored))
        edges = [-math.inf, *sorted({old[math.ceil(k * len(old) / 10) - 1] for k in range(1, 10)}), math.inf]
        psi = 0.0
        for low, high in zip(edges, edges[1:]):
            f, s = (max(((side > low) & (side <= high)).mean(), 0.0001) for side in (old, new))
            psi += (s - f) * math.log(s / f)
        assert row.psi == pytest.approx(psi, abs=1e-9), name
        assert (row.fitted_median, row.scored_median) == pytest.approx((np.median(old), np.median(new)))
    assert all(r.psi == 0 for r in outlook.feature_drift(feats, feats).collect())
