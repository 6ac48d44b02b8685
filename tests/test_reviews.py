"""Saved models, backtests, and scores of split wallets and repeated records."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerscore import jobs, schemas
from ledgerscore.operators import normalize
from ledgerscore.plans import reviews, saved_models, scoring
from ledgerscore.sources.tables import read_protocol_txns

TRANSACTION = "wallet string, action string, reserve string, amount double, ts timestamp_ntz, seq bigint"
START = dt.datetime(2021, 4, 1)


@pytest.fixture(scope="module")
def tx(spark, tables_root):
    return jobs.load_transactions(spark, f"{tables_root}/sf0.001").persist()


def test_saved_models_score_like_the_run_that_fitted_them(tx, tmp_path):
    feats = scoring.compute_features(tx)
    saved_models.fit_models(feats, str(tmp_path / "models"))
    want = {r.wallet: r for r in scoring.final_scores(feats).scores.collect()}
    got = {r.wallet: r for r in saved_models.score_wallets(feats, str(tmp_path / "models")).collect()}
    assert got.keys() == want.keys() and any(r.is_anomaly for r in got.values())
    for wallet, row in got.items():
        assert (row.is_anomaly, row.final_score) == (want[wallet].is_anomaly, want[wallet].final_score)
        assert row.ml_score == pytest.approx(want[wallet].ml_score, abs=1e-9)
    some = feats.filter(F.col("wallet").isin(sorted(got)[:5]))
    assert {r.wallet: r for r in saved_models.score_wallets(some, str(tmp_path / "models")).collect()} == {w: got[w] for w in sorted(got)[:5]}


def test_three_spellings_of_one_address(spark):
    """A made-up wallet deposits, borrows and repays, each under another spelling: 492, 332, 542, and 662 joined."""
    rows = [("0xAb", "deposit", "WETH", 10.0, START, 1), ("0xab", "borrow", "DAI", 4.0, START + dt.timedelta(days=1), 2),
            (" 0xab ", "repay", "DAI", 4.0, START + dt.timedelta(days=2), 3), ("0xcd", "deposit", "DAI", 1.0, START, 4), ("\t0xcd", "deposit", "DAI", 1.0, START, 5)]
    found = reviews.split_wallets(spark.createDataFrame(rows, TRANSACTION)).collect()
    assert [tuple(r) for r in found] == [("0xab", 3, 3, 332, 542, 662)]


def test_repeated_delivery(spark):
    """Made-up records: one delivered three times, one with a twin of another id, one repeated without a valid time."""
    def record(i, wallet, seconds):
        data = (None, str(10**18), "WETH", None, None, None)
        return (i, wallet, "polygon", "pool", "0x1", 1, 1, seconds, "deposit", data, START)
    records = [record(1, "a", 1617235200)] * 3 + [record(2, "b", 1617235200), record(3, "b", 1617235200)] + [record(4, "c", None)] * 2
    found = reviews.redelivery_impact(spark.createDataFrame(records, schemas.PROTOCOL_TXNS)).collect()
    assert [tuple(r) for r in found] == [("a", 2, 292, 492)]


def test_asset_breakdown(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW protocol_txns AS SELECT * FROM read_parquet('{odd}/protocol_txns.parquet')")
    want = {r[:2]: r[2:] for r in con.execute(reviews.asset_breakdown_sql(normalize.LOAD_TRANSACTIONS_SQL)).fetchall()}
    got = {(r.wallet, r.reserve): (r.events, r.volume, r.share) for r in jobs.asset_breakdown(spark, odd).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def test_results_lie_where_asked(spark, tables_root, tmp_path):
    jobs.build_report(spark, f"{tables_root}/sf0.001", str(tmp_path))
    assert sorted(p.name for p in tmp_path.iterdir()) == ["analysis.json", "report_metrics", "wallet_scores.csv"]
    assert spark.read.parquet(str(tmp_path / "report_metrics")).count() > 10


def test_a_second_stream_run_continues_the_first(spark, odd):
    first = sorted(map(tuple, jobs.streaming_daily_activity(spark, odd).collect()), key=repr)
    assert sorted(map(tuple, jobs.streaming_daily_activity(spark, odd).collect()), key=repr) == first


def test_redelivery_review_shuffles_no_columns_that_scores_do_not_need(spark, sf001):
    raw = read_protocol_txns(spark, sf001)
    plan = reviews.redelivery_impact(raw)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning(" in line and "txHash" in line]
