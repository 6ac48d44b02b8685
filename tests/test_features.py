"""Wallet features and the rule scorecard against DuckDB, hand-built edge wallets and laws."""

import datetime as dt

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscore.operators import features, normalize, ordering, rules
from ledgerscore.sources.tables import read_protocol_txns

T0 = dt.datetime(2021, 4, 1)
DAY, HOUR = 86400, 3600


def _edge_rows():
    rows = []

    def add(wallet, action, amount, reserve, seconds):
        rows.append((wallet, action, reserve, float(amount), T0 + dt.timedelta(seconds=seconds), len(rows) + 1))

    add("solo", "deposit", 1, "WETH", 0)
    add("healthy", "deposit", 10, "WETH", 0)
    add("healthy", "borrow", 4, "DAI", DAY)
    add("healthy", "repay", 4, "DAI", 2 * DAY)
    for i in range(6):
        add("bot", "borrow", 1, "USDC", 60 * i)
    for i in range(8):
        add("liquidated", "liquidationcall", 0, "WETH", HOUR * i)
    add("midnight", "deposit", 2, "DAI", 86250)
    add("midnight", "redeemunderlying", 2, "DAI", 86550)
    for amount, day in zip([1, 2, 3, 4, 5], [0, 1, 2, 3, 6]):
        add("five", "deposit", amount, "DAI", DAY * day)
    steady = [("deposit", 6, "WETH"), ("borrow", 2, "DAI"), ("repay", 2, "DAI"),
              ("deposit", 6, "WBTC"), ("borrow", 2, "USDC"), ("repay", 2, "USDC")]
    for i, (a, amount, r) in enumerate(steady):
        add("steady", a, amount, r, 12 * DAY * i)
    for h in range(10):
        add("bursty", "deposit", 1, "DAI", HOUR * h)
    add("bursty", "deposit", 1, "DAI", 4 * DAY)
    add("bursty", "deposit", 1, "DAI", 7 * DAY)
    add("tie", "deposit", 3, "DAI", 0)
    add("tie", "borrow", 1, "DAI", 0)
    add("tie", "repay", 1, "DAI", 0)
    add("noreserve", "deposit", 1, None, 0)
    return rows


# wallet: total_transactions, days_active, reserve_concentration, very_short_intervals,
# consecutive_same_actions, healthy_patterns, activity_consistency, volume_consistency, base_score
EDGE_EXPECTED = {
    "solo": (1, 1, 1, 0, 0, 0, 0, 0.5, 491.666667),
    "healthy": (3, 3, 0.666667, 0, 0, 1, 0, 0.5, 661.666667),
    "bot": (6, 1, 1, 1, 1, 0, 0, 1, 131.666667),
    "liquidated": (8, 1, 1, 0, 1, 0, 0, 1, 0),
    "midnight": (2, 1, 1, 0, 0, 0, 0, 0.5, 511.666667),
    "five": (5, 7, 1, 0, 1, 0, 0, 0.5, 451.666667),
    "steady": (6, 61, 0.333333, 0, 0, 0.5, 1, 0.334462, 893.333333),
    "bursty": (12, 8, 1, 0, 1, 0, -0.299038, 1, 429.410285),
    "tie": (3, 1, 1, 1, 0, 1, 0, 0.5, 541.666667),
    "noreserve": (1, 1, 1, 0, 0, 0, 0, 0.5, 481.666667),
}
EDGE_COLUMNS = ["total_transactions", "days_active", "reserve_concentration", "very_short_intervals",
                "consecutive_same_actions", "healthy_patterns", "activity_consistency", "volume_consistency",
                "base_score"]


@pytest.mark.parametrize("hot_rows", [100_000, 2])
def test_edge_wallets(spark, hot_rows):
    tx = spark.createDataFrame(_edge_rows(), "wallet string, action string, reserve string, amount double, "
                                             "ts timestamp_ntz, seq bigint")
    feats = features.wallet_features(tx, hot_rows=hot_rows)
    got = {r["wallet"]: r for r in rules.rule_breakdown(feats).join(feats, "wallet").collect()}
    assert set(got) == set(EDGE_EXPECTED)
    for wallet, want in EDGE_EXPECTED.items():
        for col, value in zip(EDGE_COLUMNS, want):
            assert got[wallet][col] == pytest.approx(value, abs=1e-6), (wallet, col)
    ranked = {r["wallet"]: r["final_score"] for r in rules.model_free_ranking(feats).collect()}
    assert ranked["solo"] == 492 and ranked["liquidated"] == 0


def _compare_with_duckdb(spark, data_dir, hot_rows):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW protocol_txns AS SELECT * FROM read_parquet('{data_dir}/protocol_txns.parquet')")
    tx = normalize.clean_protocol_log(read_protocol_txns(spark, data_dir))
    feats = features.wallet_features(tx, hot_rows=hot_rows)
    got = rules.rule_breakdown(feats).join(feats, "wallet").toPandas().sort_values("wallet").reset_index(drop=True)
    fsql = features.wallet_features_sql(normalize.LOAD_TRANSACTIONS_SQL)
    want = con.execute(f"SELECT * FROM ({rules.rule_breakdown_sql(fsql)}) JOIN ({fsql}) USING (wallet)").df()
    want = want.sort_values("wallet").reset_index(drop=True)
    assert list(got["wallet"]) == list(want["wallet"])
    for col in got.columns:
        if col == "wallet":
            continue
        a, b = got[col].astype(float).to_numpy(), want[col].astype(float).to_numpy()
        assert np.allclose(a, b, rtol=1e-9, atol=1e-9), col


@pytest.mark.parametrize("hot_rows", [100_000, 60])
def test_features_match_duckdb(spark, sf001, hot_rows):
    _compare_with_duckdb(spark, sf001, hot_rows)


def test_features_match_duckdb_on_odd_rows(spark, odd):
    _compare_with_duckdb(spark, odd, 40)


def test_features_ignore_row_order_and_partitioning(spark, odd):
    tx = normalize.clean_protocol_log(read_protocol_txns(spark, odd))
    a = features.wallet_features(tx).toPandas().sort_values("wallet").reset_index(drop=True)
    shuffled = tx.repartition(7, F.rand(3)).orderBy(F.rand(5))
    b = features.wallet_features(shuffled, hot_rows=30).toPandas().sort_values("wallet").reset_index(drop=True)
    for col in features.FEATURE_COLUMNS:
        assert np.allclose(a[col].astype(float), b[col].astype(float), rtol=1e-9, atol=1e-9), col


def test_base_score_bounds(spark, sf001):
    tx = normalize.clean_protocol_log(read_protocol_txns(spark, sf001))
    stats = rules.base_scores(features.wallet_features(tx)).agg(F.min("base_score"), F.max("base_score")).first()
    assert stats[0] >= 0 and stats[1] <= 920


def test_rounding_half_to_even(spark):
    df = spark.createDataFrame([(500.5,), (501.5,), (-140.0,), (491.6666666666667,), (1200.0,)], "x double")
    assert [r[0] for r in df.select(rules.round_score(F.col("x"))).collect()] == [500, 502, 0, 492, 1000]


def test_hot_wallet_with_one_timestamp_is_split_exactly(spark):
    actions = ["deposit", "borrow", "repay", "borrow", "borrow", "deposit", "borrow", "repay", "repay", "deposit",
               "liquidationcall", "deposit"]
    rows = [("burst", a, "DAI", float(i + 1), T0, i + 1) for i, a in enumerate(actions)]
    rows += [("calm", "deposit", "DAI", 1.0, T0 + dt.timedelta(days=d), 100 + d) for d in range(3)]
    tx = spark.createDataFrame(rows, "wallet string, action string, reserve string, amount double, "
                                     "ts timestamp_ntz, seq bigint")
    whole = {r["wallet"]: r for r in features.wallet_features(tx).collect()}
    split = {r["wallet"]: r for r in features.wallet_features(tx, hot_rows=3).collect()}
    for wallet in whole:
        for col in features.FEATURE_COLUMNS:
            assert split[wallet][col] == pytest.approx(whole[wallet][col], abs=1e-12), (wallet, col)
    chunks = ordering.with_chunks(tx, "wallet", "ts", 3, "seq").filter("wallet = 'burst'")
    assert chunks.select("_chunk").distinct().count() == 4


def test_bursts_are_cut_by_row_count(spark):
    """A single old row and a burst of 10,000 rows within 200 seconds; rows of one second differ in seq."""
    tx = spark.range(10_001).select(F.lit("bot").alias("wallet"), F.col("id").alias("seq"), F.expr(
        "if(id = 0, timestamp_ntz'2021-04-01 00:00:00', timestamp_ntz'2021-09-30 23:59:00' + make_dt_interval(0, 0, 0, id div 50))").alias("ts"))
    chunks = ordering.with_chunks(tx, "wallet", "ts", 100, "seq")
    sizes = [r["count"] for r in chunks.groupBy("_chunk").count().collect()]
    assert len(sizes) == 101 and max(sizes) <= 101
    order = chunks.orderBy("seq").agg(F.collect_list("_chunk")).first()[0]
    assert order == sorted(order)
