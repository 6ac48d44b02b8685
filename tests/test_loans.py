"""Loans, debts in dollars, and scores at the time of borrowing."""

import datetime as dt

import pytest

from ledgerscore import schemas
from ledgerscore.plans import loans

TRANSACTION = "wallet string, action string, reserve string, amount double, ts timestamp_ntz, seq bigint"
START = dt.datetime(2021, 4, 1)


def day(n):
    return START + dt.timedelta(days=n)


@pytest.mark.parametrize("hot_rows", [3, 100_000])
def test_loans_of_made_up_wallets(spark, hot_rows):
    rows = [
        ("a", "repay", "DAI", 5.0, day(0), 1),             # owes nothing: no loan
        ("a", "borrow", "DAI", 0.0, day(1), 2),            # nothing borrowed: no loan
        ("a", "borrow", "DAI", 0.1, day(2), 3), ("a", "borrow", "DAI", 0.1, day(2), 3),  # delivered twice
        ("a", "borrow", "DAI", 0.2, day(3), 4),
        ("a", "liquidationcall", None, 1.0, day(2), 5), ("a", "liquidationcall", "WETH", 1.0, day(4), 6), ("a", "liquidationcall", "WETH", 1.0, day(4), 6),
        ("a", "repay", "DAI", 0.3, day(4), 7),             # the sum 0.1 + 0.2 - 0.3 isn't quite 0
        ("a", "borrow", "DAI", 8.0, day(5), 8), ("a", "repay", "DAI", 2.0, day(6), 9), ("a", "liquidationcall", "DAI", 1.0, day(9), 10),
        ("a", "borrow", "dai", 1.0, day(5), 11), ("a", "repay", "dai", 9.0, day(5), 12),
        ("a", "borrow", None, 1.0, day(5), 13), ("b", "deposit", "DAI", 1.0, day(5), 14), ("b", "liquidationcall", "DAI", 1.0, day(5), 15),
        ("c", "borrow", "DAI", 1.0, day(0), 16),
    ]
    got = loans.loan_histories(spark.createDataFrame(rows, TRANSACTION), hot_rows=hot_rows).orderBy("wallet", "reserve", "loan_no").collect()
    assert [(r.wallet, r.reserve, r.loan_no, r.opened_at, r.closed_at, r.debt, r.liquidations) for r in got] == [
        ("a", "DAI", 1, day(2), day(4), 0.0, 2), ("a", "DAI", 2, day(5), None, 6.0, 1),
        ("a", "dai", 1, day(5), day(5), 0.0, 0), ("c", "DAI", 1, day(0), None, 1.0, 0)]
    assert [r.borrowed for r in got] == pytest.approx([0.3, 8.0, 1.0, 1.0])


def test_first_borrow_after_a_deposit(spark):
    rows = [("a", "deposit", "DAI", 1.0, day(0), 1), ("a", "borrow", "DAI", 1.0, day(0), 2), ("a", "borrow", "DAI", 1.0, day(0), 2), ("b", "borrow", None, 1.0, day(0), 3)]
    got = loans.scores_before_borrows(spark.createDataFrame(rows, TRANSACTION)).orderBy("seq").collect()
    assert [tuple(r) for r in got] == [("a", 2, day(0), 1, 492), ("b", 3, day(0), 0, None)]


def test_exposure_of_made_up_wallets(spark):
    def record(i, wallet, action, asset, units, price):
        return (i, wallet, "polygon", "pool", "0x1", 1, 1, 1617235200 + i, action, (None, str(units), asset, price, None, None), START)
    records = [
        record(1, "a", "deposit", "WETH", 3 * 10**18, "1000"), record(2, "a", "redeemunderlying", "WETH", 10**18, "2000.5"),
        record(3, "a", "borrow", "USDC", 500 * 10**6, "1.0"), record(3, "a", "borrow", "USDC", 500 * 10**6, "1.0"), record(4, "a", "repay", "USDC", 100 * 10**6, "1e3"),
        record(5, "b", "redeemunderlying", "WBTC", 10**8, ".5"), record(6, "b", "borrow", "WBTC", 2 * 10**8, "-7"), record(7, "b", "deposit", "XYZ", 10**18, None),
        record(8, "c", "swap", "WETH", 10**18, "2.0\n")]
    got = {r.wallet: r for r in loans.wallet_exposure(spark.createDataFrame(records, schemas.PROTOCOL_TXNS)).collect()}
    want = {"a": (4001.0, 400.0), "b": (0.0, 1.0), "c": (0.0, 0.0)}
    assert got.keys() == want.keys() and all((r.supplied_usd, r.debt_usd) == pytest.approx(want[w]) for w, r in got.items())
    assert all(r.final_score is not None for r in got.values())
