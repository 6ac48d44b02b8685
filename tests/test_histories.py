"""Lasting histories and scores as of earlier dates: additions in any steps agree, and so do scores from scratch."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerscore.operators import normalize, ordering
from ledgerscore.sources.tables import read_protocol_txns


@pytest.fixture(scope="module")
def raw(spark, odd):
    """Rows of 200 wallets and of the wallet with most rows, cut to its first 300."""
    log = read_protocol_txns(spark, odd)
    busy = log.groupBy("userWallet").count().orderBy(F.desc("count")).first()[0]
    some = log.filter(F.pmod(F.xxhash64("userWallet"), F.lit(5)) == 0).unionByName(log.filter(F.col("userWallet") == busy).orderBy("record_id").limit(300))
    return some.distinct().persist()


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_positions_follow_time_and_seq(spark, raw):
    tx = normalize.clean_protocol_log(raw)
    want = {}
    for r in sorted(tx.collect(), key=lambda r: (r.wallet, r.ts, r.seq)):
        want.setdefault(r.wallet, []).append((r.ts, r.seq))
    for hot_rows in (40, 100_000):
        got = {}
        for r in ordering.numbered(tx, ["ts", "seq"], hot_rows=hot_rows).collect():
            got.setdefault(r.wallet, []).append((r.position, r.ts, r.seq))
        assert got.keys() == want.keys()
        for wallet, rows in got.items():
            assert [p for p, _, _ in sorted(rows)] == list(range(1, len(rows) + 1))
            assert [(t, s) for _, t, s in sorted(rows)] == want[wallet]
