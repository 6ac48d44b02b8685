"""Ingestion: JSON envelopes and records, the second indexer, cleaning audits."""

import datetime as dt
import json
import math

import duckdb
import pyarrow.parquet as pq
import pytest

from ledgerscore import jobs
from ledgerscore.operators import normalize
from ledgerscore.sources.tables import  read_protocol_txns

AS_OF = dt.datetime(2022, 1, 1)


# Made-up files, each with the rows it gives: position, wallet, action, asset, amount, time.
APRIL = dt.datetime(2021, 4, 1)
FILES = [
    ('[{"userWallet": "a", "action": "repay", "timestamp": 1617235200, "actionData": {"amount": "-3e18", "assetSymbol": "DAI"}}]',
     [(0, "a", "repay", "DAI", 3.18e-16, APRIL)]),
    ('[{"userWallet": null, "action": "repay", "timestamp": 1617235200}, {"userWallet": "b", "action": "", "timestamp": 1617235200}]',
     [(1, "b", "", "unknown", 0.0, APRIL)]),
    ('{"data": [{"user": "c", "event": "borrow", "time": "2021-04-01T02:00:00+02:00", "currency": "DAI", "size": 5e17}]}',
     [(0, "c", "borrow", "DAI", 5.17e-17, APRIL)]),
    ('{"meta": 1, "rows": [{"WALLET": "d", "METHOD": "deposit", "DATE": "2021-04-01"}, 7, {"METHOD": "deposit", "DATE": "2021-04-01"}]}',
     [(0, "d", "deposit", "unknown", 0.0, APRIL)]),
    ('{"account": "e", "function": "deposit", "volume": "1000000000000000000"}', [(0, "e", "deposit", "unknown", 1.0, AS_OF)]),
    ('{"transactions": {"userWallet": "f"}, "data": [{"userWallet": "f"}]}', []),
    ('[{"userWallet": "g", "action": "deposit", "timestamp": "soon"}]', []),
    ("[]", []), ("not JSON", []),
]


def test_cleaning_matches_duckdb_and_adds_up(spark, odd):
    raw = read_protocol_txns(spark, odd)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW protocol_txns AS SELECT * FROM read_parquet('{odd}/protocol_txns.parquet')")
    kept = normalize.clean_protocol_log(raw)
    want = con.execute(normalize.LOAD_TRANSACTIONS_SQL).df()
    assert kept.count() == len(want)
    got_amounts = sorted(r.amount for r in kept.collect())
    assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=0) for a, b in zip(got_amounts, sorted(want.amount)))
    rejected = normalize.rejected_rows(raw)
    assert kept.count() + rejected.count() == raw.count()
    audit = normalize.load_audit(raw).first()
    want_audit = con.execute(normalize.LOAD_AUDIT_SQL).fetchone()
    assert tuple(audit) == tuple(want_audit)
    want_rej = sorted(con.execute(normalize.REJECTED_ROWS_SQL).fetchall())
    assert sorted(tuple(r) for r in rejected.collect()) == want_rej


def test_no_valid_rows_fails(spark):
    empty = spark.createDataFrame([], "wallet string, action string, reserve string, amount double, "
                                      "ts timestamp_ntz, seq bigint")
    with pytest.raises(normalize.NoValidTransactions):
        normalize.require_rows(empty)


def test_repeated_rows(spark, odd):
    raw = read_protocol_txns(spark, odd)
    got = {r.record_id: r.copies for r in normalize.repeated_rows(raw).collect()}
    pdf = pq.read_table(f"{odd}/protocol_txns.parquet").to_pandas()
    pdf["key"] = pdf.astype(str).agg("|".join, axis=1)
    counts = pdf.groupby("key").agg(rid=("record_id", "first"), n=("record_id", "size"))
    want = {int(r.rid): int(r.n) for r in counts.itertuples() if r.n >= 2}
    assert got == want


def test_combined_scores_parse_received_files_once(spark, sf001):
    """The features read staged transactions, not the files again."""
    assert not [f for f in jobs.all_sources_base_scores(spark, sf001).inputFiles() if "json_drops" in f]
