"""Daily merge into a lasting table: per-date and catch-up runs agree, reruns and resumes are safe."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerscore import schemas
from ledgerscore.operators import features as feat_ops
from ledgerscore.operators import normalize, rules
from ledgerscore.plans import daily_merge


def _log(spark):
    base = dt.datetime(2021, 4, 1)
    rows = []
    plan = [("0xa", "deposit", 0, 0), ("0xa", "borrow", 1, 0), ("0xb", "deposit", 1, 1), ("0xa", "repay", 2, 2),
            ("0xc", "deposit", 0, 2), ("0xb", None, 2, 2), ("0xa", "deposit", 0, 3), ("0xb", "repay", 2, 3)]
    for i, (wallet, action, event_day, ingest_day) in enumerate(plan):
        ts = int((base + dt.timedelta(days=event_day, hours=i) - dt.datetime(1970, 1, 1)).total_seconds())
        rows.append((i + 1, wallet, "polygon", "pool", f"0x{i:064x}", i, 100 + i, ts, action,
                     (None, "1000000000000000000", "DAI", None, None, None),
                     base + dt.timedelta(days=ingest_day, hours=i)))
    return spark.createDataFrame(rows, schemas.PROTOCOL_TXNS)


def _expected(raw):
    feats = feat_ops.wallet_features(normalize.clean_protocol_log(raw))
    return {r.wallet: r.final_score for r in rules.model_free_ranking(feats).collect()}


def test_per_date_and_catch_up_agree(spark):
    raw = _log(spark)
    want = _expected(raw)
    per_date = daily_merge.merge_daily(spark, raw, tempfile.mkdtemp(prefix="ledgerscore-merge-"), catch_up=False)
    catch_up = daily_merge.merge_daily(spark, raw, tempfile.mkdtemp(prefix="ledgerscore-merge-"), catch_up=True)
    a = {r.wallet: (r.final_score, r.last_date) for r in per_date.collect()}
    b = {r.wallet: (r.final_score, r.last_date) for r in catch_up.collect()}
    assert a == b
    assert {w: s for w, (s, _) in a.items()} == want
    assert a["0xa"][1] == dt.date(2021, 4, 4) and a["0xc"][1] == dt.date(2021, 4, 3)


def test_rerun_and_resume(spark):
    raw = _log(spark)
    folder = tempfile.mkdtemp(prefix="ledgerscore-merge-")
    days = daily_merge.ingest_dates(raw)
    daily_merge.run_date(spark, raw, folder, days[0])
    first = {tuple(r) for r in daily_merge.current_table(spark, folder).collect()}
    daily_merge.run_date(spark, raw, folder, days[0])
    assert {tuple(r) for r in daily_merge.current_table(spark, folder).collect()} == first
    done = daily_merge.merge_daily(spark, raw, folder, catch_up=False)
    table = {tuple(r) for r in done.collect()}
    daily_merge.run_date(spark, raw, folder, days[1])
    assert {tuple(r) for r in daily_merge.current_table(spark, folder).collect()} == table
    assert {r[0]: r[1] for r in table} == _expected(raw)
