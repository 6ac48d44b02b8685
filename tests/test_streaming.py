"""Streaming jobs: results equal the batch jobs whatever the batch boundaries, and replays add nothing."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerscore.operators import features as feat_ops
from ledgerscore.operators import normalize, report, rules
from ledgerscore.sources.tables import read_protocol_txns
from ledgerscore.streaming import jobs as stream


@pytest.fixture(scope="module")
def landing(odd):
    """The odd-rows log split into five files in ingest order, as if they arrived one by one."""
    folder = tempfile.mkdtemp(prefix="ledgerscore-landing-")
    table = pq.read_table(f"{odd}/protocol_txns.parquet").sort_by("createdAt")
    step = -(-table.num_rows // 5)
    for i in range(5):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:02d}.parquet"))
    return folder


def _batch_features(spark, odd):
    return feat_ops.wallet_features(normalize.clean_protocol_log(read_protocol_txns(spark, odd)))


def test_stream_audit_equals_batch(spark, odd, landing):
    out = tempfile.mkdtemp(prefix="ledgerscore-stream-")
    got = stream.load_audit_stream(spark, landing, out, files_per_batch=2).first()
    assert tuple(got) == tuple(normalize.load_audit(read_protocol_txns(spark, odd)).first())
    again = stream.load_audit_stream(spark, landing, out, files_per_batch=2).first()
    assert tuple(again) == tuple(got)


def test_stream_daily_activity_equals_batch(spark, odd, landing):
    got = stream.daily_activity_stream(spark, landing, tempfile.mkdtemp(prefix="ledgerscore-stream-"),
                                       files_per_batch=1)
    want = feat_ops.daily_activity(normalize.clean_protocol_log(read_protocol_txns(spark, odd)))
    g = {(r.wallet, r.date): (r.events, r.volume) for r in got.collect()}
    w = {(r.wallet, r.date): (r.events, r.volume) for r in want.collect()}
    assert g.keys() == w.keys()
    assert all(g[k][0] == w[k][0] and g[k][1] == pytest.approx(w[k][1], rel=1e-9) for k in w)


def test_stream_scores_and_bands_equal_batch(spark, odd, landing):
    out = tempfile.mkdtemp(prefix="ledgerscore-stream-")
    tables = stream.rule_score_stream(spark, landing, out, files_per_batch=2)
    got = {r.wallet: (r.base_score, r.final_score) for r in stream.current_scores(spark, tables).collect()}
    feats = _batch_features(spark, odd)
    want = {r.wallet: (r.base_score, r.final_score) for r in rules.base_scores(feats).select(
        "wallet", "base_score", rules.round_score(F.col("base_score")).alias("final_score")).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][1] == want[k][1] and got[k][0] == pytest.approx(want[k][0], abs=1e-9) for k in want)
    bands = [tuple(r) for r in stream.current_bands(spark, tables).orderBy("band_no").collect()]
    summary = report.score_summary(rules.model_free_ranking(feats).join(feats, "wallet"))
    assert bands == [tuple(r) for r in report.score_bands(summary).orderBy("band_no").collect()]
    # Restarting from the checkpoint with no new files changes nothing.
    stream.rule_score_stream(spark, landing, out, files_per_batch=2)
    assert [tuple(r) for r in stream.current_bands(spark, tables).orderBy("band_no").collect()] == bands
