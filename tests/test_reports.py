"""Reports over scores: statistics, bands, cohorts, histogram, metrics and saved-result round trips."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscore.operators import report


def _scored(spark, scores):
    rows = [(f"w{i}", s, i % 5, 0.1 * (i % 3), 0.2, i % 9 + 1, 1e10 * (i % 2), 0.5, i % 4, 0.25)
            for i, s in enumerate(scores)]
    return spark.createDataFrame(rows, "wallet string, final_score int, liquidation_count bigint, "
                                       "consecutive_same_actions double, very_short_intervals double, days_active int, "
                                       "deposit_to_borrow_ratio double, repay_to_borrow_ratio double, "
                                       "unique_reserves int, healthy_patterns double")


SCORES = [0, 99, 100, 299, 300, 450, 450, 699, 700, 1000, 812, 500, 501, 37]


def test_stats_and_bands_match_brute_force(spark):
    scored = _scored(spark, SCORES)
    summary = report.score_summary(scored)
    st = report.score_stats(summary).first()
    arr = np.array(SCORES, dtype=float)
    assert st["mean"] == pytest.approx(arr.mean()) and st["median"] == pytest.approx(np.median(arr))
    assert st["std"] == pytest.approx(arr.std(ddof=1)) and (st["min"], st["max"]) == (0, 1000)
    bands = {r.band: r for r in report.score_bands(summary).collect()}
    assert len(bands) == 10 and sum(r.wallets for r in bands.values()) == len(SCORES)
    assert bands["0-100"].wallets == 3 and bands["100-200"].wallets == 1 and bands["900-1000"].wallets == 1
    assert bands["800-900"].wallets == 1 and bands["0-100"].label == "Very Poor"
    assert bands["900-1000"].label == "Outstanding"
    assert bands["400-500"].share_pct == pytest.approx(200.0 / len(SCORES))


def test_cohorts(spark):
    scored = _scored(spark, SCORES)
    pdf = scored.toPandas()
    summary = report.score_summary(scored)
    low = report.low_cohort(summary).first()
    lw = pdf[pdf.final_score < 300]
    assert low["count"] == len(lw) and low["avg_liquidations"] == pytest.approx(lw.liquidation_count.mean())
    assert low["avg_days_active"] == pytest.approx(lw.days_active.mean())
    high = report.high_cohort(summary).first()
    hw = pdf[pdf.final_score >= 700]
    assert high["count"] == len(hw)
    assert high["avg_deposit_to_borrow_ratio"] == pytest.approx(hw.deposit_to_borrow_ratio.mean(), rel=1e-12)
    empty = report.score_summary(_scored(spark, [500, 510]))
    assert report.low_cohort(empty).count() == 0 and report.high_cohort(empty).count() == 0
    doc = report.analysis_document(empty).first()
    assert doc["low_score_behavior"] is None and doc["score_stats"]["std"] == pytest.approx(np.std([500, 510], ddof=1))
    assert report.score_stats(report.score_summary(_scored(spark, [640]))).first()["std"] is None


@pytest.mark.parametrize("scores", [SCORES, [500, 500, 500], [3, 999]])
def test_histogram_matches_numpy(spark, scores):
    hist = report.score_histogram(report.score_summary(_scored(spark, scores))).orderBy("bin").collect()
    lo, hi = min(scores), max(scores)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts, edges = np.histogram(scores, bins=20, range=(lo, hi))
    assert [r.wallets for r in hist] == counts.tolist()
    assert [r.bin for r in hist] == list(range(1, 21))
    assert hist[0].lower == pytest.approx(edges[0]) and hist[-1].upper == pytest.approx(edges[-1])


def test_report_metrics_format(spark):
    scored = _scored(spark, SCORES)
    doc = report.analysis_document(report.score_summary(scored))
    ov = spark.createDataFrame([(14, 100, None, None, 100 / 14)],
                               "wallets bigint, transactions bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, "
                               "avg_transactions_per_wallet double")
    m = {r.metric: r.value for r in report.report_metrics(doc, ov).collect()}
    assert m["total_wallets"] == "14" and m["score_range"] == "0 - 1000"
    assert m["high_deposit_ratio"].count(",") >= 2 and m["low_avg_consecutive"].endswith("%")
    assert m["avg_transactions"] == "7.1"
    doc_none = report.analysis_document(report.score_summary(_scored(spark, [500])))
    m2 = {r.metric: r.value for r in report.report_metrics(doc_none, ov).collect()}
    assert m2["low_count"] == "N/A" and m2["low_avg_consecutive"] == "0.0%" and m2["high_repay_ratio"] == "0"


def test_band_report_golden_pair(spark):
    # The saved counts of a published run, with their shares and labels.
    counts = [27, 50, 101, 242, 1544, 619, 770, 144, 0, 0]
    shares = ["0.8%", "1.4%", "2.9%", "6.9%", "44.2%", "17.7%", "22.0%", "4.1%", "0.0%", "0.0%"]
    doc = spark.createDataFrame([({b: c for b, c in zip(report.BAND_NAMES, counts)},)],
                                "score_distribution map<string,bigint>")
    ranking = spark.range(sum(counts)).select(F.col("id").cast("string").alias("wallet"))
    got = report.band_report(ranking, doc).collect()
    assert [r.wallets for r in got] == counts and [r.share for r in got] == shares
    assert [r.label for r in got] == report.BAND_LABELS
