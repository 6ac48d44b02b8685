"""Ready-to-run jobs over a folder of raw tables, one function per report or table.

Every job takes a SparkSession and the folder holding the raw Parquet tables
(`protocol_txns`, `indexer_rows`, `json_drops`) and returns a DataFrame. Jobs that the scoring
process defines with a side effect (a quarantine table, a ranking CSV, an analysis document)
write it into the folder they are given, or else into a fresh one under the session's checkpoint
folder, and return what was written. Jobs that continue earlier runs keep their tables there too.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.operators import features as feat_ops
from ledgerscore.operators import normalize, report, rules, scaling
from ledgerscore.plans import histories, loans, outlook, reviews, saved_models, scoring
from ledgerscore.session import lasting_dir, work_dir
from ledgerscore.streaming import jobs as stream_jobs
from ledgerscore.sources import results
from ledgerscore.sources import indexer, json_drops
from ledgerscore.sources.lasting import log_identity
from ledgerscore.sources.tables import read_indexer_rows, read_json_drops, read_protocol_txns, table_path

def _finish(spark: SparkSession, run: scoring.ScoringResult, result: DataFrame, name: str,
            ranked: bool = False) -> DataFrame:
    """Write a job's result as a table in its own folder, release the run's cached tables, and
    return the written table (best first when it is a ranking)."""
    path = os.path.join(work_dir(spark, name), "result")
    result.write.mode("errorifexists").parquet(path)
    run.release()
    out = spark.read.parquet(path)
    if ranked:
        out = out.orderBy(F.col("final_score").desc(), F.col("wallet"))
    return out


# ---------------------------------------------------------------- loading and cleaning


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical transactions of the protocol log; fails when no valid row remains."""
    return normalize.require_rows(normalize.clean_protocol_log(read_protocol_txns(spark, data_dir)))


def amount_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw amount with its whole-token value."""
    return normalize.amount_conversion(read_protocol_txns(spark, data_dir))


def epoch_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw epoch time with its zone-less timestamp and validity."""
    return normalize.epoch_conversion(read_protocol_txns(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, removed and kept by cleaning, and distinct wallets kept."""
    return normalize.load_audit(read_protocol_txns(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped records with their first failing reason, written to a quarantine table."""
    path = os.path.join(work_dir(spark, "quarantine"), "rejected_rows")
    results.write_table(normalize.rejected_rows(read_protocol_txns(spark, data_dir)), path)
    return spark.read.parquet(path)


def amount_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted amounts of the first five kept transactions."""
    return normalize.amount_preview(load_transactions(spark, data_dir))


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records delivered more than once, with the number of copies."""
    return normalize.repeated_rows(read_protocol_txns(spark, data_dir))


# ---------------------------------------------------------------- histories and features


def event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-transaction helper values of each wallet's ordered history."""
    return feat_ops.event_sequence(load_transactions(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and volume per wallet and active date."""
    return feat_ops.daily_activity(load_transactions(spark, data_dir))


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and volume per wallet and exact action value."""
    return feat_ops.action_counts(load_transactions(spark, data_dir))


def wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 behavioural features per wallet."""
    return feat_ops.wallet_features(load_transactions(spark, data_dir))


def approx_wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 features with sketch-based per-wallet medians."""
    return feat_ops.wallet_features(load_transactions(spark, data_dir), approx_medians=True)


def _group(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return feat_ops.feature_group(wallet_features(spark, data_dir), name)
    job.__name__ = f"features_{name}"
    job.__doc__ = f"The wallet key and the {name} feature group."
    return job


features_activity = _group("activity")
features_volume = _group("volume")
features_actions = _group("actions")
features_risk = _group("risk")
features_portfolio = _group("portfolio")
features_timing = _group("timing")
features_patterns = _group("patterns")
features_liquidation = _group("liquidation")
features_consistency = _group("consistency")


# ---------------------------------------------------------------- rule scores and reports


def rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scorecard term per wallet and the clipped rule score."""
    return rules.rule_breakdown(wallet_features(spark, data_dir))


def base_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule score per wallet."""
    return rules.base_scores(wallet_features(spark, data_dir))


def _model_free(spark: SparkSession, data_dir: str) -> scoring.ScoringResult:
    return scoring.model_free(scoring.compute_features(load_transactions(spark, data_dir)))


def wallet_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model-free ranking, also written to `out_dir` as CSV with a header, best first."""
    run = _model_free(spark, data_dir)
    results.write_ranking_csv(run.ranking(), os.path.join(out_dir or work_dir(spark, "ranking"), "wallet_scores.csv"))
    return _finish(spark, run, run.ranking(), "wallet_ranking", ranked=True)


def _summary_job(spark: SparkSession, data_dir: str, build, name: str) -> DataFrame:
    run = _model_free(spark, data_dir)
    return _finish(spark, run, build(report.score_summary(run.scored_features())), name)


def score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, deviation, minimum and maximum of the model-free scores."""
    return _summary_job(spark, data_dir, report.score_stats, "score_stats")


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallets per 100-point band with share and label."""
    return _summary_job(spark, data_dir, report.score_bands, "score_bands").orderBy("band_no")


def low_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of wallets scoring below 300."""
    return _summary_job(spark, data_dir, report.low_cohort, "low_cohort")


def high_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of wallets scoring 700 or more."""
    return _summary_job(spark, data_dir, report.high_cohort, "high_cohort")


def analysis_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested analysis of the model-free scores as one row."""
    return _summary_job(spark, data_dir, report.analysis_document, "analysis_document")


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallets, transactions, period and transactions per wallet."""
    return report.overview(load_transactions(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of the model-free scores."""
    return _summary_job(spark, data_dir, report.score_histogram, "score_histogram").orderBy("bin")


def score_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallets per (days_active, final_score) point."""
    run = _model_free(spark, data_dir)
    return _finish(spark, run, report.score_points(run.scored_features(), "days_active"), "score_by_days")


def score_by_liquidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallets per (liquidation_count, final_score) point."""
    run = _model_free(spark, data_dir)
    return _finish(spark, run, report.score_points(run.scored_features(), "liquidation_count"),
                   "score_by_liquidations")


def report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's named values as formatted text."""
    tx = load_transactions(spark, data_dir)
    run = scoring.model_free(scoring.compute_features(tx))
    doc = report.analysis_document(report.score_summary(run.scored_features()))
    return _finish(spark, run, report.report_metrics(doc, report.overview(tx)), "report_metrics")


def scores_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-free ranking written as CSV and read back with its declared schema."""
    path = os.path.join(work_dir(spark, "ranking"), "wallet_scores.csv")
    run = _model_free(spark, data_dir)
    results.write_ranking_csv(run.ranking(), path)
    run.release()
    return results.read_ranking_csv(spark, path)


def analysis_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis document written as JSON and read back with its declared schema."""
    path = os.path.join(work_dir(spark, "analysis"), "analysis.json")
    results.write_analysis_json(analysis_document(spark, data_dir), path)
    return results.read_analysis_json(spark, path)


def build_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Band table rebuilt from the saved ranking CSV and analysis document.

    `out_dir` receives both, and the report's named metrics as the Parquet table report_metrics.
    """
    base = out_dir or work_dir(spark, "report")
    tx = load_transactions(spark, data_dir)
    run = scoring.model_free(scoring.compute_features(tx))
    doc = report.analysis_document(report.score_summary(run.scored_features()))
    ranking_path, doc_path = os.path.join(base, "wallet_scores.csv"), os.path.join(base, "analysis.json")
    results.write_ranking_csv(run.ranking(), ranking_path)
    results.write_analysis_json(doc, doc_path)
    saved_ranking = results.read_ranking_csv(spark, ranking_path)
    saved_doc = results.read_analysis_json(spark, doc_path)
    # The named metrics are rebuilt from the saved document too and kept beside the band table.
    results.write_table(report.report_metrics(saved_doc, report.overview(tx)), os.path.join(base, "report_metrics"))
    run.release()
    return report.band_report(saved_ranking, saved_doc)


def approx_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics with a sketch median and exact mean, deviation and range."""
    run = _model_free(spark, data_dir)
    return _finish(spark, run, run.scores.agg(
        F.avg("final_score").cast("double").alias("mean"),
        F.percentile_approx("final_score", 0.5, 10000).cast("double").alias("median"),
        F.stddev_samp("final_score").cast("double").alias("std"),
        F.min("final_score").cast("int").alias("min"),
        F.max("final_score").cast("int").alias("max"),
    ), "approx_score_stats")


def approx_wallet_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact kept rows and the distinct wallet count of a HyperLogLog sketch (0.4% standard error)."""
    tx = load_transactions(spark, data_dir)
    return tx.agg(F.count(F.lit(1)).cast("bigint").alias("rows_kept"),
                  F.hll_sketch_estimate(F.hll_sketch_agg("wallet", 16)).cast("bigint").alias("wallets"))


# ---------------------------------------------------------------- models and the whole run


def robust_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 32 features robust-scaled across wallets."""
    return scaling.robust_scale(wallet_features(spark, data_dir), feat_ops.FEATURE_COLUMNS)


def anomaly_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six robust-scaled outlier-detection inputs."""
    return scaling.robust_scale(wallet_features(spark, data_dir), scoring.ANOMALY_INPUTS)


def approx_anomaly_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six outlier inputs scaled with sketch quartiles."""
    return scaling.robust_scale(wallet_features(spark, data_dir), scoring.ANOMALY_INPUTS, approx=True)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest score and outlier flag per wallet."""
    from ledgerscore.operators import isolation
    feats = scoring.compute_features(load_transactions(spark, data_dir))
    inputs = scaling.robust_scale(feats, scoring.ANOMALY_INPUTS)
    run = scoring.ScoringResult(feats, feats)
    return _finish(spark, run, isolation.anomaly_scores(inputs, scoring.ANOMALY_INPUTS), "anomaly_scores")


def anomaly_penalized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule score minus the outlier penalty, without refinement."""
    feats = scoring.compute_features(load_transactions(spark, data_dir))
    pen = scoring.penalized_scores(feats)
    out = pen.select("wallet", "base_score", "is_anomaly", "penalized_score",
                     rules.round_score(F.col("penalized_score")).alias("final_score"))
    return _finish(spark, scoring.ScoringResult(feats, feats), out, "anomaly_penalized_scores")


def _full_run(spark: SparkSession, data_dir: str) -> scoring.ScoringResult:
    return scoring.final_scores(scoring.compute_features(load_transactions(spark, data_dir)))


def final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages of the hybrid score per wallet."""
    run = _full_run(spark, data_dir)
    return _finish(spark, run, run.scores, "final_scores")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features the refinement forest relies on most."""
    from ledgerscore.operators import refine
    run = _full_run(spark, data_dir)
    run.release()
    return refine.feature_importance(spark, run.model, feat_ops.FEATURE_COLUMNS)


def score_wallets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole run: final scores ranked best first; ranking CSV and analysis JSON written to `out_dir`."""
    run = _full_run(spark, data_dir)
    base = out_dir or work_dir(spark, "score_wallets")
    scores_path = os.path.join(base, "scores")
    run.scores.write.parquet(scores_path)
    saved = scoring.ScoringResult(run.features, spark.read.parquet(scores_path), run.model)
    results.write_ranking_csv(saved.ranking(), os.path.join(base, "wallet_scores.csv"))
    results.write_analysis_json(saved.analysis(), os.path.join(base, "analysis.json"))
    run.release()
    return saved.ranking()


def final_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics, band counts and cohort sizes of the learned final scores."""
    run = _full_run(spark, data_dir)
    doc = run.analysis()
    return _finish(spark, run, doc.select(
        "score_stats.*",
        F.coalesce(F.col("low_score_behavior.count"), F.lit(0)).cast("bigint").alias("low_count"),
        F.coalesce(F.col("high_score_behavior.count"), F.lit(0)).cast("bigint").alias("high_count"),
        F.col("score_distribution").alias("band_counts"),
    ), "final_score_report")


# ---------------------------------------------------------------- the second indexer


def text_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's event-time text parsed into zone-less UTC timestamps."""
    return indexer.text_timestamps(read_indexer_rows(spark, data_dir))


def alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export mapped onto canonical transactions by column aliases and cleaned."""
    return indexer.clean_indexer_rows(read_indexer_rows(spark, data_dir))


def indexer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's wallets ranked by model-free score; ranking also written as CSV."""
    tx = normalize.require_rows(alias_resolution(spark, data_dir))
    run = scoring.model_free(scoring.compute_features(tx))
    results.write_ranking_csv(run.ranking(), os.path.join(work_dir(spark, "indexer_ranking"), "wallet_scores.csv"))
    return _finish(spark, run, run.ranking(), "indexer_ranking", ranked=True)


# ---------------------------------------------------------------- received JSON files


def json_envelope_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope form and record count per received file; rejected files also written aside."""
    drops = read_json_drops(spark, data_dir)
    path = os.path.join(work_dir(spark, "json_rejected"), "rejected_files")
    results.write_table(json_drops.rejected_files(drops), path)
    return json_drops.envelope_scan(drops)


def json_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical transactions of every readable file, each file resolved on its own."""
    return json_drops.json_transactions(read_json_drops(spark, data_dir))


def json_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: form, records read, rows kept and removed."""
    return json_drops.file_audit(read_json_drops(spark, data_dir))


def _score_files(spark: SparkSession, drops: DataFrame, out_dir: str, ranking_name: str, analysis_name: str) -> DataFrame:
    """Score the records of all readable files together; save ranking, analysis and rejected files."""
    results.write_table(json_drops.rejected_files(drops), os.path.join(out_dir, "rejected_files"))
    # Parsed once: features and models read the transactions several times.
    staged = os.path.join(work_dir(spark, "json_transactions"), "transactions")
    json_drops.json_transactions(drops).write.parquet(staged)
    feats = scoring.compute_features(normalize.require_rows(spark.read.parquet(staged)), order_cols=("ts", "file_id", "position"))
    run = scoring.final_scores(feats)
    scores_path = os.path.join(work_dir(spark, "json_scores"), "scores")
    run.scores.write.parquet(scores_path)
    saved = scoring.ScoringResult(run.features, spark.read.parquet(scores_path), run.model)
    ranking_path = os.path.join(out_dir, ranking_name)
    results.write_ranking_csv(saved.ranking(), ranking_path)
    results.write_analysis_json(saved.analysis(), os.path.join(out_dir, analysis_name))
    run.release()
    return results.read_ranking_csv(spark, ranking_path).orderBy(F.col("final_score").desc(), F.col("wallet"))


def score_json_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole scoring run over the received files; rejected files listed in a side table."""
    return _score_files(spark, read_json_drops(spark, data_dir), work_dir(spark, "score_json_drops"), "wallet_scores.csv", "analysis.json")


def score_json_path(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """The whole scoring run over the JSON files under `path`, or over one file.

    `out_dir` receives wallet_credit_scores.csv (the returned ranking), analysis_results.json and
    rejected_files, each as a folder of part files. Results that are there already are kept: the
    run then fails.
    """
    return _score_files(spark, json_drops.read_json_files(spark, path), out_dir, "wallet_credit_scores.csv", "analysis_results.json")


# ---------------------------------------------------------------- all three sources together

# Source names in the order used to break ties of equal event times.
SOURCES = ["protocol_txns", "indexer_rows", "json_drops"]


def _all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    protocol = normalize.clean_protocol_log(read_protocol_txns(spark, data_dir)).select(
        F.lit(SOURCES[0]).alias("source"), F.col("seq").alias("source_id"), F.lit(0).alias("position"),
        "wallet", "action", "reserve", "amount", "ts")
    indexed = indexer.clean_indexer_rows(read_indexer_rows(spark, data_dir)).select(
        F.lit(SOURCES[1]).alias("source"), F.col("seq").alias("source_id"), F.lit(0).alias("position"),
        "wallet", "action", "reserve", "amount", "ts")
    dropped = json_drops.json_transactions(read_json_drops(spark, data_dir)).select(
        F.lit(SOURCES[2]).alias("source"), F.col("file_id").alias("source_id"), "position",
        "wallet", "action", "reserve", "amount", "ts")
    return protocol.unionByName(indexed).unionByName(dropped)


def all_sources_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical transactions of all three sources with each row's origin."""
    return _all_sources(spark, data_dir)


def all_sources_base_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule score and model-free score per wallet over the combined transactions."""
    tx = _all_sources(spark, data_dir).withColumn(
        "source_no", F.when(F.col("source") == SOURCES[0], 0).when(F.col("source") == SOURCES[1], 1).otherwise(2))
    # Parsed once: the features read the transactions several times.
    staged = os.path.join(work_dir(spark, "all_sources"), "transactions")
    tx.write.parquet(staged)
    tx = normalize.require_rows(spark.read.parquet(staged))
    feats = feat_ops.wallet_features(tx, order_cols=("ts", "source_no", "source_id", "position"))
    return rules.base_scores(feats).select("wallet", "base_score",
                                           rules.round_score(F.col("base_score")).alias("final_score"))


def source_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, removed and kept, wallets kept and files rejected, per raw source."""
    protocol = normalize.load_audit(read_protocol_txns(spark, data_dir)).select(
        F.lit(SOURCES[0]).alias("source"), "rows_read", "rows_kept", "wallets", F.lit(0).cast("bigint").alias("files_rejected"))
    raw_ix = read_indexer_rows(spark, data_dir)
    ix_kept = indexer.clean_indexer_rows(raw_ix).groupBy("wallet").agg(F.count(F.lit(1)).alias("n"))
    ix = (ix_kept.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_kept"),
                      F.count(F.lit(1)).cast("bigint").alias("wallets"))
          .withColumn("_one", F.lit(1))
          .join(raw_ix.agg(F.count(F.lit(1)).cast("bigint").alias("rows_read")).withColumn("_one", F.lit(1)), "_one")
          .select(F.lit(SOURCES[1]).alias("source"), "rows_read", "rows_kept", "wallets",
                  F.lit(0).cast("bigint").alias("files_rejected")))
    drops = read_json_drops(spark, data_dir)
    scan = json_drops.envelope_scan(drops).agg(
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count_if(F.col("form") == "rejected").cast("bigint").alias("files_rejected"))
    js_kept = json_drops.json_transactions(drops).groupBy("wallet").agg(F.count(F.lit(1)).alias("n"))
    js = (js_kept.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_kept"),
                      F.count(F.lit(1)).cast("bigint").alias("wallets"))
          .withColumn("_one", F.lit(1)).join(scan.withColumn("_one", F.lit(1)), "_one")
          .select(F.lit(SOURCES[2]).alias("source"), "rows_read", "rows_kept", "wallets", "files_rejected"))
    out = protocol.unionByName(ix).unionByName(js)
    return out.select("source", "rows_read", (F.col("rows_read") - F.col("rows_kept")).alias("rows_removed"),
                      "rows_kept", "wallets", "files_rejected")


# ---------------------------------------------------------------- streaming over the arriving log


def log_files(data_dir: str) -> str:
    """A path pattern for the log, be it one Parquet file or a folder of part files."""
    return f"{table_path(data_dir, 'protocol_txns')}*"


def _stream_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The lasting folder of a stream over one log: its progress, state and tables."""
    place = hashlib.sha256(log_files(data_dir).encode()).hexdigest()[:16]
    return lasting_dir(spark, f"{name}-{place}-{log_identity(read_protocol_txns(spark, data_dir))}")


def streaming_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning counts kept current while the log arrives as a stream."""
    return stream_jobs.load_audit_stream(spark, log_files(data_dir), _stream_dir(spark, "stream_audit", data_dir))


def streaming_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-wallet daily rows and volume kept current from the stream."""
    return stream_jobs.daily_activity_stream(spark, log_files(data_dir), _stream_dir(spark, "stream_daily", data_dir))


def streaming_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wallet's rule score and model-free score, kept current from the stream."""
    tables = stream_jobs.rule_score_stream(spark, log_files(data_dir), _stream_dir(spark, "stream_scores", data_dir))
    return stream_jobs.current_scores(spark, tables)


def streaming_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live wallet counts per score band from the score stream."""
    tables = stream_jobs.rule_score_stream(spark, log_files(data_dir), _stream_dir(spark, "stream_bands", data_dir))
    return stream_jobs.current_bands(spark, tables)


# ---------------------------------------------------------------- daily merge into a lasting table


def daily_score_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rescore wallets once per ingest date and upsert them into a lasting score table.

    A later run with the same table continues after the last date completed. By default the table
    belongs to the log: it is found again as long as the log only grows.
    """
    from ledgerscore.plans import daily_merge
    raw = read_protocol_txns(spark, data_dir)
    return daily_merge.merge_daily(spark, raw, table_dir or lasting_dir(spark, f"daily_scores-{log_identity(raw)}"))


def _history_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> histories.HistoryStore:
    """The store of wallet histories, up to date with the log."""
    raw = read_protocol_txns(spark, data_dir)
    store = histories.HistoryStore(spark, store_dir or lasting_dir(spark, f"histories-{log_identity(raw)}"))
    store.update(raw)
    return store


def wallet_history_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every wallet's cleaned history from the lasting store, after adding the log's new ingest dates."""
    return histories.with_positions(_history_store(spark, data_dir, store_dir).histories())


def wallet_score_history(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The score of every wallet after each ingest date on which rows of it arrived, kept in a lasting table."""
    store = _history_store(spark, data_dir, store_dir)
    return histories.update_score_history(store, store.folder + "-scores")


def band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallets that moved between score bands, or stayed in theirs, month by month."""
    return histories.band_migration(normalize.require_rows(normalize.clean_protocol_log(read_protocol_txns(spark, data_dir), ingest_date=True)))


# ---------------------------------------------------------------- saved models and reviews of the scores


def score_with_saved_models(spark: SparkSession, data_dir: str, fit_date: dt.date = dt.date(2021, 8, 1), models_dir: str | None = None) -> DataFrame:
    """Score wallets with rows ingested from `fit_date` on by models fitted on the rows before it.

    The models are fitted and saved when `models_dir` is not given; later runs can name that folder
    to score with the same models.
    """
    known, active = _before_and_since(spark, data_dir, fit_date)
    if models_dir is None:
        models_dir = os.path.join(work_dir(spark, "models"), "fitted")
        fitted = scoring.compute_features(normalize.require_rows(known))
        saved_models.fit_models(fitted, models_dir)
        fitted.unpersist()
    feats = scoring.compute_features(active)
    return _finish(spark, scoring.ScoringResult(feats, feats), saved_models.score_wallets(feats, models_dir), "score_with_saved_models")


def _before_and_since(spark: SparkSession, data_dir: str, date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Rows ingested before a date, and the whole histories of wallets with rows ingested since."""
    tx = normalize.clean_protocol_log(read_protocol_txns(spark, data_dir), ingest_date=True)
    active = tx.filter(F.col("ingest_date") >= F.lit(date)).select("wallet").distinct()
    return tx.filter(F.col("ingest_date") < F.lit(date)), tx.join(active, "wallet", "left_semi")


def feature_drift(spark: SparkSession, data_dir: str, fit_date: dt.date = dt.date(2021, 8, 1)) -> DataFrame:
    """How far the features of wallets active since `fit_date` have moved from those known before it."""
    known, active = _before_and_since(spark, data_dir, fit_date)
    return outlook.feature_drift(scoring.compute_features(normalize.require_rows(known)), scoring.compute_features(active))


def liquidation_forecast(spark: SparkSession, data_dir: str, learn_from: dt.datetime = dt.datetime(2021, 6, 1),
                         forecast_from: dt.datetime = dt.datetime(2021, 8, 1)) -> DataFrame:
    """Each wallet's chance of being liquidated in the 61 days from `forecast_from` on."""
    return outlook.liquidation_forecast(load_transactions(spark, data_dir), learn_from, forecast_from)


def score_backtest(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2021, 7, 1)) -> DataFrame:
    """Per score band of the wallets' histories before `cutoff`: how many were liquidated afterwards."""
    return reviews.backtest(load_transactions(spark, data_dir), cutoff)


def split_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that are scored as several wallets because their spelling varies."""
    return reviews.split_wallets(load_transactions(spark, data_dir))


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of wallets with repeated deliveries, with every copy and with each record once."""
    return reviews.redelivery_impact(read_protocol_txns(spark, data_dir))


def asset_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, volume and share per wallet and asset."""
    return reviews.asset_breakdown(load_transactions(spark, data_dir))


# ---------------------------------------------------------------- loans and debts


def loan_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan with its start, end, amount, remaining debt and liquidations."""
    return loans.loan_histories(load_transactions(spark, data_dir))


def borrow_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score that each borrower had just before borrowing."""
    return loans.scores_before_borrows(load_transactions(spark, data_dir))


def wallet_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollars supplied and owed by each wallet, next to its score."""
    return loans.wallet_exposure(read_protocol_txns(spark, data_dir))
