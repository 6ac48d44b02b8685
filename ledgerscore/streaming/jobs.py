"""Streaming jobs over the arriving protocol log.

The log arrives as files of raw records in ingest order. Rows can arrive weeks after their
event time and none may be dropped, so no watermark is set: state is kept per wallet (and per
wallet and date), which is bounded by the number of wallets and active dates, not by rows.

* `load_audit_stream` and `daily_activity_stream` use Spark's stateful streaming aggregation;
  every micro-batch writes the complete current result, replacing the previous snapshot.
* `rule_score_stream` uses foreachBatch: each batch is cleaned and appended to a history table
  under its batch id, in buckets of wallets; the wallets it touched are rescored from their whole
  history, read from their buckets, and the new
  scores and the band moves (old band -1, new band +1) are written under the same batch id. A
  replayed batch overwrites its own folder, so restarts never double-count.

Progress is tracked in a streaming checkpoint folder, so a stopped job resumes after the last
committed batch.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore import schemas
from ledgerscore.operators import features as feat_ops
from ledgerscore.operators import normalize, report, rules
from ledgerscore.plans.histories import HistoryStore


def read_log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                    file_glob: str = "*.parquet") -> DataFrame:
    """The raw protocol log as a stream of the parquet files arriving in the `source` folder.

    Files are read with the log's declared schema, oldest first; `file_glob` selects the log's
    files when the folder holds other files too.
    """
    reader = (spark.readStream.schema(schemas.PROTOCOL_TXNS).option("pathGlobFilter", file_glob)
              .option("latestFirst", "false"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


# ---------------------------------------------------------------- running audit


def load_audit_stream(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None,
                      file_glob: str = "*.parquet") -> DataFrame:
    """Run the audit stream to the end of the available input and return the current audit row.

    The stream keeps per-wallet read and kept counts (null wallets are one group); the audit row
    is their sum, and the exact distinct count of wallets with at least one kept row.
    """
    raw = read_log_stream(spark, source, files_per_batch, file_glob)
    typed = normalize.typed_protocol_rows(raw).withColumn("kept", normalize.rejection_reason().isNull())
    per_wallet = typed.groupBy("wallet").agg(F.count(F.lit(1)).alias("n"), F.count_if("kept").alias("n_kept"))
    state_path = os.path.join(out_dir, "wallet_counts")
    _run(per_wallet.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(state_path)),
         os.path.join(out_dir, "checkpoint"))
    counts = spark.read.parquet(state_path)
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum("n") - F.sum("n_kept"), F.lit(0)).cast("bigint").alias("rows_removed"),
        F.coalesce(F.sum("n_kept"), F.lit(0)).cast("bigint").alias("rows_kept"),
        F.count_if(F.col("n_kept") > 0).cast("bigint").alias("wallets"),
    )


# ---------------------------------------------------------------- daily activity


def daily_activity_stream(spark: SparkSession, source: str, out_dir: str,
                          files_per_batch: int | None = None, file_glob: str = "*.parquet") -> DataFrame:
    """Run the daily-activity stream and return rows and volume per wallet and event date.

    A late row updates the date of its event time: the state is keyed by (wallet, event date).
    """
    raw = read_log_stream(spark, source, files_per_batch, file_glob)
    daily = feat_ops.daily_activity(normalize.clean_protocol_log(raw))
    path = os.path.join(out_dir, "daily_activity")
    _run(daily.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(path)),
         os.path.join(out_dir, "checkpoint"))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- rule scores and bands


@dataclass
class ScoreTables:
    """Folders of the score stream: cleaned history, score upserts and band moves, by batch id."""

    root: str

    @property
    def history(self) -> str:
        return os.path.join(self.root, "history")

    @property
    def scores(self) -> str:
        return os.path.join(self.root, "scores")

    @property
    def band_moves(self) -> str:
        return os.path.join(self.root, "band_moves")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")


def _batch_folder(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch_id={batch_id}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def current_scores(spark: SparkSession, tables: ScoreTables, up_to: int | None = None) -> DataFrame:
    """The latest score of every wallet: the upsert with the highest batch id."""
    if not _exists(spark, tables.scores):
        return spark.createDataFrame([], "wallet string, base_score double, final_score int")
    log = spark.read.parquet(tables.scores)
    if up_to is not None:
        log = log.filter(F.col("batch_id") <= up_to)
    latest = log.groupBy("wallet").agg(F.max_by(F.struct("base_score", "final_score"), "batch_id").alias("_s"))
    return latest.select("wallet", "_s.base_score", "_s.final_score")


def _score_batch(tables: ScoreTables, order_cols=feat_ops.DEFAULT_ORDER):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned = normalize.clean_protocol_log(batch)
        folder = _batch_folder(tables.history, batch_id)
        (cleaned.withColumn("bucket", HistoryStore.bucket()).hint("rebalance", F.col("bucket")).sortWithinPartitions("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(folder))
        if spark.read.schema("wallet string").parquet(folder).isEmpty():
            return
        changed = spark.read.parquet(folder).select("wallet", "bucket").distinct()
        # Only the buckets of the batch's wallets are read again.
        needed = [r[0] for r in changed.select("bucket").distinct().collect()]
        history = spark.read.parquet(tables.history).filter((F.col("batch_id") <= batch_id) & F.col("bucket").isin(needed))
        touched = history.drop("batch_id", "bucket").join(changed, "wallet", "left_semi")
        feats = feat_ops.wallet_features(touched, order_cols)
        fresh = rules.base_scores(feats).select(
            "wallet", "base_score", rules.round_score(F.col("base_score")).alias("final_score"))
        fresh.write.mode("overwrite").parquet(_batch_folder(tables.scores, batch_id))
        before = current_scores(spark, tables, up_to=batch_id - 1)
        after = spark.read.parquet(_batch_folder(tables.scores, batch_id))
        moves_out = before.join(after.select("wallet"), "wallet", "left_semi").select(
            report.band_of(F.col("final_score")).alias("band_no"), F.lit(-1).alias("delta"))
        moves_in = after.select(report.band_of(F.col("final_score")).alias("band_no"), F.lit(1).alias("delta"))
        (moves_out.unionByName(moves_in).groupBy("band_no").agg(F.sum("delta").cast("bigint").alias("delta"))
         .write.mode("overwrite").parquet(_batch_folder(tables.band_moves, batch_id)))
    return apply


def rule_score_stream(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None,
                      file_glob: str = "*.parquet") -> ScoreTables:
    """Run the score stream to the end of the available input; returns its tables."""
    tables = ScoreTables(out_dir)
    raw = read_log_stream(spark, source, files_per_batch, file_glob)
    _run(raw.writeStream.foreachBatch(_score_batch(tables)), tables.checkpoint)
    return tables


def current_bands(spark: SparkSession, tables: ScoreTables) -> DataFrame:
    """Ten score bands with the live wallet counts: the sum of all band moves."""
    if _exists(spark, tables.band_moves):
        counts = spark.read.parquet(tables.band_moves).groupBy("band_no").agg(F.sum("delta").alias("wallets"))
    else:
        counts = spark.createDataFrame([], "band_no int, wallets bigint")
    summary = counts.select((F.col("band_no") * 100).cast("int").alias("score"), F.col("wallets").cast("bigint"))
    return report.score_bands(summary.filter(F.col("wallets") != 0))
