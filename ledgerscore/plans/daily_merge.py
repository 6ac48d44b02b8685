"""Daily rescoring merged into a lasting score table.

The log is processed once per ingest date (the date of createdAt), in date order. A run for
date d takes the wallets that received kept rows on d, rescores them with the model-free score
from all rows ingested up to the end of d (late rows count like any other), and upserts them by
wallet. The lasting table is an upsert log: one folder per ingest date holding the rescored
wallets, plus a completion marker; the current table keeps, per wallet, the row of its latest
date. Rerunning a date rewrites its folder with the same rows, so the table does not change, and
a stopped job resumes from the first date without a marker.

Cleaned histories lie in a store beside the upserts, so a run reads the new rows of the log and the
buckets of the wallets they belong to.

When several dates are pending (a first load, or a job that fell behind), catch-up mode runs
them as one step: every wallet changed on any pending date is rescored from all rows ingested
up to the end of the last pending date, with last_date its latest pending ingest date, and every
pending date is marked complete. The table after the last date is the same as with one run per
date, at the cost of one scoring pass instead of one per date.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.plans.histories import HistoryStore, rule_scores

MARKER = "_COMPLETED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def _date_folder(table_dir: str, day: _dt.date) -> str:
    return os.path.join(table_dir, "upserts", f"ingest_date={day.isoformat()}")


def ingest_dates(raw: DataFrame) -> list[_dt.date]:
    """The distinct ingest dates of the log, in order (one value per calendar day)."""
    return [r[0] for r in raw.select(F.to_date("createdAt").alias("d")).distinct().orderBy("d").collect()]


def run_dates(spark: SparkSession, raw: DataFrame, table_dir: str, first: _dt.date, last: _dt.date) -> None:
    """Rescore the wallets with kept rows ingested from `first` to `last` and upsert them under `last`.

    Scores use every row ingested up to the end of `last`; last_date is the wallet's latest
    ingest date in the range. Every date of the range is then marked complete.
    """
    store = HistoryStore(spark, os.path.join(table_dir, "histories"))
    store.update(raw, last)
    arrived = store.read().filter(F.col("ingest_date").between(F.lit(first), F.lit(last)))
    changed = arrived.groupBy("wallet").agg(F.max("ingest_date").alias("last_date"))
    touched = store.histories(changed).filter(F.col("ingest_date") <= F.lit(last))
    scores = rule_scores(touched).join(changed, "wallet")
    folder = _date_folder(table_dir, last)
    scores.write.mode("overwrite").parquet(folder)
    day = first
    while day <= last:
        marker_dir = _date_folder(table_dir, day)
        _touch(spark, os.path.join(marker_dir, MARKER))
        day += _dt.timedelta(days=1)


def run_date(spark: SparkSession, raw: DataFrame, table_dir: str, day: _dt.date) -> None:
    """Rescore the wallets with kept rows ingested on `day` and upsert them for that date."""
    run_dates(spark, raw, table_dir, day, day)


def merge_daily(spark: SparkSession, raw: DataFrame, table_dir: str, catch_up: bool = True) -> DataFrame:
    """Run every ingest date not yet completed, in date order, and return the current table.

    With catch_up, the pending dates from the first one not completed run as one step;
    otherwise each pending date runs on its own.
    """
    pending = [d for d in ingest_dates(raw) if not _exists(spark, os.path.join(_date_folder(table_dir, d), MARKER))]
    if pending and catch_up:
        run_dates(spark, raw, table_dir, pending[0], pending[-1])
    else:
        for day in pending:
            run_date(spark, raw, table_dir, day)
    return current_table(spark, table_dir)


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """wallet, final_score and last_date: each wallet's row from its latest completed date."""
    log = spark.read.parquet(os.path.join(table_dir, "upserts")).filter(F.col("wallet").isNotNull())
    latest = log.groupBy("wallet").agg(F.max_by(F.struct("final_score", "last_date"), "ingest_date").alias("_r"))
    return latest.select("wallet", F.col("_r.final_score").cast("int").alias("final_score"),
                         F.col("_r.last_date").alias("last_date"))
