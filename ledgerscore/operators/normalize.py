"""Cleaning of the raw protocol log into the canonical transaction table, with its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.amounts import to_token_units
from ledgerscore.functions.timestamps import epoch_to_ts


class NoValidTransactions(ValueError):
    """Raised when cleaning leaves no valid transaction to score."""


def typed_protocol_rows(raw: DataFrame) -> DataFrame:
    """Every raw protocol row with its canonical fields computed, before any row is dropped.

    wallet and action are kept exactly as given; reserve and the raw amount come from
    actionData (null when actionData is null); ts is the epoch time as a zone-less timestamp.
    """
    return raw.select(
        F.col("record_id"),
        F.col("userWallet").alias("wallet"),
        F.col("action"),
        F.col("actionData.assetSymbol").alias("reserve"),
        F.col("actionData.amount").alias("raw_amount"),
        F.col("actionData.assetPriceUSD").alias("raw_price"),
        F.col("timestamp").alias("raw_ts"),
        F.col("createdAt"),
    ).withColumn("amount", to_token_units("raw_amount")).withColumn("ts", epoch_to_ts("raw_ts"))


def rejection_reason() -> F.Column:
    """The first reason a typed row fails cleaning, or null when it is kept."""
    return (
        F.when(F.col("wallet").isNull(), F.lit("null_wallet"))
        .when(F.col("action").isNull(), F.lit("null_action"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
    )


def clean_protocol_log(raw: DataFrame, ingest_date: bool = False) -> DataFrame:
    """Canonical transactions: rows with a wallet, an action and a valid time; copies kept.

    With ingest_date, each row also has the date on which it was received.
    """
    typed = typed_protocol_rows(raw)
    kept = typed.filter(F.col("wallet").isNotNull() & F.col("action").isNotNull() & F.col("ts").isNotNull())
    return kept.select("wallet", "action", "reserve", "amount", "ts", F.col("record_id").alias("seq"),
                       *([F.to_date("createdAt").alias("ingest_date")] if ingest_date else []))


def require_rows(tx: DataFrame) -> DataFrame:
    """Fail when no valid transaction is left; otherwise return the input unchanged."""
    if tx.isEmpty():
        raise NoValidTransactions("no valid transactions remain after cleaning")
    return tx


def rejected_rows(raw: DataFrame) -> DataFrame:
    """The raw records cleaning drops, each with the first reason it fails."""
    typed = typed_protocol_rows(raw)
    return (typed.withColumn("reason", rejection_reason())
            .filter(F.col("reason").isNotNull())
            .select("record_id", "reason"))


def amount_conversion(raw: DataFrame) -> DataFrame:
    """Every raw amount with its whole-token value, rows that cleaning drops included."""
    return raw.select(
        "record_id",
        F.col("actionData.amount").alias("raw"),
    ).withColumn("amount", to_token_units("raw"))


def epoch_conversion(raw: DataFrame) -> DataFrame:
    """Every raw epoch time with its zone-less timestamp and whether it is valid."""
    return (raw.select("record_id", F.col("timestamp").alias("raw"))
            .withColumn("ts", epoch_to_ts("raw"))
            .withColumn("valid", F.col("ts").isNotNull()))


def load_audit(raw: DataFrame) -> DataFrame:
    """One row: rows read, removed and kept by cleaning, and distinct wallets kept.

    Computed in a single pass: the kept-row flag is evaluated per row and the distinct wallet
    count uses a two-level aggregation, so no wallet's rows meet in one task.
    """
    typed = typed_protocol_rows(raw).withColumn("kept", rejection_reason().isNull())
    per_wallet = typed.groupBy("wallet").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("kept").alias("n_kept"),
    )
    return per_wallet.agg(
        F.sum("n").cast("bigint").alias("rows_read"),
        (F.sum("n") - F.sum("n_kept")).cast("bigint").alias("rows_removed"),
        F.sum("n_kept").cast("bigint").alias("rows_kept"),
        F.count_if(F.col("n_kept") > 0).cast("bigint").alias("wallets"),
    )


def amount_preview(tx: DataFrame, n: int = 5) -> DataFrame:
    """The converted amounts of the first n kept transactions by sequence number (a top-n)."""
    return tx.select("seq", "amount").orderBy("seq", "amount").limit(n)


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in every column (nulls equal) that arrived more than once.

    Grouping on all columns compares nested fields and treats nulls as equal; partial
    aggregation collapses copies before the shuffle.
    """
    cols = raw.columns
    return (raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("record_id", "copies"))


# DuckDB statements over a view `protocol_txns` of the raw log, used to check the operators above.
AMOUNT_CONVERT_SQL = r"""
SELECT record_id, raw,
       CASE WHEN regexp_full_match(k, '[0-9]*\.?[0-9]*') AND regexp_matches(k, '[0-9]')
            THEN TRY_CAST(k AS DOUBLE) / 1e18 ELSE 0.0 END AS amount
FROM (SELECT record_id, actionData.amount AS raw,
             regexp_replace(actionData.amount, '[^0-9.]', '', 'g') AS k
      FROM protocol_txns)
"""

EPOCH_TIMESTAMPS_SQL = r"""
SELECT record_id, "timestamp" AS raw,
       CASE WHEN abs("timestamp") <= 9223372036
            THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp") END AS ts,
       "timestamp" IS NOT NULL AND abs("timestamp") <= 9223372036 AS valid
FROM protocol_txns
"""

LOAD_TRANSACTIONS_SQL = r"""
SELECT wallet, action, reserve,
       CASE WHEN regexp_full_match(k, '[0-9]*\.?[0-9]*') AND regexp_matches(k, '[0-9]')
            THEN TRY_CAST(k AS DOUBLE) / 1e18 ELSE 0.0 END AS amount,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(t) AS ts, seq
FROM (SELECT userWallet AS wallet, action, actionData.assetSymbol AS reserve,
             regexp_replace(actionData.amount, '[^0-9.]', '', 'g') AS k,
             "timestamp" AS t, record_id AS seq
      FROM protocol_txns)
WHERE wallet IS NOT NULL AND action IS NOT NULL AND t IS NOT NULL AND abs(t) <= 9223372036
"""

REJECTED_ROWS_SQL = r"""
SELECT record_id,
       CASE WHEN userWallet IS NULL THEN 'null_wallet'
            WHEN action IS NULL THEN 'null_action'
            ELSE 'bad_timestamp' END AS reason
FROM protocol_txns
WHERE userWallet IS NULL OR action IS NULL OR "timestamp" IS NULL OR abs("timestamp") > 9223372036
"""

LOAD_AUDIT_SQL = rf"""
SELECT CAST((SELECT count(*) FROM protocol_txns) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM protocol_txns) - count(*) AS BIGINT) AS rows_removed,
       CAST(count(*) AS BIGINT) AS rows_kept,
       CAST(count(DISTINCT wallet) AS BIGINT) AS wallets
FROM ({LOAD_TRANSACTIONS_SQL})
"""
