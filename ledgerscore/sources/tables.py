"""Parquet readers for the raw inputs, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerscore import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread a table that arrives in fewer partitions than the cluster can run at once.

    A small file is a single scan task, and per-row parsing (JSON bodies, time text, amount
    text) would then run on one core. Large tables already have enough partitions and pass
    through unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, key)
    return df


def read_protocol_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw protocol log, read with its declared nested schema (no inference)."""
    raw = spark.read.schema(schemas.PROTOCOL_TXNS).parquet(table_path(data_dir, "protocol_txns"))
    return spread(raw, "record_id")


def read_indexer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second indexer's flat export, read with its declared schema."""
    raw = spark.read.schema(schemas.INDEXER_ROWS).parquet(table_path(data_dir, "indexer_rows"))
    return spread(raw, "row_id")


def read_json_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received JSON files, one row per file with the whole body as text."""
    raw = spark.read.schema(schemas.JSON_DROPS).parquet(table_path(data_dir, "json_drops"))
    return spread(raw, "file_id")
