"""Declared schemas of the raw inputs, the canonical transaction table and the saved results."""

from pyspark.sql import types as T

ACTION_DATA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("assetSymbol", T.StringType()),
    T.StructField("assetPriceUSD", T.StringType()),
    T.StructField("poolId", T.StringType()),
    T.StructField("userId", T.StringType()),
])

# The raw protocol transaction log as the indexer delivers it.
PROTOCOL_TXNS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("userWallet", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("txHash", T.StringType()),
    T.StructField("logIndex", T.IntegerType()),
    T.StructField("blockNumber", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("actionData", ACTION_DATA),
    T.StructField("createdAt", T.TimestampNTZType()),
])

# The flat export of the second indexer.
INDEXER_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("chain", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("eventName", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("amount_wei", T.StringType()),
    T.StructField("block_time", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Received JSON files, one row per file.
JSON_DROPS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# The canonical cleaned transaction table every feature job reads.
TRANSACTIONS = T.StructType([
    T.StructField("wallet", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("reserve", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
])

RANKING = T.StructType([
    T.StructField("wallet", T.StringType()),
    T.StructField("final_score", T.IntegerType()),
])

SCORE_STATS = T.StructType([
    T.StructField("mean", T.DoubleType()),
    T.StructField("median", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("min", T.IntegerType()),
    T.StructField("max", T.IntegerType()),
])

LOW_SCORE_BEHAVIOR = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("avg_liquidations", T.DoubleType()),
    T.StructField("avg_consecutive_actions", T.DoubleType()),
    T.StructField("avg_very_short_intervals", T.DoubleType()),
    T.StructField("avg_days_active", T.DoubleType()),
])

HIGH_SCORE_BEHAVIOR = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("avg_days_active", T.DoubleType()),
    T.StructField("avg_deposit_to_borrow_ratio", T.DoubleType()),
    T.StructField("avg_repay_to_borrow_ratio", T.DoubleType()),
    T.StructField("avg_unique_reserves", T.DoubleType()),
    T.StructField("avg_healthy_patterns", T.DoubleType()),
])

# The nested analysis document of a scoring run.
ANALYSIS = T.StructType([
    T.StructField("score_stats", SCORE_STATS),
    T.StructField("score_distribution", T.MapType(T.StringType(), T.LongType())),
    T.StructField("low_score_behavior", LOW_SCORE_BEHAVIOR),
    T.StructField("high_score_behavior", HIGH_SCORE_BEHAVIOR),
])
