"""Physical plans: features stay in JVM expressions and scans read only the columns they need."""

import re

from ledgerscore import schemas
from ledgerscore.operators import features, normalize
from ledgerscore.sources.tables import read_protocol_txns, table_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_and_prunes_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    tx = normalize.clean_protocol_log(read_protocol_txns(spark, sf001))
    plan = _plan(features.wallet_features(tx))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert not any(node in plan for node in PYTHON_NODES)
    schemas = re.findall(r"ReadSchema: struct<([^\]]*)>", plan)
    assert len(schemas) == 1
    for schema in schemas:
        for unused in ("txHash", "network", "protocol", "blockNumber", "logIndex", "createdAt", "assetPriceUSD"):
            assert unused not in schema


def test_ordered_history_splits_by_wallet_and_chunk(spark, sf001):
    tx = normalize.clean_protocol_log(read_protocol_txns(spark, sf001))
    plan = _plan(features.event_helpers(tx, hot_rows=50))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # Rows are windowed per (wallet, chunk), so a hot wallet spreads over several tasks.
    assert any("wallet" in e and "_chunk" in e for e in exchanges)


def test_ordinary_wallets_are_shuffled_once(spark, sf001):
    raw = spark.read.schema(schemas.PROTOCOL_TXNS).parquet(table_path(sf001, "protocol_txns"))
    plan = _plan(features.wallet_features(normalize.clean_protocol_log(raw)))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
