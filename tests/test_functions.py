"""Column functions: lenient amounts, epoch and text timestamps, sanitising."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerscore.functions import epoch_to_ts, parse_text_ts, sanitize, to_token_units

AMOUNTS = [
    ("1000000000000000000", 1.0), ("-5000000000000000000", 5.0), ("1e+18", 1.18e-16), ("0x10", 1e-17),
    ("1,000", 1e-15), ("7.", 7e-18), (None, 0.0), ("", 0.0), ("abc", 0.0), (".", 0.0), ("1.2.3", 0.0),
    ("NaN", 0.0), ("１２３", 0.0), ("12 USDC", 1.2e-17),
]


def test_amounts(spark):
    df = spark.createDataFrame([(a,) for a, _ in AMOUNTS], "raw string")
    got = [r[0] for r in df.select(to_token_units("raw")).collect()]
    for (raw, want), value in zip(AMOUNTS, got):
        assert value == pytest.approx(want, rel=1e-12, abs=0), raw


def test_long_digit_strings_do_not_fail(spark):
    df = spark.createDataFrame([("9" * 42,)], "raw string")
    assert df.select(to_token_units("raw")).first()[0] == pytest.approx(1e24, rel=1e-9)


def test_epoch_range_and_zone(spark):
    rows = [(1617236870,), (None,), (1617236870000,), (9223372036,), (-1,)]
    df = spark.createDataFrame(rows, "t bigint")
    for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(epoch_to_ts("t")).collect()]
        assert got[0] == dt.datetime(2021, 4, 1, 0, 27, 50)
        assert got[1] is None and got[2] is None
        assert got[3] is not None
        assert got[4] == dt.datetime(1969, 12, 31, 23, 59, 59)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


TEXT = [
    ("2021-04-01T03:13:41+02:00", dt.datetime(2021, 4, 1, 1, 13, 41)),
    ("1617236870", dt.datetime(2021, 4, 1, 0, 27, 50)),
    ("2021-04-01 00:35:19", dt.datetime(2021, 4, 1, 0, 35, 19)),
    ("2021-04-01T01:13:41Z", dt.datetime(2021, 4, 1, 1, 13, 41)),
    ("2021-03-31T23:20:31-05:00", dt.datetime(2021, 4, 1, 4, 20, 31)),
    ("2021-04-01 00:00:00.123456", dt.datetime(2021, 4, 1, 0, 0, 0, 123456)),
    (" 2021-04-02 ", dt.datetime(2021, 4, 2)),
    ("N/A", None), ("pending", None), ("", None), (None, None), ("2021-13-01 00:00:00", None),
    ("2021-02-45 00:00:00", None), ("2021-02-01 25:00:00", None), ("2021-02-01 23:59:60", None),
]


def test_text_timestamps(spark):
    df = spark.createDataFrame([(t,) for t, _ in TEXT], "raw string")
    got = [r[0] for r in df.select(parse_text_ts("raw")).collect()]
    assert got == [want for _, want in TEXT]


def test_sanitize(spark):
    df = spark.createDataFrame([(1.5,), (None,), (float("nan"),), (float("inf"),), (float("-inf"),)], "x double")
    assert [r[0] for r in df.select(sanitize("x")).collect()] == [1.5, 0.0, 0.0, 0.0, 0.0]
