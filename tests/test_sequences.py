"""Sequences per customer: split customers, sums over spans, and keys that stand for timestamps."""

from __future__ import annotations

import datetime as dt

from centinela.functions import expressions as X

START = dt.datetime(2024, 1, 1)


def _purchases(spark):
    """Customer 1 buys every 25 minutes and customer 2 every 5 hours."""
    return spark.createDataFrame(
        [(1, START + dt.timedelta(minutes=25 * i), i) for i in range(40)]
        + [(2, START + dt.timedelta(hours=5 * i), i) for i in range(6)], "c long, t timestamp_ntz, i int")


def test_a_time_key_stands_for_its_timestamp(spark):
    times = [dt.datetime(1, 1, 1), dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
             dt.datetime(2024, 3, 31, 2, 30), dt.datetime(9999, 12, 31)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(
        "t", X.time_key("t").alias("k")).withColumn("back", X.key_time("k")).orderBy("k").collect()
    assert [r["t"] for r in rows] == [r["back"] for r in rows] == times
    assert rows[0]["k"] == 1


def _times(spark, *minutes):
    return spark.createDataFrame([(1, START + dt.timedelta(minutes=m), str(m)) for m in minutes]
                                 + [(None, START, "x"), (2, None, "y")], "c long, t timestamp_ntz, i string")
