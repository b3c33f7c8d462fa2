"""Dates and times come out in UTC whatever the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoal.functions import photons as P


@pytest.fixture
def pacific(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_utc_helpers_ignore_the_session_zone(pacific):
    # 2018-01-01T23:00:00.000005Z, late evening in UTC, afternoon in California.
    t = 1514764800 * 10**9 + 23 * 3600 * 10**9 + 5000
    df = pacific.createDataFrame([(t,)], "t long").withColumn(
        "ts", F.timestamp_micros(F.floor(F.col("t") / 1000).cast("long")))
    r = df.select(P.utc_date_of_ns("t").alias("d"), P.utc_date("ts").alias("d2"),
                  P.utc_iso("ts").alias("iso")).first()
    assert r.d == dt.date(2018, 1, 1) and r.d2 == dt.date(2018, 1, 1)
    assert r.iso == "2018-01-01T23:00:00.000005Z"


def test_day_boundaries(pacific):
    day = 86400 * 10**9
    df = pacific.createDataFrame([(day - 1,), (day,), (0,)], "t long")
    got = [r.d for r in df.select(P.utc_date_of_ns("t").alias("d")).collect()]
    assert got == [dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1970, 1, 1)]
