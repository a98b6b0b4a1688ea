"""Wire conversions of single values, under UTC and a zone with a daylight-saving gap."""

import datetime as dt
from decimal import Decimal

import pytest

from snapwire.functions import wire


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


TS = [(dt.datetime(2024, 1, 1, 0, 0, 7, 179575), 1704067207179),
      (dt.datetime(1969, 12, 31, 23, 59, 59, 999500), -1),
      (dt.datetime(2024, 3, 10, 2, 30), 1710037800000),
      (dt.datetime(1900, 1, 1), -2208988800000),
      (None, None)]


def test_timestamp_to_epoch_millis(spark, zone):
    df = spark.createDataFrame([(t,) for t, _ in TS], "x timestamp_ntz")
    got = [r[0] for r in df.select(wire.timestamp_to_epoch_millis("x")).collect()]
    assert got == [ms for _, ms in TS]


def test_millis_round_trip_is_floored(spark, zone):
    df = spark.createDataFrame([(t,) for t, _ in TS], "x timestamp_ntz")
    out = df.select("x", wire.epoch_millis_to_timestamp(wire.timestamp_to_epoch_millis("x")).alias("back"),
                    wire.floor_to_millis("x").alias("floored")).collect()
    for r in out:
        if r.x is None:
            assert r.back is None and r.floored is None
        else:
            want = r.x.replace(microsecond=r.x.microsecond // 1000 * 1000)
            assert r.back == want and r.floored == want


def test_dates(spark, zone):
    df = spark.createDataFrame([(dt.date(1969, 12, 31),), (dt.date(2024, 2, 29),), (None,)], "d date")
    out = df.select(wire.date_to_epoch_day("d").alias("n")).collect()
    assert [r.n for r in out] == [-1, 19782, None]
    back = df.select(wire.epoch_day_to_date(wire.date_to_epoch_day("d")).alias("d")).collect()
    assert [r.d for r in back] == [dt.date(1969, 12, 31), dt.date(2024, 2, 29), None]


def test_smallint_and_decimal(spark):
    df = spark.createDataFrame([(255, Decimal("12.34"), Decimal("9007199254740993")),
                                (-32768, None, None)], "s smallint, d decimal(6,2), big decimal(19,0)")
    out = df.select(wire.smallint_to_int("s").alias("s"), wire.decimal_to_double("d").alias("d"),
                    wire.decimal_to_double("big").alias("big")).collect()
    assert out[0].s == 255 and out[1].s == -32768
    assert out[0].d == 12.34 and out[0].big == 9007199254740992.0
    assert out[1].d is None and out[1].big is None


def test_seconds_between(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 1, 500000))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(wire.seconds_between("a", "b")).first()[0] == 1.5
    assert df.select(wire.seconds_between("b", "a")).first()[0] == -1.5
