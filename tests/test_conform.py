"""Conforming tables to contracts: by position, by name, nullability, wire form and back, row kinds."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from snapwire.functions.avro_schema import parse_contract
from snapwire.operators.conform import (
    ENCODER, ROW_KIND, WIRE, ConformError, conform_by_name, conform_by_position, contract_cast, enforce_nullability,
    restore_external, with_row_kind)

EVENT = parse_contract(json.dumps({"type": "record", "name": "E", "fields": [
    {"name": "EventID", "type": "long"}, {"name": "UserID", "type": ["null", "long"]},
    {"name": "EventUTCDate", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    {"name": "EventDay", "type": ["null", {"type": "int", "logicalType": "date"}]},
    {"name": "Score", "type": ["null", "double"]}]}))


EVENT_COLUMNS = "a bigint, b bigint, t timestamp_ntz, d date, s decimal(12,2)"
NOON = dt.datetime(2024, 5, 1, 12)


def test_by_position_ignores_names_and_drops_extra_columns(spark):
    df = spark.createDataFrame([(1, 2, NOON, None, Decimal("0.10"), "extra")], f"{EVENT_COLUMNS}, c string")
    out = conform_by_position(df, EVENT)
    assert out.columns == EVENT.names and [tuple(r) for r in out.collect()] == [(1, 2, NOON, None, 0.1)]
    with pytest.raises(ConformError):
        conform_by_position(df.select("a", "b"), EVENT)


@pytest.mark.parametrize("field, kind, good, value, bad", [
    # the bad values are made up to fit no value of the field
    ("int", "bigint", 7, 7, 3_000_000_000), ("int", "string", " 12 ", 12, "no number"), ("long", "double", 2.0, 2, 1e30),
    ("boolean", "string", "true", True, "perhaps"), ("double", "string", "1e3", 1000.0, "1,5"),
    ({"type": "int", "logicalType": "date"}, "string", "2024-05-01", dt.date(2024, 5, 1), "2024-13-01"),
    ({"type": "long", "logicalType": "timestamp-millis"}, "string", "2024-05-01 12:00:00", NOON, "noon"),
    ("string", "int", 5, "5", None)])
def test_values_convert_or_fail_in_any_session(spark, field, kind, good, value, bad):
    contract = parse_contract(json.dumps({"type": "record", "name": "Cast", "fields": [{"name": "v", "type": ["null", field]}]}))
    df, failing = (spark.createDataFrame(rows, f"v {kind}") for rows in ([(good,), (None,)], [(bad,)]))
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            for cast in (conform_by_position, conform_by_name, contract_cast):
                assert cast(df, contract).collect() == [(value,), (None,)]
                if bad is not None:
                    with pytest.raises(PySparkException, match="cannot convert"):
                        cast(failing, contract).collect()
            if bad is not None:  # and so does publishing
                with pytest.raises(PySparkException, match="cannot convert"):
                    conform_by_position(failing, contract, ENCODER).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_by_name_fills_missing_optional_fields_and_rejects_unknown_columns(spark):
    c = parse_contract(json.dumps({"type": "record", "name": "X", "fields": [
        {"name": "USERID", "type": "long"}, {"name": "Gender", "type": ["null", "string"]}]}))
    out = conform_by_name(spark.createDataFrame([(7,)], "USERID bigint"), c)
    assert [tuple(r) for r in out.collect()] == [(7, None)]
    with pytest.raises(ConformError, match="USERID"):
        conform_by_name(spark.createDataFrame([(7,)], "userid bigint"), c)


def test_required_null_fails_even_when_column_is_not_read(spark):
    df = spark.createDataFrame([(1, 2, NOON, None, None), (2, 2, None, None, None)], EVENT_COLUMNS)
    checked = enforce_nullability(conform_by_position(df, EVENT), EVENT)
    with pytest.raises(PySparkException, match="EventUTCDate"):
        checked.select("EventID").collect()
    assert enforce_nullability(conform_by_position(df.filter("t is not null"), EVENT), EVENT).count() == 1


def test_optional_nulls_survive(spark):
    df = spark.createDataFrame([(1, None, dt.datetime(2024, 1, 1, 0, 0, 7, 179575), None, None)],
                               EVENT_COLUMNS)
    out = enforce_nullability(conform_by_position(df, EVENT), EVENT).first()
    assert out.UserID is None and out.EventDay is None and out.Score is None
    assert out.EventUTCDate == dt.datetime(2024, 1, 1, 0, 0, 7, 179000)


def test_wire_form_and_back_with_row_kinds(spark):
    df = spark.createDataFrame(
        [(1, 5, dt.datetime(1969, 12, 31, 23, 59, 59, 999500), dt.date(1969, 12, 31), Decimal("12.34"), "DELETE")],
        f"a bigint, b bigint, t timestamp_ntz, d date, s decimal(12,2), {ROW_KIND} string")
    wired = conform_by_position(df, EVENT, WIRE)
    w = wired.first()
    assert (w.EventUTCDate, w.EventDay, w.Score, w[ROW_KIND]) == (-1, -1, 12.34, "DELETE")
    back = restore_external(wired, EVENT).first()
    assert back.EventUTCDate == dt.datetime(1969, 12, 31, 23, 59, 59, 999000)
    assert back.EventDay == dt.date(1969, 12, 31) and back[ROW_KIND] == "DELETE"


def test_row_kind_defaults_to_insert(spark):
    df = with_row_kind(spark.createDataFrame([(1, 2, NOON, None, None)], EVENT_COLUMNS))
    assert conform_by_position(df, EVENT).select(ROW_KIND).first()[0] == "INSERT"
