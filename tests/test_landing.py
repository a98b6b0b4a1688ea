"""Topics landed in tables: several versions, repeats, and messages that cannot be read."""

import json

import pytest

from snapwire.functions.avro_schema import ContractError, parse_contract
from snapwire.operators.encode import frame_header
from snapwire.plans.landing import land_topic, set_aside

OLD, NEW, OTHER = "0" * 32, "1" * 32, "2" * 32


def contract(*fields):
    return parse_contract(json.dumps({"type": "record", "name": "Reading", "fields": [{"name": n, "type": t} for n, t in fields]}))


VERSIONS = {OLD: contract(("meter", "int"), ("place", "string")),
            NEW: contract(("place", ["null", "string"]), ("meter", "long"), ("level", ["null", "double"]))}
# made-up messages: (record, version, payload)
BAD = [(4, OLD, "0204416C00"), (5, OLD, "0204ffff"), (6, NEW, "0204"), (7, OTHER, "00"), (3, NEW, "")]


def messages(spark, rows):
    return spark.createDataFrame([(k, bytearray(frame_header(v) + bytes.fromhex(p))) for k, v, p in rows]
                                 + [(8, None), (9, bytearray(b"\x03\x00short"))], "record_id long, value binary")


def test_messages_are_read_by_their_version_and_damaged_ones_set_aside(spark, scratch):
    rows = [(1, OLD, "0204416C"), (1, OLD, "0204416C"), (2, NEW, "0204c3a90600"), (3, NEW, "000802000000000000f03f")]
    for run, order in (("a", rows + BAD), ("b", (BAD + rows)[::-1])):
        landed = land_topic(messages(spark, order), VERSIONS, VERSIONS[NEW], "record_id", scratch, run)
        assert landed.columns == ["place", "meter", "level"]
        assert sorted(map(tuple, landed.collect()), key=str) == [("Al", 1, None), ("é", 3, None), (None, 4, 1.0)]
        damaged = {(r._record_id, r._problem) for r in set_aside(spark, scratch, run).collect()}
        assert {k for k, _ in damaged} == {3, 4, 5, 6, 7, 8, 9} and (5, "invalid UTF-8 in field 'place'") in damaged
    again = land_topic(messages(spark, []), VERSIONS, VERSIONS[NEW], "record_id", scratch, "a")
    assert again.count() == 3


def test_a_topic_without_messages_gives_an_empty_table(spark):
    none = spark.createDataFrame([], "record_id long, value binary")
    assert land_topic(none, VERSIONS, VERSIONS[NEW], "record_id").collect() == []


def test_versions_that_cannot_be_read_as_the_newest_fail_first(spark):
    with pytest.raises(ContractError, match="place"):
        land_topic(messages(spark, []), {OLD: contract(("place", "int"))}, VERSIONS[NEW], "record_id")
