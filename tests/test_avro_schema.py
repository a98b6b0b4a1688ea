"""Contract typing, canonical form and fingerprints, and schema resolution."""

import json

import pytest

from snapwire.functions.avro_schema import (
    ContractError, canonical_form, describe_contract, parse_contract, resolution_failures, schema_fingerprint)

# one field of each kind that a contract can carry
PARCEL = json.dumps({"type": "record", "name": "Parcel", "fields": [
    {"name": "parcel_no", "type": "long"}, {"name": "depots", "type": "int"}, {"name": "weight", "type": "double"},
    {"name": "label", "type": "string"}, {"name": "note", "type": ["null", "string"]}, {"name": "insured", "type": "boolean"},
    {"name": "due", "type": ["null", {"type": "int", "logicalType": "date"}]},
    {"name": "scanned", "type": {"type": "long", "logicalType": "timestamp-millis"}}]})


def test_contract_types_and_nullability():
    assert [(f.name, f.spark_type.simpleString(), f.nullable) for f in parse_contract(PARCEL).fields] == [
        ("parcel_no", "bigint", False), ("depots", "int", False), ("weight", "double", False), ("label", "string", False),
        ("note", "string", True), ("insured", "boolean", False), ("due", "date", True), ("scanned", "timestamp_ntz", False)]


def test_records_nested_deeper_than_any_fixed_bound_are_compared():
    def nested(kind):
        for k in range(80):
            kind = {"type": "record", "name": f"R{k}", "fields": [{"name": "inner", "type": kind}]}
        return json.dumps(kind)

    assert resolution_failures(nested("string"), nested("string")) == []
    assert resolution_failures(nested("string"), nested("int")) == ["inner"]


@pytest.mark.parametrize("bad", [
    {"type": "array", "items": "string"}, {"type": "map", "values": "string"},
    {"type": "enum", "name": "E", "symbols": ["A"]}, {"type": "fixed", "name": "F", "size": 4},
    {"type": "record", "name": "R", "fields": []}, "null", ["null"], ["null", "int", "string"],
    {"type": "bytes", "logicalType": "decimal", "precision": 9, "scale": 2},
    {"type": "long", "logicalType": "timestamp-micros"}, {"type": "string", "logicalType": "uuid"}])
def test_unsupported_field_types_are_rejected_naming_the_field(bad):
    avsc = json.dumps({"type": "record", "name": "X", "fields": [{"name": "bad_field", "type": bad}]})
    with pytest.raises(ContractError, match="bad_field"):
        parse_contract(avsc)
    assert describe_contract(avsc)[0]["error"] == "unsupported"


def test_null_second_union_and_float_bytes_are_carried():
    avsc = json.dumps({"type": "record", "name": "X", "fields": [
        {"name": "a", "type": ["long", "null"]}, {"name": "f", "type": "float"}, {"name": "b", "type": ["null", "bytes"]},
        {"name": "t", "type": {"type": "long", "logicalType": "local-timestamp-millis"}}]})
    rows = describe_contract(avsc)
    assert [(r["spark_type"], r["nullable"], r["error"]) for r in rows] == [
        ("bigint", True, None), ("float", False, None), ("binary", True, None), ("timestamp_ntz", False, None)]
    assert parse_contract(avsc).fields[0].null_branch == 1


def test_unparsable_body():
    assert describe_contract('{"type": "record", "fields": [') == [
        dict(position=None, field_name=None, spark_type=None, nullable=None, error="unparsable")]


SCHEMAS = [
    PARCEL,
    '"int"',
    json.dumps({"type": "record", "name": "a.b.R", "doc": "x", "fields": [
        {"name": "e", "type": {"type": "enum", "name": "E", "symbols": ["X", "Y"]}, "default": "X"},
        {"name": "f", "type": {"type": "fixed", "name": "F", "size": 16}},
        {"name": "g", "type": ["null", "E"]}, {"name": "m", "type": {"type": "map", "values": "F"}},
        {"name": "n", "type": {"type": "record", "name": "N", "namespace": "other", "fields": [
            {"name": "x", "type": {"type": "array", "items": "a.b.E"}}]}}]}),
    json.dumps({"type": "record", "name": "Ünï", "fields": [{"name": "s", "type": {"type": "string"}}]}),
]


@pytest.mark.parametrize("avsc", SCHEMAS)
def test_fingerprint_matches_avro_library(spark, avsc):
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(avsc)
    assert canonical_form(avsc) == jvm.org.apache.avro.SchemaNormalization.toParsingForm(schema)
    assert schema_fingerprint(avsc) == jvm.org.apache.avro.SchemaNormalization.parsingFingerprint64(schema)


def test_fingerprint_ignores_layout_docs_and_defaults():
    a = json.dumps({"type": "record", "name": "R", "fields": [{"name": "x", "type": "int", "default": 1}]})
    b = '{ "fields" : [ {"type":"int","name":"x","doc":"d"} ], "name":"R", "type":"record" }'
    assert schema_fingerprint(a) == schema_fingerprint(b)
    assert schema_fingerprint('{"type": "record", "name": "Broken", "fields": [') is None


def _record(*fields):
    return json.dumps({"type": "record", "name": "R", "fields": [dict(name=n, type=t, **extra)
                                                                  for n, t, extra in fields]})


@pytest.mark.parametrize("writer,reader,failing", [
    (_record(("a", "int", {})), _record(("a", "long", {})), []),
    (_record(("a", "long", {})), _record(("a", "int", {})), ["a"]),
    (_record(("a", "string", {})), _record(("a", ["null", "string"], {})), []),
    (_record(("a", ["null", "string"], {})), _record(("a", "string", {})), ["a"]),
    (_record(("a", "int", {})), _record(("a", "int", {}), ("b", ["null", "string"], {})), ["b"]),
    (_record(("a", "int", {})), _record(("a", "int", {}), ("b", ["null", "string"], {"default": None})), []),
    (_record(("a", "string", {})), _record(("a", "bytes", {})), []),
    (_record(("a", "int", {}), ("z", "string", {})), _record(("a", "double", {})), []),
])
def test_resolution_matches_avro_library(spark, writer, reader, failing):
    assert resolution_failures(writer, reader) == failing
    jvm = spark.sparkContext._jvm
    w = jvm.org.apache.avro.Schema.Parser().parse(writer)
    r = jvm.org.apache.avro.Schema.Parser().parse(reader)
    result = jvm.org.apache.avro.SchemaCompatibility.checkReaderWriterCompatibility(r, w)
    assert (result.getType().toString() == "COMPATIBLE") == (failing == [])


def test_stored_contracts_fingerprint_like_the_avro_library(spark, sf001):
    jvm = spark.sparkContext._jvm
    for row in spark.read.parquet(f"{sf001}/contract_doc.parquet").collect():
        try:
            schema = jvm.org.apache.avro.Schema.Parser().parse(row.avsc)
            want = jvm.org.apache.avro.SchemaNormalization.parsingFingerprint64(schema)
        except Exception:
            want = None
        assert schema_fingerprint(row.avsc) == want, row.contract_name
