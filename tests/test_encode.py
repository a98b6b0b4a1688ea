"""Avro encoding: golden bytes, round trips, and agreement with the Avro Java library."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapwire.functions.avro_schema import parse_contract
from snapwire.operators.encode import (
    AvroDecodeError, avro_decode, avro_encode, decode_record_batch, encode_record_batch, frame_header)

TWO_FIELDS = [("USERID", "long", None), ("FIRSTNAME", "string", None)]


def hexes(arr):
    return [v.as_py().hex().upper() for v in arr]


@pytest.mark.parametrize("cols,specs,expected", [
    ([pa.array([1, -1, 64], pa.int64()), pa.array(["Al", "", "é"])], TWO_FIELDS, ["0204416C", "0100", "800104C3A9"]),
    ([pa.array([None, 5], pa.int32())], [("x", "int", 0)], ["00", "020A"]),
    ([pa.array([None], pa.int32())], [("x", "int", 1)], ["02"]),
    ([pa.array([True])], [("x", "boolean", None)], ["01"]),
    ([pa.array([1.5])], [("x", "double", None)], ["000000000000F83F"]),
    ([pa.array([19782], pa.int32())], [("x", "int", None)], ["8CB502"]),
    ([pa.array([1704067207179, -(2 ** 63)], pa.int64())], [("x", "long", None)], ["96C090A59863", "FFFFFFFFFFFFFFFFFF01"]),
])
def test_golden_bytes(cols, specs, expected):
    out = encode_record_batch(cols, specs)
    assert hexes(out) == expected
    assert [c.to_pylist() for c in decode_record_batch(out, specs)] == [c.to_pylist() for c in cols]


def test_required_null_is_rejected():
    with pytest.raises(ValueError, match="USERID"):
        encode_record_batch([pa.array([None], pa.int64()), pa.array(["a"])], TWO_FIELDS)


def test_prefix_is_written_first():
    header = frame_header("6eef0129-ea8b-16ef-9624-8fa77a79a794")
    out = encode_record_batch([pa.array([1], pa.int64()), pa.array(["Al"])], TWO_FIELDS, header)
    assert out[0].as_py() == header + bytes.fromhex("0204416C")
    assert header[:2] == b"\x03\x00" and len(header) == 18


def test_truncated_payload_fails_to_decode():
    with pytest.raises(AvroDecodeError):
        decode_record_batch(pa.array([bytes.fromhex("0204416C")[:3]], pa.binary()), TWO_FIELDS)


WIDE = json.dumps({"type": "record", "name": "Wide", "fields": [
    {"name": "i", "type": ["null", "int"]}, {"name": "l", "type": "long"},
    {"name": "s", "type": ["null", "string"]}, {"name": "b", "type": ["boolean", "null"]},
    {"name": "d", "type": ["null", "double"]}, {"name": "f", "type": "float"},
    {"name": "y", "type": ["null", "bytes"]},
    {"name": "day", "type": ["null", {"type": "int", "logicalType": "date"}]},
    {"name": "ts", "type": {"type": "long", "logicalType": "timestamp-millis"}}]})

rows = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(-2 ** 31, 2 ** 31 - 1)), st.integers(-2 ** 63, 2 ** 63 - 1),
    st.one_of(st.none(), st.text(max_size=40)), st.one_of(st.none(), st.booleans()),
    st.one_of(st.none(), st.floats(allow_nan=False)), st.floats(width=32, allow_nan=False),
    st.one_of(st.none(), st.binary(max_size=20)), st.one_of(st.none(), st.integers(-100000, 100000)),
    st.integers(-2 ** 50, 2 ** 50)), min_size=1, max_size=30)

WIDE_TYPES = [pa.int32(), pa.int64(), pa.string(), pa.bool_(), pa.float64(), pa.float32(), pa.binary(), pa.int32(),
              pa.int64()]


@settings(max_examples=30, deadline=None)
@given(rows)
def test_encoder_agrees_with_avro_library_and_round_trips(spark, data):
    contract = parse_contract(WIDE)
    specs = [(f.name, f.avro_type, f.null_branch) for f in contract.fields]
    cols = [pa.array([r[i] for r in data], t) for i, t in enumerate(WIDE_TYPES)]
    out = encode_record_batch(cols, specs)
    back = decode_record_batch(out, specs)
    assert [c.to_pylist() for c in back] == [c.to_pylist() for c in cols]
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(WIDE)
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    writer = jvm.org.apache.avro.generic.GenericDatumWriter(schema)
    for v in out.to_pylist()[:5]:
        dec = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(v), None)
        rec = reader.read(None, dec)
        bos = jvm.java.io.ByteArrayOutputStream()
        enc = jvm.org.apache.avro.io.EncoderFactory.get().binaryEncoder(bos, None)
        writer.write(rec, enc)
        enc.flush()
        assert bytes(bos.toByteArray()) == v


def test_spark_encode_and_decode_round_trip(spark):
    contract = parse_contract(WIDE)
    data = [(1, 2, "a", True, 1.5, 0.25, b"\x00\x01", 19782, 1704067207179),
            (None, -3, None, None, None, -1.0, None, None, -1),
            (2 ** 31 - 1, 2 ** 62, "é" * 300, False, -0.0, 3.5, b"", -1, 0)]
    df = spark.createDataFrame(data, contract.wire_schema()).repartition(3)
    enc = avro_encode(df.withColumn("k", df["l"]), contract, keep=["k"])
    dec = avro_decode(enc, contract, keep=["k"]).drop("k")
    got = sorted((tuple(r) for r in dec.collect()), key=repr)
    want = sorted((tuple(bytearray(v) if isinstance(v, bytes) else v for v in r) for r in data), key=repr)
    assert got == want


def test_empty_input_encodes_to_nothing(spark):
    contract = parse_contract(WIDE)
    df = spark.createDataFrame([], contract.wire_schema())
    assert avro_encode(df, contract).count() == 0


