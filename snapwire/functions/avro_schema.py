"""Avro record contracts: field typing, canonical form, fingerprints and resolution.

Contracts are small JSON documents, so this module is plain Python.  Spark jobs call
it once per contract (on the driver, to plan a table) or per stored contract row
inside ``mapInPandas`` (to validate or fingerprint a whole contract table).

A contract is *carried* when every field is a flat value: one of the primitive types,
the logical types ``date``, ``timestamp-millis`` or ``local-timestamp-millis``, or a
two-branch union of ``null`` and one of those, in either order.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import types as T

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

# Spark type (logical form) of each carried Avro primitive.
_PRIMITIVE_SPARK = {
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "bytes": T.BinaryType(),
    "string": T.StringType(),
}

# Carried logical types: (logicalType, underlying Avro type) -> Spark type.
_LOGICAL_SPARK = {
    ("date", "int"): T.DateType(),
    ("timestamp-millis", "long"): T.TimestampNTZType(),
    ("local-timestamp-millis", "long"): T.TimestampNTZType(),
}


class ContractError(ValueError):
    """A contract cannot be parsed or holds a field that cannot be carried."""


@dataclass(frozen=True)
class Field:
    """One carried field of a contract."""

    name: str
    avro_type: str  # boolean, int, long, float, double, bytes or string
    logical: str | None  # date, timestamp-millis, local-timestamp-millis or None
    null_branch: int | None  # index of "null" in a two-branch union, else None

    @property
    def nullable(self) -> bool:
        return self.null_branch is not None

    @property
    def spark_type(self) -> T.DataType:
        """Type of the field in logical form (what users query)."""
        if self.logical:
            return _LOGICAL_SPARK[(self.logical, self.avro_type)]
        return _PRIMITIVE_SPARK[self.avro_type]

    @property
    def wire_type(self) -> T.DataType:
        """Type of the field in wire form (what Avro stores)."""
        return _PRIMITIVE_SPARK[self.avro_type]


@dataclass(frozen=True)
class Contract:
    """A parsed, fully carried record contract."""

    name: str
    fields: tuple[Field, ...]
    avsc: str

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if not f.nullable]

    def logical_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, f.nullable) for f in self.fields])

    def wire_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.wire_type, f.nullable) for f in self.fields])


class _Unsupported(Exception):
    pass


def _classify(t) -> tuple[str, str | None, int | None]:
    """(avro_type, logical, null_branch) of a field type, or raise _Unsupported."""
    if isinstance(t, list):
        if len(t) != 2 or t.count("null") != 1:
            raise _Unsupported()
        null_branch = t.index("null")
        avro_type, logical, inner_null = _classify(t[1 - null_branch])
        if inner_null is not None:
            raise _Unsupported()
        return avro_type, logical, null_branch
    if isinstance(t, str):
        if t in _PRIMITIVE_SPARK:
            return t, None, None
        raise _Unsupported()
    if isinstance(t, dict):
        base = t.get("type")
        logical = t.get("logicalType")
        if not isinstance(base, str) or base not in _PRIMITIVE_SPARK:
            raise _Unsupported()
        if logical is None:
            return base, None, None
        if (logical, base) in _LOGICAL_SPARK:
            return base, logical, None
        raise _Unsupported()
    raise _Unsupported()


def _load_record(avsc: str) -> dict:
    try:
        doc = json.loads(avsc)
    except (TypeError, ValueError) as exc:
        raise ContractError("unparsable contract") from exc
    if not isinstance(doc, dict) or doc.get("type") != "record" or not isinstance(doc.get("fields"), list):
        raise ContractError("unparsable contract: not a record with a field list")
    for f in doc["fields"]:
        if not isinstance(f, dict) or not isinstance(f.get("name"), str) or "type" not in f:
            raise ContractError("unparsable contract: a field lacks a name or type")
    return doc


def describe_contract(avsc: str) -> list[dict]:
    """One description per field: position, field_name, spark_type, nullable, error.

    A body that does not parse gives a single row with error ``unparsable``; a field
    that cannot be carried has spark_type ``None`` and error ``unsupported``.
    """
    try:
        doc = _load_record(avsc)
    except ContractError:
        return [dict(position=None, field_name=None, spark_type=None, nullable=None, error="unparsable")]
    rows = []
    for pos, f in enumerate(doc["fields"], start=1):
        try:
            avro_type, logical, null_branch = _classify(f["type"])
            fld = Field(f["name"], avro_type, logical, null_branch)
            rows.append(dict(position=pos, field_name=f["name"], spark_type=fld.spark_type.simpleString(),
                             nullable=fld.nullable, error=None))
        except _Unsupported:
            rows.append(dict(position=pos, field_name=f["name"], spark_type=None, nullable=False,
                             error="unsupported"))
    return rows


def parse_contract(avsc: str) -> Contract:
    """Parse a carried contract, or raise :class:`ContractError` naming the first bad field."""
    doc = _load_record(avsc)
    fields = []
    for f in doc["fields"]:
        try:
            fields.append(Field(f["name"], *_classify(f["type"])))
        except _Unsupported:
            raise ContractError(
                f"field {f['name']!r} of contract {doc.get('name')!r} has a type that cannot be carried: "
                f"{json.dumps(f['type'])}"
            ) from None
    names = [f.name for f in fields]
    if len(set(names)) != len(names):
        raise ContractError(f"contract {doc.get('name')!r} repeats a field name")
    return Contract(name=doc.get("name", ""), fields=tuple(fields), avsc=avsc)


# ---------------------------------------------------------------------------
# Parsing Canonical Form and the 64-bit Rabin fingerprint (Avro specification)
# ---------------------------------------------------------------------------

class SchemaError(ValueError):
    """The text is not a valid Avro schema."""


def _fullname(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def dumps(v) -> str:
    """JSON text of a string as the canonical form writes it: UTF-8, no escapes added."""
    return json.dumps(v, ensure_ascii=False)


def _canonical(s, namespace: str | None, seen: set[str]) -> str:
    if isinstance(s, str):
        if s in PRIMITIVES:
            return dumps(s)
        full = _fullname(s, namespace)
        if full not in seen:
            raise SchemaError(f"unknown type {s!r}")
        return dumps(full)
    if isinstance(s, list):
        if any(isinstance(b, list) for b in s):
            raise SchemaError("nested union")
        return "[" + ",".join(_canonical(b, namespace, seen) for b in s) + "]"
    if not isinstance(s, dict):
        raise SchemaError("schema must be a string, list or object")
    t = s.get("type")
    if t in PRIMITIVES:
        return dumps(t)
    if t in ("record", "error", "enum", "fixed"):
        name = s.get("name")
        if not isinstance(name, str) or not name:
            raise SchemaError("named type without a name")
        ns = s.get("namespace", namespace)
        full = _fullname(name, ns)
        if full in seen:
            raise SchemaError(f"type {full!r} defined twice")
        seen.add(full)
        inner_ns = full.rsplit(".", 1)[0] if "." in full else None
        head = '{"name":' + dumps(full) + ',"type":' + dumps(t)
        if t == "enum":
            symbols = s.get("symbols")
            if not isinstance(symbols, list) or not all(isinstance(x, str) for x in symbols):
                raise SchemaError("enum without symbols")
            return head + ',"symbols":[' + ",".join(dumps(x) for x in symbols) + "]}"
        if t == "fixed":
            size = s.get("size")
            if not isinstance(size, int) or isinstance(size, bool) or size < 0:
                raise SchemaError("fixed without a size")
            return head + ',"size":' + str(size) + "}"
        fields = s.get("fields")
        if not isinstance(fields, list):
            raise SchemaError("record without fields")
        parts = []
        for f in fields:
            if not isinstance(f, dict) or not isinstance(f.get("name"), str) or "type" not in f:
                raise SchemaError("field without a name or type")
            parts.append('{"name":' + dumps(f["name"]) + ',"type":' + _canonical(f["type"], inner_ns, seen) + "}")
        return head + ',"fields":[' + ",".join(parts) + "]}"
    if t == "array":
        if "items" not in s:
            raise SchemaError("array without items")
        return '{"type":"array","items":' + _canonical(s["items"], namespace, seen) + "}"
    if t == "map":
        if "values" not in s:
            raise SchemaError("map without values")
        return '{"type":"map","values":' + _canonical(s["values"], namespace, seen) + "}"
    if isinstance(t, (dict, list)) or (isinstance(t, str) and t):
        # {"type": <schema>} wraps another schema, as in {"type": "com.x.Named"}
        return _canonical(t, namespace, seen)
    raise SchemaError(f"unknown type {t!r}")


def canonical_form(avsc: str) -> str:
    """Parsing Canonical Form of a schema text; raises :class:`SchemaError` if invalid."""
    try:
        doc = json.loads(avsc)
    except (TypeError, ValueError) as exc:
        raise SchemaError("not JSON") from exc
    return _canonical(doc, None, set())


_EMPTY64 = 0xC15D213AA4D7A795


def _fp_table() -> list[int]:
    table = []
    for i in range(256):
        fp = i
        for _ in range(8):
            fp = (fp >> 1) ^ (_EMPTY64 & -(fp & 1))
        table.append(fp & 0xFFFFFFFFFFFFFFFF)
    return table


_FP_TABLE = _fp_table()


def rabin_fingerprint64(data: bytes) -> int:
    """CRC-64-AVRO fingerprint of some bytes, as a signed 64-bit integer."""
    fp = _EMPTY64
    for b in data:
        fp = (fp >> 8) ^ _FP_TABLE[(fp ^ b) & 0xFF]
    return fp - (1 << 64) if fp >= (1 << 63) else fp


def schema_fingerprint(avsc: str) -> int | None:
    """Fingerprint of a schema's canonical form, or ``None`` if it is not a valid schema."""
    try:
        return rabin_fingerprint64(canonical_form(avsc).encode("utf-8"))
    except SchemaError:
        return None


# ---------------------------------------------------------------------------
# Schema resolution (can a reader schema read data written with a writer schema?)
# ---------------------------------------------------------------------------

PROMOTIONS = {
    ("int", "long"), ("int", "float"), ("int", "double"),
    ("long", "float"), ("long", "double"), ("float", "double"),
    ("string", "bytes"), ("bytes", "string"),
}


class _Named:
    """Resolve named-type references of one schema document."""

    def __init__(self):
        self.types: dict[str, dict] = {}

    def collect(self, s, namespace=None):
        if isinstance(s, list):
            for b in s:
                self.collect(b, namespace)
        elif isinstance(s, dict):
            t = s.get("type")
            if t in ("record", "error", "enum", "fixed") and isinstance(s.get("name"), str):
                full = _fullname(s["name"], s.get("namespace", namespace))
                self.types[full] = s
                ns = full.rsplit(".", 1)[0] if "." in full else None
                for f in s.get("fields", []) if t != "enum" else []:
                    if isinstance(f, dict):
                        self.collect(f.get("type"), ns)
            elif t == "array":
                self.collect(s.get("items"), namespace)
            elif t == "map":
                self.collect(s.get("values"), namespace)
            elif isinstance(t, (dict, list)):
                self.collect(t, namespace)

    def deref(self, s):
        while True:
            if isinstance(s, str) and s not in PRIMITIVES:
                found = self.types.get(s) or next(
                    (v for k, v in self.types.items() if k.rsplit(".", 1)[-1] == s), None)
                if found is None:
                    return s
                s = found
            elif isinstance(s, dict) and (isinstance(s.get("type"), (dict, list))
                                          or s.get("type") in PRIMITIVES):
                s = s["type"]
            else:
                return s


def _kind(s) -> str:
    if isinstance(s, list):
        return "union"
    if isinstance(s, str):
        return s
    return s.get("type")


def _matches(w, r, wn: _Named, rn: _Named, seen: frozenset = frozenset()) -> bool:
    w, r = wn.deref(w), rn.deref(r)
    wk, rk = _kind(w), _kind(r)
    if wk == "union":
        return all(_matches(b, r, wn, rn, seen) for b in w)
    if rk == "union":
        return any(_matches(w, b, wn, rn, seen) for b in r)
    if wk == rk:
        if wk in PRIMITIVES:
            return True
        if wk == "array":
            return _matches(w["items"], r["items"], wn, rn, seen)
        if wk == "map":
            return _matches(w["values"], r["values"], wn, rn, seen)
        if w.get("name", "").rsplit(".", 1)[-1] != r.get("name", "").rsplit(".", 1)[-1]:
            return False
        if wk == "fixed":
            return w.get("size") == r.get("size")
        if wk == "enum":
            return "default" in r or set(w.get("symbols", [])) <= set(r.get("symbols", []))
        # a pair of records met again inside itself adds nothing that the outer pair does not check
        pair = (id(w), id(r))
        return pair in seen or not _record_failures(w, r, wn, rn, seen | {pair})
    return (wk, rk) in PROMOTIONS


def _record_failures(w: dict, r: dict, wn: _Named, rn: _Named, seen: frozenset = frozenset()) -> list[str]:
    writer_fields = {f["name"]: f for f in w.get("fields", [])}
    failing = []
    for rf in r.get("fields", []):
        wf = writer_fields.get(rf["name"])
        if wf is None:
            for alias in rf.get("aliases", []) or []:
                wf = writer_fields.get(alias)
                if wf is not None:
                    break
        if wf is None:
            ok = "default" in rf
        else:
            ok = _matches(wf["type"], rf["type"], wn, rn, seen)
        if not ok:
            failing.append(rf["name"])
    return failing


def resolution_failures(writer_avsc: str, reader_avsc: str) -> list[str]:
    """Reader field names that cannot be resolved from data written with the writer schema.

    Follows the Avro schema resolution rules: fields match by name, a reader field the
    writer lacks needs a default, numeric and string/bytes promotions apply, a writer
    value must match some branch of a reader union and every branch of a writer union
    must resolve.  Raises :class:`SchemaError` when either text is not a schema.
    """
    canonical_form(writer_avsc)
    canonical_form(reader_avsc)
    w, r = json.loads(writer_avsc), json.loads(reader_avsc)
    wn, rn = _Named(), _Named()
    wn.collect(w)
    rn.collect(r)
    if _kind(w) == "record" and _kind(r) == "record":
        return _record_failures(w, r, wn, rn)
    return [] if _matches(w, r, wn, rn) else [r.get("name", "") if isinstance(r, dict) else ""]
