"""Avro binary encoding and decoding of whole tables, plus registry framing.

Spark's own ``to_avro`` lives in the optional ``spark-avro`` module.  These operators
need no extra jar: rows are handed to Python as Arrow record batches
(``mapInArrow``) and encoded column by column with NumPy, so the cost per batch is a
handful of vectorised array operations per field, never a Python loop per row.

Input to :func:`avro_encode` holds each contract field in wire form (see
``operators.conform``), except that dates and zone-less timestamps may also arrive as
they are: they become epoch days and epoch milliseconds (floored) straight from their
Arrow day and microsecond buffers, which no session time zone touches.  The encoding follows
the Avro 1.11 binary format for a flat record: zig-zag varints for int and long,
little-endian IEEE floats and doubles, one byte per boolean, length-prefixed bytes and
UTF-8 strings, and the branch index before each union value.
"""

from __future__ import annotations

import uuid as _uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwire.functions.avro_schema import Contract

MAGIC = b"\x03\x00"  # header version byte and "uncompressed" byte of a registry frame
FRAME_HEADER_LEN = len(MAGIC) + 16

_VARINT_LIMITS = np.array([1 << (7 * k) for k in range(1, 10)], dtype=np.uint64)
# Largest output buffer built at once; bigger batches are encoded in row slices.
_MAX_BATCH_BYTES = 1 << 30


def frame_header(version_uuid: str | _uuid.UUID) -> bytes:
    """``0x03 0x00`` followed by the 16 bytes of the schema version UUID."""
    u = version_uuid if isinstance(version_uuid, _uuid.UUID) else _uuid.UUID(str(version_uuid))
    return MAGIC + u.bytes


# ---------------------------------------------------------------------------
# Encoding
# ---------------------------------------------------------------------------
# A piece is (lengths, starts, data): row i contributes data[starts[i]:starts[i]+lengths[i]].


def _exclusive_cumsum(lens: np.ndarray) -> np.ndarray:
    out = np.zeros(len(lens), dtype=np.int64)
    if len(lens) > 1:
        np.cumsum(lens[:-1], out=out[1:])
    return out


def _zigzag(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.int64, copy=False)
    return ((v << np.int64(1)) ^ (v >> np.int64(63))).view(np.uint64)


def _varint_piece(z: np.ndarray, present: np.ndarray | None, lead: np.ndarray | None = None):
    """Zig-zag varints of ``z`` (absent rows write none), each after an optional ``lead`` byte.

    The lead byte (a union branch index) is written for every row, present or not.
    """
    n = len(z)
    extra = 0 if lead is None else 1
    if n and int(z.max()) < 0x80:  # every value fits one byte
        nbytes = np.ones(n, dtype=np.int64) if present is None else present.astype(np.int64)
        width = 1
    else:
        nbytes = 1 + np.searchsorted(_VARINT_LIMITS, z, side="right").astype(np.int64)
        if present is not None:
            nbytes = np.where(present, nbytes, 0)
        width = int(nbytes.max()) if n else 0
    lens = nbytes + extra
    if n == 0 or width + extra == 0:
        return lens, _exclusive_cumsum(lens), np.zeros(0, np.uint8)
    block = np.empty((n, width + extra), dtype=np.uint8)
    if lead is not None:
        block[:, 0] = lead
    if width == 1:
        block[:, extra] = z.astype(np.uint8)
    elif width > 1:
        shifts = np.arange(width, dtype=np.uint64) * np.uint64(7)
        digits = ((z[:, None] >> shifts[None, :]) & np.uint64(0x7F)).astype(np.uint8)
        digits[np.arange(width)[None, :] < (nbytes[:, None] - 1)] |= 0x80
        block[:, extra:] = digits
    if width + extra == 1 and (present is None or lead is not None):
        return lens, _exclusive_cumsum(lens), block.reshape(-1)
    data = block[np.arange(width + extra)[None, :] < lens[:, None]]
    return lens, _exclusive_cumsum(lens), data


def _fixed_piece(raw: np.ndarray, width: int, present: np.ndarray | None):
    n = len(raw) // width if width else 0
    lens = np.full(n, width, dtype=np.int64)
    if present is not None:
        lens[~present] = 0
    return lens, np.arange(n, dtype=np.int64) * width, raw


def _binary_buffers(arr: pa.Array):
    """Offsets (int64) and data (uint8) of a string or binary Arrow array."""
    if pa.types.is_large_string(arr.type) or pa.types.is_large_binary(arr.type):
        odt = np.int64
    else:
        odt = np.int32
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=odt)[arr.offset: arr.offset + len(arr) + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    return offsets, data


def _present(arr: pa.Array) -> np.ndarray | None:
    if arr.null_count == 0:
        return None
    return np.asarray(pc.is_valid(arr).to_numpy(zero_copy_only=False), dtype=bool)


_TO_MILLIS = {"s": None, "ms": 1, "us": 1000, "ns": 1_000_000}


def _as_wire(arr: pa.Array, avro_type: str) -> pa.Array:
    """Zone-less timestamps become epoch milliseconds (floored), dates epoch days."""
    if pa.types.is_timestamp(arr.type):
        if arr.type.tz is not None:
            raise ValueError("zone-aware timestamps must be converted to timestamp_ntz first")
        raw = np.asarray(pc.fill_null(arr.cast(pa.int64()), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        div = _TO_MILLIS[arr.type.unit]
        ms = raw * 1000 if div is None else np.floor_divide(raw, div)
        return pa.array(ms, type=pa.int64(), mask=None if arr.null_count == 0 else ~_present(arr))
    if pa.types.is_date32(arr.type):
        return arr.cast(pa.int32())
    return arr


def _field_pieces(arr: pa.Array, avro_type: str, null_branch: int | None, name: str):
    arr = _as_wire(arr, avro_type)
    present = _present(arr)
    n = len(arr)
    pieces = []
    idx = None
    if null_branch is None:
        if present is not None:
            raise ValueError(f"null value in required field {name!r}")
    else:
        # branch index of each value: zig-zag(0) = 0x00, zig-zag(1) = 0x02
        null_byte, value_byte = (0, 2) if null_branch == 0 else (2, 0)
        if present is None:
            idx = np.full(n, value_byte, dtype=np.uint8)
        else:
            idx = np.where(present, value_byte, null_byte).astype(np.uint8)
    if avro_type in ("int", "long"):
        vals = np.asarray(pc.fill_null(arr, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        pieces.append(_varint_piece(_zigzag(vals), present, idx))
        return pieces
    if avro_type in ("string", "bytes"):
        offsets, data = _binary_buffers(arr)
        lens = np.diff(offsets)
        if present is not None:
            lens = np.where(present, lens, 0)
        pieces.append(_varint_piece(_zigzag(lens), present, idx))
        pieces.append((lens, offsets[:-1], data))
        return pieces
    if idx is not None:
        pieces.append(_fixed_piece(idx, 1, None))
    if avro_type == "double":
        vals = np.asarray(pc.fill_null(arr, 0.0).to_numpy(zero_copy_only=False), dtype="<f8")
        pieces.append(_fixed_piece(vals.view(np.uint8), 8, present))
    elif avro_type == "float":
        vals = np.asarray(pc.fill_null(arr, 0.0).to_numpy(zero_copy_only=False), dtype="<f4")
        pieces.append(_fixed_piece(vals.view(np.uint8), 4, present))
    elif avro_type == "boolean":
        vals = np.asarray(pc.fill_null(arr, False).to_numpy(zero_copy_only=False), dtype=np.uint8)
        pieces.append(_fixed_piece(vals, 1, present))
    else:
        raise ValueError(f"cannot encode Avro type {avro_type!r} of field {name!r}")
    return pieces


def _concat_rows(pieces, n: int, prefix: bytes) -> pa.Array:
    """Concatenate, row by row, the given pieces after a constant prefix."""
    plen = len(prefix)
    total = np.full(n, plen, dtype=np.int64)
    for lens, _, _ in pieces:
        total += lens
    out_off = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(total, out=out_off[1:])
    out = np.empty(int(out_off[-1]), dtype=np.uint8)
    cursor = out_off[:-1].copy()
    if plen:
        pre = np.frombuffer(prefix, dtype=np.uint8)
        out[cursor[:, None] + np.arange(plen)[None, :]] = pre[None, :]
        cursor += plen
    for lens, starts, data in pieces:
        nbytes = int(lens.sum())
        if nbytes == 0:
            continue
        lo, hi = int(lens.min()), int(lens.max())
        if lo == hi:  # every row writes the same width: a 2-D gather
            k = np.arange(lo)[None, :]
            out[cursor[:, None] + k] = data[starts[:, None] + k]
        elif hi == 1:
            m = lens == 1
            out[cursor[m]] = data[starts[m]]
        else:
            within = np.arange(nbytes, dtype=np.int64) - np.repeat(_exclusive_cumsum(lens), lens)
            out[np.repeat(cursor, lens) + within] = data[np.repeat(starts, lens) + within]
        cursor += lens
    if out_off[-1] >= (1 << 31):
        return pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(out_off), pa.py_buffer(out)])
    return pa.Array.from_buffers(
        pa.binary(), n, [None, pa.py_buffer(out_off.astype(np.int32)), pa.py_buffer(out)])


def encode_record_batch(columns: list[pa.Array], specs, prefix: bytes = b"") -> pa.Array:
    """Avro-encode one batch: ``columns[i]`` holds field ``specs[i] = (name, avro_type, null_branch)``."""
    n = len(columns[0]) if columns else 0
    pieces = []
    for arr, (name, avro_type, null_branch) in zip(columns, specs):
        if isinstance(arr, pa.ChunkedArray):
            arr = arr.combine_chunks()
        pieces.extend(_field_pieces(arr, avro_type, null_branch, name))
    return _concat_rows(pieces, n, prefix)


def _estimated_bytes(batch: pa.RecordBatch) -> int:
    return int(batch.nbytes) + 16 * batch.num_rows * max(1, batch.num_columns)


def _encode_batches(batches, n_keep: int, specs, prefix: bytes, out_schema: pa.Schema):
    for rb in batches:
        step = rb.num_rows
        est = _estimated_bytes(rb)
        if est > _MAX_BATCH_BYTES and rb.num_rows > 1:
            step = max(1, int(rb.num_rows * _MAX_BATCH_BYTES / est))
        for start in range(0, rb.num_rows, max(step, 1)):
            part = rb.slice(start, step)
            cols = [part.column(i) for i in range(part.num_columns)]
            payload = encode_record_batch(cols[n_keep:], specs, prefix)
            if pa.types.is_large_binary(payload.type):
                payload = payload.cast(pa.large_binary())
            yield pa.RecordBatch.from_arrays(cols[:n_keep] + [payload], schema=out_schema)
        if rb.num_rows == 0:
            yield pa.RecordBatch.from_arrays(
                [rb.column(i) for i in range(n_keep)] + [pa.array([], pa.binary())], schema=out_schema)


def avro_encode(df: DataFrame, contract: Contract, keep: list[str] | tuple = (),
                out_col: str = "payload", prefix: bytes = b"") -> DataFrame:
    """Encode each row's contract fields (wire form) as one Avro binary record.

    ``keep`` columns are carried through unchanged in front of ``out_col``.  ``prefix``
    bytes (such as a registry frame header) are written before every record.
    """
    keep = list(keep)
    specs = [(f.name, f.avro_type, f.null_branch) for f in contract.fields]
    missing = [f.name for f in contract.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"cannot encode: columns {missing} of contract {contract.name!r} are absent")
    def ident(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    src = df.selectExpr(*[ident(k) for k in keep],
                        *[f"{ident(f.name)} AS _f{i}" for i, f in enumerate(contract.fields)])
    out_struct = T.StructType([src.schema[k] for k in keep] + [T.StructField(out_col, T.BinaryType(), False)])
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_out = to_arrow_schema(out_struct)
    n_keep = len(keep)

    def encode(batches):
        yield from _encode_batches(batches, n_keep, specs, prefix, arrow_out)

    return src.mapInArrow(encode, out_struct)


def registry_frame(payload: Column | str, version_uuid: str | _uuid.UUID) -> Column:
    """Prefix an Avro payload with ``0x03 0x00`` and the 16-byte schema version UUID."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.concat(F.lit(frame_header(version_uuid)), p)


# ---------------------------------------------------------------------------
# Decoding
# ---------------------------------------------------------------------------


class AvroDecodeError(ValueError):
    """A payload does not hold a valid record of the contract."""


class _Reader:
    """Reads one value after the other from all payloads of a batch; a damaged payload is left out from there on."""

    def __init__(self, values: pa.Array, skip: int):
        offsets, self.data = _binary_buffers(values)
        self.pos, self.end = offsets[:-1] + skip, offsets[1:]
        self.problems = np.full(len(values), None, object)
        self.fail(~np.asarray(pc.is_valid(values).to_numpy(zero_copy_only=False), bool), "null payload")

    def fail(self, rows: np.ndarray, problem: str) -> None:
        self.problems[rows] = problem

    def readable(self) -> np.ndarray:
        return np.equal(self.problems, None)

    def varint(self, rows: np.ndarray) -> np.ndarray:
        """One zig-zag varint of each row; 0 where a payload is damaged."""
        result = np.zeros(len(rows), dtype=np.uint64)
        active = np.arange(len(rows))
        for k in range(10):
            at = self.pos[rows[active]]
            inside = at < self.end[rows[active]]
            if not inside.all():
                self.fail(rows[active[~inside]], "payload ends inside a varint")
                active, at = active[inside], at[inside]
            if len(active) == 0:
                break
            b = self.data[at].astype(np.uint64)
            result[active] |= (b & np.uint64(0x7F)) << np.uint64(7 * k)
            self.pos[rows[active]] += 1
            active = active[(b & np.uint64(0x80)) != 0]
        self.fail(rows[active], "varint longer than 10 bytes")
        result[~np.equal(self.problems[rows], None)] = 0
        return ((result >> np.uint64(1)) ^ (np.uint64(0) - (result & np.uint64(1)))).view(np.int64)

    def fixed(self, rows: np.ndarray, width: int) -> np.ndarray:
        """The next ``width`` bytes of each row; zeros where a payload is damaged."""
        inside = self.pos[rows] + width <= self.end[rows]
        self.fail(rows[~inside], "payload ends inside a value")
        block = np.zeros((len(rows), width), np.uint8)
        at = self.pos[rows[inside]]
        block[inside] = self.data[at[:, None] + np.arange(width)[None, :]]
        self.pos[rows[inside]] += width
        return block


def _valid_text(arr: pa.Array) -> np.ndarray:
    """Which strings are valid UTF-8."""
    try:
        arr.validate(full=True)
        return np.ones(len(arr), bool)
    except pa.ArrowInvalid:
        if len(arr) == 1:
            return np.zeros(1, bool)
        half = len(arr) // 2
        return np.concatenate([_valid_text(arr.slice(0, half)), _valid_text(arr.slice(half))])


def decode_rows(values: pa.Array, specs, skip: int = 0) -> tuple[list[pa.Array], np.ndarray]:
    """Decode Avro payloads into one Arrow array per wire-form field, damaged ones set aside.

    Payloads begin behind the first ``skip`` bytes of the values.
    The second result has what is wrong with each payload, or None; the fields of a damaged one mean nothing.
    """
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    n, reader, out = len(values), _Reader(values, skip), []
    for name, avro_type, null_branch in specs:
        present = reader.readable()
        if null_branch is not None:
            rows = np.flatnonzero(present)
            branch = reader.varint(rows)
            reader.fail(rows[(branch != 0) & (branch != 1)], f"bad union branch in field {name!r}")
            present[rows] = branch != null_branch
            present &= reader.readable()
        rows = np.flatnonzero(present)
        if avro_type in ("int", "long"):
            vals = np.zeros(n, dtype=np.int64)
            vals[rows] = reader.varint(rows)
            if avro_type == "int":
                outside = (vals < -(1 << 31)) | (vals >= (1 << 31))
                reader.fail(outside, f"int out of range in field {name!r}")
                vals = np.where(outside, 0, vals).astype(np.int32)
            arr = pa.array(vals, mask=~present)
        elif avro_type in ("double", "float"):
            width, dt = (8, "<f8") if avro_type == "double" else (4, "<f4")
            vals = np.zeros(n, dtype=dt)
            vals[rows] = reader.fixed(rows, width).view(dt).reshape(-1)
            arr = pa.array(vals, mask=~present)
        elif avro_type == "boolean":
            vals = np.zeros(n, dtype=bool)
            vals[rows] = reader.fixed(rows, 1).reshape(-1) != 0
            arr = pa.array(vals, mask=~present)
        elif avro_type in ("string", "bytes"):
            lens = np.zeros(n, dtype=np.int64)
            lens[rows] = reader.varint(rows)
            wrong = (lens < 0) | (lens > reader.end - reader.pos)
            reader.fail(wrong & present, f"bad length in field {name!r}")
            lens[wrong] = 0
            starts = reader.pos.copy()
            reader.pos += lens
            within = np.arange(int(lens.sum()), dtype=np.int64) - np.repeat(_exclusive_cumsum(lens), lens)
            body = reader.data[np.repeat(starts, lens) + within]
            new_off = np.zeros(n + 1, dtype=np.int64)
            np.cumsum(lens, out=new_off[1:])

            def array(kind: pa.DataType, present: np.ndarray = present) -> pa.Array:
                return pa.Array.from_buffers(kind, n, [pa.py_buffer(np.packbits(present, bitorder="little")),
                                                       pa.py_buffer(new_off), pa.py_buffer(body)])

            if avro_type == "string":
                valid = _valid_text(array(pa.large_string()))
                reader.fail(present & ~valid, f"invalid UTF-8 in field {name!r}")
                arr = pc.if_else(pa.array(valid), array(pa.large_binary()), None).cast(pa.large_string()).cast(pa.string())
            else:
                arr = array(pa.large_binary()).cast(pa.binary())
        else:
            raise AvroDecodeError(f"cannot decode Avro type {avro_type!r}")
        out.append(arr)
    reader.fail(reader.readable() & (reader.pos != reader.end), "payload holds bytes after the last field")
    return out, reader.problems


def decode_record_batch(values: pa.Array, specs) -> list[pa.Array]:
    """Decode Avro payloads (one record each) into one Arrow array per wire-form field; a damaged one is an error."""
    fields, problems = decode_rows(values, specs)
    for problem in problems[~np.equal(problems, None)]:
        raise AvroDecodeError(problem)
    return fields


def avro_decode(df: DataFrame, contract: Contract, payload_col: str = "payload",
                keep: list[str] | tuple = ()) -> DataFrame:
    """Decode Avro payloads into the contract's wire-form columns (``keep`` columns first)."""
    keep = list(keep)
    specs = [(f.name, f.avro_type, f.null_branch) for f in contract.fields]
    src = df.select(*[F.col(k) for k in keep], F.col(payload_col).alias("_payload"))
    out_struct = T.StructType([src.schema[k] for k in keep] + list(contract.wire_schema().fields))
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_out = to_arrow_schema(out_struct)
    n_keep = len(keep)

    def decode(batches):
        for rb in batches:
            cols = [rb.column(i) for i in range(n_keep)]
            fields = decode_record_batch(rb.column(n_keep), specs)
            yield pa.RecordBatch.from_arrays(cols + fields, schema=arrow_out)

    return src.mapInArrow(decode, out_struct)
