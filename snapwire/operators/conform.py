"""Conform a source table to its contract, in logical or wire form, and back.

* :func:`conform_by_position` - column *i* becomes field *i*; names are ignored and
  extra trailing columns dropped (how a ``SELECT *`` snapshot meets its contract).
* :func:`conform_by_name` - exact, case-sensitive names; absent fields become null.
* :func:`contract_cast` - type a table by name, ignoring columns the contract lacks.
* :func:`enforce_nullability` - fail on a null in a required field, whatever columns
  a consumer later reads.
* :func:`to_wire_form` / :func:`restore_external` - dates as epoch days and timestamps
  as epoch milliseconds, and back.

All of them are single projections (plus one filter for the null check), so Catalyst
fuses them with the scan and prunes what a consumer does not read.  An optional
``_row_kind`` column (insert, update before/after, delete) rides along untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwire.functions import wire
from snapwire.functions.avro_schema import Contract, Field

ROW_KIND = "_row_kind"
LOGICAL = "logical"
WIRE = "wire"
# Wire form except that dates and zone-less timestamps stay as they are; the Avro
# encoder turns them into epoch days and milliseconds itself, straight from Arrow.
ENCODER = "encoder"


class ConformError(ValueError):
    """A table cannot be matched to its contract."""


def _payload_columns(df: DataFrame, keep=()) -> list[str]:
    return [c for c in df.columns if c != ROW_KIND and c not in keep]


def _kind_column(df: DataFrame) -> list[Column]:
    return [F.col(ROW_KIND)] if ROW_KIND in df.columns else []


_WHOLE = ["tinyint", "smallint", "int", "bigint"]


def _always_converts(source: T.DataType, target: T.DataType) -> bool:
    """Whether every value of a type has one in another, so that a cast needs no check."""
    a, b = source.simpleString(), target.simpleString()
    if b in _WHOLE:
        return a in _WHOLE[:_WHOLE.index(b) + 1]
    return b == "string" or (b in ("float", "double") and (a in _WHOLE or a == "float" or isinstance(source, T.DecimalType))) or (
        a == "date" and b == "timestamp_ntz") or (a.startswith("timestamp") and b in ("date", "timestamp_ntz"))


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def cast_sql(col: str, source: T.DataType, target: T.DataType) -> str:
    """SQL text of a column's cast; a value that does not convert fails the job, whatever the session's ANSI mode."""
    name, kind = _ident(col), target.simpleString()
    if source == target:
        return name
    if _always_converts(source, target):
        return f"CAST({name} AS {kind})"
    return (f"CASE WHEN {name} IS NOT NULL AND TRY_CAST({name} AS {kind}) IS NULL THEN "
            f"CAST(raise_error(concat('cannot convert to {kind}: ', CAST({name} AS STRING))) AS {kind}) ELSE TRY_CAST({name} AS {kind}) END")


def field_value(col: str, source_type: T.DataType, field: Field, form: str = LOGICAL) -> Column:
    """Convert one source column to a field's type, in logical or wire form.

    Small integers widen, decimals become the nearest double, timestamps are floored
    to whole milliseconds (logical) or become epoch milliseconds (wire), dates stay
    dates (logical) or become epoch days (wire).  Other types are cast: convertible
    values convert, the rest fail the job in any session.
    """
    c = F.expr(cast_sql(col, source_type, field.spark_type))
    if isinstance(field.spark_type, T.TimestampNTZType):
        return wire.timestamp_to_epoch_millis(c) if form == WIRE else wire.floor_to_millis(c)
    return wire.date_to_epoch_day(c) if form == WIRE and isinstance(field.spark_type, T.DateType) else c


def conform_by_position(df: DataFrame, contract: Contract, form: str = LOGICAL,
                        keep: list[str] | tuple = ()) -> DataFrame:
    """Match source column *i* to contract field *i*; drop extra trailing columns.

    ``keep`` columns (such as a record id) take no part in the matching and are
    carried through in front of the fields.
    """
    cols = _payload_columns(df, keep)
    if len(cols) < len(contract.fields):
        raise ConformError(
            f"table has {len(cols)} columns but contract {contract.name!r} has {len(contract.fields)} fields")
    schema = {f.name: f.dataType for f in df.schema.fields}
    if form == ENCODER:  # plain casts: SQL text keeps a very wide projection cheap to build
        kind = [ROW_KIND] if ROW_KIND in df.columns else []
        return df.selectExpr(*[_ident(k) for k in keep],
                             *[f"{cast_sql(c, schema[c], f.spark_type)} AS {_ident(f.name)}" for c, f in zip(cols, contract.fields)],
                             *[_ident(k) for k in kind])
    out = [
        field_value(c, schema[c], f, form).alias(f.name)
        for c, f in zip(cols, contract.fields)
    ]
    return df.select(*[F.col(k) for k in keep], *out, *_kind_column(df))


def _check_names(cols: list[str], contract: Contract) -> None:
    names = set(contract.names)
    unknown = [c for c in cols if c not in names]
    if unknown:
        raise ConformError(
            f"columns {unknown} have no field in contract {contract.name!r}; its fields are {contract.names}")


def arrange_by_name(df: DataFrame, contract: Contract, keep: list[str] | tuple = ()) -> DataFrame:
    """Put the columns into contract order by exact name, values untouched; absent fields are null.

    ``keep`` columns stay in front.  A column with no field of its name is an error.
    """
    cols = _payload_columns(df, keep)
    _check_names(cols, contract)
    return df.select(*[F.col(f"`{k}`") for k in keep],
                     *[F.col(f"`{f.name}`") if f.name in cols else F.lit(None).cast(f.spark_type).alias(f.name)
                       for f in contract.fields], *_kind_column(df))


def conform_by_name(df: DataFrame, contract: Contract, form: str = LOGICAL) -> DataFrame:
    """Match columns to fields by exact name, in contract order; absent fields are null.

    A column with no field of exactly the same (case-sensitive) name is an error that
    lists the contract's field names.
    """
    _check_names(_payload_columns(df), contract)
    schema = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in contract.fields:
        target = f.wire_type if form == WIRE else f.spark_type
        if f.name in schema:
            out.append(field_value(f.name, schema[f.name], f, form).alias(f.name))
        else:
            out.append(F.lit(None).cast(target).alias(f.name))
    return df.select(*out, *_kind_column(df))


def contract_cast(df: DataFrame, contract: Contract, form: str = LOGICAL) -> DataFrame:
    """Type a table by name: each field takes the column of the same name, cast to its type.

    Columns the contract lacks are not output; a field with no column is an error.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in contract.fields if f.name not in schema]
    if missing:
        raise ConformError(f"fields {missing} of contract {contract.name!r} have no column in the table")
    out = [field_value(f.name, schema[f.name], f, form).alias(f.name) for f in contract.fields]
    return df.select(*out, *_kind_column(df))


def required_null_check(contract: Contract) -> Column | None:
    """Boolean column that is true, or raises an error naming the first required field holding null."""
    required = contract.required
    if not required:
        return None
    check = F.lit(True)
    for name in reversed(required):
        msg = f"null value in required field {name!r} of contract {contract.name!r}"
        check = F.when(F.col(f"`{name}`").isNull(), F.raise_error(F.lit(msg))).otherwise(check)
    return check


def enforce_nullability(df: DataFrame, contract: Contract) -> DataFrame:
    """Fail the job on a null in a required (non-union) field; pass rows unchanged otherwise.

    The check is a filter, not a projection, so it runs even when a consumer reads
    only some columns.  No default is ever filled in.
    """
    check = required_null_check(contract)
    return df if check is None else df.filter(check)


def null_required_fields(contract: Contract) -> Column:
    """Array of the required field names holding null in a row, in contract order."""
    flags = [F.when(F.col(f"`{n}`").isNull(), F.lit(n)) for n in contract.required]
    if not flags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def to_wire_form(df: DataFrame, contract: Contract) -> DataFrame:
    """Logical form -> wire form: dates as epoch days, timestamps as epoch milliseconds."""
    return contract_cast(df, contract, form=WIRE)


def restore_external(df: DataFrame, contract: Contract) -> DataFrame:
    """Wire form -> logical form, in contract order, keeping nulls and ``_row_kind``."""
    out = []
    for f in contract.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.spark_type, T.DateType):
            c = wire.epoch_day_to_date(c)
        elif isinstance(f.spark_type, T.TimestampNTZType):
            c = wire.epoch_millis_to_timestamp(c)
        else:
            c = c.cast(f.spark_type)
        out.append(c.alias(f.name))
    return df.select(*out, *_kind_column(df))


def with_row_kind(df: DataFrame, kind: Column | str = "INSERT") -> DataFrame:
    """Add ``_row_kind`` (default INSERT, the only kind a snapshot scan yields)."""
    if ROW_KIND in df.columns:
        return df
    return df.withColumn(ROW_KIND, F.lit(kind) if isinstance(kind, str) else kind)
