"""Land a topic in a table: messages of several contract versions, repeated and damaged ones among them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from snapwire.functions.avro_schema import PROMOTIONS, Contract, ContractError
from snapwire.operators.conform import restore_external
from snapwire.operators.encode import FRAME_HEADER_LEN, MAGIC, decode_rows
from snapwire.sinks import folders

PROBLEM = "_problem"
VALUE = "_value"


def _fields_read(version: str, writer: Contract, target: Contract) -> list[int | None]:
    """For each field of ``target`` the place of the same field in ``writer``, or None."""
    places = {f.name: k for k, f in enumerate(writer.fields)}
    for field in target.fields:
        if field.name in places:
            own = writer.fields[places[field.name]]
            if own.logical != field.logical or (own.avro_type != field.avro_type and (own.avro_type, field.avro_type) not in PROMOTIONS):
                raise ContractError(f"field {field.name!r} of version {version} cannot be read as {field.logical or field.avro_type}")
    return [places.get(field.name) for field in target.fields]


def decode_versions(messages: DataFrame, versions: Mapping[str, Contract], target: Contract, keep: list[str]) -> DataFrame:
    """Decode every framed ``value`` by the contract version that it names, into the fields of ``target``.

    ``versions`` has the contract of each version UUID.  Fields that a version lacks are null, and
    narrower numbers widen.  Returns the ``keep`` columns, the fields in wire form, what is wrong with
    a message (null if nothing is) and, for damaged messages only, their value.
    """
    readers = {uuid.UUID(version).bytes: ([(f.name, f.avro_type, f.null_branch) for f in writer.fields], _fields_read(version, writer, target))
               for version, writer in versions.items()}
    source = messages.select(*keep, "value")
    schema = T.StructType([source.schema[k] for k in keep] + [T.StructField(f.name, f.wire_type) for f in target.fields]
                          + [T.StructField(PROBLEM, T.StringType()), T.StructField(VALUE, T.BinaryType())])
    arrow = to_arrow_schema(schema)
    types = arrow.types[len(keep):-2]

    def rows(part: pa.RecordBatch, fields: list[pa.Array], problems: np.ndarray) -> pa.RecordBatch:
        damaged = pa.array(~np.equal(problems, None))
        fields = [pc.if_else(damaged, None, field) for field in fields]
        value = pc.if_else(damaged, part.column("value"), None)
        return pa.RecordBatch.from_arrays([*part.columns[:-1], *fields, pa.array(problems, pa.string()), value], schema=arrow)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = pc.fill_null(pc.binary_slice(batch.column("value"), 0, FRAME_HEADER_LEN), b"").dictionary_encode()
            codes = heads.indices.to_numpy()
            for code, head in enumerate(heads.dictionary.to_pylist()):
                part = batch.take(pa.array(np.flatnonzero(codes == code)))
                reader = readers.get(head[len(MAGIC):]) if head.startswith(MAGIC) else None
                if reader is None:
                    problem = ("message without a header" if len(head) < FRAME_HEADER_LEN or not head.startswith(MAGIC)
                               else f"unknown schema version {uuid.UUID(bytes=head[len(MAGIC):])}")
                    yield rows(part, [pa.nulls(len(part), kind) for kind in types], np.full(len(part), problem, object))
                    continue
                fields, problems = decode_rows(part.column("value"), reader[0], FRAME_HEADER_LEN)
                yield rows(part, [pa.nulls(len(part), kind) if at is None else fields[at].cast(kind)
                                  for at, kind in zip(reader[1], types)], problems)

    return source.mapInArrow(decode, schema)


def land_topic(messages: DataFrame, versions: Mapping[str, Contract], target: Contract, record_id: str,
               root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Store a topic's messages as a table in the fields of ``target``, one row for each ``record_id``.

    Takes ``(record_id, value, ...)`` in any order.  Readable messages with the same record id
    count once; should they differ, the one with the largest values is stored.  Messages that
    cannot be read are set aside with the reason in ``{root}/{run_id}/messages`` (see
    :func:`set_aside`) and fail nothing.  Null record ids make one row.  Each run has its own folder, whose
    ``table`` appears whole; landing a finished run again changes nothing.
    """
    spark = messages.sparkSession
    run = f"{root or folders.job_folder(spark, 'landing')}/{run_id or folders.new_run_id()}"

    decoded = decode_versions(messages.withColumnRenamed(record_id, "_record_id"), versions, target, ["_record_id"])
    folders.write_once(spark, f"{run}/messages", decoded.write.parquet)
    readable = spark.read.schema(decoded.schema).parquet(f"{run}/messages").where(F.col(PROBLEM).isNull())
    fields = [F.col(f"`{f.name}`") for f in target.fields]
    # each task drops its own repeats before the shuffle
    once = restore_external(readable.groupBy("_record_id").agg(F.max(F.struct(*fields)).alias("row")).select("row.*"), target)
    folders.write_once(spark, f"{run}/table", once.write.parquet)
    return spark.read.schema(once.schema).parquet(f"{run}/table")


def set_aside(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """The messages of a landing run that could not be read: ``_record_id``, ``_problem`` and ``_value``."""
    return spark.read.parquet(f"{root}/{run_id}/messages").where(F.col(PROBLEM).isNotNull()).select("_record_id", PROBLEM, VALUE)
