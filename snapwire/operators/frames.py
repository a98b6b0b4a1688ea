"""Checks on framed messages read back from a topic, before decoding.

A framed value is ``0x03 0x00``, the 16-byte schema version UUID, then the Avro
payload.  All checks are Spark expressions on the binary column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwire.operators.encode import FRAME_HEADER_LEN, MAGIC, frame_header


def uuid_bytes(text_col: str = "version_uuid") -> F.Column:
    """The 16 bytes of a UUID written as hexadecimal text with dashes."""
    return F.unhex(F.regexp_replace(F.col(text_col), "-", ""))


def frame_reasons(messages: DataFrame, versions: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason``: too_short, bad_header, unknown_version (UUID not in ``versions``) or ok.

    ``versions`` is a schema-version table; any status counts as known.  It is small and
    fixed, so Spark broadcasts it when its size is under the broadcast threshold.
    """
    known = versions.select(uuid_bytes().alias("_uuid")).distinct().withColumn("_known", F.lit(True))
    v = F.col(value_col)
    tagged = messages.withColumn("_uuid", F.substring(v, 3, 16))
    joined = tagged.join(known, "_uuid", "left")
    reason = (F.when(F.length(v) < FRAME_HEADER_LEN, "too_short")
              .when(F.substring(v, 1, 2) != F.lit(MAGIC), "bad_header")
              .when(F.col("_known").isNull(), "unknown_version")
              .otherwise("ok"))
    return joined.withColumn("reason", reason).drop("_uuid", "_known")


def strip_frame(messages: DataFrame, version_uuid: str, value_col: str = "value",
                out_col: str = "payload") -> DataFrame:
    """Check every value starts with the expected header and version, and cut the payload out.

    A value with another header or version fails the job.
    """
    header = frame_header(version_uuid)
    v = F.col(value_col)
    ok = F.substring(v, 1, FRAME_HEADER_LEN) == F.lit(header)
    checked = F.when(ok, F.expr(f"substring({value_col}, {FRAME_HEADER_LEN + 1})")).otherwise(
        F.raise_error(F.lit(f"message does not carry the frame of schema version {version_uuid}")))
    return messages.withColumn(out_col, checked)
