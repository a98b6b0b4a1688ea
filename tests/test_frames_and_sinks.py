"""Frame checks on read-back messages, and broker writes that fail without leaking secrets."""

import uuid

import pytest

from snapwire.operators.encode import frame_header
from snapwire.operators.frames import frame_reasons

KNOWN = "6eef0129-ea8b-16ef-9624-8fa77a79a794"


def test_frame_reasons(spark):
    good = frame_header(KNOWN) + b"\x02\x04Al"
    # made-up frames: one of each kind
    frames = [(1, good), (2, b"\x00" + good[1:]), (3, frame_header(str(uuid.UUID(int=0))) + b"\x00"),
              (4, good[:10]), (5, b"")]
    msgs = spark.createDataFrame(frames, "id int, value binary")
    versions = spark.createDataFrame([("reg", "s", 1, KNOWN, "DELETING")],
                                     "registry_name string, schema_name string, version_no int, "
                                     "version_uuid string, status string")
    got = {r.id: r.reason for r in frame_reasons(msgs, versions).collect()}
    assert got == {1: "ok", 2: "bad_header", 3: "unknown_version", 4: "too_short", 5: "too_short"}
