"""Where the jobs find their tables, and what the outreach source tables are.

Every job takes a folder holding one Parquet snapshot per table
(``{folder}/{table}.parquet``).  The three source tables stand for SQL Server tables;
a manifest names them as (database, schema, table), matched ignoring case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from snapwire.sources.catalog import TableRef

TOPIC_PREFIX = "mbr-outreach"


@dataclass(frozen=True)
class SourceTable:
    """A source snapshot: its file name, source identity, record key and main timestamp."""

    file: str
    ref: TableRef
    key: str
    main_ts: str

    @property
    def topic(self) -> str:
        return self.ref.topic(TOPIC_PREFIX)


CONTACT_EVENT = SourceTable("contact_event", TableRef("Outreach_Reporting", "rpt", "ContactEvent"),
                            "event_id", "event_utc_date")
MEMBER_PROFILE = SourceTable("member_profile", TableRef("Outreach_Reporting", "dbo", "MemberProfile"),
                             "user_id", "utc_date_time")
CALL_ATTEMPT = SourceTable("call_attempt", TableRef("Telephony_Ops", "dbo", "CallAttempt"),
                           "attempt_id", "started_at")

SOURCE_TABLES = (CONTACT_EVENT, MEMBER_PROFILE, CALL_ATTEMPT)


def source_for(ref: TableRef) -> SourceTable:
    """The snapshot of a manifest entry, matching database, schema and table ignoring case."""
    want = (ref.database.lower(), ref.schema.lower(), ref.table.lower())
    for s in SOURCE_TABLES:
        if (s.ref.database.lower(), s.ref.schema.lower(), s.ref.table.lower()) == want:
            return s
    raise LookupError(f"no source snapshot for {ref.database}.{ref.schema}.{ref.table}")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one snapshot table; its schema is the one declared in the Parquet footer."""
    return spark.read.parquet(table_path(folder, name))
