"""Tables for reporting, brought together from feeds that repeat rows and hold older versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwire.operators.changes import latest_rows
from snapwire.operators.conform import conform_by_position
from snapwire.plans.incremental import EVENT_CHANGES
from snapwire.plans.tables import CALL_ATTEMPT, CONTACT_EVENT, MEMBER_PROFILE, read_table
from snapwire.sources.catalog import load_contract

# what reports show of an event; these fields also decide between versions changed at the same time
EVENT_CONTEXT = ("event_utc_date", "event_type", "completed")
MEMBER_CONTEXT = ("last_name", "preferred_language")
# rows without a reference are spread over so many join keys
SPREAD = 1000


def _current_events(spark: SparkSession, folder: str, fields: tuple[str, ...] = ()) -> DataFrame:
    """The latest version of every event, in logical form: all fields, or the context and ``fields``."""
    rows = read_table(spark, folder, CONTACT_EVENT.file)
    contract = load_contract(read_table(spark, folder, "contract_doc"), CONTACT_EVENT.ref.contract_name)
    events = conform_by_position(rows.withColumn("_changed", F.greatest(*EVENT_CHANGES)), contract, keep=["_changed"])
    if fields:
        events = events.select("_changed", *fields)
    return latest_rows(events, CONTACT_EVENT.key, "_changed", *EVENT_CONTEXT)


def current_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """contact_event with one row per event_id, the version created or modified last, in logical form."""
    return _current_events(spark, folder)


def look_up(rows: DataFrame, column: str, target: DataFrame, fields: tuple[str, ...], found: str) -> DataFrame:
    """Add ``fields`` of the ``target`` row whose key ``column`` names, and whether there is one as ``found``.

    ``target`` has one row per key, in a column named like ``column``.  Rows without a match stay,
    with nulls.  Null references match nothing, so they are spread and never meet in one task.
    """
    spread = F.when(F.col(column).isNull(), F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))).otherwise(F.lit(0))
    target = target.select(F.col(column).alias("_key"), F.lit(0).cast("long").alias("_part"), *fields, F.lit(True).alias(found))
    return rows.withColumn("_spread", spread).join(
        target, (F.col(column) == F.col("_key")) & (F.col("_spread") == F.col("_part")), "left").select(
        *rows.columns, *fields, F.coalesce(found, F.lit(False)).alias(found))


def attempt_context_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every call attempt once, with its contact event as it stands now and its member.

    Repeated attempts are copies.  Attempts whose event or member is missing stay.
    """
    attempts = read_table(spark, folder, CALL_ATTEMPT.file).select(
        "attempt_id", "event_id", "user_id", "started_at", "dial_outcome").dropDuplicates(["attempt_id"])
    events = _current_events(spark, folder, ("event_id", *EVENT_CONTEXT))
    members = read_table(spark, folder, MEMBER_PROFILE.file)
    both = look_up(look_up(attempts, "event_id", events, EVENT_CONTEXT, "event_found"),
                   "user_id", members, MEMBER_CONTEXT, "member_found")
    return both.select(*attempts.columns, "event_type", "completed", "event_utc_date", *MEMBER_CONTEXT, "event_found", "member_found")


# -- reference SQL (DuckDB, tables registered as views under their names) ----

ATTEMPT_CONTEXT_TABLE_SQL = """
WITH event AS (
  SELECT event_id, event_type, completed, date_trunc('millisecond', event_utc_date) AS event_utc_date FROM contact_event
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY greatest(created_date, modified_date) DESC NULLS LAST,
    date_trunc('millisecond', event_utc_date) DESC NULLS LAST, event_type DESC NULLS LAST, completed DESC NULLS LAST) = 1),
attempt AS (SELECT DISTINCT attempt_id, event_id, user_id, started_at, dial_outcome FROM call_attempt)
SELECT a.*, e.event_type, e.completed, e.event_utc_date, m.last_name, m.preferred_language,
       e.event_id IS NOT NULL AS event_found, m.user_id IS NOT NULL AS member_found
FROM attempt a LEFT JOIN event e ON a.event_id = e.event_id LEFT JOIN member_profile m ON a.user_id = m.user_id
"""
