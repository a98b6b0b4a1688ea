"""Jobs that conform, convert, encode and frame one table, each a single Spark plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwire.functions import wire
from snapwire.operators.conform import (
    LOGICAL, WIRE, conform_by_name, conform_by_position, contract_cast, enforce_nullability)
from snapwire.operators.encode import avro_encode, frame_header
from snapwire.operators.route import rebalance
from snapwire.plans.publish import encode_messages, plan_for_source
from snapwire.plans.tables import CALL_ATTEMPT, CONTACT_EVENT, MEMBER_PROFILE, read_table
from snapwire.sources.catalog import load_contract, registry_schema_name, resolve_version_uuid

MEMBER_CONTRACT = MEMBER_PROFILE.ref.contract_name
MEMBER_CONTACT_CONTRACT = "raw_Outreach_Reporting_dbo_MemberContact"
CALL_CONTRACT = CALL_ATTEMPT.ref.contract_name


def named_contract(spark: SparkSession, folder: str, name: str, version: int | None = None):
    """A stored contract of the folder, at ``version`` or its highest version."""
    return load_contract(read_table(spark, folder, "contract_doc"), name, version)


def date_to_epoch_day(spark: SparkSession, folder: str) -> DataFrame:
    """member_profile.record_inserted as days since 1970-01-01."""
    df = read_table(spark, folder, MEMBER_PROFILE.file)
    return df.select("user_id", wire.date_to_epoch_day("record_inserted").alias("record_inserted_days"))


def timestamp_to_epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    """contact_event timestamps as epoch milliseconds of the wall clock read as UTC, floored."""
    df = read_table(spark, folder, CONTACT_EVENT.file)
    return df.select("event_id", *[wire.timestamp_to_epoch_millis(c).alias(f"{c}_ms")
                                   for c in ("effective_date", "event_utc_date", "closed_date")])


def smallint_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Every 16-bit integer column of contact_event widened to int."""
    df = read_table(spark, folder, CONTACT_EVENT.file)
    shorts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.ShortType)]
    return df.select("event_id", *[wire.smallint_to_int(c).alias(c) for c in shorts])


def decimal_to_double(spark: SparkSession, folder: str) -> DataFrame:
    """call_attempt decimals as their nearest doubles."""
    df = read_table(spark, folder, CALL_ATTEMPT.file)
    return df.select("attempt_id", wire.decimal_to_double("duration_sec").alias("duration_sec"),
                     wire.decimal_to_double("charge_amount").alias("charge_amount"))


def member_profile_conformed(spark: SparkSession, folder: str, form: str = LOGICAL,
                             version: int | None = None) -> DataFrame:
    """member_profile conformed by position to its contract (highest version by default)."""
    contract = named_contract(spark, folder, MEMBER_CONTRACT, version)
    return conform_by_position(read_table(spark, folder, MEMBER_PROFILE.file), contract, form)


def wire_form_convert(spark: SparkSession, folder: str) -> DataFrame:
    """member_profile in wire form: dates as epoch days, timestamps as epoch milliseconds."""
    return member_profile_conformed(spark, folder, WIRE)


def enforce_nullability_job(spark: SparkSession, folder: str) -> DataFrame:
    """member_profile conformed, failing on any null in a required field."""
    contract = named_contract(spark, folder, MEMBER_CONTRACT)
    conformed = conform_by_position(read_table(spark, folder, MEMBER_PROFILE.file), contract)
    return enforce_nullability(conformed, contract)


def conform_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """member_profile conformed by exact column name to the MemberContact contract."""
    contract = named_contract(spark, folder, MEMBER_CONTACT_CONTRACT)
    conformed = conform_by_name(read_table(spark, folder, MEMBER_PROFILE.file), contract)
    return enforce_nullability(conformed, contract)


def contract_cast_job(spark: SparkSession, folder: str) -> DataFrame:
    """call_attempt typed by name from its contract; the column the contract lacks is left out."""
    contract = named_contract(spark, folder, CALL_CONTRACT)
    return contract_cast(read_table(spark, folder, CALL_ATTEMPT.file), contract)


def avro_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """member_profile rows as header-less Avro records: ``(user_id, payload)``."""
    contract = named_contract(spark, folder, MEMBER_CONTRACT)
    df = read_table(spark, folder, MEMBER_PROFILE.file)
    wired = enforce_nullability(conform_by_position(df.withColumn("_key", F.col("user_id")), contract, WIRE,
                                                    keep=["_key"]), contract)
    return avro_encode(rebalance(wired), contract, keep=["_key"]).withColumnRenamed("_key", "user_id")


def registry_frame_job(spark: SparkSession, folder: str) -> DataFrame:
    """member_profile Avro records framed with the newest AVAILABLE schema version."""
    contract = named_contract(spark, folder, MEMBER_CONTRACT)
    version = resolve_version_uuid(read_table(spark, folder, "schema_version"),
                                   registry_schema_name(MEMBER_CONTRACT))
    df = read_table(spark, folder, MEMBER_PROFILE.file)
    wired = enforce_nullability(conform_by_position(df.withColumn("_key", F.col("user_id")), contract, WIRE,
                                                    keep=["_key"]), contract)
    return (avro_encode(rebalance(wired), contract, keep=["_key"], out_col="value",
                        prefix=frame_header(version))
            .withColumnRenamed("_key", "user_id"))


def topic_route_job(spark: SparkSession, folder: str) -> DataFrame:
    """call_attempt framed rows routed as keyless messages to mbr-outreach_Telephony_Ops_dbo_CallAttempt."""
    plan = plan_for_source(spark, folder, CALL_ATTEMPT)
    return encode_messages(read_table(spark, folder, CALL_ATTEMPT.file), plan)


__all__ = [
    "date_to_epoch_day", "timestamp_to_epoch_millis", "smallint_to_int", "decimal_to_double",
    "wire_form_convert", "enforce_nullability_job", "conform_by_name_job", "contract_cast_job",
    "avro_encode_job", "registry_frame_job", "topic_route_job", "member_profile_conformed",
]


# -- reference SQL (DuckDB, tables registered as views under their names) ----

_FLOOR_MS = "(epoch_us({c}) - ((epoch_us({c}) % 1000) + 1000) % 1000) // 1000"

DATE_TO_EPOCH_DAY_SQL = """
SELECT user_id, CAST(record_inserted - DATE '1970-01-01' AS INTEGER) AS record_inserted_days FROM member_profile
"""

TIMESTAMP_TO_EPOCH_MILLIS_SQL = "SELECT event_id, " + ", ".join(
    f"{_FLOOR_MS.format(c=c)} AS {c}_ms" for c in ("effective_date", "event_utc_date", "closed_date")
) + " FROM contact_event"

SMALLINT_TO_INT_SQL = "SELECT event_id, " + ", ".join(
    f"CAST({c} AS INTEGER) AS {c}" for c in ("campaign_year", "timezone", "dst_timezone", "dial_outcome",
                                             "call_attempt", "authentication_response", "pcp_exported_ind",
                                             "event_year", "event_month")) + " FROM contact_event"

DECIMAL_TO_DOUBLE_SQL = """
SELECT attempt_id, CAST(duration_sec AS DOUBLE) AS duration_sec, CAST(charge_amount AS DOUBLE) AS charge_amount
FROM call_attempt
"""

MEMBER_LOGICAL_SQL = """
SELECT user_id, first_name, last_name, birth_date, gender, address_line1, imported,
       CAST(processed_flag AS INTEGER) AS processed_flag, land_line, protocol, record_inserted,
       date_trunc('millisecond', utc_date_time) AS utc_date_time, preferred_language
FROM member_profile
"""

WIRE_FORM_CONVERT_SQL = """
SELECT user_id, first_name, last_name, birth_date, gender, address_line1, imported,
       CAST(processed_flag AS INTEGER) AS processed_flag, land_line, protocol,
       CAST(record_inserted - DATE '1970-01-01' AS INTEGER) AS record_inserted,
       """ + _FLOOR_MS.format(c="utc_date_time") + """ AS utc_date_time, preferred_language
FROM member_profile
"""

CONFORM_BY_NAME_SQL = """
SELECT date_trunc('millisecond', utc_date_time) AS utc_date_time, user_id, last_name, first_name,
       CAST(NULL AS VARCHAR) AS consent_channel, preferred_language, gender, birth_date, address_line1, protocol,
       land_line, record_inserted, CAST(processed_flag AS INTEGER) AS processed_flag, imported
FROM member_profile
"""

CALL_ATTEMPT_LOGICAL_SQL = """
SELECT attempt_id, event_id, user_id, CAST(attempt_no AS INTEGER) AS attempt_no,
       CAST(dial_outcome AS INTEGER) AS dial_outcome, date_trunc('millisecond', started_at) AS started_at,
       date_trunc('millisecond', ended_at) AS ended_at, CAST(duration_sec AS DOUBLE) AS duration_sec, duration_text,
       CAST(charge_amount AS DOUBLE) AS charge_amount, agent_code, dnis, carrier_score, trunk_id, is_test, legacy_guid
FROM call_attempt
"""


def conform_by_position_job(spark: SparkSession, folder: str) -> DataFrame:
    """contact_event conformed by position to its contract, in logical form (159 fields)."""
    contract = named_contract(spark, folder, CONTACT_EVENT.ref.contract_name)
    return enforce_nullability(conform_by_position(read_table(spark, folder, CONTACT_EVENT.file), contract),
                               contract)


def rebalance_job(spark: SparkSession, folder: str) -> DataFrame:
    """contact_event spread evenly over the session's parallelism; the same rows, in no order."""
    return rebalance(read_table(spark, folder, CONTACT_EVENT.file))


REBALANCE_SQL = "SELECT * FROM contact_event"
