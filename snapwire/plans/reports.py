"""Report jobs over the snapshots, the delivery receipts and the configuration tables.

Each job takes the Spark session and the folder holding the tables, and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwire.operators import contracts as C
from snapwire.operators import profile as P
from snapwire.operators import receipts as R
from snapwire.plans.tables import CALL_ATTEMPT, CONTACT_EVENT, SOURCE_TABLES, read_table
from snapwire.sources.catalog import available_versions, load_contract

DEFAULT_RECONCILE_RUN = "run-20251202-0200-a"
DEFAULT_RESTART_RUN = "run-20251201-0200-b"


def _receipts(spark, folder):
    return read_table(spark, folder, "delivery_receipt")


# -- receipts ---------------------------------------------------------------


def delivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered message: its earliest receipt and the number of receipts."""
    return R.delivery_dedup(_receipts(spark, folder))


def run_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and topic: receipts, distinct messages, retry duplicates, delivery window."""
    return R.run_delivery_summary(_receipts(spark, folder))


def partition_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """How receipts spread over each topic's partitions."""
    return R.partition_load_report(_receipts(spark, folder))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and topic: receipts and an estimate of distinct record keys."""
    return R.approx_distinct_keys(_receipts(spark, folder))


def _snapshot_keys(spark, folder) -> list[tuple[str, DataFrame]]:
    return [(s.topic, R.snapshot_key_counts(read_table(spark, folder, s.file), s.key)) for s in SOURCE_TABLES]


def delivery_reconcile(spark: SparkSession, folder: str, run_id: str = DEFAULT_RECONCILE_RUN) -> DataFrame:
    """One run's deliveries against the snapshots: delivered, missing and stale per topic."""
    return R.delivery_reconcile(_receipts(spark, folder), _snapshot_keys(spark, folder), run_id)


def publish_restart(spark: SparkSession, folder: str, run_id: str = DEFAULT_RESTART_RUN) -> DataFrame:
    """Snapshot keys that an interrupted run has not fully delivered yet."""
    return R.publish_restart(_receipts(spark, folder), _snapshot_keys(spark, folder), run_id)


def delivery_latency_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per run: seconds from a contact event's creation to its first delivery, as quantiles."""
    from snapwire.functions.wire import seconds_between

    first = R.delivery_dedup(_receipts(spark, folder).filter(F.col("topic") == F.lit(CONTACT_EVENT.topic)))
    created = (read_table(spark, folder, CONTACT_EVENT.file)
               .groupBy(F.col("event_id").alias("record_key")).agg(F.min("created_date").alias("created")))
    lat = first.join(created, "record_key").select(
        "run_id", seconds_between("created", "delivered_at").alias("latency"))
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return (lat.groupBy("run_id").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("run_id", "messages", F.col("_q")[0].alias("p50_seconds"),
                    F.col("_q")[1].alias("p90_seconds"), F.col("_q")[2].alias("p99_seconds")))


# -- snapshots --------------------------------------------------------------


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table: rows, distinct rows and fully repeated rows."""
    out = None
    for s in SOURCE_TABLES:
        one = P.distinct_row_counts(read_table(spark, folder, s.file)).select(
            F.lit(s.file).alias("table_name"), "total_rows", "distinct_rows",
            (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"))
        out = one if out is None else out.unionByName(one)
    return out


def repeated_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """contact_event ids carried by rows that differ, with their newest modified_date."""
    return P.repeated_key_report(read_table(spark, folder, CONTACT_EVENT.file), "event_id", "modified_date")


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of every contact_event column next to whether its contract field is required."""
    contract = load_contract(read_table(spark, folder, "contract_doc"), CONTACT_EVENT.ref.contract_name)
    return P.column_null_profile(read_table(spark, folder, CONTACT_EVENT.file),
                                 [not f.nullable for f in contract.fields])


def long_string_report(spark: SparkSession, folder: str, limit: int = 250) -> DataFrame:
    """String columns of the source tables holding values longer than ``limit`` characters."""
    out = None
    for s in SOURCE_TABLES:
        one = P.long_string_report(read_table(spark, folder, s.file), s.file, limit)
        out = one if out is None else out.unionByName(one)
    return out


def source_snapshot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table: rows, distinct keys and the range of its main timestamp."""
    out = None
    for s in SOURCE_TABLES:
        one = P.snapshot_stats(read_table(spark, folder, s.file), s.file, s.key, s.main_ts)
        out = one if out is None else out.unionByName(one)
    return out


def hot_key_report(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The members with the most contact events, and their share of the feed."""
    return P.hot_keys(read_table(spark, folder, CONTACT_EVENT.file), "user_id", k)


def late_arrival_report(spark: SparkSession, folder: str, threshold_hours: float = 72) -> DataFrame:
    """Per month: contact events recorded more than ``threshold_hours`` after they happened."""
    return P.late_arrivals(read_table(spark, folder, CONTACT_EVENT.file), "event_utc_date", "created_date",
                           threshold_hours)


# -- configuration tables ---------------------------------------------------


def contract_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of every stored contract, typed or rejected with a reason."""
    return C.contract_fields(read_table(spark, folder, "contract_doc"))


def contract_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """The 64-bit Avro fingerprint of every stored contract."""
    return C.contract_fingerprints(read_table(spark, folder, "contract_doc"))


def contract_compatibility(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each newer contract version can read data of the previous one."""
    return C.contract_compatibility(read_table(spark, folder, "contract_doc"))


def contract_source_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Discovered source columns against their contracts, position by position."""
    return C.contract_source_drift(read_table(spark, folder, "source_column"),
                                   read_table(spark, folder, "contract_doc"))


def source_schema_discover(spark: SparkSession, folder: str) -> DataFrame:
    """Discovered column metadata with normalized Spark types."""
    return C.source_schema_discover(read_table(spark, folder, "source_column"))


def source_type_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """call_attempt with every column reduced to its discovered carried type (others as text)."""
    meta = (C.source_schema_discover(read_table(spark, folder, "source_column"))
            .filter((F.col("database_name") == CALL_ATTEMPT.ref.database)
                    & (F.col("schema_name") == CALL_ATTEMPT.ref.schema)
                    & (F.col("table_name") == CALL_ATTEMPT.ref.table))
            .orderBy("ordinal").select("column_name", "spark_type").collect())  # one row per column
    return C.normalize_to_types(read_table(spark, folder, CALL_ATTEMPT.file),
                                [(r.column_name, r.spark_type) for r in meta])


def schema_version_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Per registry schema: the newest AVAILABLE version and its UUID."""
    return available_versions(read_table(spark, folder, "schema_version"))


def manifest_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Per manifest: how many tables it wires and its first blocking error."""
    return C.manifest_validate(read_table(spark, folder, "manifest_doc"), read_table(spark, folder, "contract_doc"))


def manifest_expand(spark: SparkSession, folder: str) -> DataFrame:
    """The table specs each usable manifest wires."""
    return C.manifest_expand(read_table(spark, folder, "manifest_doc"), read_table(spark, folder, "contract_doc"))




# -- reference SQL (DuckDB, tables registered as views under their names) ----

DELIVERY_DEDUP_SQL = """
SELECT topic, run_id, record_key, copy_no, kafka_partition, kafka_offset, delivered_at, deliveries
FROM (SELECT *,
             row_number() OVER (PARTITION BY topic, run_id, record_key, copy_no
                                ORDER BY delivered_at, kafka_partition, kafka_offset) AS rn,
             count(*) OVER (PARTITION BY topic, run_id, record_key, copy_no) AS deliveries
      FROM delivery_receipt)
WHERE rn = 1
"""

RECEIPT_STREAM_DEDUP_SQL = """
SELECT topic, run_id, record_key, copy_no, kafka_partition, kafka_offset, delivered_at
FROM (SELECT *,
             row_number() OVER (PARTITION BY topic, run_id, record_key, copy_no
                                ORDER BY delivered_at, kafka_partition, kafka_offset) AS rn
      FROM delivery_receipt)
WHERE rn = 1
"""

RUN_DELIVERY_SUMMARY_SQL = """
SELECT run_id, topic, count(*) AS receipts,
       count(DISTINCT (record_key, copy_no)) AS messages,
       count(*) - count(DISTINCT (record_key, copy_no)) AS duplicate_receipts,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM delivery_receipt GROUP BY run_id, topic
"""

PARTITION_LOAD_REPORT_SQL = """
SELECT topic, kafka_partition, count(*) AS receipts,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY topic) AS share,
       count(DISTINCT record_key) AS distinct_keys, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset
FROM delivery_receipt GROUP BY topic, kafka_partition
"""

_SNAPSHOT_KEYS_SQL = """
snap AS (
  SELECT 'mbr-outreach_Outreach_Reporting_rpt_ContactEvent' AS topic, event_id AS record_key, count(*) AS n
  FROM contact_event GROUP BY event_id
  UNION ALL
  SELECT 'mbr-outreach_Outreach_Reporting_dbo_MemberProfile', user_id, count(*) FROM member_profile GROUP BY user_id
  UNION ALL
  SELECT 'mbr-outreach_Telephony_Ops_dbo_CallAttempt', attempt_id, count(*) FROM call_attempt GROUP BY attempt_id)
"""

DELIVERY_RECONCILE_SQL = "WITH " + _SNAPSHOT_KEYS_SQL + """,
rc AS (SELECT topic, record_key, count(DISTINCT copy_no) AS copies FROM delivery_receipt
       WHERE run_id = 'run-20251202-0200-a' GROUP BY topic, record_key),
per_topic AS (
  SELECT s.topic, sum(s.n) AS snapshot_rows, sum(least(s.n, coalesce(r.copies, 0))) AS delivered
  FROM snap s LEFT JOIN rc r ON r.topic = s.topic AND r.record_key = s.record_key GROUP BY s.topic),
stale AS (
  SELECT r.topic, sum(r.copies) AS stale FROM rc r
  WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.topic = r.topic AND s.record_key = r.record_key)
  GROUP BY r.topic)
SELECT p.topic, CAST(p.snapshot_rows AS BIGINT) AS snapshot_rows, CAST(p.delivered AS BIGINT) AS delivered,
       CAST(p.snapshot_rows - p.delivered AS BIGINT) AS missing, CAST(coalesce(st.stale, 0) AS BIGINT) AS stale
FROM per_topic p LEFT JOIN stale st ON st.topic = p.topic
"""

PUBLISH_RESTART_SQL = "WITH " + _SNAPSHOT_KEYS_SQL + """,
rc AS (SELECT topic, record_key, count(DISTINCT copy_no) AS copies FROM delivery_receipt
       WHERE run_id = 'run-20251201-0200-b' GROUP BY topic, record_key)
SELECT s.topic, s.record_key, s.n AS snapshot_rows,
       least(coalesce(r.copies, 0), s.n) AS delivered_copies,
       s.n - least(coalesce(r.copies, 0), s.n) AS pending
FROM snap s LEFT JOIN rc r ON r.topic = s.topic AND r.record_key = s.record_key
WHERE s.n - least(coalesce(r.copies, 0), s.n) > 0
"""

DUPLICATE_ROW_REPORT_SQL = """
SELECT 'contact_event' AS table_name, (SELECT count(*) FROM contact_event) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM contact_event)) AS distinct_rows,
       (SELECT count(*) FROM contact_event) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contact_event))
         AS repeated_rows
UNION ALL
SELECT 'member_profile', (SELECT count(*) FROM member_profile),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM member_profile)),
       (SELECT count(*) FROM member_profile) - (SELECT count(*) FROM (SELECT DISTINCT * FROM member_profile))
UNION ALL
SELECT 'call_attempt', (SELECT count(*) FROM call_attempt),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM call_attempt)),
       (SELECT count(*) FROM call_attempt) - (SELECT count(*) FROM (SELECT DISTINCT * FROM call_attempt))
"""

REPEATED_KEY_REPORT_SQL = """
WITH d AS (SELECT event_id, count(*) AS c FROM (SELECT DISTINCT * FROM contact_event)
           GROUP BY event_id HAVING count(*) > 1)
SELECT e.event_id, count(*) AS row_count, any_value(d.c) AS distinct_rows, max(e.modified_date) AS max_modified_date
FROM contact_event e JOIN d ON d.event_id = e.event_id GROUP BY e.event_id
"""

HOT_KEY_REPORT_SQL = """
SELECT rank_no, user_id, row_count, share FROM (
  SELECT CAST(row_number() OVER (ORDER BY cnt DESC, user_id) AS INTEGER) AS rank_no, user_id, cnt AS row_count,
         CAST(cnt AS DOUBLE) / (SELECT count(*) FROM contact_event) AS share
  FROM (SELECT user_id, count(*) AS cnt FROM contact_event WHERE user_id IS NOT NULL GROUP BY user_id))
WHERE rank_no <= 10
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(date_trunc('month', event_utc_date) AS DATE) AS event_month, count(*) AS row_count,
       count(*) FILTER (WHERE epoch_us(created_date) - epoch_us(event_utc_date) > 259200000000) AS late_rows,
       max((epoch_us(created_date) - epoch_us(event_utc_date)) / 3600000000.0)
         FILTER (WHERE epoch_us(created_date) - epoch_us(event_utc_date) > 259200000000) AS max_delay_hours
FROM contact_event GROUP BY 1
"""

SOURCE_SNAPSHOT_STATS_SQL = """
SELECT 'contact_event' AS table_name, count(*) AS row_count, count(DISTINCT event_id) AS distinct_keys,
       min(event_utc_date) AS min_ts, max(event_utc_date) AS max_ts FROM contact_event
UNION ALL
SELECT 'member_profile', count(*), count(DISTINCT user_id), min(utc_date_time), max(utc_date_time) FROM member_profile
UNION ALL
SELECT 'call_attempt', count(*), count(DISTINCT attempt_id), min(started_at), max(started_at) FROM call_attempt
"""

SCHEMA_VERSION_RESOLVE_SQL = """
SELECT registry_name, schema_name, max(version_no) AS version_no, arg_max(version_uuid, version_no) AS version_uuid
FROM schema_version WHERE status = 'AVAILABLE' GROUP BY registry_name, schema_name
"""

SOURCE_SCHEMA_DISCOVER_SQL = """
SELECT database_name, schema_name, table_name, ordinal, column_name,
       CASE upper(trim(sql_type, ' ' || chr(9) || chr(13) || chr(10)))
         WHEN 'DECIMAL' THEN 'decimal(' || numeric_precision || ',' || numeric_scale || ')'
         WHEN 'INT' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
         WHEN 'TINYINT' THEN 'smallint' WHEN 'SMALLINT' THEN 'smallint'
         WHEN 'DATE' THEN 'date' WHEN 'BIT' THEN 'boolean'
         WHEN 'SMALLDATETIME' THEN 'timestamp_ntz' WHEN 'DATETIME' THEN 'timestamp_ntz'
         WHEN 'DATETIME2' THEN 'timestamp_ntz'
         ELSE 'string' END AS spark_type
FROM source_column
"""


def contract_register(spark: SparkSession, folder: str, registry: str = "outreach-reg",
                      root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Register every stored contract missing from the registry; return each contract's version.

    New versions are appended, as AVAILABLE rows of the schema_version layout, to a
    registry log, in a folder of the run.
    """
    from snapwire.sinks import folders

    regs = C.contract_registrations(read_table(spark, folder, "contract_doc"),
                                    read_table(spark, folder, "schema_version"), registry)
    log = f"{root or folders.job_folder(spark, 'registry')}/schema_version/run={run_id or folders.new_run_id()}"
    folders.write_once(spark, log, lambda p: regs.filter("registered").select(
        "registry_name", "schema_name", "version_no", "version_uuid", F.lit("AVAILABLE").alias("status"),
        F.localtimestamp().alias("created_at")).write.parquet(p))
    return regs


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, receipts and offsets without a receipt."""
    return R.offset_gap_report(_receipts(spark, folder))


def run_progress_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, topic and hour: newly delivered messages and the running total."""
    return R.run_progress_hourly(_receipts(spark, folder))


OFFSET_GAP_REPORT_SQL = """
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS receipts, count(DISTINCT kafka_offset) AS distinct_offsets,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing_offsets
FROM delivery_receipt GROUP BY topic, kafka_partition
"""

RUN_PROGRESS_HOURLY_SQL = """
WITH first AS (SELECT run_id, topic, record_key, copy_no, min(delivered_at) AS t
               FROM delivery_receipt GROUP BY run_id, topic, record_key, copy_no),
hourly AS (SELECT run_id, topic, date_trunc('hour', t) AS hour, count(*) AS new_messages
           FROM first GROUP BY run_id, topic, date_trunc('hour', t))
SELECT run_id, topic, hour, new_messages,
       CAST(sum(new_messages) OVER (PARTITION BY run_id, topic ORDER BY hour
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS messages_so_far
FROM hourly
"""
