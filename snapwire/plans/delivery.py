"""Staged, restartable delivery: staging with record ids, exactly-once publishing, backfills,
snapshot refreshes, quarantines and the broker sink.

State lives in the shared folder of the session (``spark.checkpoint.dir``): a staged
snapshot per (topic, run), streaming checkpoints, batch plans and batch markers.  A
job that is stopped and started again with the same run id picks up that state and
neither loses nor repeats a message; a call without a run id is a new run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from snapwire.operators.conform import conform_by_position, enforce_nullability, null_required_fields
from snapwire.operators.frames import frame_reasons
from snapwire.operators.profile import int_text_converts
from snapwire.operators.route import rebalance
from snapwire.plans.convert import MEMBER_CONTRACT
from snapwire.plans.publish import (
    STAGE_SCHEMA, deliver_stage, encode_messages, plan_for_source, read_outbox, stage_snapshot)
from snapwire.plans.tables import CALL_ATTEMPT, CONTACT_EVENT, MEMBER_PROFILE, read_table
from snapwire.sinks import folders
from snapwire.sinks.kafka import Secret, producer_settings, spark_kafka_options, write_kafka, write_outbox
from snapwire.sources.catalog import load_contract



def _state_root(spark: SparkSession, root: str | None, name: str) -> str:
    return (root or f"{folders.work_root(spark)}/{name}").rstrip("/")


# -- staging and exactly-once publishing -------------------------------------


def staged_snapshot_write(spark: SparkSession, folder: str, run_id: str | None = None,
                          root: str | None = None) -> DataFrame:
    """Stage contact_event's encoded snapshot with record ids 0..n-1 under ``{root}/{topic}/{run_id}``."""
    plan = plan_for_source(spark, folder, CONTACT_EVENT)
    run_id = run_id or folders.new_run_id()
    staged = stage_snapshot(spark, read_table(spark, folder, CONTACT_EVENT.file), plan,
                            _state_root(spark, root, "staged"), run_id)
    return spark.read.schema(STAGE_SCHEMA).parquet(staged)


def exactly_once_publish(spark: SparkSession, folder: str, run_id: str | None = None,
                         root: str | None = None) -> DataFrame:
    """Publish contact_event under a run id; any number of reruns delivers each row once."""
    plan = plan_for_source(spark, folder, CONTACT_EVENT)
    run_id = run_id or folders.new_run_id()
    base = _state_root(spark, root, "exactly_once")
    staged = stage_snapshot(spark, read_table(spark, folder, CONTACT_EVENT.file), plan, f"{base}/stage", run_id)
    sink = f"{base}/sink/{plan.topic}/{run_id}"
    deliver_stage(spark, staged, sink, f"{base}/checkpoints/{plan.topic}/{run_id}")
    return spark.read.schema(STAGE_SCHEMA).parquet(sink).select("topic", "run_id", "record_id", "value")


# -- backfill in key-range batches ------------------------------------------


def plan_key_batches(df: DataFrame, key: str, batch_rows: int) -> DataFrame:
    """Consecutive key ranges of at most ``batch_rows`` rows (a key's rows never split).

    A running total over the keys is cut at multiples of ``batch_rows``; a key that lies across a
    cut is a batch of its own.  So the plan depends on the rows alone, not on how they are
    spread.  Output: ``batch_no`` (1-based, in key order), ``lo``, ``hi``, ``rows``.
    """
    spark = df.sparkSession
    path = folders.job_folder(spark, "keys")
    counts = df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    counts.repartitionByRange("key").withColumn("part", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.schema("key long, rows long, part int").parquet(path)
    # one row per range of keys: the rows in the ranges before it
    offsets = counts.groupBy("part").agg(F.sum("rows").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))
    total = F.col("offset") + F.sum("rows").over(Window.partitionBy("part").orderBy("key"))
    keys = counts.join(offsets, "part").select("key", "rows", (total - F.col("rows")).alias("before")).withColumn(
        "cut", F.expr(f"before div {batch_rows}")).withColumn(
        "across", F.expr(f"before > cut * {batch_rows} and before + rows > (cut + 1) * {batch_rows}"))
    batches = keys.groupBy("cut", "across").agg(F.min("key").alias("lo"), F.max("key").alias("hi"), F.sum("rows").alias("rows"))
    # one row per batch
    return batches.select(F.row_number().over(Window.orderBy("lo")).cast("int").alias("batch_no"), "lo", "hi", "rows")


def _batch_lookup(lows: np.ndarray):
    @F.pandas_udf(T.IntegerType())
    def batch_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(lows, keys.to_numpy(np.int64), side="right").astype(np.int32))

    return batch_of


def backfill_in_batches(spark: SparkSession, folder: str, batch_rows: int = 100_000, run_id: str | None = None,
                        root: str | None = None, max_batches: int | None = None) -> DataFrame:
    """Publish contact_event in event_id-range batches, recording each finished batch.

    All batches are encoded once, in one job, and published one by one by moving them to the
    topic's folder.  A stopped backfill (``max_batches`` stops one on purpose) resumes after the last
    recorded batch when run again with the same run id.  Returns the messages published
    so far with their ``batch_no``.
    """
    plan = plan_for_source(spark, folder, CONTACT_EVENT)
    run_id = run_id or folders.new_run_id()
    base = f"{_state_root(spark, root, 'backfill')}/{plan.topic}/{run_id}"
    source = read_table(spark, folder, CONTACT_EVENT.file)

    plan_path = f"{base}/plan"
    folders.write_once(spark, plan_path,
                       lambda p: plan_key_batches(source, CONTACT_EVENT.key, batch_rows).write.parquet(p))
    batches = spark.read.parquet(plan_path).orderBy("batch_no").select("batch_no", "lo").toPandas()  # one row per batch

    def write_stage(path: str) -> None:
        number = _batch_lookup(batches["lo"].to_numpy())(F.col(CONTACT_EVENT.key))
        msgs = encode_messages(source.withColumn("batch_no", number), plan, keep=["batch_no"])
        # one task writes a batch, so that it is one file
        msgs.repartition("batch_no").write.partitionBy("batch_no").parquet(path)

    stage, sink, done = f"{base}/stage", f"{base}/sink", f"{base}/batches"
    folders.write_once(spark, stage, write_stage)
    folders.mkdirs(spark, sink)
    waiting, finished = set(folders.list_names(spark, stage)), set(folders.list_names(spark, done))
    numbers = [n for n in batches["batch_no"].tolist() if f"{n:09d}.done" not in finished]
    for n in numbers[:max_batches]:
        # a batch moved by a run that stopped before recording it is only recorded
        if f"batch_no={n}" in waiting:
            folders.rename(spark, f"{stage}/batch_no={n}", f"{sink}/batch_no={n}")
        folders.write_text(spark, f"{done}/{n:09d}.done", "")
    if not folders.list_names(spark, sink):
        return spark.createDataFrame([], "batch_no int, topic string, key binary, value binary")
    return spark.read.parquet(sink).select(F.col("batch_no").cast("int"), "topic", "key", "value")


# -- snapshot refresh -----------------------------------------------------------


def store_snapshot(spark: SparkSession, df: DataFrame, root: str, name: str) -> str:
    """Replace ``{root}/{name}`` with ``df`` (staged first, swapped in only on success)."""
    final = f"{root.rstrip('/')}/{name}"
    folders.replace_folder(spark, final, lambda p: df.write.parquet(p))
    return final


def snapshot_replace(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh the stored member_profile snapshot (conformed, logical form) in its own folder."""
    contract = load_contract(read_table(spark, folder, "contract_doc"), MEMBER_CONTRACT)
    source = rebalance(read_table(spark, folder, MEMBER_PROFILE.file))
    df = enforce_nullability(conform_by_position(source, contract), contract)
    root = root or folders.job_folder(spark, "snapshots")
    return spark.read.parquet(store_snapshot(spark, df, root, MEMBER_PROFILE.ref.key))


def manifest_snapshot_refresh(spark: SparkSession, folder: str, manifest_id: int = 1,
                              root: str | None = None) -> DataFrame:
    """Refresh the stored snapshot of every table of a manifest; one summary row per folder."""
    from snapwire.plans.ingest import manifest_plans, run_per_table

    root = root or folders.job_folder(spark, "snapshots")

    def refresh(item):
        spec, plan = item
        source = rebalance(read_table(spark, folder, spec.source.file))
        df = enforce_nullability(conform_by_position(source, plan.contract), plan.contract)
        return spec, plan, store_snapshot(spark, df, root, spec.ref.key)

    out = None
    for spec, plan, final in run_per_table(spark, manifest_plans(spark, folder, manifest_id), refresh):
        one = spark.read.parquet(final).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(spec.ref.key).alias("folder"), "row_count",
            F.lit(len(plan.contract.fields)).alias("field_count"))
        out = one if out is None else out.unionByName(one)
    return out


# -- quarantines ------------------------------------------------------------------


def validate_frames(messages: DataFrame, versions: DataFrame, root: str | None = None,
                    run_id: str | None = None) -> DataFrame:
    """Count messages read back from a topic per frame check result; store those that fail.

    The run's quarantine, in a folder of its own under ``root``, has every message whose
    reason is not ``ok``.  ``versions`` is the table of known schema versions.
    """
    spark = messages.sparkSession
    checked = frame_reasons(messages, versions)
    quarantine = f"{_state_root(spark, root, 'quarantine')}/frames/{run_id or folders.new_run_id()}"
    folders.write_once(spark, quarantine, checked.filter(F.col("reason") != "ok").write.parquet)
    return checked.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def cast_failure_quarantine(spark: SparkSession, folder: str, root: str | None = None,
                            run_id: str | None = None) -> DataFrame:
    """call_attempt rows whose duration_text is not a 32-bit integer, written to the run's quarantine folder."""
    df = read_table(spark, folder, CALL_ATTEMPT.file)
    bad = df.filter(F.col("duration_text").isNotNull() & ~int_text_converts(F.col("duration_text")))
    root = root or folders.job_folder(spark, "quarantine", "call_attempt")
    path = f"{root}/{run_id or folders.new_run_id()}/duration_text"
    folders.write_once(spark, path, lambda p: bad.select("attempt_id", "duration_text").write.parquet(p))
    return spark.read.parquet(path)


def required_field_quarantine(spark: SparkSession, folder: str, version: int = 1,
                              root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Split member rows by the required fields of a contract version: quarantine vs. conformed."""
    contract = load_contract(read_table(spark, folder, "contract_doc"), MEMBER_CONTRACT, version)
    conformed = conform_by_position(read_table(spark, folder, MEMBER_PROFILE.file), contract)
    tagged = conformed.withColumn("null_fields", null_required_fields(contract))
    root = root or folders.job_folder(spark, "quarantine", "member_profile")
    run = f"{root}/{run_id or folders.new_run_id()}"
    bad, good = f"{run}/quarantine", f"{run}/conformed"
    folders.write_once(spark, bad, lambda p: tagged.filter(F.size("null_fields") > 0).write.parquet(p))
    folders.write_once(spark, good, lambda p: tagged.filter(F.size("null_fields") == 0)
                       .drop("null_fields").write.parquet(p))
    return spark.read.parquet(bad).select("user_id", "null_fields")


# -- broker sink ----------------------------------------------------------------


def kafka_sink(spark: SparkSession, folder: str, bootstrap_servers: str | None = None,
               user: str | Secret | None = None, password: str | Secret | None = None) -> DataFrame:
    """Write call_attempt's routed messages to the brokers and return what a consumer reads back.

    With ``user`` and ``password`` the secure profile (SASL_SSL, SCRAM-SHA-512) is used,
    otherwise the local one.  Without ``bootstrap_servers`` the messages go to a file
    outbox instead, through the same message frame.
    """
    plan = plan_for_source(spark, folder, CALL_ATTEMPT)
    msgs = encode_messages(read_table(spark, folder, CALL_ATTEMPT.file), plan)
    if bootstrap_servers is None:
        outbox = folders.job_folder(spark, "outbox")
        write_outbox(msgs, outbox)
        return read_outbox(spark, outbox, plan.topic)
    profile = "secure" if user else "local"
    # the topic may hold messages of other runs: this run's are marked, and only they are returned
    mark = F.struct(F.lit("run_id").alias("key"), F.lit(folders.new_run_id().encode()).alias("value"))
    write_kafka(msgs.withColumn("headers", F.array(mark)), bootstrap_servers, profile, user, password)
    # the consumer authenticates like the producer (the transaction timeout is ignored by readers)
    opts = spark_kafka_options(bootstrap_servers, producer_settings(profile, user, password))
    return (spark.read.format("kafka").options(**opts)
            .option("subscribe", plan.topic).option("startingOffsets", "earliest")
            .option("includeHeaders", "true").load()
            .where(F.array_contains("headers", mark)).select("topic", "key", "value"))


# -- reference SQL (DuckDB, tables registered as views under their names) ----

CAST_FAILURE_QUARANTINE_SQL = """
SELECT attempt_id, duration_text FROM call_attempt
WHERE duration_text IS NOT NULL
  AND NOT coalesce(regexp_full_match(trim(duration_text, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(duration_text, ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) IS NOT NULL,
                   false)
"""

REQUIRED_FIELD_QUARANTINE_SQL = """
SELECT user_id, list_filter([
         CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN first_name IS NULL THEN 'first_name' END,
         CASE WHEN last_name IS NULL THEN 'last_name' END, CASE WHEN birth_date IS NULL THEN 'birth_date' END,
         CASE WHEN address_line1 IS NULL THEN 'address_line1' END, CASE WHEN imported IS NULL THEN 'imported' END,
         CASE WHEN processed_flag IS NULL THEN 'processed_flag' END, CASE WHEN land_line IS NULL THEN 'land_line' END,
         CASE WHEN protocol IS NULL THEN 'protocol' END, CASE WHEN utc_date_time IS NULL THEN 'utc_date_time' END],
         lambda x: x IS NOT NULL) AS null_fields
FROM member_profile
WHERE user_id IS NULL OR first_name IS NULL OR last_name IS NULL OR birth_date IS NULL OR address_line1 IS NULL
   OR imported IS NULL OR processed_flag IS NULL OR land_line IS NULL OR protocol IS NULL OR utc_date_time IS NULL
"""
