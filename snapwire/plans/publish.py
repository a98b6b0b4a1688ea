"""Publish a table snapshot: conform, encode, frame, route, stage and deliver.

The per-table plan is one scan, one projection into wire form, a null check on the
required fields, the Arrow encoder and a literal topic.  Rows never meet the driver;
the driver only resolves the contract and the schema version (one row each).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwire.functions.avro_schema import Contract
from snapwire.functions.manifest import Manifest, parse_manifest
from snapwire.operators.conform import ENCODER, arrange_by_name, conform_by_position, enforce_nullability
from snapwire.operators.encode import avro_encode, frame_header
from snapwire.operators.route import rebalance, topic_route
from snapwire.plans.tables import CALL_ATTEMPT, CONTACT_EVENT, MEMBER_PROFILE, TOPIC_PREFIX, SourceTable, read_table
from snapwire.sinks import folders
from snapwire.sinks.kafka import Secret, write_kafka
from snapwire.sources.catalog import TableRef, load_contract, registry_schema_name, resolve_version_uuid

# (region, registry name, schema name, contract) -> UUID of the schema version to frame with
RegistryLookup = Callable[[str | None, str | None, str, Contract], str]
MEMBER_CONTACT = TableRef("Outreach_Reporting", "dbo", "MemberContact")
MEMBER_CONTACT_VERSION = "6f1c0a52-93de-4b7a-8c41-2d5e7f90ab13"

STAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("record_id", T.LongType()), T.StructField("value", T.BinaryType())])


@dataclass(frozen=True)
class PublishPlan:
    """What publishing one table needs: its contract, schema version and topic.

    Columns meet contract fields by position, or by exact name with ``by_name``.
    """

    contract: Contract
    version_uuid: str
    topic: str
    by_name: bool = False


def plan_for(spark: SparkSession, folder: str, contract_name: str, topic: str,
             registry: str | None = None) -> PublishPlan:
    """Validate the contract (before any row is read) and resolve its schema version."""
    contract_doc = read_table(spark, folder, "contract_doc")
    schema_version = read_table(spark, folder, "schema_version")
    contract = load_contract(contract_doc, contract_name)
    version = resolve_version_uuid(schema_version, registry_schema_name(contract_name), registry)
    return PublishPlan(contract, version, topic)


def plan_for_source(spark: SparkSession, folder: str, source: SourceTable) -> PublishPlan:
    """The publish plan of one of the outreach source tables."""
    return plan_for(spark, folder, source.ref.contract_name, source.topic)


def registered_plan(contract_doc: DataFrame, manifest: Manifest, table: TableRef, lookup: RegistryLookup,
                    topic_prefix: str = TOPIC_PREFIX, by_name: bool = False) -> PublishPlan:
    """The publish plan of a table whose schema version the manifest's registry issues.

    ``lookup`` is called once, with the registry the manifest names.
    """
    contract = load_contract(contract_doc, table.contract_name)
    version = lookup(manifest.registry_region, manifest.registry_name, registry_schema_name(table.contract_name), contract)
    return PublishPlan(contract, version, table.topic(topic_prefix), by_name)


def encode_messages(df: DataFrame, plan: PublishPlan, keep: list[str] | tuple = (),
                    partitions: int | None = None, spread: bool = True) -> DataFrame:
    """Snapshot rows -> ``(topic, key, value)`` messages, one per row, repeats kept.

    Columns meet contract fields as the plan says (``keep`` columns excepted and carried
    in front); the value is ``0x03 0x00``, the version UUID and the row's Avro record.
    A null in a required field fails the job.  ``spread`` brings a plain scan of few
    partitions to every core; turn it off for rows that are spread already or joined.
    """
    if spread:
        df = rebalance(df, partitions)
    if plan.by_name:
        df = arrange_by_name(df, plan.contract, keep)
    conformed = conform_by_position(df, plan.contract, ENCODER, keep=keep)
    checked = enforce_nullability(conformed, plan.contract)
    encoded = avro_encode(checked, plan.contract, keep=keep, out_col="value",
                          prefix=frame_header(plan.version_uuid))
    return topic_route(encoded, plan.topic, keep=keep)


def with_record_ids(df: DataFrame, col: str = "record_id") -> DataFrame:
    """Number the rows 0..n-1 where they are read, then spread them over all cores.

    A first pass counts the rows that each task reads, without reading a column; every task
    then numbers its own from the total of those before it.  The splits of a file scan are the
    same each time it runs, so the numbers are too.  Other inputs, such as a database table
    that changes meanwhile, are read once into files first.
    """
    try:
        df.select("_metadata.file_path")
    except AnalysisException:
        landed = folders.job_folder(df.sparkSession, "landed")
        df.write.parquet(landed)
        return with_record_ids(df.sparkSession.read.schema(df.schema).parquet(landed), col)
    # one number per task
    counts = dict(df.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect())
    before = accumulate((counts.get(task, 0) for task in range(max(counts, default=-1))), initial=0)
    offsets = F.split(F.lit(",".join(map(str, before))), ",").cast("array<bigint>")
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = df.select((offsets[F.spark_partition_id()] + position).alias(col), *[F.col(f"`{c}`") for c in df.columns])
    return rebalance(numbered, spread_by=[col])


def stage_path(stage_root: str, topic: str, run_id: str) -> str:
    return f"{stage_root.rstrip('/')}/{topic}/{run_id}"


def stage_snapshot(spark: SparkSession, df: DataFrame, plan: PublishPlan, stage_root: str,
                   run_id: str) -> str:
    """Encode a snapshot once per (topic, run) into a staging folder with record ids."""
    final = stage_path(stage_root, plan.topic, run_id)

    def write(path: str) -> None:
        numbered = with_record_ids(df)
        msgs = encode_messages(numbered, plan, keep=["record_id"], spread=False)
        (msgs.select("topic", F.lit(run_id).alias("run_id"), "record_id", "value")
         .write.parquet(path))

    folders.write_once(spark, final, write)
    return final


def deliver_stage(spark: SparkSession, staged: str, sink: str, checkpoint: str,
                  kafka_servers: str | None = None, kafka_user: str | Secret | None = None,
                  kafka_password: str | Secret | None = None, files_per_batch: int = 64) -> None:
    """Publish a staged snapshot as a stream with a checkpoint, so a restart resumes it.

    To files the result is exactly-once (the file sink commits each micro-batch once).
    To Kafka, every message carries ``run_id`` and ``record_id`` headers; a consumer that
    drops repeated (run_id, record_id) pairs sees each row once.
    """
    stream = spark.readStream.schema(STAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(staged)
    if kafka_servers is None:
        msgs = stream.select("topic", F.lit(None).cast("binary").alias("key"), "value", "run_id", "record_id")
        writer = msgs.writeStream.format("parquet").option("path", sink)
    else:
        headers = F.array(
            F.struct(F.lit("run_id").alias("key"), F.encode("run_id", "UTF-8").alias("value")),
            F.struct(F.lit("record_id").alias("key"), F.encode(F.col("record_id").cast("string"), "UTF-8")
                     .alias("value")))
        msgs = stream.select("topic", F.lit(None).cast("binary").alias("key"), "value", headers.alias("headers"))

        def to_kafka(batch: DataFrame, _batch_id: int) -> None:
            write_kafka(batch, kafka_servers, "secure" if kafka_user else "local", kafka_user, kafka_password)

        writer = msgs.writeStream.foreachBatch(to_kafka)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def publish_table(spark: SparkSession, folder: str, source: SourceTable,
                  plan: PublishPlan | None = None, outbox: str | None = None,
                  run_id: str | None = None) -> DataFrame:
    """Publish a table's snapshot to its topic's folder in the outbox and return the messages.

    The messages are staged once, with a completion marker, and published by renaming the
    stage into place: the run's folder appears whole or not at all, and running again with
    the same ``outbox`` and ``run_id`` adds nothing.  A call without a run id is a new run.
    """
    plan = plan or plan_for_source(spark, folder, source)
    outbox = outbox or folders.job_folder(spark, "outbox", source.file)
    return read_outbox(spark, stage_snapshot(spark, read_table(spark, folder, source.file), plan, outbox,
                                             run_id or folders.new_run_id()))


def read_outbox(spark: SparkSession, outbox: str, topic: str | None = None) -> DataFrame:
    """Messages stored in an outbox, as ``(topic, key, value)``; the key is always null."""
    df = spark.read.parquet(outbox)
    if topic is not None:
        df = df.filter(F.col("topic") == F.lit(topic))
    return df.select("topic", F.lit(None).cast("binary").alias("key"), "value")


def contact_event_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the whole contact_event snapshot to its topic (staged, then delivered)."""
    return publish_table(spark, folder, CONTACT_EVENT)


def member_profile_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the member_profile snapshot; dates and timestamps travel in wire form."""
    return publish_table(spark, folder, MEMBER_PROFILE)


def call_attempt_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish call_attempt; its trailing row_version column, absent from the contract, is dropped."""
    return publish_table(spark, folder, CALL_ATTEMPT)


def publish_by_name(spark: SparkSession, folder: str, lookup: RegistryLookup = lambda *_: MEMBER_CONTACT_VERSION,
                    manifest_id: int = 1) -> DataFrame:
    """Publish member_profile as the MemberContact table, whose contract has another field order."""
    body = read_table(spark, folder, "manifest_doc").where(F.col("manifest_id") == manifest_id).select("body").first()
    if body is None:
        raise LookupError(f"no manifest with id {manifest_id}")
    plan = registered_plan(read_table(spark, folder, "contract_doc"), parse_manifest(body[0]), MEMBER_CONTACT, lookup,
                           by_name=True)
    return publish_table(spark, folder, MEMBER_PROFILE, plan)
