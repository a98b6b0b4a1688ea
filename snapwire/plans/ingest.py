"""Manifest-driven ingest: publish every table a manifest lists, each to its own topic.

The manifest is parsed and its tables resolved with Spark (``operators.contracts``);
the driver then holds one small spec per listed table and builds one publish plan per
table.  The per-table plans are independent branches of one union, so a single
action runs them all and Spark schedules their tasks side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwire.functions.manifest import parse_manifest
from snapwire.operators.contracts import manifest_entries, manifest_validate
from snapwire.plans.publish import PublishPlan, RegistryLookup, deliver_stage, encode_messages, read_outbox, stage_snapshot
from snapwire.plans.tables import SourceTable, read_table, source_for
from snapwire.sinks import folders
from snapwire.sources.catalog import TableRef, load_contracts, registry_schema_name, resolve_version_uuids


class ManifestRunError(ValueError):
    """A manifest cannot be run (unparsable, no tables, collisions, missing contracts)."""


@dataclass(frozen=True)
class TableSpec:
    """One manifest entry resolved for publishing."""

    ref: TableRef
    contract_name: str
    topic: str
    source: SourceTable


def resolve_manifest(manifest_doc: DataFrame, contract_doc: DataFrame, manifest_id: int) -> list[tuple[TableRef, str, str]]:
    """``(table, contract name, topic)`` for every entry of one manifest, or fail with its first blocking error."""
    one = manifest_doc.filter(F.col("manifest_id") == F.lit(manifest_id)).cache()
    try:
        status = manifest_validate(one, contract_doc).collect()  # one row: this manifest
        if not status:
            raise ManifestRunError(f"no manifest with id {manifest_id}")
        if status[0]["error"] is not None:
            raise ManifestRunError(f"manifest {manifest_id} cannot run: {status[0]['error']}")
        rows = (manifest_entries(one, contract_doc)
                .select("idx", "database_name", "schema_name", "table_name", "contract_name", "topic_prefix")
                .orderBy("idx").collect())  # one row per listed table
    finally:
        one.unpersist()
    out, seen = [], set()
    for r in rows:
        ref = TableRef(r["database_name"], r["schema_name"], r["table_name"])
        topic = ref.topic(r["topic_prefix"])
        if topic in seen:
            raise ManifestRunError(f"manifest {manifest_id} lists topic {topic!r} twice")
        seen.add(topic)
        out.append((ref, r["contract_name"], topic))
    return out


def plans_for(manifest_doc: DataFrame, contract_doc: DataFrame, schema_version: DataFrame | None, manifest_id: int,
              lookup: RegistryLookup | None = None, by_name: Collection[TableRef] = ()) -> list[tuple[TableRef, str, PublishPlan]]:
    """Table, contract name and publish plan of every table of a manifest (validated before any row is read).

    Versions come from the manifest's registry by ``lookup``, asked once for each table, or else
    from the ``schema_version`` table.  Columns of the tables in ``by_name`` (compared ignoring
    case) meet their fields by name, the others by position.
    """
    entries = resolve_manifest(manifest_doc, contract_doc, manifest_id)
    names = [c for _, c, _ in entries]
    contracts = load_contracts(contract_doc, names)
    if lookup is None:
        # the same version a single-table publish frames with, so each table's bytes agree
        versions = resolve_version_uuids(schema_version, [registry_schema_name(c) for c in names])
    else:
        manifest = parse_manifest(manifest_doc.where(F.col("manifest_id") == manifest_id).select("body").first()[0])
        versions = {name: lookup(manifest.registry_region, manifest.registry_name, name, contracts[c])
                    for c in names for name in [registry_schema_name(c)]}
    named = {ref.key.lower() for ref in by_name}
    return [(ref, c, PublishPlan(contracts[c], versions[registry_schema_name(c)], topic, ref.key.lower() in named))
            for ref, c, topic in entries]


def publish_manifest(spark: SparkSession, manifest_doc: DataFrame, contract_doc: DataFrame,
                     schema_version: DataFrame | None, manifest_id: int, read_source: Callable[[TableRef], DataFrame],
                     outbox: str, run_id: str | None = None, kafka: dict | None = None,
                     lookup: RegistryLookup | None = None, by_name: Collection[TableRef] = ()) -> list[str]:
    """Publish every table of a manifest: read it and write its messages to the outbox.

    A call without a run id is a new run.  ``read_source`` returns a table's rows, e.g. a JDBC scan
    (:func:`snapwire.sources.jdbc.jdbc_reader`).  Tables run side by side.  The outbox has one folder
    per topic and run, which appears whole; their paths are returned.  A checkpointed stream, which
    resumes after a stop, sends them on to Kafka with
    ``kafka={"kafka_servers": ..., "kafka_user": ..., "kafka_password": Secret(...)}``.
    ``lookup`` and ``by_name`` are those of :func:`plans_for`.
    """
    run_id = run_id or folders.new_run_id()

    def one(item):
        ref, _, plan = item
        staged = stage_snapshot(spark, read_source(ref), plan, outbox, run_id)
        if kafka is not None:
            deliver_stage(spark, staged, staged, f"{outbox.rstrip('/')}/_checkpoints/{plan.topic}/{run_id}", **kafka)
        return staged

    return run_per_table(spark, plans_for(manifest_doc, contract_doc, schema_version, manifest_id, lookup, by_name), one)


def snapshot_reader(spark: SparkSession, folder: str) -> Callable[[TableRef], DataFrame]:
    """Source reader over Parquet snapshots in ``folder`` (tables matched ignoring case)."""
    def read(ref: TableRef) -> DataFrame:
        try:
            return read_table(spark, folder, source_for(ref).file)
        except LookupError as exc:
            raise ManifestRunError(str(exc)) from None

    return read


def manifest_plans(spark: SparkSession, folder: str, manifest_id: int) -> list[tuple[TableSpec, PublishPlan]]:
    """Plans of a manifest whose tables are snapshots in ``folder``."""
    out = []
    for ref, contract_name, plan in plans_for(read_table(spark, folder, "manifest_doc"),
                                              read_table(spark, folder, "contract_doc"),
                                              read_table(spark, folder, "schema_version"), manifest_id):
        try:
            source = source_for(ref)
        except LookupError as exc:
            raise ManifestRunError(str(exc)) from None
        out.append((TableSpec(ref, contract_name, plan.topic, source), plan))
    return out


def manifest_messages(spark: SparkSession, folder: str, manifest_id: int = 1) -> DataFrame:
    """The messages of every table of a manifest, as one lazy ``(topic, key, value)`` union."""
    out = None
    for spec, plan in manifest_plans(spark, folder, manifest_id):
        msgs = encode_messages(read_table(spark, folder, spec.source.file), plan)
        out = msgs if out is None else out.unionByName(msgs)
    if out is None:
        raise ManifestRunError(f"manifest {manifest_id} lists no table")
    return out


def run_per_table(spark: SparkSession, items: list, work: Callable, max_parallel: int = 8) -> list:
    """Run ``work(item)`` for every table concurrently: one Spark job stream per table.

    Each table runs in its own driver thread under its own scheduler pool, so with the
    FAIR scheduler a large table does not hold back a small one.
    """
    def run(item):
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"table-{items.index(item)}")
        return work(item)

    if len(items) <= 1:
        return [work(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(items))) as pool:
        return list(pool.map(run, items))


def multi_table_ingest(spark: SparkSession, folder: str, manifest_id: int = 1, run_id: str | None = None) -> DataFrame:
    """Stage and deliver every table of a manifest, tables side by side; return the delivered messages."""
    outboxes = publish_manifest(spark, read_table(spark, folder, "manifest_doc"),
                                read_table(spark, folder, "contract_doc"), read_table(spark, folder, "schema_version"),
                                manifest_id, snapshot_reader(spark, folder),
                                folders.job_folder(spark, "ingest", f"manifest-{manifest_id}"), run_id)
    out = None
    for o in outboxes:
        df = read_outbox(spark, o)
        out = df if out is None else out.unionByName(df)
    return out


def manifest_message_sizes(spark: SparkSession, folder: str, manifest_id: int = 1) -> DataFrame:
    """``topic`` and ``size`` in bytes of every message of a manifest run."""
    return manifest_messages(spark, folder, manifest_id).select("topic", F.length("value").alias("size"))


def topic_volume_summary(spark: SparkSession, folder: str, manifest_id: int = 1) -> DataFrame:
    """Per topic of a manifest run: message count and total value bytes (frame included)."""
    return manifest_message_sizes(spark, folder, manifest_id).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("size").cast("long").alias("value_bytes"))


def payload_size_quantiles(spark: SparkSession, folder: str, manifest_id: int = 1,
                           accuracy: int = 10000) -> DataFrame:
    """Per topic of a manifest run: message count, largest message and approximate p50 / p95 sizes."""
    q = F.percentile_approx("size", [0.5, 0.95], accuracy)
    return (manifest_message_sizes(spark, folder, manifest_id).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.max("size").cast("long").alias("max_bytes"), q.alias("_q"))
            .select("topic", "messages", "max_bytes", F.col("_q")[0].cast("long").alias("p50_bytes"),
                    F.col("_q")[1].cast("long").alias("p95_bytes")))
