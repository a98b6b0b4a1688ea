"""Delivery-receipt operators: deduplicate, summarise and reconcile published messages.

A receipt row is ``(topic, run_id, record_key, copy_no, kafka_partition, kafka_offset,
delivered_at)``; a *message* is ``(topic, run_id, record_key, copy_no)`` and a producer
retry repeats its receipt at a later offset.  Every operator aggregates per key with
map-side partial aggregation before the shuffle, so a hot run or topic costs one
small partial row per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MESSAGE_KEY = ["topic", "run_id", "record_key", "copy_no"]


def first_receipt() -> F.Column:
    """The earliest receipt of a message: by delivered_at, then partition, then offset."""
    return F.min(F.struct("delivered_at", "kafka_partition", "kafka_offset"))


def delivery_dedup(receipts: DataFrame) -> DataFrame:
    """One row per message: its earliest receipt and how many receipts it got."""
    agg = receipts.groupBy(*MESSAGE_KEY).agg(first_receipt().alias("_first"),
                                             F.count(F.lit(1)).alias("deliveries"))
    return agg.select(*MESSAGE_KEY, "_first.kafka_partition", "_first.kafka_offset", "_first.delivered_at",
                      "deliveries")


def run_delivery_summary(receipts: DataFrame) -> DataFrame:
    """Per (run_id, topic): receipts, distinct messages, retry duplicates, delivery window."""
    per_message = receipts.groupBy("run_id", "topic", "record_key", "copy_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("delivered_at").alias("_first"), F.max("delivered_at").alias("_last"))
    return (per_message.groupBy("run_id", "topic")
            .agg(F.sum("_n").alias("receipts"), F.count(F.lit(1)).alias("messages"),
                 F.min("_first").alias("first_delivered_at"), F.max("_last").alias("last_delivered_at"))
            .select("run_id", "topic", "receipts", "messages",
                    (F.col("receipts") - F.col("messages")).alias("duplicate_receipts"),
                    "first_delivered_at", "last_delivered_at"))


def partition_load_report(receipts: DataFrame) -> DataFrame:
    """Per (topic, kafka_partition): receipts, share of the topic, distinct keys, offset range."""
    per_key = receipts.groupBy("topic", "kafka_partition", "record_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min("kafka_offset").alias("_lo"), F.max("kafka_offset").alias("_hi"))
    per_part = per_key.groupBy("topic", "kafka_partition").agg(
        F.sum("_n").alias("receipts"), F.count(F.lit(1)).alias("distinct_keys"),
        F.min("_lo").alias("min_offset"), F.max("_hi").alias("max_offset"))
    # one row per partition of a topic: the window holds a topic's partitions only
    topic_total = F.sum("receipts").over(Window.partitionBy("topic"))
    return per_part.select("topic", "kafka_partition", "receipts",
                           (F.col("receipts") / topic_total).cast("double").alias("share"),
                           "distinct_keys", "min_offset", "max_offset")


def approx_distinct_keys(receipts: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per (run_id, topic): exact receipt count and a HyperLogLog++ estimate of distinct keys."""
    return receipts.groupBy("run_id", "topic").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.approx_count_distinct("record_key", rsd).cast("long").alias("approx_keys"))


def snapshot_key_counts(snapshot: DataFrame, key: str) -> DataFrame:
    """``(record_key, snapshot_rows)``: rows per key of a snapshot, repeats counted."""
    return (snapshot.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("record_key")).agg(F.count(F.lit(1)).alias("snapshot_rows")))


def run_copies(receipts: DataFrame, run_id: str, topic: str) -> DataFrame:
    """``(record_key, copies)``: distinct copy numbers a run delivered per key of one topic."""
    return (receipts.filter((F.col("run_id") == F.lit(run_id)) & (F.col("topic") == F.lit(topic)))
            .groupBy("record_key").agg(F.countDistinct("copy_no").alias("copies")))


def _joined(receipts: DataFrame, snapshots: list[tuple[str, DataFrame]], run_id: str, how: str) -> DataFrame:
    """Per topic, snapshot key counts joined with the run's copies on the key alone.

    Both sides are already hash-partitioned by the key after their aggregations, so the
    join adds no shuffle of the (large) snapshot side.
    """
    out = None
    for topic, keys in snapshots:
        one = keys.join(run_copies(receipts, run_id, topic), "record_key", how).select(
            F.lit(topic).alias("topic"), "record_key", "snapshot_rows", "copies")
        out = one if out is None else out.unionByName(one)
    return out


def publish_restart(receipts: DataFrame, snapshots: list[tuple[str, DataFrame]], run_id: str) -> DataFrame:
    """Per snapshot key still short of receipts in a run: rows, delivered copies, pending.

    ``snapshots`` are ``(topic, snapshot_key_counts)`` pairs.  A retried receipt counts
    once (distinct copy numbers); receipts of other runs or of absent keys are ignored.
    """
    j = _joined(receipts, snapshots, run_id, "left")
    delivered = F.least(F.coalesce("copies", F.lit(0)).cast("long"), F.col("snapshot_rows"))
    return (j.select("topic", "record_key", "snapshot_rows", delivered.alias("delivered_copies"))
            .withColumn("pending", F.col("snapshot_rows") - F.col("delivered_copies"))
            .filter("pending > 0"))


def delivery_reconcile(receipts: DataFrame, snapshots: list[tuple[str, DataFrame]], run_id: str) -> DataFrame:
    """Per topic: snapshot rows, delivered, missing, and stale (receipts of keys not in the snapshot)."""
    j = _joined(receipts, snapshots, run_id, "full")
    in_snapshot = F.col("snapshot_rows").isNotNull()
    delivered = F.least(F.coalesce("copies", F.lit(0)).cast("long"), F.col("snapshot_rows"))
    per_topic = j.groupBy("topic").agg(
        F.sum(F.when(in_snapshot, F.col("snapshot_rows")).otherwise(0)).alias("snapshot_rows"),
        F.sum(F.when(in_snapshot, delivered).otherwise(0)).alias("delivered"),
        F.sum(F.when(~in_snapshot, F.col("copies")).otherwise(0)).alias("stale"))
    # a topic whose snapshot and receipts are both empty still gets its row
    spark = receipts.sparkSession
    wanted = spark.createDataFrame([(t,) for t, _ in snapshots], "topic string")
    return (wanted.join(per_topic, "topic", "left")
            .select("topic",
                    F.coalesce("snapshot_rows", F.lit(0)).cast("long").alias("snapshot_rows"),
                    F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
                    (F.coalesce("snapshot_rows", F.lit(0)) - F.coalesce("delivered", F.lit(0)))
                    .cast("long").alias("missing"),
                    F.coalesce("stale", F.lit(0)).cast("long").alias("stale")))


def offset_gap_report(receipts: DataFrame) -> DataFrame:
    """Per (topic, kafka_partition): offset range, receipts, and offsets in the range without a receipt.

    Offsets without a receipt are taken by transaction markers, aborted writes or
    messages whose receipts were lost; a growing count flags a partition to inspect.
    """
    per_offset = receipts.groupBy("topic", "kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("_n"))
    return (per_offset.groupBy("topic", "kafka_partition")
            .agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
                 F.sum("_n").cast("long").alias("receipts"), F.count(F.lit(1)).alias("distinct_offsets"))
            .withColumn("missing_offsets",
                        F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")))


def run_progress_hourly(receipts: DataFrame) -> DataFrame:
    """Per run, topic and hour: messages first delivered in that hour, and the running total.

    A message counts in the hour of its earliest receipt, so retries never inflate it.
    """
    first = receipts.groupBy(*MESSAGE_KEY).agg(F.min("delivered_at").alias("_first"))
    hourly = (first.groupBy("run_id", "topic", F.expr(
        "_first - make_dt_interval(0, 0, minute(_first), extract(SECOND FROM _first))").alias("hour"))
              .agg(F.count(F.lit(1)).alias("new_messages")))
    # a window holds one run's hours of one topic
    running = Window.partitionBy("run_id", "topic").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("messages_so_far", F.sum("new_messages").over(running))
