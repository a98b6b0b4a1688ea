"""Resume an interrupted publishing run: send the snapshot rows it has not delivered yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from snapwire.operators import receipts as R
from snapwire.plans.publish import encode_messages, plan_for_source
from snapwire.plans.reports import DEFAULT_RESTART_RUN
from snapwire.plans.tables import SOURCE_TABLES, read_table
from snapwire.sinks import folders
from snapwire.sinks.kafka import write_kafka

# marks a folder's messages as handed to the brokers
SENT = "_sent"
RECEIPT = ["topic", "run_id", "record_key", "copy_no"]


def pending_copies(messages: DataFrame, delivered: DataFrame, pending: DataFrame) -> DataFrame:
    """Of ``messages(record_key, value, ...)`` the copies still to be sent, with their ``copy_no``.

    The rows of a key are numbered from 1 by ascending value; of the numbers absent from
    ``delivered(record_key, copy_no)``, the ``pending`` lowest of the key are due.  Equal
    rows are numbered as one run, so a row repeated many times is sorted once.  Messages and
    delivered numbers are brought together by key first, so that values are shuffled once.
    """
    known = messages.select("record_key", "value", F.lit(None).cast("int").alias("copy_no")).unionByName(
        delivered.select("record_key", F.lit(None).cast("binary").alias("value"), "copy_no"))
    runs = known.join(pending, "record_key").groupBy("record_key", "pending", "value", "copy_no").agg(F.count("value").alias("n"))
    by_value = Window.partitionBy("record_key").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    numbered = runs.withColumn("last", F.sum("n").over(by_value)).select("record_key", "pending", "value", F.explode(F.expr(
        "if(value is null, array(copy_no), sequence(int(last - n + 1), int(last)))")).alias("copy_no"))
    taken = F.max(F.col("value").isNull()).over(Window.partitionBy("record_key", "copy_no"))
    free = numbered.withColumn("taken", taken).where("value is not null and not taken")
    rank = F.row_number().over(Window.partitionBy("record_key").orderBy("copy_no"))
    return free.withColumn("rank", rank).where("rank <= pending").select("record_key", "copy_no", "value")


def hand_on(spark: SparkSession, paths: list[str], schema: StructType | str, kafka: dict) -> None:
    """Hand the messages of every folder to the brokers, but for folders that were handed on before."""
    for path in paths:
        if not folders.exists(spark, f"{path}/{SENT}"):
            write_kafka(spark.read.schema(schema).parquet(path), **kafka)
            folders.write_text(spark, f"{path}/{SENT}", "")


def send_pending_rows(spark: SparkSession, folder: str, run_id: str, outbox: str, kafka: dict | None = None) -> DataFrame:
    """Send the messages that a run has not delivered, and return those sent by this call.

    Each call writes its own folder to the run's ``outbox``, whole or not at all.  Messages
    of earlier restarts there count as delivered even before their receipts arrive, so that
    a second restart repeats none.  With ``kafka``, the arguments of
    :func:`snapwire.sinks.kafka.write_kafka` after the messages, they go on to the brokers, those of
    a restart that stopped before that first.
    """
    receipts = read_table(spark, folder, "delivery_receipt").where(F.col("run_id") == run_id).select(RECEIPT)
    outbox = f"{outbox.rstrip('/')}/{run_id}"
    earlier = [f"{outbox}/{name}" for name in folders.list_names(spark, outbox) if name.startswith("restart-")]
    if earlier:
        receipts = receipts.unionByName(spark.read.parquet(*earlier).withColumn("run_id", F.lit(run_id)).select(RECEIPT))
    out = None
    for source in SOURCE_TABLES:
        rows = read_table(spark, folder, source.file)
        pending = R.publish_restart(receipts, [(source.topic, R.snapshot_key_counts(rows, source.key))], run_id).select(
            "record_key", "pending")
        # encoded where they are read, since a message is much smaller than its row
        messages = encode_messages(rows.withColumn("record_key", F.col(source.key)), plan_for_source(spark, folder, source), keep=["record_key"])
        delivered = receipts.where(F.col("topic") == source.topic).select("record_key", "copy_no").distinct()
        one = pending_copies(messages, delivered, pending).select(
            F.lit(source.topic).alias("topic"), "record_key", "copy_no", F.lit(None).cast("binary").alias("key"), "value")
        out = one if out is None else out.unionByName(one)
    sent = f"{outbox}/restart-{folders.new_run_id()}"
    folders.write_once(spark, sent, out.write.parquet)
    if kafka is not None:
        hand_on(spark, [*earlier, sent], out.schema, kafka)
    return spark.read.schema(out.schema).parquet(sent)


def pending_row_publish(spark: SparkSession, folder: str, run_id: str = DEFAULT_RESTART_RUN) -> DataFrame:
    """Resume a run for the first time: send its pending messages to an outbox made for it."""
    return send_pending_rows(spark, folder, run_id, folders.job_folder(spark, "restart"))
