"""Deduplicate delivery receipts as they arrive.

Receipts stream in from files in any order.  Each micro-batch is reduced to the earliest
receipt of each of its messages and written to its own folder, exactly once per batch id, so
the sink is a log of candidate first receipts and the stream keeps no state.
:func:`read_dedup_log` keeps the earliest logged row per message, which is the earliest
receipt overall however late it came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapwire.operators.receipts import MESSAGE_KEY, first_receipt
from snapwire.sinks import folders
from snapwire.streaming.publish import snapshot_stream, table_files


RECEIPT_SCHEMA = ("topic string, run_id string, record_key bigint, copy_no smallint, kafka_partition int, "
                  "kafka_offset bigint, delivered_at timestamp_ntz")


def first_receipts(receipts: DataFrame) -> DataFrame:
    """The earliest receipt of each message (by time, partition, offset)."""
    return receipts.groupBy(*MESSAGE_KEY).agg(first_receipt().alias("_first")).select(
        *MESSAGE_KEY, "_first.kafka_partition", "_first.kafka_offset", "_first.delivered_at")


def _batch_writer(log: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        final = f"{log}/batch={batch_id:012d}"
        # a re-run of a committed batch id holds the same rows: keep the first copy
        folders.write_once(batch.sparkSession, final, lambda p: first_receipts(batch).write.parquet(p))

    return write


def run_receipt_dedup(spark: SparkSession, input_path: str, schema, log: str, checkpoint: str,
                      file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every receipt file available now (resumable from ``checkpoint``) and stop."""
    stream = snapshot_stream(spark, input_path, schema, file_pattern, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(_batch_writer(log))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_dedup_log(spark: SparkSession, log: str) -> DataFrame:
    """The first receipt of every message: the earliest logged row per message."""
    return first_receipts(spark.read.parquet(log))


def receipt_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate delivery_receipt read as a stream; return the first receipt of every message."""
    job = folders.job_folder(spark, "stream", "delivery_receipt")
    path, pattern = table_files(spark, folder, "delivery_receipt")
    run_receipt_dedup(spark, path, RECEIPT_SCHEMA, f"{job}/log", f"{job}/checkpoint", pattern)
    return read_dedup_log(spark, f"{job}/log")
