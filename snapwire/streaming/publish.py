"""Publish a snapshot read as a stream of files, with a checkpoint.

New snapshot files dropped into a folder are picked up, encoded exactly as the batch
publish encodes them, and written to the sink.  The checkpoint records which files
each micro-batch took, and the file sink commits each micro-batch once, so stopping
and restarting the query neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapwire.plans.publish import PublishPlan, encode_messages, plan_for_source
from snapwire.plans.tables import CONTACT_EVENT, table_path
from snapwire.sinks import folders


def snapshot_stream(spark: SparkSession, path: str, schema: T.StructType | str, file_pattern: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream with a declared schema (no inference)."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where to stream a table from: its own folder, or for a single file the folder around it and the file's name."""
    path = table_path(folder, name)
    return (path, None) if folders.is_folder(spark, path) else (folder, f"{name}.parquet")


def start_publish_stream(spark: SparkSession, stream: DataFrame, plan: PublishPlan, sink: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start encoding ``stream`` into ``(topic, key, value)`` messages written to ``sink``."""
    msgs = encode_messages(stream, plan)
    writer = msgs.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streaming_publish(spark: SparkSession, folder: str, sink: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Publish contact_event read as a file stream; return the messages in the sink."""
    plan = plan_for_source(spark, folder, CONTACT_EVENT)
    job = folders.job_folder(spark, "stream", CONTACT_EVENT.file)
    sink = sink or f"{job}/sink"
    checkpoint = checkpoint or f"{job}/checkpoint"
    schema = spark.read.parquet(table_path(folder, CONTACT_EVENT.file)).schema
    path, pattern = table_files(spark, folder, CONTACT_EVENT.file)
    stream = snapshot_stream(spark, path, schema, pattern)
    start_publish_stream(spark, stream, plan, sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink).select("topic", "key", "value")
