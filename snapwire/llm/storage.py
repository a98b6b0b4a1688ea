"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapwire.sinks.folders import job_folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The written table cuts the lineage and outlives lost executors, so later steps never
    repeat the work above it.
    """
    path = job_folder(df.sparkSession, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one Parquet file or folder per table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
