"""Route framed rows to their topic as keyless messages, and spread rows over tasks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_route(df: DataFrame, topic: str, value_col: str = "value", keep: list[str] | tuple = ()) -> DataFrame:
    """One message per row: ``topic`` (a literal), a null ``key`` and the framed ``value``."""
    return df.select(*keep, F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                     F.col(value_col).alias("value"))


def _row_identity(df: DataFrame, spread_by) -> F.Column:
    if spread_by:
        return F.xxhash64(*[F.col(c) for c in spread_by])
    try:
        # a file scan's rows are identified by their file and position: two cheap columns
        key = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        df.select(key)
        return key
    except AnalysisException:
        return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def rebalance(df: DataFrame, partitions: int | None = None, spread_by: list[str] | tuple = ()) -> DataFrame:
    """Spread rows round-robin over ``partitions`` tasks when the input has fewer.

    A snapshot read as a few large files (or one JDBC connection) arrives in few
    partitions; encoding is CPU-bound, so it is worth one shuffle to use every core.
    A scan that is already split finely is left alone, so no shuffle is added at scale.

    Rows are spread by a hash of a row identity - ``spread_by`` columns, else the
    row's file and position, else the whole row: deterministic, so a retried task
    rebuilds exactly the same partitions, and without the sort that a round-robin
    repartition needs for the same guarantee.

    Call this on a plain scan: counting the partitions of a joined frame would run the join.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    target = partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= target:
        return df.repartition(target, _row_identity(df, spread_by))
    return df
