"""Snapshot profiling: repeated rows, key versions, nulls, long strings, hot keys, lateness.

Whole-row comparisons are the expensive part at scale: a plain ``distinct()`` over a
159-column table shuffles every row in full.  :func:`distinct_row_counts` instead
shuffles an 8-byte row hash first; only rows whose hash occurs more than once (the
true repeats plus rare collisions) are compared in full, so the answer stays exact
while the wide shuffle shrinks to the repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from snapwire.functions import wire


def _hashable(df: DataFrame) -> list[Column]:
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0).cast(f.dataType)  # -0.0 and 0.0 compare equal, so hash them alike
        out.append(c)
    return out


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of a whole row (nulls, binary bytes and every column included)."""
    return F.xxhash64(*_hashable(df))


def distinct_row_counts(df: DataFrame, by: list[str] | tuple = (), newest: str | None = None) -> DataFrame:
    """Per ``by`` group: ``total_rows`` and exact ``distinct_rows`` (nulls equal, bytes compared).

    With no ``by`` columns the result is one row for the whole table.  With them, ``newest``
    adds the greatest value of that column per group as ``max_{newest}``.
    """
    by = list(by)
    hashed = df.withColumn("_h", row_hash(df))
    extra = [f"max_{newest}"] if newest else []
    per_hash = hashed.groupBy(*by, "_h").agg(F.count(F.lit(1)).alias("_n"), *[F.max(newest).alias(c) for c in extra])
    singles = per_hash.groupBy(*by).agg(F.sum("_n").alias("_total"),
                                        F.count(F.when(F.col("_n") == 1, True)).alias("_singles"),
                                        *[F.max(c).alias(c) for c in extra])
    multi = per_hash.filter(F.col("_n") > 1).select(*by, "_h")
    candidates = hashed.join(multi, [*by, "_h"], "left_semi").drop("_h")
    repeated = candidates.distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("_distinct_multi"))
    if by:
        joined = singles.join(repeated, by, "left")
    else:
        # one-row aggregates on both sides: combine them with a union and a final sum
        zero = F.lit(0).cast("long")
        joined = (singles.select("_total", "_singles", zero.alias("_distinct_multi"))
                  .unionByName(repeated.select(zero.alias("_total"), zero.alias("_singles"), "_distinct_multi"))
                  .agg(F.sum("_total").alias("_total"), F.sum("_singles").alias("_singles"),
                       F.sum("_distinct_multi").alias("_distinct_multi")))
    return joined.select(*by, F.col("_total").cast("long").alias("total_rows"),
                         (F.col("_singles") + F.coalesce("_distinct_multi", F.lit(0))).cast("long")
                         .alias("distinct_rows"), *extra)


def repeated_key_report(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Keys whose rows are not all identical: rows, distinct rows, newest ``version_col``."""
    return distinct_row_counts(df, [key], version_col).filter(F.col("distinct_rows") > 1).select(
        key, F.col("total_rows").alias("row_count"), "distinct_rows", f"max_{version_col}")


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_ident(s: str) -> str:
    return "`" + s.replace("`", "``") + "`"


def column_null_profile(df: DataFrame, required: list[bool] | None = None) -> DataFrame:
    """One row per column: name, position, null count, null fraction and (optionally) required.

    One aggregation pass counts the non-null values of every column; ``stack`` then
    turns its single row into one row per column.  (SQL text keeps the plan for a very
    wide table cheap to build.)
    """
    names = df.columns
    one = df.agg(F.expr("count(1) AS _rows"), *[F.expr(f"count({_sql_ident(c)}) AS _v{i}")
                                                 for i, c in enumerate(names)])

    def req(i: int) -> str:
        if required is None or i >= len(required) or required[i] is None:
            return "CAST(NULL AS BOOLEAN)"
        return "true" if required[i] else "false"

    entries = ", ".join(f"{_sql_string(c)}, {i + 1}, {req(i)}, _v{i}" for i, c in enumerate(names))
    rows = one.selectExpr("_rows", f"stack({len(names)}, {entries}) AS (column_name, position, required, _nonnull)")
    return rows.selectExpr("column_name", "CAST(position AS INT) AS position",
                           "CAST(_rows - _nonnull AS BIGINT) AS null_count",
                           "CAST((_rows - _nonnull) / _rows AS DOUBLE) AS null_fraction",
                           "CAST(required AS BOOLEAN) AS required")


def long_string_report(df: DataFrame, table_name: str, limit: int = 250) -> DataFrame:
    """String columns holding values longer than ``limit`` code points, with count and max length."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, long_values bigint, max_length int")
    aggs = []
    for i, c in enumerate(strings):
        n = f"char_length({_sql_ident(c)})"
        aggs += [F.expr(f"count(CASE WHEN {n} > {int(limit)} THEN 1 END) AS _c{i}"), F.expr(f"max({n}) AS _m{i}")]
    one = df.agg(*aggs)
    entries = ", ".join(f"{_sql_string(c)}, _c{i}, _m{i}" for i, c in enumerate(strings))
    rows = one.selectExpr(f"stack({len(strings)}, {entries}) AS (column_name, long_values, max_length)")
    return rows.selectExpr(f"{_sql_string(table_name)} AS table_name", "column_name",
                           "CAST(long_values AS BIGINT) AS long_values", "CAST(max_length AS INT) AS max_length"
                           ).filter("long_values > 0")


def snapshot_stats(df: DataFrame, table_name: str, key: str, ts: str) -> DataFrame:
    """Row count, distinct non-null keys and the time range of one snapshot."""
    return df.agg(F.lit(table_name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                  F.countDistinct(key).alias("distinct_keys"),
                  F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"))


def hot_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most rows (ties to the smaller key) and their share of all rows.

    The grand total (null keys included) comes from the same aggregation through a
    rollup; only the top ``k`` plus the total row ever meet in one task.
    """
    counts = df.rollup(key).agg(F.count(F.lit(1)).alias("row_count"), F.grouping_id().alias("_g"))
    top = (counts.filter((F.col("_g") == 0) & F.col(key).isNotNull())
           .orderBy(F.col("row_count").desc(), F.col(key).asc()).limit(k))
    total = counts.filter(F.col("_g") == 1)
    small = top.unionByName(total)  # at most k + 1 rows
    everything = Window.partitionBy(F.lit(0))
    ranked = small.withColumn("_total", F.max(F.when(F.col("_g") == 1, F.col("row_count"))).over(everything))
    ranked = ranked.filter(F.col("_g") == 0)
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("row_count").desc(), F.col(key).asc())
    return ranked.select(F.row_number().over(order).alias("rank_no"), F.col(key), "row_count",
                         (F.col("row_count") / F.col("_total")).cast("double").alias("share"))


def late_arrivals(df: DataFrame, happened: str, recorded: str, threshold_hours: float = 72) -> DataFrame:
    """Per calendar month of ``happened``: rows, rows recorded over the threshold later, worst delay."""
    delay_us = wire.epoch_micros(recorded) - wire.epoch_micros(happened)
    late = delay_us > F.lit(int(threshold_hours * 3_600_000_000))
    hours = delay_us.cast("double") / F.lit(3_600_000_000.0)
    return (df.groupBy(F.trunc(F.col(happened).cast("date"), "MM").alias("event_month"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(late, True)).alias("late_rows"),
                 F.max(F.when(late, hours)).alias("max_delay_hours")))


INT32_TEXT = r"^[+-]?[0-9]+\z"


def int_text_converts(c: Column) -> Column:
    """True when text is an optionally signed run of ASCII digits (after trimming blanks) fitting int32."""
    t = F.btrim(c, F.lit(" \t\r\n"))
    return t.rlike(INT32_TEXT) & t.try_cast("int").isNotNull()
