"""Differences between snapshots of one table: change rows, their application, and a dated history.

Snapshots hold one row per key.  Rows compare field by field: null equals null, NaN equals
NaN and -0.0 equals 0.0.  Every operator joins its two sides once, on the key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwire.operators.conform import ROW_KIND


def _same(fields: list[str]) -> Column:
    return reduce(and_, [F.col("old")[f].eqNullSafe(F.col("new")[f]) for f in fields])


def _pairs(old: DataFrame, new: DataFrame, key: str, fields: list[str], *keep: str) -> DataFrame:
    """``(key, old struct, new struct)`` of every key; the side that lacks it is null."""
    return old.select(key, F.struct(*fields).alias("old"), *keep).join(
        new.select(key, F.struct(*fields).alias("new")), key, "full").withColumn("same", F.coalesce(
            F.col("old").isNotNull() & F.col("new").isNotNull() & _same(fields), F.lit(False)))


def snapshot_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The change rows that lead from one snapshot to the next: its fields and the row kind.

    A key only in ``new`` gives an INSERT and one only in ``old`` a DELETE; a row that
    differs gives an UPDATE_BEFORE and an UPDATE_AFTER.  Equal rows give none.
    """
    changes = F.expr("""case when same then null
        when old is null then array(struct('INSERT' as kind, new as row))
        when new is null then array(struct('DELETE' as kind, old as row))
        else array(struct('UPDATE_BEFORE' as kind, old as row), struct('UPDATE_AFTER' as kind, new as row)) end""")
    return _pairs(old, new, key, old.columns).select(F.explode(changes).alias("change")).select(
        "change.row.*", F.col("change.kind").alias(ROW_KIND))


def apply_changes(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The stored snapshot after one snapshot's change rows, which may be repeated and in any order.

    INSERT and UPDATE_AFTER set all fields, nulls included; DELETE removes the key;
    UPDATE_BEFORE changes nothing.  Should a key have both, the values it is given win.
    """
    fields = stored.columns
    last = changes.where(F.col(ROW_KIND) != "UPDATE_BEFORE").groupBy(key).agg(
        F.max_by(F.struct(*fields), F.col(ROW_KIND) != "DELETE").alias("new"),
        F.max(F.col(ROW_KIND) != "DELETE").alias("given"))
    return stored.select(key, F.struct(*fields).alias("old")).join(last, key, "full").where(
        "given is null or given").select(F.when(F.col("given"), F.col("new")).otherwise(F.col("old")).alias("row")).select("row.*")


def apply_change_log(state: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """The state of a table after change rows of several runs, repeated and in any order.

    ``log`` has the fields, ``_row_kind`` and ``seq``, the number of the run.  ``state`` has the
    fields, ``changed_in`` (the ``seq`` of the change that decided a row, null without one) and
    ``removed``; removed rows stay in it, so that a late older change cannot bring one back.
    Of a key's changes the latest decides: INSERT and UPDATE_AFTER set all fields, nulls
    included, and DELETE removes the row.
    """
    fields = [c for c in state.columns if c not in ("changed_in", "removed")]
    row = F.struct(*fields).alias("row")
    entries = state.select(key, "changed_in", (~F.col("removed")).alias("given"), row).unionByName(
        log.where(F.col(ROW_KIND) != "UPDATE_BEFORE").select(
            key, F.col("seq").cast("int").alias("changed_in"), (F.col(ROW_KIND) != "DELETE").alias("given"), row))
    # nulls come first, so a row without a change gives way to any
    last = entries.groupBy(key).agg(F.max(F.struct("changed_in", "given", "row")).alias("last"))
    return last.select("last.row.*", "last.changed_in", (~F.col("last.given")).alias("removed"))


def new_versions(current: DataFrame, snapshot: DataFrame, date: dt.date, key: str) -> DataFrame:
    """Current row versions, with ``valid_from``, after a snapshot: those it no longer shows end at ``date``, new ones begin.

    Returns the fields with ``valid_from`` and ``valid_to``, null for the versions that hold now.
    """
    day, never = F.lit(date), F.lit(None).cast("date")

    def version(row: str, since: Column, until: Column) -> Column:
        return F.struct(F.col(row).alias("row"), since.alias("valid_from"), until.alias("valid_to"))

    versions = F.when(F.col("same"), F.array(version("old", F.col("valid_from"), never))).otherwise(
        F.array(version("old", F.col("valid_from"), day), version("new", day, never)))
    return _pairs(current, snapshot, key, snapshot.columns, "valid_from").select(
        F.explode(versions).alias("v")).where("v.row is not null").select("v.row.*", "v.valid_from", "v.valid_to")


def latest_rows(rows: DataFrame, key: str, changed: str, *first: str) -> DataFrame:
    """One row per key: the one with the latest ``changed``, a column that is not returned.

    Of rows changed at the same time, the greatest in the fields ``first`` and then in the others
    stays, so the result never depends on the order of the rows; nulls are smallest.
    """
    fields = [c for c in rows.columns if c != changed]
    order = [*first, *(c for c in fields if c not in first and c != key)]
    return rows.groupBy(key).agg(F.max(F.struct(changed, *order)).alias("last")).select(
        *(F.col(key) if c == key else F.col(f"last.`{c}`") for c in fields))


def dangling_references(rows: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """One row: all rows, those with a null ``column``, and those whose value the target lacks.

    Rows are counted per value before the join, so a frequent value moves once per task.
    """
    values = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    known = target.select(F.col(target_column).alias("value")).distinct().withColumn("known", F.lit(True))
    dangling = F.col("value").isNotNull() & F.col("known").isNull()

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    return values.join(known, "value", "left").agg(
        total(F.lit(True)).alias("row_count"), total(F.col("value").isNull()).alias("null_rows"),
        total(dangling).alias("dangling_rows"), F.count(F.when(dangling, True)).alias("dangling_keys"))
