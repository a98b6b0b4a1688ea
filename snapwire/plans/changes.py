"""Jobs over successive member snapshots: change rows, upkeep of the stored one, dated history.

Each job takes the Spark session and the folder holding the tables.  ``member_profile_next``
is the snapshot that follows ``member_profile``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwire.operators.changes import apply_change_log, apply_changes, dangling_references, new_versions, snapshot_changes
from snapwire.operators.conform import conform_by_position, enforce_nullability
from snapwire.plans.convert import MEMBER_CONTRACT, MEMBER_LOGICAL_SQL
from snapwire.plans.delivery import store_snapshot
from snapwire.plans.tables import CALL_ATTEMPT, CONTACT_EVENT, MEMBER_PROFILE, read_table
from snapwire.sinks import folders
from snapwire.sources.catalog import load_contract

NEXT_MEMBERS = "member_profile_next"


def member_snapshot(spark: SparkSession, folder: str, table: str = MEMBER_PROFILE.file) -> DataFrame:
    """A member table as the snapshot store keeps it: in contract order and logical form."""
    contract = load_contract(read_table(spark, folder, "contract_doc"), MEMBER_CONTRACT)
    return enforce_nullability(conform_by_position(read_table(spark, folder, table), contract), contract)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows from the stored member snapshot to the next one."""
    return snapshot_changes(member_snapshot(spark, folder), member_snapshot(spark, folder, NEXT_MEMBERS),
                            MEMBER_PROFILE.key)


def update_snapshot(spark: SparkSession, stored: DataFrame, changes: DataFrame, root: str | None = None) -> DataFrame:
    """Apply change rows to a member snapshot and store the result in its folder under ``root``.

    The folder is replaced only once the new snapshot is whole, so a failed job leaves the
    previous one readable.
    """
    updated = apply_changes(stored, changes, MEMBER_PROFILE.key)
    root = root or folders.job_folder(spark, "snapshots")
    return spark.read.parquet(store_snapshot(spark, updated, root, MEMBER_PROFILE.ref.key))


def update_by_log(spark: SparkSession, log: DataFrame, root: str, first: DataFrame | None = None) -> DataFrame:
    """Apply a batch of a change log to the member snapshot stored under ``root``; returns the members with ``changed_in``.

    ``first`` is the snapshot to begin with where none is stored yet.  Batches may come in any
    order and repeatedly.  The stored folder also remembers removed members, and is replaced
    only once the new one is whole.
    """
    path = f"{root.rstrip('/')}/{MEMBER_PROFILE.ref.key}"
    if folders.exists(spark, path):
        state = spark.read.parquet(path)
    elif first is not None:
        state = first.select("*", F.lit(None).cast("int").alias("changed_in"), F.lit(False).alias("removed"))
    else:
        raise LookupError(f"no snapshot is stored under {root}")
    store_snapshot(spark, apply_change_log(state, log, MEMBER_PROFILE.key), root, MEMBER_PROFILE.ref.key)
    return spark.read.parquet(path).where("not removed").drop("removed")


def add_to_history(spark: SparkSession, snapshot: DataFrame, date: dt.date, key: str, root: str) -> None:
    """Add a dated snapshot to the history of row versions stored under ``root``.

    Versions that hold now lie in ``current``.  Those that end at a date are written once, to a
    folder of that date in ``closed``, and not touched again.  A date that the history has
    already, or one before its last, adds nothing; a stopped call can be repeated.
    """
    dates = folders.list_names(spark, f"{root}/dates")
    if dates and max(dates) >= date.isoformat():
        return
    if dates:
        work = folders.job_folder(spark, "history")
        new_versions(spark.read.parquet(f"{root}/current"), snapshot, date, key).write.parquet(work)
        versions = spark.read.parquet(work)
        folders.write_once(spark, f"{root}/closed/{date}", versions.where("valid_to is not null").write.parquet)
        current = versions.where("valid_to is null").drop("valid_to")
    else:
        current = snapshot.withColumn("valid_from", F.lit(date))
    store_snapshot(spark, current, root, "current")
    folders.write_text(spark, f"{root}/dates/{date}", "")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All row versions of a stored history, with the dates ``valid_from`` and ``valid_to``."""
    current = spark.read.parquet(f"{root}/current").withColumn("valid_to", F.lit(None).cast("date"))
    closed = [f"{root}/closed/{name}" for name in folders.list_names(spark, f"{root}/closed") if not name.startswith("_")]
    return current.unionByName(spark.read.schema(current.schema).parquet(*closed)) if closed else current


def snapshot_history(spark: SparkSession, folder: str, first: dt.date = dt.date(2025, 12, 1),
                     second: dt.date = dt.date(2025, 12, 2), root: str | None = None) -> DataFrame:
    """Add both member snapshots to a dated history, the one stored under ``root`` or a new one, and return all of it."""
    root = root or folders.job_folder(spark, "history")
    for table, date in ((MEMBER_PROFILE.file, first), (NEXT_MEMBERS, second)):
        add_to_history(spark, member_snapshot(spark, folder, table), date, MEMBER_PROFILE.key, root)
    return read_history(spark, root)


def dangling_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per reference between the source tables: rows and values that the referred table lacks."""
    out = None
    for source, column, target in ((CONTACT_EVENT, "user_id", MEMBER_PROFILE), (CALL_ATTEMPT, "user_id", MEMBER_PROFILE),
                                   (CALL_ATTEMPT, "event_id", CONTACT_EVENT)):
        one = dangling_references(read_table(spark, folder, source.file), column,
                                  read_table(spark, folder, target.file), target.key).select(
            F.lit(source.file).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(target.file).alias("target_table"), "*")
        out = one if out is None else out.unionByName(one)
    return out


# -- reference SQL (DuckDB, tables registered as views under their names) ----

NEXT_MEMBER_SQL = MEMBER_LOGICAL_SQL.replace("FROM member_profile", "FROM member_profile_next")

SNAPSHOT_DIFF_SQL = f"""
WITH old AS ({MEMBER_LOGICAL_SQL}), new AS ({NEXT_MEMBER_SQL}),
gone AS (SELECT * FROM old EXCEPT SELECT * FROM new), come AS (SELECT * FROM new EXCEPT SELECT * FROM old)
SELECT *, CASE WHEN user_id IN (SELECT user_id FROM new) THEN 'UPDATE_BEFORE' ELSE 'DELETE' END AS _row_kind FROM gone
UNION ALL
SELECT *, CASE WHEN user_id IN (SELECT user_id FROM old) THEN 'UPDATE_AFTER' ELSE 'INSERT' END FROM come
"""

SNAPSHOT_HISTORY_SQL = f"""
WITH old AS ({MEMBER_LOGICAL_SQL}), new AS ({NEXT_MEMBER_SQL})
SELECT *, DATE '2025-12-01' AS valid_from, CAST(NULL AS DATE) AS valid_to FROM (SELECT * FROM old INTERSECT SELECT * FROM new)
UNION ALL
SELECT *, DATE '2025-12-01', DATE '2025-12-02' FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
UNION ALL
SELECT *, DATE '2025-12-02', NULL FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
"""

_DANGLING_SQL = """
SELECT '{t}' AS table_name, '{c}' AS column_name, '{target}' AS target_table, count(*) AS row_count,
       count(*) - count({c}) AS null_rows,
       count({c}) FILTER ({c} NOT IN (SELECT {key} FROM {target})) AS dangling_rows,
       count(DISTINCT {c}) FILTER ({c} NOT IN (SELECT {key} FROM {target})) AS dangling_keys
FROM {t}"""

DANGLING_REFERENCE_REPORT_SQL = " UNION ALL ".join([
    _DANGLING_SQL.format(t="contact_event", c="user_id", target="member_profile", key="user_id"),
    _DANGLING_SQL.format(t="call_attempt", c="user_id", target="member_profile", key="user_id"),
    _DANGLING_SQL.format(t="call_attempt", c="event_id", target="contact_event", key="event_id")])
