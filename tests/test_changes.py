"""Snapshot changes, histories and references between tables."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from snapwire.operators.changes import apply_change_log, apply_changes, snapshot_changes
from snapwire.plans import changes
from tests.conftest import data_root
from tests.oracle import assert_same_rows

JOBS = [(changes.snapshot_diff, changes.SNAPSHOT_DIFF_SQL), (changes.snapshot_history, changes.SNAPSHOT_HISTORY_SQL),
        (changes.dangling_reference_report, changes.DANGLING_REFERENCE_REPORT_SQL)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_reference_sql(spark, size, job, sql):
    folder = f"{data_root().rstrip('/')}/{size}"
    assert_same_rows(job(spark, folder), sql, folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_changes_lead_to_the_next_snapshot_in_any_order(spark):
    schema = "id long, name string, amount double"
    old = spark.createDataFrame([(1, "a", 0.0), (2, None, float("nan")), (3, "c", 1.0), (4, "d", None)], schema)
    new = spark.createDataFrame([(1, "a", -0.0), (2, None, float("nan")), (3, None, 1.0), (5, "e", 2.0)], schema)
    found = snapshot_changes(old, new, "id")
    assert [(r.id, r._row_kind) for r in found.orderBy("id", "_row_kind").collect()] == [
        (3, "UPDATE_AFTER"), (3, "UPDATE_BEFORE"), (4, "DELETE"), (5, "INSERT")]
    twice = found.unionByName(found).orderBy("_row_kind")
    once = apply_changes(old, twice, "id")
    assert sorted(r.id for r in once.collect()) == [1, 2, 3, 5]
    assert [r.name for r in once.where("id = 3").collect()] == [None]
    assert repr(rows(apply_changes(once, twice, "id"))) == repr(rows(once))  # NaN is unequal to itself here


def test_a_history_grows_by_a_snapshot_and_keeps_closed_versions_untouched(spark, scratch):
    days = [dt.date(2024, 1, k) for k in range(1, 5)]
    snapshots = [[(1, "a"), (2, "b")], [(1, "a"), (2, "c"), (3, "d")], [(1, "a"), (2, "c"), (3, "d")], [(1, "e"), (2, "b")]]

    def add(k):
        changes.add_to_history(spark, spark.createDataFrame(snapshots[k], "id long, name string"), days[k], "id", scratch)

    for k in (0, 1, 1, 0, 2):
        add(k)
    files = {path: os.path.getmtime(path) for path in glob.glob(f"{scratch}/closed/*/*.parquet")}
    add(3)
    assert files and files == {path: os.path.getmtime(path) for path in files}
    history = changes.read_history(spark, scratch)
    assert rows(history) == sorted([(1, "a", days[0], days[3]), (2, "b", days[0], days[1]), (2, "c", days[1], days[3]), (3, "d", days[1], days[3]),
                                    (1, "e", days[3], None), (2, "b", days[3], None)], key=repr)
    for day, snapshot in zip(days, snapshots):
        assert rows(history.where((F.col("valid_from") <= day) & (F.expr("valid_to is null") | (F.col("valid_to") > day))).drop(
            "valid_from", "valid_to")) == snapshot


def test_later_changes_win_in_any_order(spark):
    fields = "id long, name string"
    # made-up snapshots: keys come, change, go, and come back
    snapshots = [spark.createDataFrame(x, fields) for x in (
        [(1, "a"), (2, "b"), (3, "c"), (4, "d")], [(1, "a2"), (3, None), (5, "e")], [(1, "a"), (2, "b"), (4, "d4")])]
    log = [snapshot_changes(a, b, "id").withColumn("seq", F.lit(n)) for n, (a, b) in enumerate(zip(snapshots, snapshots[1:]), 1)]
    whole, state = log[0].unionByName(log[1]), snapshots[0].selectExpr("*", "int(null) changed_in", "false removed")
    expected = [(1, "a", 2), (2, "b", 2), (4, "d4", 2)]
    for batches in ([whole], [log[1], log[0]], [whole.where("id % 2 = 0"), log[1], whole.orderBy("name")]):
        now = state
        for batch in batches:
            now = apply_change_log(now, batch.unionByName(batch), "id")
        assert rows(now.where("not removed").drop("removed")) == expected


def test_a_failed_update_keeps_the_stored_snapshot(spark, sf0001, scratch):
    members = changes.member_snapshot(spark, sf0001)
    diff = changes.snapshot_diff(spark, sf0001)
    stored = changes.update_snapshot(spark, members, diff.limit(0), scratch)
    failing = diff.selectExpr("* except(first_name)", "raise_error('stopped') as first_name")
    with pytest.raises(Exception, match="stopped"):
        changes.update_snapshot(spark, stored, failing, scratch)
    assert stored.count() == members.count()
