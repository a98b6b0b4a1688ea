"""Reporting tables: current versions of events, and call attempts with their event and member."""

import pytest

from snapwire.operators.changes import latest_rows
from snapwire.plans.context import ATTEMPT_CONTEXT_TABLE_SQL, attempt_context_table, current_event_table, look_up
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_attempts_with_their_event_and_member(spark, tables):
    folder = f"{data_root()}/{tables}"
    assert_same_rows(attempt_context_table(spark, folder), ATTEMPT_CONTEXT_TABLE_SQL, folder)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_current_events_hold_the_last_change(spark, tables):
    folder = f"{data_root()}/{tables}"
    sql = """SELECT event_id, date_trunc('millisecond', max(greatest(created_date, modified_date))) FROM contact_event GROUP BY event_id"""
    found = current_event_table(spark, folder)
    assert_same_rows(found.selectExpr("event_id", "greatest(created_date, modified_date)"), sql, folder)
    # the context of attempts comes from the same rows
    context = ("event_id", "event_type", "completed", "event_utc_date")
    seen = attempt_context_table(spark, folder).where("event_found").select(*context).collect()
    assert seen and set(seen) <= set(found.select(*context).collect())


def test_latest_rows_do_not_depend_on_order(spark):
    rows = [(1, 5, "a", None), (1, 5, "b", 1), (1, 4, "z", 9), (2, None, "c", 1), (None, 1, "d", 2)]
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, "id int, at int, name string, n int")
        assert {tuple(r) for r in latest_rows(df, "id", "at", "n").collect()} == {(1, "b", 1), (2, "c", 1), (None, "d", 2)}
    assert latest_rows(df.limit(0), "id", "at").columns == ["id", "name", "n"]


def test_look_up_keeps_rows_without_a_match(spark):
    rows = spark.createDataFrame([(1, 7), (2, 8), (3, None), (4, None)], "id int, ref int")
    target = spark.createDataFrame([(7, None), (None, "never")], "ref int, name string")
    assert {tuple(r) for r in look_up(rows, "ref", target, ("name",), "found").collect()} == {
        (1, 7, None, True), (2, 8, None, False), (3, None, None, False), (4, None, None, False)}
