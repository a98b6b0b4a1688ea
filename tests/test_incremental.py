"""Runs that send only what changed since the run before."""

import datetime as dt

import pytest

from snapwire.plans import incremental, restart
from snapwire.plans.incremental import EVENT_CHANGES, RUN_TIMES, changed_between, incremental_publish
from snapwire.plans.publish import encode_messages, plan_for_source
from snapwire.plans.tables import CONTACT_EVENT, read_table
from tests.oracle import duck_rows


def values(df):
    return sorted(bytes(r.value) for r in df.select("value").collect())


def test_every_changed_row_is_sent_once(spark, sf0001, scratch):
    sent = incremental_publish(spark, sf0001, root=scratch)
    assert sent.columns == ["run_no", "topic", "key", "value"]
    one = incremental_publish(spark, sf0001, RUN_TIMES[-1:])
    assert values(sent) == values(one)
    first, second, last = (f"TIMESTAMP '{t}'" for t in RUN_TIMES)
    counts = duck_rows(f"""SELECT CASE WHEN t < {first} THEN 1 WHEN t < {second} THEN 2 ELSE 3 END AS run, count(*)
        FROM (SELECT greatest(created_date, modified_date) AS t FROM contact_event) WHERE t < {last} GROUP BY run""", sf0001)
    assert {r.run_no: r["count"] for r in sent.groupBy("run_no").count().collect()} == dict(counts)
    # the same times again, and one that lies before the last, send nothing
    assert incremental_publish(spark, sf0001, (*RUN_TIMES, dt.datetime(2020, 1, 1)), scratch).count() == sent.count()


def test_a_stopped_run_is_repeated_whole(spark, sf0001, scratch, monkeypatch):
    whole = values(incremental_publish(spark, sf0001))
    incremental_publish(spark, sf0001, RUN_TIMES[:1], scratch)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        # the messages are written, but the run stops before they are in place
        patch.setattr(incremental.folders, "rename", stop)
        with pytest.raises(OSError):
            incremental_publish(spark, sf0001, RUN_TIMES[1:], scratch)
    assert len(incremental.finished_runs(spark, scratch)) == 1
    assert values(incremental_publish(spark, sf0001, RUN_TIMES[1:], scratch)) == whole


def test_brokers_get_each_run_once(spark, sf0001, scratch, monkeypatch):
    handed, rows = [], read_table(spark, sf0001, CONTACT_EVENT.file)
    plan = plan_for_source(spark, sf0001, CONTACT_EVENT)
    monkeypatch.setattr(restart, "write_kafka", lambda messages, **_: handed.extend(values(messages)))
    # the first run ends without brokers, the second hands on both
    for until, kafka in ((RUN_TIMES[0], None), (RUN_TIMES[2], {"bootstrap_servers": "up"}), (RUN_TIMES[2], {"bootstrap_servers": "up"})):
        incremental.publish_changes(spark, rows, plan, EVENT_CHANGES, until, scratch, kafka)
    assert sorted(handed) == values(encode_messages(rows.where(changed_between(EVENT_CHANGES, None, RUN_TIMES[2])), plan))


def test_change_times_with_nulls_and_on_the_limit(spark):
    early, limit, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    rows = spark.createDataFrame([(1, early, None), (2, early, limit), (3, limit, early), (4, None, None), (5, early, late)],
                                 "id int, created_date timestamp_ntz, modified_date timestamp_ntz")

    def found(since, until):
        return {r.id for r in rows.where(changed_between(EVENT_CHANGES, since, until)).collect()}

    assert found(None, limit) == {1, 4} and found(limit, late) == {2, 3} and found(late, dt.datetime(2025, 1, 1)) == {5}
