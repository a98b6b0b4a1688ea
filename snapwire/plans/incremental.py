"""Publish a table in successive runs, each sending only the rows changed since the run before it.

Every finished run is one folder of messages, named for the time up to which it saw changes.
Renaming the folder into place both publishes the run's messages and records how far it got,
so a run that stops midway leaves nothing behind, and is simply repeated.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwire.plans.publish import PublishPlan, encode_messages, plan_for_source
from snapwire.plans.restart import hand_on
from snapwire.plans.tables import CONTACT_EVENT, read_table
from snapwire.sinks import folders

EVENT_CHANGES = ("created_date", "modified_date")
RUN_TIMES = (dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 2), dt.datetime(2027, 1, 1))
MESSAGES = "topic string, key binary, value binary"
# folder names in the order of their times, without characters that file systems refuse
_NAME = "until-%Y%m%dT%H%M%S%f"


def changed_between(times: tuple[str, ...], since: dt.datetime | None, until: dt.datetime) -> Column:
    """Whether the latest of a row's ``times`` lies in ``[since, until)``; null times are ignored.

    A row without any time counts as there from the beginning, so the first run sends it.  Each
    time is compared by itself, so that a scan can skip the row groups without changes.
    """
    seen = reduce(and_, [F.col(c).isNull() | (F.col(c) < F.lit(until)) for c in times])
    return seen if since is None else seen & reduce(or_, [F.col(c) >= F.lit(since) for c in times])


def finished_runs(spark: SparkSession, root: str) -> list[tuple[str, dt.datetime]]:
    """Folder and end of every finished run under ``root``, in order."""
    names = sorted(n for n in folders.list_names(spark, root) if n.startswith("until-"))
    return [(f"{root}/{n}", dt.datetime.strptime(n, _NAME)) for n in names]


def publish_changes(spark: SparkSession, rows: DataFrame, plan: PublishPlan, times: tuple[str, ...], until: dt.datetime,
                    root: str, kafka: dict | None = None) -> None:
    """Send the rows that changed before ``until`` and that no earlier run under ``root`` saw.

    A time that an earlier run has reached sends nothing.  With ``kafka``, the arguments of
    :func:`snapwire.sinks.kafka.write_kafka` after the messages, every run not yet handed to the
    brokers goes on to them, also those that stopped before that.
    """
    done = finished_runs(spark, root)
    since = done[-1][1] if done else None
    if since is None or since < until:
        messages = encode_messages(rows.where(changed_between(times, since, until)), plan)
        folders.write_once(spark, f"{root}/{until.strftime(_NAME)}", messages.write.parquet)
    if kafka is not None:
        hand_on(spark, [path for path, _ in finished_runs(spark, root)], MESSAGES, kafka)


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """All messages sent by the finished runs under ``root``, with their ``run_no`` from 1."""
    runs = [spark.read.schema(MESSAGES).parquet(path).select(F.lit(n).alias("run_no"), "*")
            for n, (path, _) in enumerate(finished_runs(spark, root), 1)]
    return reduce(DataFrame.unionByName, runs)


def incremental_publish(spark: SparkSession, folder: str, run_times: tuple[dt.datetime, ...] = RUN_TIMES,
                        root: str | None = None) -> DataFrame:
    """Publish contact_event in runs at ``run_times``, going on from the runs stored under ``root``, if any."""
    root = (root or folders.job_folder(spark, "incremental")).rstrip("/")
    plan = plan_for_source(spark, folder, CONTACT_EVENT)
    for until in run_times:
        publish_changes(spark, read_table(spark, folder, CONTACT_EVENT.file), plan, EVENT_CHANGES, until, root)
    return read_runs(spark, root)
