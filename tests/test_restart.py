"""Resuming an interrupted run, and publishing by column name."""

import pytest
from pyspark.sql import functions as F

from snapwire.functions.manifest import parse_manifest
from snapwire.operators.conform import ConformError
from snapwire.plans import publish, reports, restart
from snapwire.plans.delivery import validate_frames
from snapwire.plans.publish import encode_messages, registered_plan
from snapwire.plans.tables import SOURCE_TABLES, read_table


def values(df):
    return sorted(bytes(r.value) for r in df.select("value").collect())


def test_restart_sends_what_is_pending_once(spark, sf0001, scratch):
    run = reports.DEFAULT_RESTART_RUN
    sent = restart.send_pending_rows(spark, sf0001, run, scratch)
    per_key = {(r.topic, r.record_key): r["count"] for r in sent.groupBy("topic", "record_key").count().collect()}
    assert per_key == {(r.topic, r.record_key): r.pending for r in reports.publish_restart(spark, sf0001).collect()}
    receipts = read_table(spark, sf0001, "delivery_receipt").where(F.col("run_id") == reports.DEFAULT_RESTART_RUN)
    assert sent.join(receipts, ["topic", "record_key", "copy_no"], "left_semi").isEmpty()
    assert restart.send_pending_rows(spark, sf0001, run, scratch).isEmpty()


def test_restart_hands_every_message_to_the_brokers_once(spark, sf0001, scratch, monkeypatch):
    handed, run = [], reports.DEFAULT_RESTART_RUN

    def brokers(messages, bootstrap_servers):
        if bootstrap_servers == "down":
            raise OSError("no broker")
        handed.append(messages.count())

    monkeypatch.setattr(restart, "write_kafka", brokers)
    with pytest.raises(OSError):
        restart.send_pending_rows(spark, sf0001, run, scratch, {"bootstrap_servers": "down"})
    for _ in range(2):
        assert restart.send_pending_rows(spark, sf0001, run, scratch, {"bootstrap_servers": "up"}).isEmpty()
    assert sum(handed) == reports.publish_restart(spark, sf0001).agg(F.sum("pending")).first()[0]


def test_restart_of_a_run_without_receipts_sends_whole_snapshots(spark, sf0001):
    sent = restart.pending_row_publish(spark, sf0001, run_id="none-delivered")
    whole = [publish.publish_table(spark, sf0001, s) for s in SOURCE_TABLES]
    assert values(sent) == sorted(v for one in whole for v in values(one))


def test_copies_are_numbered_by_value_and_the_lowest_free_ones_sent(spark):
    messages = spark.createDataFrame([(1, b"\xff"), (1, b"a"), (1, b"a"), (1, b"b")], "record_key long, value binary")
    delivered = spark.createDataFrame([(1, 2)], "record_key long, copy_no int")
    pending = spark.createDataFrame([(1, 2)], "record_key long, pending long")
    found = restart.pending_copies(messages, delivered, pending).orderBy("copy_no").collect()
    assert [(r.copy_no, bytes(r.value)) for r in found] == [(1, b"a"), (3, b"b")]


def test_values_are_shuffled_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        messages = spark.createDataFrame([(k % 9, b"%d" % k) for k in range(90)], "record_key long, value binary")
        delivered = spark.createDataFrame([(k, 1) for k in range(9)], "record_key long, copy_no int")
        pending = spark.createDataFrame([(k, 9) for k in range(8)], "record_key long, pending long")
        found = restart.pending_copies(messages, delivered, pending)
        # one exchange for messages and delivered numbers, one for the pending counts
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert found.count() == 72 and found.where("copy_no = 1").isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_publish_by_name_ignores_column_order_and_asks_the_registry_once(spark, sf0001):
    asked = []

    def lookup(region, registry, schema, contract):
        asked.append((registry, schema))
        return "00000000-0000-0000-0000-000000000007"

    contracts = read_table(spark, sf0001, "contract_doc")
    manifest = parse_manifest('{"SchemaRegistry": {"REGISTRY_NAME": "contacts", "AWS_REGION": "eu-north-1"}}')
    plan = registered_plan(contracts, manifest, publish.MEMBER_CONTACT, lookup, by_name=True)
    members = read_table(spark, sf0001, "member_profile")
    moved = members.select(*reversed(members.columns))
    found = values(encode_messages(moved, plan))
    assert found == values(encode_messages(members, plan)) and len(found) == members.count()
    assert all(v[:18] == b"\x03\x00" + bytes(15) + b"\x07" for v in found)
    assert asked == [("contacts", "raw_Outreach_Reporting_dbo_MemberContact_schema")]
    with pytest.raises(ConformError, match="unknown_column"):
        encode_messages(members.withColumn("unknown_column", F.lit(1)), plan)
    default = publish.publish_by_name(spark, sf0001)
    assert [v[18:] for v in values(default)] == [v[18:] for v in found]


def test_damaged_frames_are_counted_and_kept(spark, sf0001, scratch):
    good = b"\x03\x00" + bytes(15) + b"\x01"
    messages = spark.createDataFrame([(good,), (b"\x00" + good,), (good[:5],), (good[:17] + b"\x02",)], "value binary")
    versions = spark.createDataFrame([("00000000-0000-0000-0000-000000000001",)], "version_uuid string")
    found = validate_frames(messages, versions, scratch, "r1")
    assert {r.reason: r.messages for r in found.collect()} == {
        "ok": 1, "bad_header": 1, "too_short": 1, "unknown_version": 1}
    assert spark.read.parquet(f"{scratch}/frames/r1").count() == 3
