"""Streams that stop and restart from their checkpoint deliver every row exactly once."""

import os
import shutil

from pyspark.sql import functions as F

from snapwire.operators.receipts import delivery_dedup
from snapwire.plans import publish
from snapwire.plans.tables import CONTACT_EVENT, read_table
from snapwire.streaming.publish import snapshot_stream, start_publish_stream, table_files
from snapwire.streaming.receipts import RECEIPT_SCHEMA, read_dedup_log, receipt_stream_dedup, run_receipt_dedup


def split_into_files(spark, df, folder, parts, ordered_by=None):
    if ordered_by:
        df = df.repartitionByRange(parts, ordered_by).sortWithinPartitions(ordered_by)
    else:
        df = df.repartition(parts)
    df.write.parquet(f"{folder}/_all")
    files = sorted(f for f in os.listdir(f"{folder}/_all") if f.endswith(".parquet"))
    return [f"{folder}/_all/{f}" for f in files]


def test_publish_stream_restart_delivers_each_row_once(spark, sf0001, scratch):
    src = read_table(spark, sf0001, CONTACT_EVENT.file)
    files = split_into_files(spark, src, scratch, 4)
    inbox, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    os.makedirs(inbox)
    plan = publish.plan_for_source(spark, sf0001, CONTACT_EVENT)
    for batch in (files[:2], files[2:]):
        for f in batch:
            shutil.copy(f, inbox)
        stream = snapshot_stream(spark, inbox, src.schema, "*.parquet", max_files_per_trigger=1)
        start_publish_stream(spark, stream, plan, sink, ckpt).awaitTermination()
    # a third start with nothing new adds nothing
    stream = snapshot_stream(spark, inbox, src.schema, "*.parquet")
    start_publish_stream(spark, stream, plan, sink, ckpt).awaitTermination()
    got = sorted(bytes(r.value) for r in spark.read.parquet(sink).collect())
    want = sorted(bytes(r.value) for r in publish.contact_event_publish(spark, sf0001).collect())
    assert got == want


def test_receipt_dedup_stream_restart(spark, sf0001, scratch):
    receipts = read_table(spark, sf0001, "delivery_receipt")
    # shuffle arrival order: later receipts of a message may come first
    files = split_into_files(spark, receipts.orderBy(F.rand(7)), scratch, 5)
    inbox, log, ckpt = f"{scratch}/in", f"{scratch}/log", f"{scratch}/ckpt"
    os.makedirs(inbox)
    for batch in (files[:3], files[3:]):
        for f in batch:
            shutil.copy(f, inbox)
        run_receipt_dedup(spark, inbox, receipts.schema, log, ckpt, "*.parquet", max_files_per_trigger=1)
    got = sorted(tuple(r) for r in read_dedup_log(spark, log).collect())
    want = sorted(tuple(r) for r in delivery_dedup(receipts).drop("deliveries").collect())
    assert got == want


def test_streams_take_new_part_files_of_a_folder_table(spark, sf0001, scratch):
    receipts = read_table(spark, sf0001, "delivery_receipt")
    parts = split_into_files(spark, receipts, scratch, 2)
    table = f"{scratch}/delivery_receipt.parquet"
    os.makedirs(table)
    log, ckpt = f"{scratch}/log", f"{scratch}/ckpt"
    for part in parts:
        shutil.copy(part, table)
        path, pattern = table_files(spark, scratch, "delivery_receipt")
        run_receipt_dedup(spark, path, RECEIPT_SCHEMA, log, ckpt, pattern)
    want = sorted(tuple(r) for r in delivery_dedup(receipts).drop("deliveries").collect())
    assert sorted(tuple(r) for r in read_dedup_log(spark, log).collect()) == want
    assert sorted(tuple(r) for r in receipt_stream_dedup(spark, scratch).collect()) == want
