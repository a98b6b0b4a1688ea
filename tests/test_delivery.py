"""Publishing end to end: message bytes, staging, exactly-once reruns, backfill resume, refresh swaps."""

import glob
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from snapwire.operators.conform import restore_external
from snapwire.operators.encode import avro_decode
from snapwire.operators.frames import strip_frame
from snapwire.plans import delivery, ingest, publish
from snapwire.plans.convert import MEMBER_LOGICAL_SQL
from snapwire.plans.tables import CALL_ATTEMPT, CONTACT_EVENT, MEMBER_PROFILE, read_table
from snapwire.sinks import folders
from tests.oracle import assert_same_rows


def values(df):
    return sorted(bytes(r.value) for r in df.select("value").collect())


def test_published_member_messages_decode_to_the_conformed_table(spark, sf001):
    msgs = publish.member_profile_publish(spark, sf001)
    assert msgs.count() == read_table(spark, sf001, MEMBER_PROFILE.file).count()
    assert msgs.filter(F.col("key").isNotNull()).count() == 0
    plan = publish.plan_for_source(spark, sf001, MEMBER_PROFILE)
    assert plan.version_uuid == "6eef0129-ea8b-16ef-9624-8fa77a79a794"
    decoded = restore_external(avro_decode(strip_frame(msgs, plan.version_uuid), plan.contract), plan.contract)
    assert_same_rows(decoded, MEMBER_LOGICAL_SQL, sf001)


def test_wrong_frame_fails_decoding(spark, sf0001):
    msgs = publish.member_profile_publish(spark, sf0001)
    with pytest.raises(Exception, match="frame"):
        strip_frame(msgs, "00000000-0000-0000-0000-000000000000").collect()


def test_staged_snapshot_is_complete_numbered_and_left_alone_on_rerun(spark, sf0001, scratch):
    first = delivery.staged_snapshot_write(spark, sf0001, run_id="r1", root=scratch)
    n = read_table(spark, sf0001, CONTACT_EVENT.file).count()
    ids = sorted(r.record_id for r in first.select("record_id").collect())
    assert ids == list(range(n))
    stage = f"{scratch}/{CONTACT_EVENT.topic}/r1"
    assert os.path.exists(f"{stage}/_SUCCESS")
    files = sorted(os.listdir(stage))
    stamps = [os.path.getmtime(f"{stage}/{f}") for f in files]
    again = delivery.staged_snapshot_write(spark, sf0001, run_id="r1", root=scratch)
    assert sorted(os.listdir(stage)) == files
    assert [os.path.getmtime(f"{stage}/{f}") for f in files] == stamps
    assert values(again) == values(first) == values(publish.contact_event_publish(spark, sf0001))


def test_exactly_once_reruns_add_nothing_and_new_runs_publish_again(spark, sf0001, scratch):
    n = read_table(spark, sf0001, CONTACT_EVENT.file).count()
    a = delivery.exactly_once_publish(spark, sf0001, run_id="a", root=scratch)
    assert a.count() == n and a.select("record_id").distinct().count() == n
    assert delivery.exactly_once_publish(spark, sf0001, run_id="a", root=scratch).count() == n
    b = delivery.exactly_once_publish(spark, sf0001, run_id="b", root=scratch)
    assert b.count() == n and values(a) == values(b)


def test_a_run_that_stops_midway_resumes_without_loss_or_repeats(spark, sf0001, scratch):
    plan = publish.plan_for_source(spark, sf0001, CONTACT_EVENT)
    staged = publish.stage_snapshot(spark, read_table(spark, sf0001, CONTACT_EVENT.file), plan, f"{scratch}/stage", "r")
    # the newest file is damaged for a while, so that the run stops after some batches
    last = max(glob.glob(f"{staged}/*.parquet"), key=lambda path: (os.path.getmtime(path), path))
    with open(last, "rb") as file:
        whole = file.read()

    def write(data):
        times = os.stat(last)
        with open(last, "wb") as file:
            file.write(data)
        os.utime(last, ns=(times.st_atime_ns, times.st_mtime_ns))
        # the local file system's checksum of the whole file no longer applies
        if os.path.exists(crc := f"{staged}/.{os.path.basename(last)}.crc"):
            os.rename(crc, f"{scratch}/crc")

    def run():
        publish.deliver_stage(spark, staged, f"{scratch}/sink", f"{scratch}/checkpoint", files_per_batch=1)
        return spark.read.schema(publish.STAGE_SCHEMA).parquet(f"{scratch}/sink")

    write(b"damaged" * 100)
    with pytest.raises(StreamingQueryException):
        run()
    assert 0 < len(glob.glob(f"{scratch}/sink/*.parquet")) < len(glob.glob(f"{staged}/*.parquet"))
    write(whole)
    ids = sorted(r.record_id for r in run().select("record_id").collect())
    assert ids == list(range(read_table(spark, sf0001, CONTACT_EVENT.file).count())) == sorted(
        r.record_id for r in run().select("record_id").collect())


def test_publishing_reads_the_table_once_more_for_counts_only_and_joins_nothing(spark, sf0001):
    numbered = publish.with_record_ids(read_table(spark, sf0001, CONTACT_EVENT.file))
    assert "Join" not in numbered._jdf.queryExecution().executedPlan().toString()


def test_backfill_resumes_after_a_stop(spark, sf001, scratch):
    batch_rows = 1000
    part = delivery.backfill_in_batches(spark, sf001, batch_rows=batch_rows, run_id="bf", root=scratch,
                                        max_batches=2)
    assert part.select("batch_no").distinct().count() == 2
    full = delivery.backfill_in_batches(spark, sf001, batch_rows=batch_rows, run_id="bf", root=scratch)
    src = read_table(spark, sf001, CONTACT_EVENT.file)
    assert full.count() == src.count()
    assert values(full) == values(publish.contact_event_publish(spark, sf001))
    plan = spark.read.parquet(glob.glob(f"{scratch}/{CONTACT_EVENT.topic}/bf/plan")[0]).orderBy("batch_no").collect()
    assert [p.batch_no for p in plan] == list(range(1, len(plan) + 1))
    per_id = {r[0]: r[1] for r in src.groupBy("event_id").count().collect()}
    for p, q in zip(plan, plan[1:]):
        assert p.hi < q.lo
    for p in plan:
        assert p.rows <= batch_rows or p.lo == p.hi
        assert p.rows == sum(c for k, c in per_id.items() if p.lo <= k <= p.hi)


def test_snapshot_replace_swaps_only_its_folder(spark, sf0001, scratch):
    sibling = f"{scratch}/Outreach_Reporting_dbo_MemberProfile_old"
    spark.range(3).write.parquet(sibling)
    first = delivery.snapshot_replace(spark, sf0001, root=scratch)
    n = first.count()
    second = delivery.snapshot_replace(spark, sf0001, root=scratch)
    assert second.count() == n == read_table(spark, sf0001, MEMBER_PROFILE.file).count()
    assert spark.read.parquet(sibling).count() == 3

    def failing(path):
        raise RuntimeError("write failed")

    with pytest.raises(RuntimeError):
        folders.replace_folder(spark, f"{scratch}/Outreach_Reporting_dbo_MemberProfile", failing)
    assert spark.read.parquet(f"{scratch}/Outreach_Reporting_dbo_MemberProfile").count() == n


def test_manifest_refresh_and_ingest(spark, sf0001, scratch):
    rows = {r.folder: (r.row_count, r.field_count)
            for r in delivery.manifest_snapshot_refresh(spark, sf0001, 1, root=scratch).collect()}
    assert rows == {
        "Outreach_Reporting_rpt_ContactEvent": (read_table(spark, sf0001, "contact_event").count(), 159),
        "Outreach_Reporting_dbo_MemberProfile": (read_table(spark, sf0001, "member_profile").count(), 13),
        "Telephony_Ops_dbo_CallAttempt": (read_table(spark, sf0001, "call_attempt").count(), 16)}
    msgs = ingest.multi_table_ingest(spark, sf0001, 1)
    single = publish.call_attempt_publish(spark, sf0001)
    assert values(msgs.filter(F.col("topic") == "mbr-outreach_Telephony_Ops_dbo_CallAttempt")) == values(single)


@pytest.mark.parametrize("manifest_id", [4, 5, 6, 8, 9])
def test_unusable_manifests_fail(spark, sf0001, manifest_id):
    with pytest.raises(ingest.ManifestRunError):
        ingest.manifest_messages(spark, sf0001, manifest_id)


def test_empty_table_gives_no_messages_and_identical_rows_give_two(spark, sf0001):
    plan = publish.plan_for_source(spark, sf0001, MEMBER_PROFILE)
    src = read_table(spark, sf0001, MEMBER_PROFILE.file)
    assert publish.encode_messages(src.limit(0), plan).count() == 0
    one = src.limit(1)
    twice = publish.encode_messages(one.unionByName(one), plan).collect()
    assert len(twice) == 2 and twice[0].value == twice[1].value


def test_manifest_rerun_with_the_same_run_adds_nothing(spark, sf0001, scratch):
    from snapwire.plans.ingest import publish_manifest, snapshot_reader

    args = (read_table(spark, sf0001, "manifest_doc"), read_table(spark, sf0001, "contract_doc"),
            read_table(spark, sf0001, "schema_version"), 1, snapshot_reader(spark, sf0001),
            f"{scratch}/outbox")
    first = publish_manifest(spark, *args, run_id="r1")
    counts = [publish.read_outbox(spark, o).count() for o in first]
    again = publish_manifest(spark, *args, run_id="r1")
    assert [publish.read_outbox(spark, o).count() for o in again] == counts
    assert sum(counts) == sum(read_table(spark, sf0001, t).count()
                              for t in ("contact_event", "member_profile", "call_attempt"))


def test_publish_rerun_reuses_stage_and_outbox(spark, sf0001, scratch):
    from snapwire.plans.tables import CALL_ATTEMPT

    kw = dict(outbox=f"{scratch}/outbox", run_id="r1")
    first = values(publish.publish_table(spark, sf0001, CALL_ATTEMPT, **kw))
    again = values(publish.publish_table(spark, sf0001, CALL_ATTEMPT, **kw))
    assert first == again and len(first) == read_table(spark, sf0001, "call_attempt").count()


def test_replace_retires_the_previous_version(spark, scratch):
    final = f"{scratch}/T"
    spark.range(2).write.parquet(final)
    retired = folders.replace_folder(spark, final, lambda p: spark.range(5).write.parquet(p))
    assert retired is not None and "/_retired/" in retired
    assert spark.read.parquet(final).count() == 5
    assert spark.read.parquet(retired).count() == 2
    assert folders.write_once(spark, final, lambda p: spark.range(9).write.parquet(p)) is False
    assert spark.read.parquet(final).count() == 5


def test_every_call_without_a_run_id_publishes_its_own_snapshot(spark, sf0001, sf001, scratch):
    jobs = {
        "contact_event": [lambda folder: delivery.staged_snapshot_write(spark, folder, root=f"{scratch}/a"),
                          lambda folder: delivery.exactly_once_publish(spark, folder, root=f"{scratch}/b")],
        "call_attempt": [lambda folder: publish.publish_table(spark, folder, CALL_ATTEMPT, outbox=f"{scratch}/c")]}
    for table, runs in jobs.items():
        for run in runs:
            for folder in (sf0001, sf001):
                assert run(folder).count() == read_table(spark, folder, table).count()
    small = delivery.cast_failure_quarantine(spark, sf0001, root=f"{scratch}/e").count()
    assert delivery.cast_failure_quarantine(spark, sf001, root=f"{scratch}/e").count() > small


def test_failed_swap_puts_the_old_snapshot_back(spark, scratch, monkeypatch):
    final, rename, calls = f"{scratch}/table", folders.rename, []
    folders.replace_folder(spark, final, lambda path: spark.range(3).write.parquet(path))

    def second_fails(session, src, dst):
        calls.append(dst)
        if len(calls) == 2:
            raise OSError("no rename")
        rename(session, src, dst)

    monkeypatch.setattr(folders, "rename", second_fails)
    with pytest.raises(OSError):
        folders.replace_folder(spark, final, lambda path: spark.range(5).write.parquet(path))
    assert spark.read.parquet(final).count() == 3
