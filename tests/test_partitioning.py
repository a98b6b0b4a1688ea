"""Row numbering, batch planning and rebalancing: deterministic and skew-safe."""

import pytest
from pyspark.sql import functions as F

from snapwire.operators.route import rebalance
from snapwire.plans.delivery import plan_key_batches
from snapwire.plans.publish import with_record_ids
from snapwire.plans.tables import read_table


def test_record_ids_are_dense_for_files_and_other_inputs(spark, sf0001):
    files = with_record_ids(read_table(spark, sf0001, "contact_event"))
    made = with_record_ids(spark.range(0, 1000, 1, 7).withColumn("x", F.col("id") % 3))
    for df, n in ((files, read_table(spark, sf0001, "contact_event").count()), (made, 1000)):
        ids = sorted(r.record_id for r in df.select("record_id").collect())
        assert ids == list(range(n))
    # same ids on a second evaluation
    a = {(r.id, r.record_id) for r in made.collect()}
    assert a == {(r.id, r.record_id) for r in made.collect()}


@pytest.mark.parametrize("partitions", [1, 5])
def test_batch_plan_depends_on_the_rows_alone(spark, partitions):
    # made-up keys: key 5 alone holds more rows than a batch
    rows = [(k,) for k in range(20) for _ in range(30 if k == 5 else 2)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.createDataFrame(rows, "event_id bigint").repartition(partitions)
        plan = [tuple(r) for r in plan_key_batches(df, "event_id", batch_rows=7).orderBy("batch_no").collect()]
        assert plan == [(1, 0, 2, 6), (2, 3, 3, 2), (3, 4, 4, 2), (4, 5, 5, 30), (5, 6, 6, 2), (6, 7, 9, 6), (7, 10, 10, 2),
                        (8, 11, 13, 6), (9, 14, 16, 6), (10, 17, 17, 2), (11, 18, 19, 4)]
        assert [r.rows for r in plan_key_batches(df, "event_id", batch_rows=1000).collect()] == [len(rows)]
        assert plan_key_batches(df.limit(0), "event_id", batch_rows=7).collect() == []
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_rebalance_is_deterministic(spark, sf0001):
    df = read_table(spark, sf0001, "call_attempt").coalesce(1)
    spread = rebalance(df, 8)
    assert spread.rdd.getNumPartitions() == 8
    assert placements(spread) == placements(spread)


def placements(df):
    return sorted(tuple(r) for r in df.select(F.spark_partition_id().alias("p"), "attempt_id", "started_at")
                  .collect())
