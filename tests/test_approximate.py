"""Approximate reports stay within their stated error of brute-force answers."""

import bisect

from snapwire.plans import ingest, reports
from tests.oracle import duck_rows


def test_approx_distinct_keys_within_two_percent(spark, sf001):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck_rows(
        "SELECT run_id, topic, count(*), count(DISTINCT record_key) FROM delivery_receipt GROUP BY 1, 2", sf001)}
    got = {(r.run_id, r.topic): (r.receipts, r.approx_keys) for r in reports.approx_distinct_keys(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (receipts, approx) in got.items():
        assert receipts == exact[k][0]
        assert abs(approx - exact[k][1]) <= 0.02 * exact[k][1]


def _rank_ok(sorted_values, value, q):
    """True when ``value`` sits at a rank within 1% of the count from the exact rank of quantile ``q``."""
    n = len(sorted_values)
    lo, hi = bisect.bisect_left(sorted_values, value), bisect.bisect_right(sorted_values, value)
    exact = q * n
    return lo - 0.01 * n <= exact <= hi + 0.01 * n


def test_latency_quantiles_within_one_percent_of_rank(spark, sf001):
    rows = duck_rows("""
        WITH first AS (SELECT run_id, record_key, min(delivered_at) AS t FROM delivery_receipt
                       WHERE topic = 'mbr-outreach_Outreach_Reporting_rpt_ContactEvent'
                       GROUP BY run_id, record_key, copy_no),
             created AS (SELECT event_id, min(created_date) AS c FROM contact_event GROUP BY event_id)
        SELECT run_id, (epoch_us(t) - epoch_us(c)) / 1e6 FROM first JOIN created ON created.event_id = first.record_key
    """, sf001)
    by_run = {}
    for run, lat in rows:
        by_run.setdefault(run, []).append(lat)
    got = {r.run_id: r for r in reports.delivery_latency_quantiles(spark, sf001).collect()}
    assert got.keys() == by_run.keys()
    for run, values in by_run.items():
        values.sort()
        r = got[run]
        assert r.messages == len(values)
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            assert _rank_ok(values, v, q), (run, q, v)


def test_payload_size_quantiles_within_one_percent_of_rank(spark, sf001):
    sizes = {}
    for r in ingest.manifest_messages(spark, sf001, 1).selectExpr("topic", "length(value) AS n").collect():
        sizes.setdefault(r.topic, []).append(r.n)
    got = {r.topic: r for r in ingest.payload_size_quantiles(spark, sf001).collect()}
    assert got.keys() == sizes.keys()
    for topic, values in sizes.items():
        values.sort()
        r = got[topic]
        assert (r.messages, r.max_bytes) == (len(values), values[-1])
        assert _rank_ok(values, r.p50_bytes, 0.5) and _rank_ok(values, r.p95_bytes, 0.95)
    volume = {r.topic: (r.messages, r.value_bytes) for r in ingest.topic_volume_summary(spark, sf001).collect()}
    assert volume == {t: (len(v), sum(v)) for t, v in sizes.items()}
