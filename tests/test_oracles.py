"""Every query with reference SQL returns exactly the SQL's rows (sf0.01 and the odd tables)."""

import pytest

from snapwire.plans import convert, delivery, reports
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = {
    "delivery_dedup": (reports.delivery_dedup, reports.DELIVERY_DEDUP_SQL),
    "run_delivery_summary": (reports.run_delivery_summary, reports.RUN_DELIVERY_SUMMARY_SQL),
    "partition_load_report": (reports.partition_load_report, reports.PARTITION_LOAD_REPORT_SQL),
    "delivery_reconcile": (reports.delivery_reconcile, reports.DELIVERY_RECONCILE_SQL),
    "publish_restart": (reports.publish_restart, reports.PUBLISH_RESTART_SQL),
    "duplicate_row_report": (reports.duplicate_row_report, reports.DUPLICATE_ROW_REPORT_SQL),
    "repeated_key_report": (reports.repeated_key_report, reports.REPEATED_KEY_REPORT_SQL),
    "hot_key_report": (reports.hot_key_report, reports.HOT_KEY_REPORT_SQL),
    "late_arrival_report": (reports.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL),
    "source_snapshot_stats": (reports.source_snapshot_stats, reports.SOURCE_SNAPSHOT_STATS_SQL),
    "schema_version_resolve": (reports.schema_version_resolve, reports.SCHEMA_VERSION_RESOLVE_SQL),
    "source_schema_discover": (reports.source_schema_discover, reports.SOURCE_SCHEMA_DISCOVER_SQL),
    "offset_gap_report": (reports.offset_gap_report, reports.OFFSET_GAP_REPORT_SQL),
    "run_progress_hourly": (reports.run_progress_hourly, reports.RUN_PROGRESS_HOURLY_SQL),
    "date_to_epoch_day": (convert.date_to_epoch_day, convert.DATE_TO_EPOCH_DAY_SQL),
    "timestamp_to_epoch_millis": (convert.timestamp_to_epoch_millis, convert.TIMESTAMP_TO_EPOCH_MILLIS_SQL),
    "smallint_to_int": (convert.smallint_to_int, convert.SMALLINT_TO_INT_SQL),
    "decimal_to_double": (convert.decimal_to_double, convert.DECIMAL_TO_DOUBLE_SQL),
    "wire_form_convert": (convert.wire_form_convert, convert.WIRE_FORM_CONVERT_SQL),
    "enforce_nullability": (convert.enforce_nullability_job, convert.MEMBER_LOGICAL_SQL),
    "conform_by_name": (convert.conform_by_name_job, convert.CONFORM_BY_NAME_SQL),
    "contract_cast": (convert.contract_cast_job, convert.CALL_ATTEMPT_LOGICAL_SQL),
    "snapshot_replace": (delivery.snapshot_replace, convert.MEMBER_LOGICAL_SQL),
    "rebalance": (convert.rebalance_job, convert.REBALANCE_SQL),
    "cast_failure_quarantine": (delivery.cast_failure_quarantine, delivery.CAST_FAILURE_QUARANTINE_SQL),
    "required_field_quarantine": (delivery.required_field_quarantine, delivery.REQUIRED_FIELD_QUARANTINE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sql, sf001)


ODD_SAFE = ["delivery_dedup", "run_delivery_summary", "partition_load_report", "delivery_reconcile",
            "publish_restart", "duplicate_row_report", "repeated_key_report", "hot_key_report",
            "late_arrival_report", "source_snapshot_stats", "schema_version_resolve", "date_to_epoch_day",
            "timestamp_to_epoch_millis", "smallint_to_int", "decimal_to_double", "cast_failure_quarantine",
            "required_field_quarantine", "offset_gap_report", "run_progress_hourly"]


@pytest.mark.parametrize("name", ODD_SAFE)
def test_matches_reference_sql_on_odd_tables(spark, name):
    folder = data_root().rstrip("/") + "/odd"
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), sql, folder)


def test_wide_table_conformed_by_position(spark, sf001):
    df = spark.read.parquet(f"{sf001}/contact_event.parquet")
    exprs = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if t == "timestamp_ntz":
            exprs.append(f"date_trunc('millisecond', {f.name}) AS {f.name}")
        elif t == "smallint":
            exprs.append(f"CAST({f.name} AS INTEGER) AS {f.name}")
        elif t.startswith("decimal"):
            exprs.append(f"CAST({f.name} AS DOUBLE) AS {f.name}")
        else:
            exprs.append(f.name)
    sql = "SELECT " + ", ".join(exprs) + " FROM contact_event"
    assert_same_rows(convert.conform_by_position_job(spark, sf001), sql, sf001)


def _null_profile_sql(df, required):
    parts = [f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) - count({c}) AS null_count, "
             f"(count(*) - count({c})) / count(*) AS null_fraction, {str(required[i]).lower()} AS required "
             f"FROM contact_event" for i, c in enumerate(df.columns)]
    return " UNION ALL ".join(parts)


def test_column_null_profile(spark, sf001):
    from snapwire.plans.tables import read_table
    from snapwire.sources.catalog import load_contract

    df = read_table(spark, sf001, "contact_event")
    contract = load_contract(read_table(spark, sf001, "contract_doc"), "raw_Outreach_Reporting_rpt_ContactEvent")
    sql = _null_profile_sql(df, [not f.nullable for f in contract.fields])
    assert_same_rows(reports.column_null_profile(spark, sf001), sql, sf001)


def test_long_string_report(spark, sf001):
    from snapwire.plans.tables import read_table

    parts = []
    for table in ("contact_event", "member_profile", "call_attempt"):
        df = read_table(spark, sf001, table)
        for f in df.schema.fields:
            if f.dataType.simpleString() == "string":
                parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                             f"count(*) FILTER (WHERE length({f.name}) > 250) AS long_values, "
                             f"CAST(max(length({f.name})) AS INTEGER) AS max_length FROM {table}")
    sql = "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE long_values > 0"
    assert_same_rows(reports.long_string_report(spark, sf001), sql, sf001)
