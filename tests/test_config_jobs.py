"""Contract, manifest and registry jobs on the stored configuration tables."""

from snapwire.plans import reports


def test_manifest_validate(spark, sf001):
    got = {r.manifest_name: (r.table_count, r.error) for r in reports.manifest_validate(spark, sf001).collect()}
    assert got == {
        "nightly_full": (3, None), "events_only": (1, None), "case_mismatch": (1, None),
        "not_an_array": (0, "no_tables"), "name_collision": (2, "name_collision"),
        "missing_contract": (2, "missing_contract"), "repeated_entry": (2, "name_collision"),
        "empty_tables": (0, "no_tables"), "truncated": (None, "unparsable")}


def test_manifest_expand_resolves_case_insensitive_contracts(spark, sf001):
    rows = reports.manifest_expand(spark, sf001).filter("manifest_id = 3").collect()
    assert [(r.database_name, r.contract_name, r.topic, r.secret_name) for r in rows] == [
        ("outreach_reporting", "raw_Outreach_Reporting_rpt_ContactEvent",
         "mbr-outreach_outreach_reporting_rpt_ContactEvent", "outreach-src")]
    assert reports.manifest_expand(spark, sf001).filter("manifest_id = 1").count() == 3


def test_contract_source_drift(spark, sf001):
    bad = {(r.table_name, r.position, r.status)
           for r in reports.contract_source_drift(spark, sf001).filter("status != 'ok'").collect()}
    assert bad == {("CallAttempt", 8, "type_change"), ("CallAttempt", 10, "type_change"),
                   ("CallAttempt", 13, "type_change"), ("CallAttempt", 17, "extra_column"),
                   ("MemberProfile", 9, "type_change")}
    assert reports.contract_source_drift(spark, sf001).count() == 159 + 13 + 17


def test_contract_compatibility(spark, sf001):
    rows = [tuple(r) for r in reports.contract_compatibility(spark, sf001).collect()]
    assert rows == [("raw_Outreach_Reporting_dbo_MemberProfile", 1, 2, False, ["preferred_language"])]


def test_contract_validate(spark, sf001):
    rows = {(r.contract_name, r.position): (r.spark_type, r.nullable, r.error)
            for r in reports.contract_validate(spark, sf001).collect()}
    assert rows[("raw_Sandbox_dbo_Broken", None)] == (None, None, "unparsable")
    assert rows[("raw_Sandbox_dbo_NullSecond", 1)] == ("bigint", True, None)
    assert rows[("raw_Sandbox_dbo_LogicalMix", 2)] == ("timestamp_ntz", False, None)
    assert rows[("raw_Sandbox_dbo_LogicalMix", 3)] == (None, False, "unsupported")
    assert rows[("raw_Sandbox_dbo_FloatBytes", 2)] == ("binary", True, None)
    assert rows[("raw_Sandbox_dbo_WideUnion", 1)] == (None, False, "unsupported")
    assert sum(1 for k in rows if k[0] == "raw_Outreach_Reporting_rpt_ContactEvent") == 159


def test_contract_register_keeps_available_versions(spark, sf001, scratch):
    rows = {r.schema_name: r for r in reports.contract_register(spark, sf001, root=scratch).collect()}
    member = rows["raw_Outreach_Reporting_dbo_MemberProfile_schema"]
    assert (member.version_no, member.version_uuid, member.registered) == (
        2, "6eef0129-ea8b-16ef-9624-8fa77a79a794", False)
    fresh = rows["raw_Sandbox_dbo_FloatBytes_schema"]
    assert fresh.registered and fresh.version_no == 1 and len(fresh.version_uuid) == 36
    assert "raw_Sandbox_dbo_Broken_schema" not in rows
    logged = spark.read.parquet(f"{scratch}/schema_version").collect()
    assert {r.schema_name for r in logged} == {k for k, r in rows.items() if r.registered}
