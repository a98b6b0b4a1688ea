"""Manifest parsing, producer settings, registry naming and secret handling."""

import pytest

from snapwire.functions.manifest import ManifestError, parse_manifest, strip_comments
from snapwire.sources.catalog import TableRef, registry_schema_name

BODY = """// nightly
{ "DataSource": { "SecretName": "src", /* the databases */
    "MSSQL": [ {"DatabaseName": "Db", "TableList": [{"SchemaName": "dbo", "TableName": "T"}]},
               {"DatabaseName": "Other", "TableList": []} ] },
  "KafkaTopic": {"TopicPrefix": "pre"},
  "SchemaRegistry": {"AWS_REGION": "us-east-1", "REGISTRY_NAME": "my-registry"},
  "Note": "a // not a comment /* nor this */" }
"""


def test_manifest_with_comments():
    m = parse_manifest(BODY)
    assert m.entries == [("Db", "dbo", "T")]
    assert (m.topic_prefix, m.secret_name, m.registry_name, m.registry_region) == (
        "pre", "src", "my-registry", "us-east-1")
    assert "a // not a comment /* nor this */" in strip_comments(BODY)


def test_manifest_not_an_array_wires_nothing():
    m = parse_manifest('{"DataSource": {"MSSQL": {"DatabaseName": "Db", "TableList": [{"SchemaName": "s", '
                       '"TableName": "t"}]}}}')
    assert m.entries == []


def test_truncated_manifest():
    with pytest.raises(ManifestError):
        parse_manifest('{"DataSource": {"MSSQL": [')


def test_registry_and_topic_naming():
    ref = TableRef("Outreach_Reporting", "dbo", "MemberProfile")
    assert ref.contract_name == "raw_Outreach_Reporting_dbo_MemberProfile"
    assert registry_schema_name("myTable") == "myTable_schema"
    assert ref.topic("mbr-outreach") == "mbr-outreach_Outreach_Reporting_dbo_MemberProfile"
