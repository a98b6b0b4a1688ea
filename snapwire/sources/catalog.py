"""Contracts, schema versions and table identities.

Contracts (``contract_doc``: contract_name, version, avsc) and registry versions
(``schema_version``: registry_name, schema_name, version_no, version_uuid, status,
created_at) are small configuration tables.  Planning a table needs exactly one
contract and one version UUID, so the lookups here reduce the table to a single row
with Spark and bring only that row to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapwire.functions.avro_schema import Contract, ContractError, parse_contract


class CatalogError(LookupError):
    """A contract or schema version cannot be resolved."""


@dataclass(frozen=True)
class TableRef:
    """A source table as a manifest spells it."""

    database: str
    schema: str
    table: str

    @property
    def key(self) -> str:
        """``{db}_{schema}_{table}``: the name shared by the contract, topic and folder."""
        return f"{self.database}_{self.schema}_{self.table}"

    @property
    def contract_name(self) -> str:
        return f"raw_{self.key}"

    def topic(self, prefix: str) -> str:
        return f"{prefix}_{self.key}"


def resolve_contract_name(contract_doc: DataFrame, wanted: str) -> str:
    """The stored contract name equal to ``wanted``, else its unique case-insensitive match."""
    names = contract_doc.select("contract_name").distinct()
    row = (names.groupBy()
           .agg(F.max(F.when(F.col("contract_name") == F.lit(wanted), F.col("contract_name"))).alias("exact"),
                F.count(F.when(F.lower("contract_name") == F.lit(wanted.lower()), True)).alias("n_ci"),
                F.max(F.when(F.lower("contract_name") == F.lit(wanted.lower()), F.col("contract_name"))).alias("ci"))
           .first())
    if row["exact"] is not None:
        return row["exact"]
    if row["n_ci"] == 1:
        return row["ci"]
    if row["n_ci"] > 1:
        raise CatalogError(f"contract name {wanted!r} matches several contracts ignoring case")
    raise CatalogError(f"no contract named {wanted!r}")


def latest_contracts(contract_doc: DataFrame) -> DataFrame:
    """The highest version row of every contract name (names compared exactly)."""
    w = Window.partitionBy("contract_name").orderBy(F.col("version").desc())
    return (contract_doc.dropDuplicates(["contract_name", "version"])
            .withColumn("_rank", F.row_number().over(w))
            .filter("_rank = 1").drop("_rank"))


def load_contract(contract_doc: DataFrame, name: str, version: int | None = None) -> Contract:
    """Parse contract ``name`` (exact) at ``version``, or at its highest version.

    Raises :class:`~snapwire.functions.avro_schema.ContractError` when a field cannot be
    carried, before any row of a source table is read.
    """
    rows = contract_doc.filter(F.col("contract_name") == F.lit(name))
    if version is not None:
        rows = rows.filter(F.col("version") == F.lit(version))
    row = rows.orderBy(F.col("version").desc()).select("version", "avsc").first()
    if row is None:
        raise CatalogError(f"no contract named {name!r}" + (f" at version {version}" if version else ""))
    try:
        return parse_contract(row["avsc"])
    except ContractError as exc:
        raise ContractError(f"contract {name!r} version {row['version']}: {exc}") from None


def available_versions(schema_version: DataFrame) -> DataFrame:
    """Per (registry_name, schema_name): the newest AVAILABLE version and its UUID.

    Names compare exactly; repeated rows count once; other statuses never qualify.
    """
    avail = schema_version.filter(F.col("status") == F.lit("AVAILABLE"))
    return (avail.groupBy("registry_name", "schema_name")
            .agg(F.max_by(F.struct("version_no", "version_uuid"), "version_no").alias("v"))
            .select("registry_name", "schema_name",
                    F.col("v.version_no").alias("version_no"), F.col("v.version_uuid").alias("version_uuid")))


def resolve_version_uuid(schema_version: DataFrame, schema_name: str, registry: str | None = None) -> str:
    """UUID text of the newest AVAILABLE version of ``schema_name`` (exact name)."""
    rows = schema_version.filter((F.col("schema_name") == F.lit(schema_name))
                                 & (F.col("status") == F.lit("AVAILABLE")))
    if registry is not None:
        rows = rows.filter(F.col("registry_name") == F.lit(registry))
    row = rows.orderBy(F.col("version_no").desc()).select("version_uuid").first()
    if row is None:
        raise CatalogError(f"no AVAILABLE schema version named {schema_name!r}")
    return row["version_uuid"]


def registry_schema_name(contract_name: str) -> str:
    """Registry schema name of a contract: ``{contract}_schema``."""
    return f"{contract_name}_schema"


def load_contracts(contract_doc: DataFrame, names: list[str]) -> dict[str, Contract]:
    """Parse the highest version of several contracts (exact names) with one lookup."""
    rows = (latest_contracts(contract_doc.filter(F.col("contract_name").isin(list(names))))
            .select("contract_name", "version", "avsc").collect())  # one row per name
    found = {r["contract_name"]: r for r in rows}
    out = {}
    for name in names:
        if name not in found:
            raise CatalogError(f"no contract named {name!r}")
        try:
            out[name] = parse_contract(found[name]["avsc"])
        except ContractError as exc:
            raise ContractError(f"contract {name!r} version {found[name]['version']}: {exc}") from None
    return out


def resolve_version_uuids(schema_version: DataFrame, schema_names: list[str]) -> dict[str, str]:
    """UUID text of the newest AVAILABLE version of each schema name (exact), with one lookup."""
    rows = (schema_version.filter(F.col("schema_name").isin(list(schema_names))
                                  & (F.col("status") == F.lit("AVAILABLE")))
            .groupBy("schema_name").agg(F.max_by("version_uuid", "version_no").alias("version_uuid"))
            .collect())  # one row per schema name
    found = {r["schema_name"]: r["version_uuid"] for r in rows}
    missing = [n for n in schema_names if n not in found]
    if missing:
        raise CatalogError(f"no AVAILABLE schema version named {missing}")
    return found
