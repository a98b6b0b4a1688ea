"""Ingest manifests: JSON with ``//`` and ``/* */`` comments, listing the tables to publish.

A manifest names databases under ``DataSource.MSSQL`` (an array; anything else wires
no table), each with a ``TableList`` of ``{SchemaName, TableName}`` entries, plus the
topic prefix (``KafkaTopic.TopicPrefix``), the secret name (``DataSource.SecretName``)
and the schema registry (``SchemaRegistry.REGISTRY_NAME`` / ``AWS_REGION``).  Only
names are read here; secret values never pass through this module.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field


class ManifestError(ValueError):
    """A manifest body cannot be parsed."""


def strip_comments(text: str) -> str:
    """Remove ``//`` line comments and ``/* */`` block comments outside JSON strings."""
    out = []
    i, n = 0, len(text)
    in_str = False
    while i < n:
        ch = text[i]
        if in_str:
            out.append(ch)
            if ch == "\\" and i + 1 < n:
                out.append(text[i + 1])
                i += 2
                continue
            if ch == '"':
                in_str = False
            i += 1
        elif ch == '"':
            in_str = True
            out.append(ch)
            i += 1
        elif text.startswith("//", i):
            j = text.find("\n", i)
            i = n if j < 0 else j
        elif text.startswith("/*", i):
            j = text.find("*/", i + 2)
            if j < 0:
                raise ManifestError("unterminated block comment")
            out.append(" ")
            i = j + 2
        else:
            out.append(ch)
            i += 1
    return "".join(out)


@dataclass
class Manifest:
    """The parts of a manifest the ingest reads."""

    entries: list[tuple[str, str, str]] = field(default_factory=list)  # (database, schema, table)
    topic_prefix: str | None = None
    secret_name: str | None = None
    registry_name: str | None = None
    registry_region: str | None = None


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def parse_manifest(text: str) -> Manifest:
    """Parse a manifest body; raises :class:`ManifestError` when it is not valid JSON."""
    try:
        doc = json.loads(strip_comments(text))
    except ManifestError:
        raise
    except (TypeError, ValueError) as exc:
        raise ManifestError(f"manifest is not valid JSON: {exc.__class__.__name__}") from None
    if not isinstance(doc, dict):
        raise ManifestError("manifest is not a JSON object")
    m = Manifest(topic_prefix=_str(_get(doc, "KafkaTopic", "TopicPrefix")),
                 secret_name=_str(_get(doc, "DataSource", "SecretName")),
                 registry_name=_str(_get(doc, "SchemaRegistry", "REGISTRY_NAME")),
                 registry_region=_str(_get(doc, "SchemaRegistry", "AWS_REGION")))
    databases = _get(doc, "DataSource", "MSSQL")
    if isinstance(databases, list):
        for db in databases:
            if not isinstance(db, dict):
                continue
            tables = db.get("TableList")
            if not isinstance(tables, list):
                continue
            for t in tables:
                if isinstance(t, dict):
                    m.entries.append((_str(db.get("DatabaseName")), _str(t.get("SchemaName")),
                                      _str(t.get("TableName"))))
    return m


def _str(v) -> str | None:
    return None if v is None else str(v)
