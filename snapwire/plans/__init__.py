"""Whole jobs taking (spark, folder): publishing, manifest ingest, conversions, staged delivery, reports."""
