"""Column functions between logical and wire form, and per-document helpers for Avro contracts and ingest manifests."""
