"""Readers: contracts and schema versions (catalog) and relational tables over JDBC."""
