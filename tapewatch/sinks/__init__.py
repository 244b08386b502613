"""Output sinks: Parquet tables with idempotent writes, search indexes and scratch storage."""
