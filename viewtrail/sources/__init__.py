"""Readers and writers for input tables, CSV, JDBC, record files, bundles and keyed tables with upsert support."""
