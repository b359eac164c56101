"""Readers and writers: raw Parquet feeds, the client log, sinks and JDBC."""

from wareflow.sources.tables import ALL_TABLES, RawTables, table_path

__all__ = ["ALL_TABLES", "RawTables", "table_path"]
