"""Readers of the raw inputs: declared-schema Parquet tables and raw export files."""
from .tables import MissingColumnError, RawTables, flatten_catalog_feeds, read_declared, table_path

__all__ = ["MissingColumnError", "RawTables", "flatten_catalog_feeds", "read_declared", "table_path"]
