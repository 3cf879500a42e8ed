"""Readers for the catalog and retention tables, with schema checks."""

from chainward.sources.tables import (
    SchemaMismatch,
    check_schema,
    distinct_copies,
    read_table,
    table_path,
)

__all__ = ["SchemaMismatch", "check_schema", "distinct_copies", "read_table", "table_path"]
