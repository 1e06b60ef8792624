"""Readers for the source relations."""

from shapetally.sources.jdbc import jdbc_source, partition_predicates
from shapetally.sources.sql import parameterized_query
from shapetally.sources.tables import (
    SourceTables,
    catalog_sources,
    catalog_table,
    load_sources,
    table_path,
    table_scan,
)

__all__ = [
    "SourceTables",
    "catalog_sources",
    "catalog_table",
    "jdbc_source",
    "load_sources",
    "parameterized_query",
    "partition_predicates",
    "table_path",
    "table_scan",
]
