"""Writers for report tables."""

from shapetally.sinks.writers import (
    LoadResult,
    append_load,
    enforce_schema,
    guarded_load,
    insert_json_rows,
    overwrite_load,
    read_table,
    replace_days,
    reset_table,
    schema_load,
)

__all__ = [
    "LoadResult",
    "append_load",
    "enforce_schema",
    "guarded_load",
    "insert_json_rows",
    "overwrite_load",
    "read_table",
    "replace_days",
    "reset_table",
    "schema_load",
]
