"""Column expressions shared by the reports."""

from shapetally.functions.scalar import (
    DAY_OFFSET_MINUTES,
    composite_key,
    count_distinct_if,
    day_bounds,
    fixed_point,
    format_day,
    key_fingerprint,
    parse_day,
    reporting_date,
    timestamp_ntz_literal,
    zero_to_null,
)

__all__ = [
    "DAY_OFFSET_MINUTES",
    "composite_key",
    "count_distinct_if",
    "day_bounds",
    "fixed_point",
    "format_day",
    "key_fingerprint",
    "parse_day",
    "reporting_date",
    "timestamp_ntz_literal",
    "zero_to_null",
]
