"""Scalar column functions.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reporting day runs from 03:30 UTC to 03:30 UTC the next day.
DAY_OFFSET_MINUTES = 210

# A calendar date as people type it: four-digit year, one- or two-digit month
# and day, joined by hyphens.  There is no year 0.
DAY_TEXT_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reporting_date(ts: Column | str, offset_minutes: int = DAY_OFFSET_MINUTES) -> Column:
    """The reporting day of a UTC wall-clock timestamp: ``date(ts - offset)``."""
    shifted = _col(ts) - F.make_dt_interval(mins=F.lit(offset_minutes))
    return shifted.cast("date")


def timestamp_ntz_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal that Catalyst folds and pushes to scans."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    """A date literal, also for years before 1000."""
    return F.lit(value.isoformat()).cast("date")


def day_bounds(
    day: dt.date, days: int = 1, offset_minutes: int = DAY_OFFSET_MINUTES
) -> tuple[Column, Column]:
    """Start (included) and end (excluded) instants of ``days`` reporting days.

    The offset is added to the bounds rather than subtracted from the column,
    so the comparison stays a plain range on the stored column and reaches the
    Parquet reader as a pushed filter.  Spark adds them up, so the bounds of
    the last calendar day are valid too.
    """
    midnight = timestamp_ntz_literal(dt.datetime.combine(day, dt.time()))
    start = midnight + F.make_dt_interval(mins=F.lit(offset_minutes))
    return start, start + F.make_dt_interval(days=F.lit(days))


def next_day(day: dt.date) -> dt.date | None:
    """The day after; ``None``, an open end, after the last calendar day."""
    return None if day == dt.date.max else day + dt.timedelta(days=1)


def utc_wall_clock(instant: Column | str) -> Column:
    """A zoned timestamp as its UTC wall-clock time, whatever the session's zone."""
    seconds = F.unix_micros(_col(instant)).cast("decimal(18,0)") / F.lit(1_000_000)
    epoch = timestamp_ntz_literal(dt.datetime(1970, 1, 1))
    return epoch + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def wall_clock_in_utc(time: Column | str, zone: str) -> Column:
    """A zone-free wall-clock time of ``zone`` as UTC wall-clock time."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(time))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` of zone-free times in microseconds; NULL when either is NULL.

    The parts of the difference are summed, because ``timestamp_diff`` reads
    zone-free times in the session's zone and so skips or repeats an hour.
    """
    gap = _col(later) - _col(earlier)
    hours = F.extract(F.lit("DAY"), gap).cast("long") * 24 + F.extract(F.lit("HOUR"), gap)
    minutes = hours * 60 + F.extract(F.lit("MINUTE"), gap)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("long")


def parse_day(text: Column | str, trim: bool = False) -> Column:
    """Parse ``yyyy-M-d`` date text; NULL for any other text or impossible date."""
    raw = _col(text)
    if trim:
        raw = F.trim(raw)
    return F.when(
        raw.rlike(DAY_TEXT_PATTERN), F.try_to_date(raw, "yyyy-M-d")
    )


def format_day(day: Column | str) -> Column:
    """A date as zero-padded ``yyyy-MM-dd`` text."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def zero_to_null(value: Column | str) -> Column:
    """Zero and missing look alike in the reports: 0 becomes NULL."""
    return F.nullif(_col(value), F.lit(0))


def count_distinct_if(value: Column | str, condition: Column) -> Column:
    """Distinct values on rows meeting a condition, with 0 as NULL (aggregate)."""
    return zero_to_null(F.count_distinct(F.when(condition, _col(value))))


def fixed_point(value: Column | str, scale: int = 6) -> Column:
    """A measure as a whole number of ``10**-scale`` units, NULL as 0.

    Summing these integers and dividing by ``10**scale`` afterwards gives the
    reports' fixed-point total for fractional measures.
    """
    return F.floor(F.coalesce(_col(value), F.lit(0)) * F.lit(10**scale)).cast("long")


def composite_key(*cols: Column | str, sep: str = "") -> Column:
    """Concatenate values as text, skipping NULL parts."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def key_fingerprint(key: Column | str) -> tuple[Column, Column]:
    """MD5 of the key text as two signed 64-bit halves (high, low)."""
    digest = F.md5(_col(key))
    high = F.conv(F.substring(digest, 1, 16), 16, -10).cast("long")
    low = F.conv(F.substring(digest, 17, 16), 16, -10).cast("long")
    return high, low
