"""Date and time text handling.

Text must match a strict pattern. Times are then made by ``try_make_timestamp_ntz``
from the fields cut out, and days by ``try_cast``, so the result never depends on the
session time zone and an impossible time (February 30th, hour 24) gives null instead
of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export form: month/day/year hour:minute, 1-2 digit month, day and hour.
EXPORT_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
# Event form written on the topic: yyyy/MM/dd HH:mm, zero padded.
EVENT_PATTERN = r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2})\z"
# Request dates: yyyy-MM-dd or yyyy/MM/dd.
REQUEST_PATTERNS = (r"^(\d{4})-(\d{2})-(\d{2})\z", r"^(\d{4})/(\d{2})/(\d{2})\z")

EVENT_FORMAT = "yyyy/MM/dd HH:mm"
DAY_FORMAT = "yyyy/MM/dd"


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).try_cast("int")


def _timestamp(c: Column, pattern: str, order: tuple[int, int, int, int, int]) -> Column:
    y, mo, d, h, mi = (_group(c, pattern, i) for i in order)
    return F.when(
        c.rlike(pattern), F.try_make_timestamp_ntz(y, mo, d, h, mi, F.lit(0))
    )


def export_timestamp(c: Column) -> Column:
    """Parse ``M/d/yyyy H:mm`` export text; null when not a real time."""
    return _timestamp(c, EXPORT_PATTERN, (3, 1, 2, 4, 5))


def event_timestamp(c: Column) -> Column:
    """Parse ``yyyy/MM/dd HH:mm`` event text; null when not a real time."""
    return _timestamp(c, EVENT_PATTERN, (1, 2, 3, 4, 5))


def event_text(ts: Column) -> Column:
    """Zero-padded ``yyyy/MM/dd HH:mm`` text of a timestamp."""
    return F.date_format(ts, EVENT_FORMAT)


def day_number(ts: Column) -> Column:
    """Whole days from 1970-01-01 to the calendar date of ``ts`` (bigint)."""
    return F.unix_date(F.to_date(ts)).cast("bigint")


def request_date(c: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy/MM/dd``; null unless a real day."""
    return F.coalesce(*[_day(c, p) for p in REQUEST_PATTERNS])


def _day(c: Column, pattern: str) -> Column:
    return F.when(c.rlike(pattern), F.translate(c, "/", "-").try_cast("date"))


def day_key_date(ds: Column) -> Column:
    """The ``yyyy/MM/dd`` day key of the aggregate table as a date."""
    return _day(ds, r"^(\d{4})/(\d{2})/(\d{2})\z")
