"""Time buckets and their keys, always in UTC regardless of the session time zone.

Times are stored as epoch seconds. A bucket `[start, end)` is labelled with its end, so a message
sent at 23:59:30 belongs to the next day.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

_DAY_FORMAT = "%Y%m%d"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round `value` down to the nearest multiple of `step`."""
    return as_column(value) - F.pmod(value, F.lit(step))


def bucket_end(timestamp: ColumnOrName, interval: int = MINUTE) -> Column:
    """Return the end of the `interval`-second bucket containing `timestamp`, in epoch seconds."""
    return floor_to(F.unix_seconds(timestamp), interval) + interval


def hour_of_day(seconds: ColumnOrName) -> Column:
    """Extract the hour of day (0 to 23) from epoch seconds."""
    return (F.pmod(seconds, F.lit(DAY)) / HOUR).cast("int")


def day_key(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as `yyyyMMdd`."""
    days = F.floor(as_column(seconds) / DAY).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def hour_key(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as `yyyyMMddHH`."""
    return F.concat(
        day_key(seconds), F.lpad(hour_of_day(seconds).cast("string"), 2, "0")
    )


def format_datetime(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as `yyyy-MM-dd HH:mm:ss`."""
    return (F.expr(_EPOCH) + as_column(seconds) * F.expr("INTERVAL 1 SECOND")).cast(
        "string"
    )


def parse_datetime(text: ColumnOrName) -> Column:
    """Parse a datetime string into epoch seconds. Inverse of `format_datetime`."""
    return (as_column(text).cast("timestamp_ntz") - F.expr(_EPOCH)).cast("long")


def epoch_seconds(moment: str) -> int:
    """Parse an ISO 8601 string into epoch seconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(moment)
    return int(parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).timestamp())


def day_key_from_seconds(seconds: int) -> str:
    """Compute `day_key` for a Python integer, for use in partition filters."""
    return datetime.fromtimestamp(seconds, timezone.utc).strftime(_DAY_FORMAT)


def shift_day(day: str, days: int) -> str:
    """Add `days` calendar days to the day key `day`."""
    return (datetime.strptime(day, _DAY_FORMAT) + timedelta(days=days)).strftime(
        _DAY_FORMAT
    )
