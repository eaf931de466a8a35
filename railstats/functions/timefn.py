"""Time expressions that do not depend on the session time zone.

Spark's ``TimestampType`` is an instant. Anything that turns an instant into a
calendar value (a date, an hour of day) goes through :func:`local_wall_clock`,
which converts explicitly from UTC to the configured zone, so results are the
same whatever ``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with an explicit offset (``Z`` or ``+hh:mm``); seconds and fraction optional.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with an offset to an instant; anything else (including NULL) gives NULL."""
    return F.when(text.rlike(ISO_WITH_OFFSET), text.try_cast("timestamp"))


def utc_wall_clock(ts: Column) -> Column:
    """The instant as a zone-free UTC wall-clock timestamp (``timestamp_ntz``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def local_wall_clock(ts: Column, tz: str) -> Column:
    """The instant as a zone-free wall-clock timestamp in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def operating_day(ts: Column, tz: str) -> Column:
    """Calendar date of an instant in ``tz`` (the operating day of an advertised time)."""
    return F.to_date(local_wall_clock(ts, tz))


def epoch_minute(ts: Column) -> Column:
    """Whole minutes since the epoch, rounded down."""
    return F.floor(F.unix_seconds(ts) / F.lit(60)).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (signed); 10:00:00 to 09:59:30 is -1."""
    return epoch_minute(end) - epoch_minute(start)


def local_midnight_minute(day: Column, tz: str) -> Column:
    """Whole minutes from the epoch to the start of a calendar ``day`` in ``tz``."""
    start = F.convert_timezone(F.lit(tz), F.lit("UTC"), day.cast("timestamp_ntz"))
    return (F.unix_date(F.to_date(start)) * 1440 + F.hour(start) * 60 + F.minute(start)).cast("bigint")


def hour_start(ts: Column) -> Column:
    """The instant truncated to the whole UTC hour (equal to the local hour for whole-hour zones)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def local_midnight(day: date, tz: str) -> datetime:
    """The instant at which calendar ``day`` starts in ``tz`` (an aware datetime)."""
    return datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz))


def day_window(first: date, end_exclusive: date, tz: str) -> tuple[datetime, datetime]:
    """Half-open instant window from ``first`` 00:00 to ``end_exclusive`` 00:00 local time."""
    return local_midnight(first, tz), local_midnight(end_exclusive, tz)


def add_days(day: date, n: int) -> date:
    return day + timedelta(days=n)
