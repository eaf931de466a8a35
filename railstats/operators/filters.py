"""Row filters: load windows, station and county selection, report slices.

Load windows are half-open on the advertised instant, with bounds at local
midnight of calendar days (a day at a clock change lasts 23 or 25 hours).
On a table partitioned by operating day, :func:`apply_window` also adds a
predicate on the partition column so the scan reads only the days involved.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.functions.timefn import add_days, day_window


@dataclass(frozen=True)
class LoadWindow:
    """A half-open window of whole local calendar days ``[first, end)``."""

    first: date
    end: date
    tz: str = DEFAULT.tz

    @property
    def bounds(self) -> tuple[datetime, datetime]:
        return day_window(self.first, self.end, self.tz)

    @property
    def days(self) -> tuple[date, date]:
        """First and last calendar day covered."""
        return self.first, add_days(self.end, -1)


def window_default(as_of: date, tz: str = DEFAULT.tz) -> LoadWindow:
    """Yesterday through tomorrow: ``[as_of - 1, as_of + 2)``."""
    return LoadWindow(add_days(as_of, -1), add_days(as_of, 2), tz)


def window_date_range(first: date | None, last: date | None, tz: str = DEFAULT.tz) -> LoadWindow:
    """``[first, last + 1)``: the last date is included whole. Both dates are required."""
    if first is None or last is None:
        raise ValueError("a date range needs both a first and a last date")
    if last < first:
        raise ValueError(f"last date {last} is before first date {first}")
    return LoadWindow(first, add_days(last, 1), tz)


def window_lookback(days: int, as_of: date, tz: str = DEFAULT.tz) -> LoadWindow:
    """``[as_of - days, as_of + 2)``; ``days = 1`` is the default window."""
    if days < 0:
        raise ValueError("days back must be zero or more")
    return LoadWindow(add_days(as_of, -days), add_days(as_of, 2), tz)


def resolve_window(
    as_of: date,
    first: date | None = None,
    last: date | None = None,
    days_back: int | None = None,
    tz: str = DEFAULT.tz,
) -> LoadWindow:
    """The load window of a run: a date range, a days-back count, or the default."""
    if days_back is not None and (first is not None or last is not None):
        raise ValueError("a date range cannot be combined with a days-back count")
    if first is not None or last is not None:
        return window_date_range(first, last, tz)
    if days_back is not None:
        return window_lookback(days_back, as_of, tz)
    return window_default(as_of, tz)


def in_window(ts: Column, window: LoadWindow) -> Column:
    lo, hi = window.bounds
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def apply_window(df: DataFrame, ts: str, window: LoadWindow, day_column: str | None = None) -> DataFrame:
    """Rows whose ``ts`` lies in the window; prunes ``day_column`` partitions when given."""
    cond = in_window(F.col(ts), window)
    if day_column is not None:
        d1, d2 = window.days
        cond = cond & F.col(day_column).between(F.lit(d1), F.lit(d2))
    return df.where(cond)


def filter_stations(df: DataFrame, signatures: Sequence[str] = DEFAULT.watched_stations, column: str = "location_signature") -> DataFrame:
    """Rows at the given stations, compared exactly."""
    return df.where(F.col(column).isin(*signatures))


def filter_county(df: DataFrame, county: int = DEFAULT.county, column: str = "county_no") -> DataFrame:
    """Stations of one county; the county field is an array of numbers or a single number."""
    dtype = df.schema[column].dataType.typeName()
    cond = F.array_contains(F.col(column), county) if dtype == "array" else F.col(column) == F.lit(county)
    return df.where(cond)


def drop_deleted(df: DataFrame, column: str = "deleted") -> DataFrame:
    """Live rows only; a NULL flag counts as not live."""
    return df.where(F.col(column) == F.lit(False))


def filter_rich_rows(df: DataFrame) -> DataFrame:
    """Rows that name a product or an operator (owner or traffic type alone is not enough)."""
    return df.where(F.col("product_name").isNotNull() | F.col("operator").isNotNull())


def select_passages(
    passages: DataFrame,
    station: str = DEFAULT.report_station,
    day: str = "%",
    activity: str | None = None,
    measured: bool = False,
) -> DataFrame:
    """The reports' slice: station by exact name, operating day as text matched with LIKE."""
    cond = (F.col("station_name") == F.lit(station)) & F.col("operating_day").cast("string").like(day)
    if activity is not None:
        cond = cond & (F.col("activity_type") == F.lit(activity))
    if measured:
        cond = cond & F.col("delay_minutes").isNotNull()
    return passages.where(cond)


def report_station_rows(passages: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    return select_passages(passages, cfg.report_station)
