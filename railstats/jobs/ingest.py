"""Ingest jobs: scans, raw rebuilds and windowed loads into a lake.

Every job takes a Spark session and the folder holding the landed tables
(``announcement_polls``, ``station_responses``, ``poll_log``) and returns a
DataFrame. Jobs that load write a fresh lake under the session's shared work
folder and return what they read back from it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railstats.config import DEFAULT, RUN_DATES, RailConfig
from railstats.operators.children import child_rows
from railstats.operators.filters import LoadWindow, resolve_window
from railstats.operators.validate import quarantine
from railstats.plans import raw
from railstats.plans.lake import Lake, raw_output
from railstats.session import fresh_dir
from railstats.sources import responses
from railstats.sources.landed import LandedTables


def _landed(spark: SparkSession, folder: str) -> LandedTables:
    return LandedTables(spark, folder)


def scan_announcements(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed announcement row, normalised and typed, nothing filtered."""
    return raw.scan_announcements(_landed(spark, folder).announcement_polls())


def announcement_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Announcement responses landed as JSON files, one each, and scanned back into normalised rows."""
    landing = fresh_dir(spark, "responses")
    responses.land_announcement_bodies(_landed(spark, folder).announcement_responses(), landing)
    rows = responses.scan_announcement_bodies(responses.read_announcement_bodies(spark, landing))
    return raw.scan_announcements(rows.drop("response_id"))


def scan_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Every station element of every landed station response, all counties."""
    return responses.scan_stations(_landed(spark, folder).station_responses())


def rebuild_raw_announcements(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The raw announcements table after loading every landed poll into an empty lake (watched stations)."""
    return _load(spark, folder, None, cfg)


def quarantine_bad_records(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The quarantine table written from the landed rows that cannot be loaded, with the first failing check."""
    lake = Lake(spark, fresh_dir(spark, "lake"), cfg)
    lake.merge_quarantine(quarantine(_landed(spark, folder).announcement_polls(), cfg))
    return lake.quarantined()


def load_report(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per landed poll, the rows received, rejected and loaded, and the announcements inserted and replaced."""
    return raw.load_report(_landed(spark, folder).announcement_polls(), cfg)


def announcement_child_rows(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The four array child tables of the rebuilt raw announcements, tagged by array name."""
    return child_rows(raw.rebuild_raw_announcements(_landed(spark, folder).announcement_polls(), cfg))


def _load(spark: SparkSession, folder: str, window: LoadWindow | None, cfg: RailConfig) -> DataFrame:
    lake = Lake(spark, fresh_dir(spark, "lake"), cfg)
    landed = _landed(spark, folder).announcement_polls()
    if not lake.load_announcements(landed, window, cfg.watched_stations).days:
        return raw.rebuild_raw_announcements(landed, cfg).where("false")
    return raw_output(lake.raw_announcements(), raw.normalize_announcements_columns())


def load_announcements(spark: SparkSession, folder: str, as_of: date = RUN_DATES.as_of, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Default load (yesterday through tomorrow) into an empty lake; returns the raw table after it."""
    return _load(spark, folder, resolve_window(as_of, tz=cfg.tz), cfg)


def load_announcements_date_range(
    spark: SparkSession,
    folder: str,
    first: date = RUN_DATES.range_first,
    last: date = RUN_DATES.range_last,
    cfg: RailConfig = DEFAULT,
) -> DataFrame:
    """Catch-up load of an inclusive range of calendar dates into an empty lake."""
    return _load(spark, folder, resolve_window(first, first=first, last=last, tz=cfg.tz), cfg)


def load_announcements_days_back(
    spark: SparkSession,
    folder: str,
    days: int = RUN_DATES.days_back,
    as_of: date = RUN_DATES.days_back_as_of,
    cfg: RailConfig = DEFAULT,
) -> DataFrame:
    """Catch-up load from ``days`` back through tomorrow into an empty lake."""
    return _load(spark, folder, resolve_window(as_of, days_back=days, tz=cfg.tz), cfg)


def load_stations(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The raw stations table (one county) loaded from landed station responses."""
    lake = Lake(spark, fresh_dir(spark, "lake"), cfg)
    lake.load_stations(_landed(spark, folder).station_responses())
    return lake.raw_stations().select(*raw.STATION_COLUMNS)


def load_all(spark: SparkSession, folder: str, as_of: date = RUN_DATES.as_of, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Stations and the default announcement window in one run; rows per written raw table."""
    t = _landed(spark, folder)
    lake = Lake(spark, fresh_dir(spark, "lake"), cfg)
    counts = {
        "train_stations": lake.load_stations(t.station_responses()),
        "train_announcements": lake.load_announcements(
            t.announcement_polls(), resolve_window(as_of, tz=cfg.tz), cfg.watched_stations
        ).n_rows,
    }
    return spark.createDataFrame(list(counts.items()), "table_name string, n_rows bigint")
