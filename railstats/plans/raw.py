"""Raw layer: the current state of each announcement and station.

The raw announcements table holds, per business key (train, station,
activity, advertised instant), the row of the newest poll. These functions
build it from landed rows; :mod:`railstats.plans.lake` stores it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.functions.timefn import operating_day, parse_instant
from railstats.operators.filters import LoadWindow, apply_window, filter_county, filter_stations
from railstats.operators.normalize import normalize_announcements
from railstats.operators.upsert import latest_by_key
from railstats.operators.validate import loadable, rejection_reason
from railstats.functions.naming import snake_case
from railstats.schemas import ANNOUNCEMENT_FIELDS, ANNOUNCEMENT_KEY, LANDING_ORDER
from railstats.sources.responses import scan_stations

ADVERTISED = "advertised_time_at_location"


def normalize_announcements_columns() -> list[str]:
    """Column order of normalised announcements: key, other declared fields by name, landing order."""
    key = set(ANNOUNCEMENT_KEY)
    rest = sorted(snake_case(f.name) for f in ANNOUNCEMENT_FIELDS.fields if snake_case(f.name) not in key)
    return list(ANNOUNCEMENT_KEY) + rest + list(LANDING_ORDER)


def scan_announcements(landed: DataFrame) -> DataFrame:
    """Every landed row normalised: snake_case names, parsed times, nothing filtered."""
    return normalize_announcements(landed)


def keyed_rows(landed: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Normalised landed rows that pass validation (so they have a full key), all stations."""
    return normalize_announcements(loadable(landed, cfg))


def with_operating_day(df: DataFrame, ts: str = ADVERTISED, cfg: RailConfig = DEFAULT, name: str = "operating_day") -> DataFrame:
    return df.withColumn(name, operating_day(F.col(ts), cfg.tz))


def load_candidates(
    landed: DataFrame,
    stations: Sequence[str] | None = DEFAULT.watched_stations,
    window: LoadWindow | None = None,
    cfg: RailConfig = DEFAULT,
) -> DataFrame:
    """Loadable rows at ``stations`` (all when None) inside ``window`` (all when None).

    Station and window filters apply before merging: rows outside them are not loaded.
    """
    if stations is not None:
        # Before the rest, so that only rows of these stations are validated and parsed.
        landed = filter_stations(landed, stations, "LocationSignature")
    df = keyed_rows(landed, cfg)
    if window is not None:
        df = apply_window(df, ADVERTISED, window)
    return df


def current_announcements(
    landed: DataFrame,
    stations: Sequence[str] | None = DEFAULT.watched_stations,
    window: LoadWindow | None = None,
    cfg: RailConfig = DEFAULT,
) -> DataFrame:
    """The current state: per key the row with the highest (poll_id, element_no), taken whole."""
    return latest_by_key(load_candidates(landed, stations, window, cfg), ANNOUNCEMENT_KEY)


def rebuild_raw_announcements(landed: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The raw announcements table rebuilt from every landed poll, at the watched stations."""
    return current_announcements(landed, cfg.watched_stations, None, cfg)


def network_announcements(landed: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The current state of every station's announcements (no station filter)."""
    return current_announcements(landed, None, None, cfg)


def load_report(landed: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """What each poll did to the raw table of the watched stations, as if merged one by one by poll id.

    Landed copies count once. The running total goes over one row per poll.
    """
    watched = F.coalesce(F.col("LocationSignature").isin(*cfg.watched_stations), F.lit(False))
    rows = landed.select(
        *LANDING_ORDER,
        watched.alias("watched"),
        (watched & rejection_reason(cfg).isNull()).alias("loaded"),
        "AdvertisedTrainIdent",
        "LocationSignature",
        "ActivityType",
        parse_instant(F.col("AdvertisedTimeAtLocation")).alias("advertised"),
    ).dropDuplicates(list(LANDING_ORDER))
    key = ["AdvertisedTrainIdent", "LocationSignature", "ActivityType", "advertised"]
    received = rows.groupBy("poll_id").agg(
        F.count_if("watched").alias("n_received"), F.count_if("loaded").alias("n_loaded")
    )
    sent = rows.where("loaded").select("poll_id", *key).distinct()
    is_first = F.min("poll_id").over(Window.partitionBy(*key)) == F.col("poll_id")
    merged = sent.select("poll_id", is_first.alias("is_first")).groupBy("poll_id").agg(
        F.count_if("is_first").alias("n_inserted"), F.count_if(~F.col("is_first")).alias("n_replaced")
    )
    return received.join(merged, "poll_id", "left").na.fill(0).select(
        "poll_id",
        "n_received",
        (F.col("n_received") - F.col("n_loaded")).alias("n_rejected"),
        "n_loaded",
        "n_inserted",
        "n_replaced",
        F.sum("n_inserted").over(Window.orderBy("poll_id")).alias("n_total"),
    )


STATION_COLUMNS = (
    "location_signature",
    "advertised_location_name",
    "geometry__wgs84",
    "advertised",
    "deleted",
    "poll_id",
    "element_no",
)


def station_candidates(responses: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Station elements of the configured county, from landed response bodies."""
    return filter_county(scan_stations(responses), cfg.county).select(*STATION_COLUMNS)


def load_stations(responses: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The raw stations table: per signature the element of the newest poll (later position within a body)."""
    return latest_by_key(station_candidates(responses, cfg), ["location_signature"])
