"""One frozen configuration object for the rail analytics jobs.

Every constant that a report or model depends on (time zone, watched stations,
county, report station, punctuality threshold, direction and train-type rules)
lives here as a parameter with a default, so a deployment can aim the same jobs
at another line without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime
from zoneinfo import ZoneInfo

# Station codes (signatures) watched by the default loads: Svedala, Skurup, Lemmeströ.
WATCHED_STATIONS = ("Sea", "Srp", "Lmm")

# Destination signatures mapped to a direction label; anything else has no direction.
DIRECTION_RULES = (
    (("Y", "Si"), "Mot Ystad/Simrishamn"),
    (("Hb", "Kg"), "Mot Malmö/Helsingborg"),
)

# Accepted values asserted on the passage fact.
ACCEPTED_ACTIVITIES = ("Avgang", "Ankomst")

# Delay intervals of the delay distribution report: upper bound (inclusive) and label.
# The dashes are U+2013 EN DASH.
DELAY_BUCKETS = (
    (0, "I tid / före"),
    (5, "1–5 min"),
    (10, "6–10 min"),
)
DELAY_BUCKET_OVERFLOW = "> 10 min"


@dataclass(frozen=True)
class RailConfig:
    """Parameters shared by the ingest, model and report jobs."""

    tz: str = "Europe/Stockholm"
    watched_stations: tuple[str, ...] = WATCHED_STATIONS
    county: int = 12
    report_station: str = "Skurup"
    on_time_threshold: int = 5
    direction_rules: tuple = DIRECTION_RULES
    accepted_activities: tuple[str, ...] = ACCEPTED_ACTIVITIES
    delay_buckets: tuple = field(default=DELAY_BUCKETS)
    delay_bucket_overflow: str = DELAY_BUCKET_OVERFLOW
    # Largest dimension (in bytes, written as JSON) that is shipped to every executor for a join.
    broadcast_byte_limit: int = 200_000_000

    @property
    def accepted_directions(self) -> tuple[str, ...]:
        return tuple(label for _, label in self.direction_rules)


DEFAULT = RailConfig()


@dataclass(frozen=True)
class RunDates:
    """Run dates of the scheduled loads over the sample landing period (2026-03-23 to 2026-04-12).

    A production scheduler passes today's date as ``as_of``; these defaults
    replay one run of each load mode over the landed sample polls.
    """

    as_of: date = date(2026, 3, 29)
    range_first: date = date(2026, 3, 30)
    range_last: date = date(2026, 4, 1)
    days_back: int = 2
    days_back_as_of: date = date(2026, 4, 5)
    # Polls with a lower id form the lake's earlier state in an incremental refresh.
    incremental_from_poll: int = 202604010000000
    board_day: str = "2026-03-29"
    journey_start: datetime = datetime(2026, 3, 30, 7, tzinfo=ZoneInfo("Europe/Stockholm"))


RUN_DATES = RunDates()
