"""End-to-end plans from landed rows to the passage fact.

Deduplicating to the current state groups by the announcement key; the
dimension attributes group by (train, operating day). The key determines the
train and the day, so hash-partitioning once on (train, day) serves both: the
whole chain from landed rows to the fact has a single shuffle, plus broadcast
joins to the small station dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from railstats.config import DEFAULT, RailConfig
from railstats.operators.filters import LoadWindow
from railstats.operators.upsert import latest_by_key
from railstats.plans.models import passage_facts, stage_announcements, stage_stations
from railstats.plans.raw import load_candidates, load_stations, with_operating_day
from railstats.schemas import ANNOUNCEMENT_KEY

TRAIN_DAY = ("advertised_train_ident", "operating_day")


def current_by_train_day(
    landed: DataFrame,
    stations: Sequence[str] | None = DEFAULT.watched_stations,
    window: LoadWindow | None = None,
    cfg: RailConfig = DEFAULT,
) -> DataFrame:
    """Current announcement rows with their operating day, hash-partitioned on (train, day)."""
    df = with_operating_day(load_candidates(landed, stations, window, cfg), cfg=cfg)
    df = df.repartition(*TRAIN_DAY)
    return latest_by_key(df, TRAIN_DAY + ANNOUNCEMENT_KEY[1:])


def staged_from_landed(
    landed: DataFrame,
    stations: Sequence[str] | None = DEFAULT.watched_stations,
    cfg: RailConfig = DEFAULT,
) -> DataFrame:
    """Staged announcements (with operating day) straight from landed rows."""
    return stage_announcements(current_by_train_day(landed, stations, None, cfg))


def facts_from_landed(
    landed: DataFrame,
    responses: DataFrame,
    stations: Sequence[str] | None = DEFAULT.watched_stations,
    cfg: RailConfig = DEFAULT,
) -> DataFrame:
    """The passage fact from landed announcement rows and station responses.

    ``stations`` selects the watched stations; ``None`` builds the fact for the whole network.
    """
    staged = staged_from_landed(landed, stations, cfg)
    return passage_facts(staged, stage_stations(load_stations(responses, cfg)), cfg)
