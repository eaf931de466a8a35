"""Report jobs at one station (default Skurup) and data-quality check jobs.

The reports read the passage fact; the check jobs read the marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railstats.config import DEFAULT, RUN_DATES, RailConfig
from railstats.jobs.marts import passage_facts
from railstats.plans import models, quality, reports
from railstats.plans.facts import staged_from_landed
from railstats.plans.raw import load_stations
from railstats.sources.landed import LandedTables


def train_counts(spark: SparkSession, folder: str, day: str = "%", cfg: RailConfig = DEFAULT) -> DataFrame:
    """Distinct trains in total and per direction at the report station for a day pattern."""
    return reports.train_counts(passage_facts(spark, folder, cfg), cfg.report_station, day, cfg)


def trains_per_day(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Distinct trains per operating day at the report station."""
    return reports.trains_per_day(passage_facts(spark, folder, cfg), cfg.report_station, cfg)


def avg_trains_per_day(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Mean daily distinct trains at the report station."""
    return reports.avg_trains_per_day(passage_facts(spark, folder, cfg), cfg.report_station, cfg)


def trains_per_day_by_direction(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Daily distinct trains per direction in long form."""
    return reports.trains_per_day_by_direction(passage_facts(spark, folder, cfg), cfg.report_station, cfg)


def punctuality_by_day(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Measured passages, mean delay and on-time share per operating day at the report station."""
    return reports.punctuality_by_day(passage_facts(spark, folder, cfg), cfg.report_station, cfg)


def punctuality_overall(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Mean delay, on-time share and worst delay at the report station."""
    return reports.punctuality_overall(passage_facts(spark, folder, cfg), cfg.report_station, cfg)


def delay_distribution(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Measured passages per delay interval at the report station."""
    return reports.delay_distribution(passage_facts(spark, folder, cfg), cfg.report_station, cfg)


def operating_days(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Operating days present in the fact, newest first."""
    return reports.operating_days(passage_facts(spark, folder, cfg))


def latest_operating_day(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The newest operating day in the fact."""
    return reports.latest_operating_day(passage_facts(spark, folder, cfg))


def departure_board(spark: SparkSession, folder: str, day: str = RUN_DATES.board_day, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Departures at the report station for one day (a LIKE pattern; '%' is all days)."""
    return reports.departure_board(passage_facts(spark, folder, cfg), cfg.report_station, day)


def _marts(spark: SparkSession, folder: str, cfg: RailConfig):
    t = LandedTables(spark, folder)
    staged = staged_from_landed(t.announcement_polls(), cfg.watched_stations, cfg).cache()
    stations = models.stage_stations(load_stations(t.station_responses(), cfg)).cache()
    fact = models.passage_facts(staged, stations, cfg)
    return staged, stations, fact


def check_not_null(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Not-null assertions on fact, dimension and summary: violations per asserted column."""
    staged, _, fact = _marts(spark, folder, cfg)
    dim = models.train_dimension(staged, cfg)
    return quality.not_null_checks(fact, dim, models.daily_passage_summary(fact, cfg))


def check_accepted_values(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Accepted-value assertions on the fact: station, activity and direction codes outside their lists."""
    _, _, fact = _marts(spark, folder, cfg)
    return quality.check_accepted_values(fact, quality.accepted_value_rules(cfg))


def check_station_coverage(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Codes used by passages that have no live station record."""
    _, stations, fact = _marts(spark, folder, cfg)
    return quality.check_station_coverage(fact, stations)
