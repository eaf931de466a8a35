"""Network-wide and train-run analytics jobs over the passage fact of every station."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from railstats.config import DEFAULT, RUN_DATES, RailConfig
from railstats.jobs.marts import network_passage_facts, train_dimension
from railstats.plans import delays, journeys, network, operations, prediction, runs, station_trends
from railstats.plans.raw import network_announcements, rebuild_raw_announcements
from railstats.session import fresh_dir
from railstats.sources.landed import LandedTables


def network_punctuality_by_station_day(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Punctuality per station and operating day across the network."""
    return network.punctuality_by_station_day(network_passage_facts(spark, folder, cfg), cfg)


def network_trains_per_day(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Distinct trains per station and operating day, in total and per direction."""
    return network.trains_per_station_day(network_passage_facts(spark, folder, cfg), cfg)


def station_punctuality_ranking(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The ten least punctual stations with at least 100 measured passages."""
    return network.station_punctuality_ranking(network_passage_facts(spark, folder, cfg), 10, 100, cfg)


def worst_delays_top10_per_day(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The ten most delayed passages of each operating day."""
    return network.worst_delays_per_day(network_passage_facts(spark, folder, cfg), 10)


def punctuality_rollup(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """On-time share by train type and operator, with subtotals and a grand total."""
    return network.punctuality_rollup(network_passage_facts(spark, folder, cfg), cfg)


def rolling_7day_punctuality(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Seven-day rolling on-time share per station and operating day."""
    return network.rolling_punctuality(network_passage_facts(spark, folder, cfg), 7, cfg)


def cancellation_rates(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Share of trains with a cancelled passage per operator and operating day."""
    return network.cancellation_rates(network_passage_facts(spark, folder, cfg))


def hourly_departure_profile(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Departures per station by weekday and local hour."""
    return network.hourly_departure_profile(network_passage_facts(spark, folder, cfg), cfg)


def approx_distinct_trains_per_station_day(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Approximate distinct trains per station and operating day."""
    return network.approx_distinct_trains(network_passage_facts(spark, folder, cfg))


def delay_percentiles_by_station(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per station."""
    return network.delay_percentiles(network_passage_facts(spark, folder, cfg))


def delay_trend_fit(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Least-squares line of delay against local time of day per station."""
    return network.delay_trend_fit(network_passage_facts(spark, folder, cfg), cfg)


def train_runs(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """One row per train run and operating day."""
    return runs.train_runs(network_passage_facts(spark, folder, cfg))


def route_variants(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The different routes of each train number, with the days it ran them."""
    return runs.route_variants(network_announcements(LandedTables(spark, folder).announcement_polls(), cfg), cfg)


def trains_on_unreported_stretch(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Trains between Lemmeströ and Skurup, where no place reports, with the time window of their passing."""
    current = rebuild_raw_announcements(LandedTables(spark, folder).announcement_polls(), cfg)
    eastward, westward = cfg.accepted_directions
    return runs.trains_between(current, train_dimension(spark, folder, cfg), "Lmm", "Srp", eastward, westward, cfg)


def delay_gain_between_stops(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Delay gained or recovered since the previous passage of the run."""
    return runs.delay_gain_between_stops(network_passage_facts(spark, folder, cfg))


def dwell_times(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Planned and actual dwell times of stops with an arrival and a departure."""
    return runs.dwell_times(network_passage_facts(spark, folder, cfg))


def segment_running_times(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Planned versus actual running time per station pair."""
    return runs.segment_running_times(network_passage_facts(spark, folder, cfg))


def missed_connections(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Planned transfers broken by actual or estimated times."""
    return runs.missed_connections(network_passage_facts(spark, folder, cfg))


def delay_episodes(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Episodes of late departures per station."""
    return runs.delay_episodes(network_passage_facts(spark, folder, cfg), cfg.on_time_threshold)


def delay_first_causes(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The passages at which delays started, with all they made late."""
    return delays.first_causes(network_passage_facts(spark, folder, cfg), cfg.on_time_threshold)


def delay_recovery_curve(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Share of late trains still late after so many minutes, per train type."""
    return delays.recovery_curve(network_passage_facts(spark, folder, cfg), cfg.on_time_threshold)


def station_network_components(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Connected groups of stations linked by consecutive stops."""
    return runs.station_components(network_passage_facts(spark, folder, cfg))


def reachable_stations(spark: SparkSession, folder: str, start: str = "Srp", cfg: RailConfig = DEFAULT) -> DataFrame:
    """Stations reachable from a start station along train runs, with the fewest hops."""
    return runs.reachable_stations(network_passage_facts(spark, folder, cfg), start)


def earliest_arrival_matrix(
    spark: SparkSession, folder: str, start: datetime = RUN_DATES.journey_start, cfg: RailConfig = DEFAULT
) -> DataFrame:
    """Earliest arrival from every station to every other for travellers who start at ``start``."""
    current = network_announcements(LandedTables(spark, folder).announcement_polls(), cfg)
    return journeys.earliest_arrivals(current, start, cfg=cfg)


def running_calendars(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Validity, regular weekdays and exceptions of each train number."""
    return operations.running_calendars(network_announcements(LandedTables(spark, folder).announcement_polls(), cfg), cfg)


def track_occupancy(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Most trains at once per station and day, and how many pairs shared a track."""
    return operations.track_occupancy(network_announcements(LandedTables(spark, folder).announcement_polls(), cfg), cfg)


def punctuality_change_points(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Days on which a station's punctuality shifted, as the parts between them."""
    return station_trends.change_points(network_passage_facts(spark, folder, cfg), cfg=cfg)


def station_period_statistics(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Trains and delays per station for every period of days, from summaries stored per day."""
    stored = station_trends.store_daily_summaries(network_passage_facts(spark, folder, cfg), fresh_dir(spark, "daily-summaries"))
    return station_trends.period_statistics(stored)


def _features(spark: SparkSession, folder: str, cfg: RailConfig) -> DataFrame:
    t = LandedTables(spark, folder)
    return prediction.passage_features(t.announcement_polls(), network_passage_facts(spark, folder, cfg), t.poll_log(), 2, cfg)


def delay_prediction_model(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Fit a final-delay regression on earlier days; error on train and held-out days with the estimate baseline."""
    return prediction.delay_prediction_model(_features(spark, folder, cfg))


def on_time_classifier(spark: SparkSession, folder: str, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Fit an on-time classifier from what was known two hours ahead; accuracy and AUC on held-out days."""
    return prediction.on_time_classifier(_features(spark, folder, cfg), cfg.on_time_threshold)
