"""Station reports over the passage fact: train counts, punctuality, delay
distribution, operating days and the departure board.

Every report is a ``DataFrame -> DataFrame`` function of the fact, with the
station and day as parameters (literals in column expressions). Distinct
train counts first group by (day, train) and then count, so a busy station's
rows spread over many tasks before the final per-day rows are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.functions.expressions import delay_bucket, on_time, round_metric
from railstats.operators.filters import select_passages
from railstats.plans.models import punctuality_aggs


def _direction_flags(cfg: RailConfig) -> list[Column]:
    ystad, malmo = cfg.accepted_directions
    return [
        F.max((F.col("direction") == F.lit(ystad)).cast("int")).alias("_y"),
        F.max((F.col("direction") == F.lit(malmo)).cast("int")).alias("_m"),
    ]


def _count_trains(per_train: DataFrame, keys: list[str]) -> DataFrame:
    return per_train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_trains"),
        F.coalesce(F.sum("_y"), F.lit(0)).cast("bigint").alias("mot_ystad"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("mot_malmo"),
    )


def distinct_trains(passages: DataFrame, keys: list[str], cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per ``keys``: distinct trains in total and in each direction."""
    per_train = passages.groupBy(*keys, "train_ident").agg(*_direction_flags(cfg))
    return _count_trains(per_train, keys)


def train_counts(passages: DataFrame, station: str = DEFAULT.report_station, day: str = "%", cfg: RailConfig = DEFAULT) -> DataFrame:
    """One row: distinct trains in total and per direction at a station for a day pattern; zeros when empty."""
    per_train = select_passages(passages, station, day).groupBy("train_ident").agg(*_direction_flags(cfg))
    return per_train.agg(
        F.count(F.lit(1)).alias("n_trains"),
        F.coalesce(F.sum("_y"), F.lit(0)).cast("bigint").alias("mot_ystad"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("mot_malmo"),
    )


def trains_per_day(passages: DataFrame, station: str = DEFAULT.report_station, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Distinct trains per operating day at a station, in total and per direction, in day order."""
    return distinct_trains(select_passages(passages, station), ["operating_day"], cfg).orderBy("operating_day")


def avg_trains_per_day(passages: DataFrame, station: str = DEFAULT.report_station, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Mean of the daily distinct-train counts, rounded to a whole number; days without rows do not count."""
    daily = distinct_trains(select_passages(passages, station), ["operating_day"], cfg)
    return daily.agg(round_metric(F.avg("n_trains"), 0).cast("double").alias("avg_trains"))


def trains_per_day_by_direction(passages: DataFrame, station: str = DEFAULT.report_station, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The daily direction counts in long form: two rows per day, zero counts kept."""
    ystad, malmo = cfg.accepted_directions
    daily = distinct_trains(select_passages(passages, station), ["operating_day"], cfg)
    return daily.select(
        "operating_day",
        F.inline(
            F.array(
                F.struct(F.lit(ystad).alias("direction"), F.col("mot_ystad").alias("n_trains")),
                F.struct(F.lit(malmo).alias("direction"), F.col("mot_malmo").alias("n_trains")),
            )
        ),
    )


def punctuality_by_day(passages: DataFrame, station: str = DEFAULT.report_station, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per operating day: measured rows, mean delay (1 dp), on-time share (3 dp); unmeasured days stay."""
    return (
        select_passages(passages, station)
        .groupBy("operating_day")
        .agg(F.count("delay_minutes").alias("n_measured"), *punctuality_aggs(cfg))
        .orderBy("operating_day")
    )


def punctuality_overall(passages: DataFrame, station: str = DEFAULT.report_station, cfg: RailConfig = DEFAULT) -> DataFrame:
    """One row over measured rows: mean delay, on-time share and worst delay; NULLs when empty."""
    return select_passages(passages, station, measured=True).agg(
        *punctuality_aggs(cfg), F.max("delay_minutes").alias("worst_delay")
    )


def delay_distribution(passages: DataFrame, station: str = DEFAULT.report_station, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Measured rows per delay interval; empty intervals are absent."""
    rows = select_passages(passages, station, measured=True)
    return rows.groupBy(delay_bucket(F.col("delay_minutes"), cfg).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def operating_days(passages: DataFrame) -> DataFrame:
    """Distinct operating days over all stations, newest first."""
    return passages.select("operating_day").distinct().orderBy(F.col("operating_day").desc())


def latest_operating_day(passages: DataFrame) -> DataFrame:
    """The newest operating day (no row when the fact is empty)."""
    return passages.agg(F.max("operating_day").alias("operating_day")).where(F.col("operating_day").isNotNull())


def departure_board(passages: DataFrame, station: str = DEFAULT.report_station, day: str = "%") -> DataFrame:
    """Departures at a station for a day pattern, by advertised time then train."""
    return (
        select_passages(passages, station, day, activity="Avgang")
        .select(
            "advertised_time",
            "train_ident",
            "direction",
            F.col("to_name").alias("destination_name"),
            "track",
            "delay_minutes",
            "canceled",
        )
        .orderBy("advertised_time", "train_ident")
    )


def measured_share(df: DataFrame, keys: list[str], cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per ``keys``: measured rows and the unrounded on-time share."""
    d = F.col("delay_minutes")
    return df.where(d.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_measured"), F.avg(on_time(d, cfg.on_time_threshold)).alias("on_time_share")
    )
