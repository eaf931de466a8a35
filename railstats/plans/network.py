"""Network-wide analytics over the passage fact of every station.

Aggregations group by station and day or coarser keys and use partial
(map-side) aggregation, so a station holding a large share of all rows is
combined within each task before the shuffle. Top-k reports use
``row_number() <= k``, which Spark plans with a per-task limit before the
shuffle; the global ranking takes the ordered first rows of a per-station
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.functions.expressions import on_time
from railstats.functions.timefn import local_wall_clock
from railstats.plans.models import punctuality_aggs
from railstats.plans.reports import distinct_trains, measured_share

STATION_DAY = ["location_signature", "operating_day"]


def punctuality_by_station_day(passages: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per station and day: rows, measured rows, mean delay (1 dp), on-time share (3 dp)."""
    return passages.groupBy(*STATION_DAY).agg(
        F.count(F.lit(1)).alias("n_passages"),
        F.count("delay_minutes").alias("n_measured"),
        *punctuality_aggs(cfg),
    )


def trains_per_station_day(passages: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per station and day: distinct trains in total and per direction."""
    return distinct_trains(passages, STATION_DAY, cfg)


def station_punctuality_ranking(passages: DataFrame, top: int = 10, min_measured: int = 100, cfg: RailConfig = DEFAULT) -> DataFrame:
    """The ``top`` least punctual stations with at least ``min_measured`` measured rows."""
    per_station = measured_share(passages, ["location_signature"], cfg).where(F.col("n_measured") >= min_measured)
    worst = per_station.orderBy("on_time_share", "location_signature").limit(top)
    w = Window.orderBy("on_time_share", "location_signature")
    return worst.select(
        F.row_number().over(w).cast("bigint").alias("rank"), "location_signature", "n_measured", "on_time_share"
    )


def worst_delays_per_day(passages: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most delayed measured passages of each operating day."""
    w = Window.partitionBy("operating_day").orderBy(
        F.col("delay_minutes").desc(), "train_ident", "location_signature", "activity_type", "advertised_time"
    )
    ranked = passages.where(F.col("delay_minutes").isNotNull()).withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= top).select(
        "operating_day", "rank", "train_ident", "location_signature", "activity_type", "advertised_time", "delay_minutes"
    )


def punctuality_rollup(passages: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Measured rows and on-time share by (train type, operator), by train type, and in total."""
    d = F.col("delay_minutes")
    rolled = (
        passages.where(d.isNotNull())
        .rollup("train_type", "operator")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("n_measured"),
            F.avg(on_time(d, cfg.on_time_threshold)).alias("on_time_share"),
        )
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "train_type", "operator", "n_measured", "on_time_share")


def rolling_punctuality(passages: DataFrame, days: int = 7, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per station and day present: measured rows and on-time share over that day and the ``days - 1`` before."""
    d = F.col("delay_minutes")
    daily = passages.groupBy(*STATION_DAY).agg(
        F.count(d).alias("n"), F.coalesce(F.sum(on_time(d, cfg.on_time_threshold)), F.lit(0)).alias("n_on_time")
    )
    w = Window.partitionBy("location_signature").orderBy(F.unix_date("operating_day")).rangeBetween(-(days - 1), 0)
    n = F.sum("n").over(w)
    on = F.sum("n_on_time").over(w)
    return daily.select(
        *STATION_DAY,
        n.cast("bigint").alias(f"n_measured_{days}d"),
        F.when(n > 0, on / n).alias(f"on_time_share_{days}d"),
    )


def cancellation_rates(passages: DataFrame) -> DataFrame:
    """Per operator and day: trains, trains with a cancelled passage, and their share."""
    per_train = passages.groupBy("operator", "operating_day", "train_ident").agg(
        F.max(F.col("canceled").cast("int")).alias("_c")
    )
    return per_train.groupBy("operator", "operating_day").agg(
        F.count(F.lit(1)).alias("n_trains"),
        F.count(F.when(F.col("_c") == 1, True)).alias("n_cancelled_trains"),
    ).withColumn("cancelled_share", F.col("n_cancelled_trains") / F.col("n_trains"))


def hourly_departure_profile(passages: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Departures per station, ISO weekday (1 Monday) and local hour, with cancellations."""
    local = local_wall_clock(F.col("advertised_time"), cfg.tz)
    return (
        passages.where(F.col("activity_type") == "Avgang")
        .groupBy(
            "location_signature",
            (F.weekday(local) + 1).cast("int").alias("weekday"),
            F.hour(local).cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("n_departures"), F.count_if(F.col("canceled")).alias("n_cancelled"))
    )


def approx_distinct_trains(passages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per station and day: a HyperLogLog++ estimate of distinct trains (relative standard deviation ``rsd``)."""
    return passages.groupBy(*STATION_DAY).agg(
        F.approx_count_distinct("train_ident", rsd).cast("double").alias("n_trains_est")
    )


def delay_percentiles(passages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station: measured rows and approximate 50th, 90th and 99th percentile delays."""
    d = F.col("delay_minutes")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (
        passages.where(d.isNotNull())
        .groupBy("location_signature")
        .agg(F.count(F.lit(1)).alias("n_measured"), q.alias("_q"))
        .select(
            "location_signature",
            "n_measured",
            *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
        )
    )


def delay_trend_fit(passages: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per station: least-squares line of delay against minutes since local midnight."""
    local = local_wall_clock(F.col("advertised_time"), cfg.tz)
    x = (F.hour(local) * 60 + F.minute(local) + F.second(local) / 60.0).cast("double")
    y = F.col("delay_minutes").cast("double")
    pts = passages.where(F.col("delay_minutes").isNotNull()).select("location_signature", x.alias("x"), y.alias("y"))
    return (
        pts.groupBy("location_signature")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.min("x").alias("_lo"),
            F.max("x").alias("_hi"),
        )
        .where(F.col("_lo") < F.col("_hi"))
        .drop("_lo", "_hi")
    )
