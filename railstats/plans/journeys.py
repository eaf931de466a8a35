"""Journey planner: earliest arrivals between all stations, changing trains where needed.

The timetable is turned into direct rides per pair of stations, cut into days
after the start. Each round sends travellers who just reached a station earlier
than before on by the rides of the day they can board, until no arrival
improves. Only the earliest arrival per pair of stations is carried along.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.plans.runs import RUN, activity_rank, running
from railstats.session import cut_lineage

_DAY = 24 * 60 * 60


def direct_rides(passages: DataFrame) -> DataFrame:
    """``board, alight, departure, arrival``: per departure at a station, the earliest ride to each later stop of a run."""
    # A run is one train on one day, so its stops are few however long the history.
    stop = F.struct("advertised_time", activity_rank(F.col("activity_type")).alias("rank"), "location_signature", "activity_type")
    stops = passages.groupBy(*RUN).agg(F.array_sort(F.collect_list(stop)).alias("stops"))
    departures = stops.select("stops", F.posexplode("stops").alias("at", "leave")).where("leave.activity_type = 'Avgang'")
    rides = departures.select("leave", F.explode(F.slice("stops", F.col("at") + 2, F.size("stops"))).alias("reach")).where(
        "reach.activity_type = 'Ankomst' and reach.location_signature != leave.location_signature"
    )
    return rides.groupBy(
        F.col("leave.location_signature").alias("board"),
        F.col("reach.location_signature").alias("alight"),
        F.col("leave.advertised_time").alias("departure"),
    ).agg(F.min("reach.advertised_time").alias("arrival"))


def _days_after(time: Column, start: datetime) -> Column:
    return F.floor((F.unix_seconds(time) - int(start.timestamp())) / _DAY)


def _rides_by_day(rides: DataFrame, start: datetime) -> DataFrame:
    """Per pair of stations and day after the start: the rides of the next day that has any, and the best arrival after it.

    A list has at most one ride for each departure time of a day.
    """
    days = (
        rides.where(F.col("departure") >= F.lit(start))
        .groupBy("board", "alight", _days_after(F.col("departure"), start).alias("day"))
        .agg(F.collect_list(F.struct("departure", "arrival")).alias("rides"), F.min("arrival").alias("best"))
    )
    by_day = Window.partitionBy("board", "alight").orderBy("day")
    known = days.withColumns(
        {
            "first": F.coalesce(F.lag("day").over(by_day) + 1, F.lit(0)),
            "later": F.min("best").over(by_day.rowsBetween(1, Window.unboundedFollowing)),
        }
    )
    return known.select("board", "alight", "rides", "later", F.explode(F.sequence("first", "day")).alias("day"))


def earliest_arrivals(current: DataFrame, start: datetime, change_minutes: int = 2, cfg: RailConfig = DEFAULT) -> DataFrame:
    """``from_station, to_station, arrival_time`` for every pair that can be travelled from ``start`` (with a time zone) on.

    Times are advertised ones; withdrawn and cancelled rows don't count. Changing
    trains takes at least ``change_minutes``, boarding the first one no time.
    """
    passages = running(current, cfg).select(*RUN, "location_signature", "activity_type", "advertised_time")
    rides = cut_lineage(_rides_by_day(direct_rides(passages), start))
    reached = rides.select(F.col("board").alias("from_station"), F.col("board").alias("at")).distinct().withColumn("ready", F.lit(start))
    best = None
    while True:
        boarding = reached.withColumn("day", _days_after(F.col("ready"), start)).join(rides.withColumnRenamed("board", "at"), ["at", "day"])
        in_time = F.filter("rides", lambda r: r["departure"] >= F.col("ready"))
        arrivals = (
            boarding.select("from_station", F.col("alight").alias("to_station"), F.least(F.array_min(F.transform(in_time, lambda r: r["arrival"])), "later").alias("arrival_time"))
            .where("arrival_time is not null and from_station != to_station")
            .groupBy("from_station", "to_station")
            .agg(F.min("arrival_time").alias("arrival_time"))
        )
        if best is not None:
            known = best.withColumnRenamed("arrival_time", "known")
            arrivals = arrivals.join(known, ["from_station", "to_station"], "left").where("known is null or arrival_time < known").drop("known")
        earlier = cut_lineage(arrivals)
        if best is not None and earlier.isEmpty():
            return best
        merged = earlier if best is None else best.unionByName(earlier).groupBy("from_station", "to_station").agg(F.min("arrival_time").alias("arrival_time"))
        best = cut_lineage(merged)
        reached = earlier.select(
            "from_station", F.col("to_station").alias("at"), (F.col("arrival_time") + F.make_dt_interval(mins=F.lit(change_minutes))).alias("ready")
        )
