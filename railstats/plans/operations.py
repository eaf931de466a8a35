"""What the timetable and the stations show once all days are put together: running calendars and busy tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.functions.timefn import epoch_minute, local_midnight_minute, operating_day
from railstats.plans.runs import activity_rank, running


def running_calendars(current: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per train number: validity, regular weekdays (1 is Monday), days it runs besides and days it misses.

    A weekday is regular if the train runs on at least half of its dates within the
    validity, which leaves the fewest exceptions. The three together give exactly the
    days on which the train runs.
    """
    off = F.coalesce("deleted", F.lit(False)) | F.coalesce("canceled", F.lit(False))
    departs = F.col("scheduled_departure_date_time")
    days = current.where(~off & departs.isNotNull()).select(
        F.col("advertised_train_ident").alias("train_ident"), operating_day(departs, cfg.tz).alias("day")
    )
    # Distinct days first: a train's list is then no longer than the calendar.
    trains = days.distinct().groupBy("train_ident").agg(
        F.min("day").alias("valid_from"), F.max("day").alias("valid_to"), F.array_sort(F.collect_list("day")).alias("days")
    )

    def on(days: Column, weekday: Column) -> Column:
        return F.size(F.filter(days, lambda d: F.weekday(d) + 1 == weekday))

    dates = F.sequence("valid_from", "valid_to")
    regular = F.filter(
        F.sequence(F.lit(1), F.lit(7)), lambda w: (on(F.col("days"), w) > 0) & (2 * on(F.col("days"), w) >= on(F.col("dates"), w))
    )
    return (
        trains.withColumn("dates", dates)
        .withColumn("weekdays", regular)
        .select(
            "train_ident",
            "valid_from",
            "valid_to",
            "weekdays",
            F.filter("days", lambda d: ~F.array_contains("weekdays", F.weekday(d) + 1)).alias("extra_days"),
            F.array_except(F.filter("dates", lambda d: F.array_contains("weekdays", F.weekday(d) + 1)), "days").alias("missing_days"),
        )
    )


def station_stays(current: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """``location_signature, track, arrived, left`` of every stay of a train at a station.

    An arrival and the same train's next row, if that departs from there, are one stay,
    also overnight. Any other row is a stay of one moment. Stays that end before they
    begin, as mixed real and planned times can make them, are left out.
    """
    rows = running(current, cfg, "track_at_location")
    by_train = Window.partitionBy("train_ident").orderBy("advertised_time", activity_rank(F.col("activity_type")), "location_signature")

    def pair(first: Column, second: Column, first_at: Column, second_at: Column) -> Column:
        return F.coalesce((first == "Ankomst") & (second == "Avgang") & (first_at == second_at), F.lit(False))

    activity, at = F.col("activity_type"), F.col("location_signature")
    before, after = (lambda c: F.lag(c).over(by_train)), (lambda c: F.lead(c).over(by_train))
    stays = rows.select(
        "location_signature",
        F.col("best_time").alias("arrived"),
        F.col("track_at_location").alias("own_track"),
        pair(activity, after(activity), at, after(at)).alias("goes_on"),
        pair(before(activity), activity, before(at), at).alias("ends_stay"),
        after("best_time").alias("next_time"),
        after("track_at_location").alias("next_track"),
    ).where(~F.col("ends_stay"))
    return stays.select(
        "location_signature",
        F.when(F.col("goes_on"), F.coalesce("next_track", "own_track")).otherwise(F.col("own_track")).alias("track"),
        "arrived",
        F.when(F.col("goes_on"), F.col("next_time")).otherwise(F.col("arrived")).alias("left"),
    ).where("left >= arrived")


def track_occupancy(current: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per station and day: most trains there within one minute, the first such minute, and pairs that shared a track.

    Stays are cut at midnight and counted per track and minute before anything is put in
    order, so a day of the busiest station is at most 1,440 rows for each track. Pairs
    are counted from running totals, never formed.
    """
    stays = station_stays(current, cfg).select(
        "location_signature",
        "track",
        epoch_minute(F.col("arrived")).alias("first"),
        epoch_minute(F.col("left")).alias("last"),
        F.explode(F.sequence(operating_day(F.col("arrived"), cfg.tz), operating_day(F.col("left"), cfg.tz))).alias("day"),
    )
    midnight, next_midnight = local_midnight_minute(F.col("day"), cfg.tz), local_midnight_minute(F.date_add("day", 1), cfg.tz)
    enters = F.struct(F.greatest("first", midnight).alias("minute"), F.lit(1).alias("change"), (F.col("first") >= midnight).cast("int").alias("new"))
    leaves = F.struct((F.col("last") + 1).alias("minute"), F.lit(-1).alias("change"), F.lit(0).alias("new"))
    changes = (
        stays.select("location_signature", "day", "track", F.inline(F.when(F.col("last") + 1 < next_midnight, F.array(enters, leaves)).otherwise(F.array(enters))))
        .groupBy("location_signature", "day", "track", "minute")
        .agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    )
    # Both windows and the last grouping share one shuffle on station and day.
    all_tracks = Window.partitionBy("location_signature", "day").orderBy("minute").rangeBetween(Window.unboundedPreceding, 0)
    one_track = Window.partitionBy("location_signature", "day", "track").orderBy("minute")
    counted = changes.withColumn("trains", F.sum("change").over(all_tracks)).withColumn("on_track", F.sum("change").over(one_track))
    there = F.col("on_track") - F.col("new")
    shared = F.when(F.col("track").isNotNull(), F.col("new") * there + F.floor(F.col("new") * (F.col("new") - 1) / 2)).otherwise(0)
    fullest = F.max(F.struct("trains", (-F.col("minute")).alias("minute")))
    days = counted.groupBy("location_signature", "day").agg(fullest.alias("fullest"), F.sum(shared).alias("n_shared"))
    return days.select(
        "location_signature",
        "day",
        F.col("fullest.trains").alias("max_trains"),
        F.timestamp_seconds(-F.col("fullest.minute") * 60).alias("max_at"),
        "n_shared",
    )
