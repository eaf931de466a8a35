"""Train-run analytics over the network passage fact.

A run is the rows of one (train, operating day), ordered by advertised time,
then arrival before departure, then station. Runs are small groups, so
per-run windows and aggregates partition on (train, day) without skew.
Station-level sequences (delay episodes, connections) are the skew-prone
ones; they are split into fixed time buckets per station and stitched across
bucket edges, so no single station is ever processed by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.functions.timefn import epoch_minute, minutes_between, operating_day
from railstats.operators.graph import connected_components
from railstats.session import cut_lineage

RUN = ["train_ident", "operating_day"]


def activity_rank(activity: Column) -> Column:
    """Arrival before departure within the same minute and station."""
    return F.when(activity == "Ankomst", 0).when(activity == "Avgang", 1).otherwise(2)


def run_order(df: DataFrame) -> Column:
    """Sortable position of a row within its run."""
    return F.struct(F.col("advertised_time"), activity_rank(F.col("activity_type")), F.col("location_signature"))


def run_window() -> Window:
    return Window.partitionBy(*RUN).orderBy(
        "advertised_time", activity_rank(F.col("activity_type")), "location_signature"
    )


def train_runs(passages: DataFrame) -> DataFrame:
    """One row per run: first and last station and time, stops, final and worst delay, any cancellation.

    Aggregated in two levels, per (run, station) and then per run, so the
    distinct stop count needs no separate distinct aggregation.
    """
    o = run_order(passages)
    per_stop = passages.groupBy(*RUN, "location_signature").agg(
        F.min(o).alias("first_o"),
        F.max(o).alias("last_o"),
        F.max_by("delay_minutes", o).alias("last_delay"),
        F.max("delay_minutes").alias("max_delay"),
        F.max(F.col("canceled").cast("int")).alias("any_c"),
    )
    runs = per_stop.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("n_stops"),
        F.min("first_o").alias("first_o"),
        F.max("last_o").alias("last_o"),
        F.max_by("last_delay", "last_o").alias("final_delay"),
        F.max("max_delay").alias("max_delay"),
        F.max("any_c").alias("any_c"),
    )
    return runs.select(
        *RUN,
        F.col("first_o.location_signature").alias("first_station"),
        F.col("last_o.location_signature").alias("last_station"),
        "n_stops",
        F.col("first_o.advertised_time").alias("first_time"),
        F.col("last_o.advertised_time").alias("last_time"),
        "final_delay",
        "max_delay",
        F.coalesce(F.col("any_c") == 1, F.lit(False)).alias("any_cancelled"),
    )


def delay_gain_between_stops(passages: DataFrame) -> DataFrame:
    """For each passage with a predecessor in its run: the delay gained since that predecessor."""
    w = run_window()
    df = passages.select(
        *RUN,
        "location_signature",
        "activity_type",
        "advertised_time",
        "delay_minutes",
        F.lag("location_signature").over(w).alias("prev_station"),
        F.lag("delay_minutes").over(w).alias("prev_delay"),
        F.lag(F.lit(1)).over(w).alias("_has_prev"),
    )
    return df.where(F.col("_has_prev").isNotNull()).select(
        "train_ident",
        "operating_day",
        "location_signature",
        "activity_type",
        "advertised_time",
        "delay_minutes",
        "prev_station",
        "prev_delay",
        (F.col("delay_minutes") - F.col("prev_delay")).alias("delay_gain"),
    )


def dwell_times(passages: DataFrame) -> DataFrame:
    """Planned and actual dwell of stops with exactly one arrival and one departure."""
    arr = F.col("activity_type") == "Ankomst"
    dep = F.col("activity_type") == "Avgang"
    stops = passages.groupBy(*RUN, "location_signature").agg(
        F.count_if(arr).alias("_na"),
        F.count_if(dep).alias("_nd"),
        F.max(F.when(arr, F.col("advertised_time"))).alias("arrival_time"),
        F.max(F.when(dep, F.col("advertised_time"))).alias("departure_time"),
        F.max(F.when(arr, F.col("actual_time"))).alias("_arr_actual"),
        F.max(F.when(dep, F.col("actual_time"))).alias("_dep_actual"),
    )
    return stops.where((F.col("_na") == 1) & (F.col("_nd") == 1)).select(
        *RUN,
        "location_signature",
        "arrival_time",
        "departure_time",
        minutes_between(F.col("arrival_time"), F.col("departure_time")).alias("planned_dwell"),
        minutes_between(F.col("_arr_actual"), F.col("_dep_actual")).alias("actual_dwell"),
    )


def segment_running_times(passages: DataFrame) -> DataFrame:
    """Per station pair: trips (a departure directly followed by an arrival elsewhere), planned and actual minutes."""
    w = run_window()
    nxt = passages.select(
        "activity_type",
        "location_signature",
        "advertised_time",
        "actual_time",
        F.lead("activity_type").over(w).alias("n_act"),
        F.lead("location_signature").over(w).alias("n_sig"),
        F.lead("advertised_time").over(w).alias("n_adv"),
        F.lead("actual_time").over(w).alias("n_actual"),
    )
    trips = nxt.where(
        (F.col("activity_type") == "Avgang") & (F.col("n_act") == "Ankomst") & (F.col("n_sig") != F.col("location_signature"))
    ).select(
        F.col("location_signature").alias("from_station"),
        F.col("n_sig").alias("to_station"),
        minutes_between(F.col("advertised_time"), F.col("n_adv")).alias("planned"),
        minutes_between(F.col("actual_time"), F.col("n_actual")).alias("actual"),
    )
    return trips.groupBy("from_station", "to_station").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count("actual").alias("n_measured"),
        F.avg("planned").alias("avg_planned"),
        F.avg("actual").alias("avg_actual"),
    )


def missed_connections(passages: DataFrame, min_transfer: int = 2, max_transfer: int = 10) -> DataFrame:
    """Planned transfers (arrival, then another train's departure 2-10 minutes later) that actual or estimated times broke.

    A range join made an equi-join: each arrival looks up the departures of
    every minute within its transfer window, so only real transfers meet.
    """
    # Both sides of the self-join read one narrow, checkpointed projection,
    # so the fact is computed once however it was built.
    events = cut_lineage(
        passages.where(F.col("activity_type").isin("Ankomst", "Avgang") & F.col("effective_time").isNotNull()).select(
            "location_signature", "train_ident", "activity_type", "advertised_time", "effective_time"
        )
    )
    arr = events.where(F.col("activity_type") == "Ankomst").select(
        "location_signature",
        F.col("train_ident").alias("arriving_train"),
        F.col("advertised_time").alias("arrival_time"),
        F.col("effective_time").alias("a_eff"),
        F.explode(F.sequence(F.lit(min_transfer), F.lit(max_transfer))).alias("wait"),
    )
    arr = arr.withColumn("minute", epoch_minute(F.col("arrival_time")) + F.col("wait"))
    dep = events.where(F.col("activity_type") == "Avgang").select(
        "location_signature",
        F.col("train_ident").alias("departing_train"),
        F.col("advertised_time").alias("departure_time"),
        F.col("effective_time").alias("d_eff"),
        epoch_minute(F.col("advertised_time")).alias("minute"),
    )
    gap = F.unix_seconds("d_eff") - F.unix_seconds("a_eff")
    return (
        arr.join(dep, ["location_signature", "minute"])
        .where((F.col("arriving_train") != F.col("departing_train")) & (gap < min_transfer * 60))
        .select(
            "location_signature",
            "arriving_train",
            "arrival_time",
            "departing_train",
            "departure_time",
            F.col("wait").cast("bigint").alias("planned_transfer_min"),
            F.floor(gap / 60).cast("bigint").alias("actual_transfer_min"),
        )
    )


def delay_episodes(passages: DataFrame, late_above: int = 5, gap_minutes: int = 30) -> DataFrame:
    """Per station, maximal runs of late departures each at most ``gap_minutes`` after the previous one.

    Rows are split into ``gap_minutes`` buckets per station. A departure
    starts an episode unless an earlier one lies within the gap, which can
    only be in its own or the previous bucket. Each row then takes the latest
    start at or before it: within its bucket by a window, or carried over
    from earlier buckets through a small per-bucket table.
    """
    gap = gap_minutes * 60
    late = passages.where((F.col("activity_type") == "Avgang") & (F.col("delay_minutes") > late_above)).select(
        "location_signature",
        "advertised_time",
        "delay_minutes",
        "train_ident",
        F.unix_seconds("advertised_time").alias("t"),
    )
    # The late departures are used by several joins below; checkpoint the
    # narrow subset once instead of recomputing the fact for each.
    late = cut_lineage(late.withColumn("b", F.floor(F.col("t") / gap)))
    wb = Window.partitionBy("location_signature", "b").orderBy("t", "train_ident")
    late = late.withColumn("_first_in_bucket", F.row_number().over(wb) == 1)
    bucket_max = late.groupBy("location_signature", "b").agg(F.max("t").alias("prev_max")).withColumn("b", F.col("b") + 1)
    late = late.join(bucket_max, ["location_signature", "b"], "left")
    starts = F.col("_first_in_bucket") & (F.col("prev_max").isNull() | (F.col("t") - F.col("prev_max") > gap))
    late = late.withColumn("_start", F.when(starts, F.col("t")))
    late = late.withColumn(
        "_start_in_bucket", F.max("_start").over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_bucket = late.groupBy("location_signature", "b").agg(F.max("_start").alias("_bucket_start"))
    wcarry = Window.partitionBy("location_signature").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("location_signature", "b", F.max("_bucket_start").over(wcarry).alias("_carried"))
    late = late.join(carried, ["location_signature", "b"], "left")
    late = late.withColumn("_episode", F.coalesce("_start_in_bucket", "_carried"))
    return late.groupBy("location_signature", "_episode").agg(
        F.min("advertised_time").alias("episode_start"),
        F.max("advertised_time").alias("episode_end"),
        F.count(F.lit(1)).alias("n_late"),
        F.max("delay_minutes").alias("max_delay"),
    ).drop("_episode")


def station_pairs(passages: DataFrame) -> DataFrame:
    """Distinct (station, previous station in the run) pairs, checkpointed; previous is NULL at a run's start.

    Every station of the fact occurs as ``location_signature``, so nodes and
    links both come from this one small table and the fact is read once.
    """
    w = run_window()
    seq = passages.select("location_signature", F.lag("location_signature").over(w).alias("prev"))
    return cut_lineage(seq.distinct())


def station_links(pairs: DataFrame) -> DataFrame:
    """Directed links (src, dst): dst is the next distinct station after src in some run."""
    return (
        pairs.where(F.col("prev").isNotNull() & (F.col("prev") != F.col("location_signature")))
        .select(F.col("prev").alias("src"), F.col("location_signature").alias("dst"))
        .distinct()
    )


def station_components(passages: DataFrame) -> DataFrame:
    """Connected components of stations linked by consecutive stops; labelled by their smallest code."""
    pairs = station_pairs(passages)
    stations = pairs.select(F.col("location_signature").alias("node")).distinct()
    linked = connected_components(station_links(pairs))
    labels = stations.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("location_signature"), F.col("label").alias("component_id"), "component_size"
    )


def reachable_stations(passages: DataFrame, start: str = "Srp") -> DataFrame:
    """Stations reachable from ``start`` along directed links, with the fewest hops (breadth-first)."""
    pairs = station_pairs(passages)
    edges = cut_lineage(station_links(pairs))
    seed = pairs.where(F.col("location_signature") == start).select("location_signature").distinct()
    visited = cut_lineage(seed.select(F.col("location_signature"), F.lit(0).cast("bigint").alias("hops")))
    frontier = visited
    hops = 0
    while True:
        hops += 1
        nxt = (
            frontier.join(edges, frontier.location_signature == edges.src)
            .select(F.col("dst").alias("location_signature"))
            .distinct()
            .join(visited, "location_signature", "left_anti")
        )
        nxt = cut_lineage(nxt.select("location_signature", F.lit(hops).cast("bigint").alias("hops")))
        if nxt.limit(1).count() == 0:
            break
        visited = cut_lineage(visited.unionByName(nxt))
        frontier = nxt
    return visited


def running(current: DataFrame, cfg: RailConfig = DEFAULT, *more: str) -> DataFrame:
    """Current announcements that are neither withdrawn nor cancelled, with the columns that place them in a run and ``more``."""
    off = F.coalesce(F.col("deleted"), F.lit(False)) | F.coalesce(F.col("canceled"), F.lit(False))
    advertised = F.col("advertised_time_at_location")
    return current.where(~off).select(
        F.col("advertised_train_ident").alias("train_ident"),
        operating_day(advertised, cfg.tz).alias("operating_day"),
        "location_signature",
        "activity_type",
        advertised.alias("advertised_time"),
        F.coalesce("time_at_location", "estimated_time_at_location", advertised).alias("best_time"),
        *more,
    )


def route_variants(current: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per train, each sequence of stations it served and the days it did; the most frequent one is the usual."""
    rows = running(current, cfg)
    stops = F.transform(F.array_sort(F.collect_list(run_order(rows))), lambda x: x["location_signature"])
    routes = rows.groupBy(*RUN).agg(stops.alias("s")).select(
        *RUN, F.filter("s", lambda x, i: (i == 0) | (x != F.get("s", i - 1))).alias("stations")
    )
    variants = routes.groupBy("train_ident", "stations").agg(
        F.min("operating_day").alias("first_day"),
        F.max("operating_day").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
    )
    usual_first = Window.partitionBy("train_ident").orderBy(F.desc("n_days"), "first_day")
    return variants.select(
        "train_ident", "first_day", "last_day", "n_days", "stations", (F.row_number().over(usual_first) == 1).alias("is_usual")
    )


def trains_between(
    current: DataFrame, trains: DataFrame, west: str, east: str, eastward: str, westward: str, cfg: RailConfig = DEFAULT
) -> DataFrame:
    """Trains that passed the stretch between two stations, which itself reports nothing.

    The window runs from the latest time at the station a train comes from to
    the earliest at the other. ``trains`` is the train dimension.
    """

    def at(station: str, name: str):
        return F.when(F.col("location_signature") == station, F.col(name))

    seen = running(current, cfg).where(F.col("location_signature").isin(west, east)).groupBy(*RUN).agg(
        *[
            f(at(station, name)).alias(f"{side}_{label}")
            for side, station in (("west", west), ("east", east))
            for f, name, label in ((F.min, "advertised_time", "due"), (F.min, "best_time", "first"), (F.max, "best_time", "last"))
        ]
    )
    from_west = F.col("west_due") <= F.col("east_due")
    passed = seen.where(F.col("west_due").isNotNull() & F.col("east_due").isNotNull()).select(
        *RUN,
        F.when(from_west, eastward).otherwise(westward).alias("direction"),
        F.when(from_west, F.col("west_last")).otherwise(F.col("east_last")).alias("window_start"),
        F.when(from_west, F.col("east_first")).otherwise(F.col("west_first")).alias("window_end"),
    )
    return passed.join(trains.select(*RUN, "train_type"), RUN, "left").select(
        *RUN, "direction", "train_type", "window_start", "window_end"
    )
