"""Where delays start and how long they last, over the network passage fact.

A run here is a train number's measured passages in order, also across midnight; a
gap of more than six hours starts a new one. Passages are late above five minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railstats.config import DEFAULT
from railstats.functions.timefn import minutes_between
from railstats.plans.runs import activity_rank
from railstats.session import cut_lineage

GAP_SECONDS = 6 * 3600
_BUCKET_SECONDS = 1800


def _by_train() -> Window:
    return Window.partitionBy("train_ident").orderBy("advertised_time", activity_rank(F.col("activity_type")), "location_signature")


def _starts_run():
    """True on the first passage of a run."""
    gap = F.unix_seconds("advertised_time") - F.unix_seconds(F.lag("advertised_time").over(_by_train()))
    return F.coalesce(gap > GAP_SECONDS, F.lit(True))


def first_causes(passages: DataFrame, late_above: int = DEFAULT.on_time_threshold) -> DataFrame:
    """Minutes, passages and trains late because of each passage at which a delay started.

    A late passage is caused by the one before it in its run if that is late. If not,
    a departure may have waited for a late arrival of another train, which came in
    between its planned and its real time; of several the last one counts. Causes
    lie earlier in the timetable, so they form trees. Their roots are found by
    letting every passage point to its cause's cause until nothing changes, which
    takes as many rounds as the logarithm of the longest chain.
    """
    late = F.col("delay_minutes") > late_above
    columns = ["train_ident", "location_signature", "activity_type", "advertised_time", "effective_time", "delay_minutes"]
    # Numbers given to stored rows stay the same however often the rows are read.
    events = cut_lineage(passages.where("delay_minutes is not null").select(*columns)).withColumn("id", F.monotonically_increasing_id())
    before = F.lag(F.when(late, F.col("id"))).over(_by_train())
    rows = cut_lineage(events.withColumn("cause", F.when(~_starts_run(), before)).where(late))

    seconds = F.unix_seconds("effective_time")
    bucket = F.floor(seconds / _BUCKET_SECONDS)
    arrivals = rows.where("activity_type = 'Ankomst'").select(
        "location_signature",
        bucket.alias("bucket"),
        F.struct(
            (-F.unix_micros("effective_time")).alias("arrived"), F.col("train_ident").alias("train"), (-F.unix_micros("advertised_time")).alias("planned"), "id"
        ).alias("arrival"),
    )
    waiting = rows.where("activity_type = 'Avgang' and cause is null").select(
        "location_signature",
        F.explode(F.sequence(F.floor(F.unix_seconds("advertised_time") / _BUCKET_SECONDS), bucket)).alias("bucket"),
        F.col("id").alias("departure"),
        F.col("train_ident").alias("departing"),
        F.unix_micros("advertised_time").alias("planned_out"),
        F.unix_micros("effective_time").alias("left"),
    )
    waited_for = (
        waiting.join(arrivals, ["location_signature", "bucket"])
        .where("arrival.train != departing and -arrival.planned < planned_out and -arrival.arrived between planned_out and left")
        .groupBy("departure")
        .agg(F.min("arrival").alias("arrival"))
        .select(F.col("departure").alias("id"), F.col("arrival.id").alias("awaited"))
    )
    links = rows.join(waited_for, "id", "left").select("id", F.coalesce("cause", "awaited", "id").alias("root"))
    links = cut_lineage(links)
    while True:
        further = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(links.join(further, "root").select("id", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    # Per cause and train first, so that a cause of very many passages is summed up in parts.
    per_train = rows.join(links, "id").groupBy("root", "train_ident").agg(F.count("*").alias("n"), F.sum("delay_minutes").alias("minutes"))
    totals = per_train.groupBy("root").agg(
        F.sum("n").alias("n_passages"), F.count("*").alias("n_trains"), F.sum("minutes").alias("delay_minutes")
    )
    return rows.drop("delay_minutes").join(totals, F.col("id") == F.col("root")).select(*columns[:4], "n_passages", "n_trains", "delay_minutes")


def recovery_curve(passages: DataFrame, late_above: int = DEFAULT.on_time_threshold) -> DataFrame:
    """Share of late trains that are still late after so many minutes, per train type.

    Runs that end late say only that the delay lasted at least that long. They count
    among the trains at risk up to then (the Kaplan-Meier estimate).
    """
    late = F.col("delay_minutes") > late_above
    measured = passages.where("delay_minutes is not null")
    runs = measured.withColumn("run", F.sum(_starts_run().cast("int")).over(_by_train()))
    in_run = Window.partitionBy("train_ident", "run").orderBy("advertised_time", activity_rank(F.col("activity_type")), "location_signature")
    ahead = in_run.rowsBetween(1, Window.unboundedFollowing)
    spells = runs.select(
        "train_type",
        "effective_time",
        (late & ~F.coalesce(F.lag(late).over(in_run), F.lit(False))).alias("starts"),
        F.first(F.when(~late, F.col("effective_time")), ignorenulls=True).over(ahead).alias("recovered"),
        F.last("effective_time").over(in_run.rowsBetween(0, Window.unboundedFollowing)).alias("ended"),
    ).where("starts")
    minutes = F.greatest(F.lit(0), minutes_between(F.col("effective_time"), F.coalesce("recovered", "ended"))).cast("bigint")
    counts = spells.groupBy("train_type", minutes.alias("minutes")).agg(F.count("*").alias("n"), F.count("recovered").alias("n_recovered"))
    of_type = Window.partitionBy("train_type").orderBy("minutes")
    at_risk = F.sum("n").over(of_type.rowsBetween(0, Window.unboundedFollowing))
    curve = counts.select("train_type", "minutes", at_risk.alias("n_at_risk"), "n_recovered")
    return curve.withColumn("still_late_share", F.product(1 - F.col("n_recovered") / F.col("n_at_risk")).over(of_type))
