"""Broken connections as they became known, from the versions of each announcement.

A version holds from the poll that brought it until the next one that changed it. Two
trains' versions that hold at the same time tell whether the connection was broken
then. That depends on the polls' own order only, not on when they landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.functions.expressions import effective_time
from railstats.functions.timefn import epoch_minute
from railstats.plans.raw import ADVERTISED, keyed_rows, with_operating_day
from railstats.schemas import ANNOUNCEMENT_KEY

KEY = ["location_signature", "activity_type", "train_ident", "advertised_time"]


def expected_times(landed: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per announcement and poll, its actual or estimated time by then (the last element counts)."""
    rows = with_operating_day(keyed_rows(landed, cfg), cfg=cfg).where(F.col("activity_type").isin("Ankomst", "Avgang"))
    rows = rows.withColumnsRenamed({"advertised_train_ident": "train_ident", ADVERTISED: "advertised_time"})
    expected = effective_time(F.col("time_at_location"), F.col("estimated_time_at_location"))
    return rows.select(*KEY, "operating_day", "poll_id", "element_no", expected.alias("expected"))


def _versions(times: DataFrame) -> DataFrame:
    """Per announcement an array of ``from_poll, to_poll, expected``, one for each change."""
    last = times.groupBy(*KEY, "operating_day", "poll_id").agg(F.max_by("expected", "element_no").alias("expected"))
    order = Window.partitionBy(*KEY).orderBy("poll_id")
    known = F.lag(F.lit(True)).over(order)
    changed = last.withColumn("same", known.isNotNull() & F.lag("expected").over(order).eqNullSafe(F.col("expected"))).where("not same")
    until = F.coalesce(F.lead("poll_id").over(order), F.lit(2**63 - 1))
    return changed.select(*KEY, "operating_day", F.struct(F.col("poll_id").alias("from_poll"), until.alias("to_poll"), "expected").alias("v")).groupBy(
        *KEY, "operating_day"
    ).agg(F.collect_list("v").alias("versions"))


def connection_alerts(times: DataFrame, min_transfer: int = 2, max_transfer: int = 10) -> DataFrame:
    """Connections that were broken after some poll, with the first such poll, and whether they are after the last.

    ``operating_day`` is that of the arrival.
    """
    versions = _versions(times)
    arrivals = versions.where("activity_type = 'Ankomst'").select(
        "location_signature",
        "operating_day",
        F.col("train_ident").alias("arriving_train"),
        F.col("advertised_time").alias("arrival_time"),
        F.col("versions").alias("arriving"),
        F.explode(F.sequence(F.lit(min_transfer), F.lit(max_transfer))).alias("wait"),
    )
    departures = versions.where("activity_type = 'Avgang'").select(
        "location_signature",
        F.col("train_ident").alias("departing_train"),
        F.col("advertised_time").alias("departure_time"),
        F.col("versions").alias("departing"),
        epoch_minute(F.col("advertised_time")).alias("minute"),
    )
    # Each arrival looks up the departures of every minute in its transfer window, so only real transfers meet.
    pairs = arrivals.withColumn("minute", epoch_minute(F.col("arrival_time")) + F.col("wait")).join(departures, ["location_signature", "minute"])
    connection = ["operating_day", "location_signature", "arriving_train", "arrival_time", "departing_train", "departure_time"]
    both = pairs.where("arriving_train != departing_train").select(*connection, F.explode("arriving").alias("a"), "departing")
    both = both.select(*connection, "a", F.explode("departing").alias("d")).select(
        *connection,
        F.greatest("a.from_poll", "d.from_poll").alias("from_poll"),
        F.least("a.to_poll", "d.to_poll").alias("to_poll"),
        (F.unix_seconds("d.expected") - F.unix_seconds("a.expected")).alias("gap"),
    )
    broken = both.where((F.col("from_poll") < F.col("to_poll")) & (F.col("gap") < min_transfer * 60))
    return broken.groupBy(*connection).agg(
        F.min("from_poll").alias("first_poll_id"),
        F.min_by(F.floor(F.col("gap") / 60).cast("bigint"), "from_poll").alias("first_transfer_min"),
        (F.max("to_poll") == 2**63 - 1).alias("came_true"),
    )
