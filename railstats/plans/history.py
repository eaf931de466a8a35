"""Analytics over the landing history: how announcements, stations and the
source itself changed from poll to poll.

Per-announcement histories partition the keyed landed rows once on the
business key, ordered by landing; dropping landed copies (which share
``(poll_id, element_no)``), change detection and the winner lookup all reuse
that partitioning and sort (a key has about a dozen rows, so there is no
skew). Aggregates that copies cannot change read the keyed rows directly and
combine them partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railstats.config import DEFAULT, RailConfig
from railstats.functions.expressions import delay_minutes, direction, effective_time, first_element
from railstats.functions.timefn import epoch_minute, operating_day, parse_instant
from railstats.operators.joins import broadcast_checked
from railstats.operators.upsert import latest_by_key
from railstats.plans.raw import keyed_rows
from railstats.schemas import ANNOUNCEMENT_KEY, LANDING_ORDER

KEY = list(ANNOUNCEMENT_KEY)
ADVERTISED = "advertised_time_at_location"


def key_window() -> Window:
    return Window.partitionBy(*KEY).orderBy(*LANDING_ORDER)


def keyed_history(landed: DataFrame, cfg: RailConfig = DEFAULT, stations=None) -> DataFrame:
    """Keyed landed rows, one per (poll, element), partitioned on the key and ordered by landing.

    Landed copies are adjacent in the key window and dropped by comparing
    each row's landing position with the previous one; later windows over
    the same key and order reuse this partitioning and sort.
    """
    df = keyed_rows(landed, cfg)
    if stations is not None:
        df = df.where(F.col("location_signature").isin(*stations))
    w = key_window()
    copy = (F.lag("poll_id").over(w) == F.col("poll_id")) & (F.lag("element_no").over(w) == F.col("element_no"))
    return df.withColumn("_copy", F.coalesce(copy, F.lit(False))).where(~F.col("_copy")).drop("_copy")


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


TRACKED = ("estimated_time_at_location", "time_at_location", "canceled", "track_at_location", "deleted")


def announcement_change_log(landed: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per key, the first row and every row whose tracked fields differ from the previous row's."""
    df = keyed_history(landed, cfg)
    w = key_window()
    first = F.lag(F.lit(1)).over(w).isNull()
    differs = None
    for c in TRACKED:
        d = ~_same(F.col(c), F.lag(c).over(w))
        differs = d if differs is None else differs | d
    changes = df.withColumn("_changed", first | differs).where(F.col("_changed"))
    return changes.select(
        *KEY,
        F.row_number().over(w).cast("bigint").alias("change_no"),
        "poll_id",
        *TRACKED,
    )


def board_as_known(landed: DataFrame, poll_log: DataFrame, minutes_before: int = 30, cfg: RailConfig = DEFAULT) -> DataFrame:
    """What the board showed for each departure ``minutes_before`` its advertised time.

    Only polls that had landed by then count, whatever landed later; of these the
    newest poll's row is shown, unless it withdraws the departure.
    """
    landings = broadcast_checked(poll_log.where("landed_at is not null").select("poll_id", "landed_at"), cfg.broadcast_byte_limit)
    departures = keyed_rows(landed, cfg).where(F.col("activity_type") == "Avgang").join(landings, "poll_id")
    known = departures.where(F.unix_micros("landed_at") <= F.unix_micros(ADVERTISED) - minutes_before * 60_000_000)
    shown = latest_by_key(known, KEY).where(~F.coalesce("deleted", F.lit(False)))
    to_signature = first_element(F.col("to_location"), "location_name")
    expected = effective_time(F.col("time_at_location"), F.col("estimated_time_at_location"))
    return shown.select(
        F.col("advertised_train_ident").alias("train_ident"),
        "location_signature",
        F.col(ADVERTISED).alias("advertised_time"),
        to_signature.alias("to_signature"),
        direction(to_signature, cfg).alias("direction"),
        F.col("track_at_location").alias("track"),
        delay_minutes(F.col(ADVERTISED), expected).alias("delay_minutes"),
        "canceled",
        "poll_id",
    )


def winners(history: DataFrame, fields: list[str]) -> DataFrame:
    """Per key, ``fields`` of the winning (highest poll, element) row, by aggregation."""
    order = F.struct(*LANDING_ORDER)
    return history.groupBy(*KEY).agg(*[F.max_by(c, order).alias(f"final_{c}") for c in fields])


LEAD_BUCKETS = ((0, "after"), (15, "0-15"), (30, "15-30"), (60, "30-60"), (120, "60-120"))


def _lead_bucket(lead: Column) -> Column:
    expr = None
    for upper, label in LEAD_BUCKETS:
        expr = F.when(lead < upper, F.lit(label)) if expr is None else expr.when(lead < upper, F.lit(label))
    return expr.otherwise(F.lit("120+"))


def estimate_accuracy_by_lead_time(landed: DataFrame, poll_log: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Estimate error against the final actual time, by minutes between the poll's request and the actual."""
    hist = keyed_history(landed, cfg)
    w = Window.partitionBy(*KEY)
    final_actual = F.max_by("time_at_location", F.struct(*LANDING_ORDER)).over(w)
    rows = hist.select("poll_id", "estimated_time_at_location", final_actual.alias("final_actual")).where(
        F.col("estimated_time_at_location").isNotNull() & F.col("final_actual").isNotNull()
    )
    polls = broadcast_checked(poll_log.select("poll_id", "requested_at"))
    rows = rows.join(polls, "poll_id")
    lead = epoch_minute(F.col("final_actual")) - epoch_minute(F.col("requested_at"))
    err = epoch_minute(F.col("estimated_time_at_location")) - epoch_minute(F.col("final_actual"))
    return (
        rows.select(_lead_bucket(lead).alias("lead_bucket"), err.alias("err"))
        .groupBy("lead_bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("err").alias("mean_error"), F.avg(F.abs("err")).alias("mean_abs_error"))
    )


def stale_rescheduled_announcements(landed: DataFrame, poll_log: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Keys whose winning row is withdrawn ('deleted') or that a later default poll covering them no longer sent ('vanished').

    Copies do not change a maximum, so keyed rows are aggregated directly.
    """
    hist = keyed_rows(landed, cfg)
    keys = hist.groupBy(*KEY).agg(
        F.max("poll_id").alias("last_poll_id"),
        F.max_by("deleted", F.struct(*LANDING_ORDER)).alias("_deleted"),
    )
    day = 86400
    polls = poll_log.where(
        (F.col("resource") == "announcements") & (F.col("mode") == "default") & (F.col("http_status") == 200)
    ).select(
        F.col("poll_id").alias("covering_poll"),
        parse_instant(F.col("window_from")).alias("w_from"),
        parse_instant(F.col("window_to")).alias("w_to"),
    )
    polls = polls.withColumn(
        "bucket",
        F.explode(F.sequence(F.floor(F.unix_seconds("w_from") / day), F.floor((F.unix_seconds("w_to") - 1) / day))),
    )
    polls = broadcast_checked(polls)
    cand = keys.where(~F.coalesce(F.col("_deleted"), F.lit(False))).withColumn(
        "bucket", F.floor(F.unix_seconds(ADVERTISED) / day)
    )
    vanished = (
        cand.join(polls, "bucket")
        .where(
            (F.col("covering_poll") > F.col("last_poll_id"))
            & (F.col(ADVERTISED) >= F.col("w_from"))
            & (F.col(ADVERTISED) < F.col("w_to"))
        )
        .select(*KEY, "last_poll_id")
        .distinct()
        .withColumn("reason", F.lit("vanished"))
    )
    deleted = keys.where(F.col("_deleted")).select(*KEY, "last_poll_id", F.lit("deleted").alias("reason"))
    return deleted.unionByName(vanished)


def track_changes(landed: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Keys whose track differs between the first poll that gave one and the current row.

    Copies change neither the first, the final nor the distinct tracks, so
    keyed rows are aggregated directly.
    """
    hist = keyed_rows(landed, cfg)
    order = F.struct(*LANDING_ORDER)
    tracked = F.col("track_at_location").isNotNull()
    per_key = hist.groupBy(*KEY).agg(
        F.min_by(F.when(tracked, F.col("track_at_location")), F.when(tracked, order)).alias("first_track"),
        F.max_by("track_at_location", order).alias("final_track"),
        F.count_distinct("track_at_location").alias("n_tracks"),
    )
    return per_key.where(
        F.col("first_track").isNotNull() & F.col("final_track").isNotNull() & (F.col("first_track") != F.col("final_track"))
    )


def service_notices(landed: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Distinct free-text notices: announcements reached, first and last poll, length in code points.

    The distinct key count is planned as a pre-aggregation on (notice, key),
    so a notice carried by a large share of all rows is spread over tasks.
    """
    rows = keyed_rows(landed, cfg).select(*KEY, "poll_id", F.explode("other_information").alias("o"))
    rows = rows.select(*KEY, "poll_id", F.col("o.description").alias("description")).where(F.col("description").isNotNull())
    per_key = rows.groupBy("description", *KEY).agg(F.min("poll_id").alias("lo"), F.max("poll_id").alias("hi"))
    return per_key.groupBy("description").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.min("lo").alias("first_poll_id"),
        F.max("hi").alias("last_poll_id"),
    ).withColumn("n_chars", F.char_length("description").cast("bigint"))


def deviation_counts(network: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per station, day, code and description: current announcements carrying that deviation."""
    rows = network.select(
        "location_signature",
        operating_day(F.col(ADVERTISED), cfg.tz).alias("operating_day"),
        F.explode(F.array_distinct("deviation")).alias("d"),
    )
    return rows.groupBy(
        "location_signature", "operating_day", F.col("d.code").alias("code"), F.col("d.description").alias("description")
    ).agg(F.count(F.lit(1)).alias("n_announcements"))


def operating_day_vs_run_date(network: DataFrame, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Runs (train, run date) whose passages fall on more than one operating day."""
    df = network.select(
        "advertised_train_ident",
        operating_day(F.col("scheduled_departure_date_time"), cfg.tz).alias("run_date"),
        operating_day(F.col(ADVERTISED), cfg.tz).alias("operating_day"),
    ).where(F.col("run_date").isNotNull())
    return (
        df.groupBy("advertised_train_ident", "run_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("operating_day").alias("first_operating_day"),
            F.max("operating_day").alias("last_operating_day"),
            F.count_if(F.col("operating_day") > F.col("run_date")).alias("n_rows_after_run_date"),
        )
        .where(F.col("first_operating_day") != F.col("last_operating_day"))
    )


def source_field_coverage(landed: DataFrame) -> DataFrame:
    """Per landed column: non-NULL rows and the first and last poll sending it, from a single scan."""
    fields = [c for c in landed.columns if c not in LANDING_ORDER]
    aggs = []
    for i, c in enumerate(fields):
        present = F.col(f"`{c}`").isNotNull()
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.min(F.when(present, F.col("poll_id"))).alias(f"lo{i}"),
            F.max(F.when(present, F.col("poll_id"))).alias(f"hi{i}"),
        ]
    wide = landed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col(f"n{i}").cast("bigint").alias("n_rows"),
                F.col(f"lo{i}").alias("first_poll_id"),
                F.col(f"hi{i}").alias("last_poll_id"),
            )
            for i, c in enumerate(fields)
        ]
    )
    return wide.select(F.inline(rows))


def duplicate_landings(landed: DataFrame) -> DataFrame:
    """Polls whose rows were landed more than once: rows, distinct elements, surplus rows."""
    per_element = landed.groupBy("poll_id", "element_no").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_element.groupBy("poll_id")
        .agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_elements"))
        .withColumn("n_duplicates", F.col("n_rows") - F.col("n_elements"))
        .where(F.col("n_duplicates") > 0)
    )


STATION_TRACKED = ("advertised_location_name", "advertised", "deleted", "geometry__wgs84")


def station_history(stations: DataFrame) -> DataFrame:
    """Versions of each station across polls: a new version where name, flags or geometry change."""
    latest_in_body = Window.partitionBy("location_signature", "poll_id").orderBy(F.col("element_no").desc())
    per_poll = (
        stations.withColumn("_rn", F.row_number().over(latest_in_body)).where(F.col("_rn") == 1).drop("_rn")
    )
    w = Window.partitionBy("location_signature").orderBy("poll_id")
    first = F.lag(F.lit(1)).over(w).isNull()
    differs = None
    for c in STATION_TRACKED:
        d = ~_same(F.col(c), F.lag(c).over(w))
        differs = d if differs is None else differs | d
    versions = per_poll.withColumn("_changed", first | differs).where(F.col("_changed")).select("location_signature", F.col("poll_id").alias("valid_from_poll"), *STATION_TRACKED)
    return versions.select(
        "location_signature",
        "valid_from_poll",
        F.lead("valid_from_poll").over(Window.partitionBy("location_signature").orderBy("valid_from_poll")).alias("valid_to_poll"),
        *STATION_TRACKED,
    )


def track_change_notices(landed: DataFrame, poll_log: DataFrame, minutes: int = 60, cfg: RailConfig = DEFAULT) -> DataFrame:
    """Per station and day, departures whose track changed within ``minutes`` before they were due, and those changes.

    Landed copies repeat their track, so they are no change.
    """
    rows = keyed_rows(landed, cfg).where((F.col("activity_type") == "Avgang") & F.col("track_at_location").isNotNull())
    before = F.lag("track_at_location").over(key_window())
    changes = rows.select(*KEY, "poll_id", (before != F.col("track_at_location")).alias("changed")).where("changed")
    notice = F.unix_micros(ADVERTISED) - F.unix_micros("requested_at")
    late = changes.join(broadcast_checked(poll_log.select("poll_id", "requested_at")), "poll_id").where(
        notice.between(0, minutes * 60_000_000)
    )
    per_departure = late.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_departure.groupBy("location_signature", operating_day(F.col(ADVERTISED), cfg.tz).alias("operating_day")).agg(
        F.count(F.lit(1)).alias("n_departures"), F.sum("n").alias("n_changes")
    )
