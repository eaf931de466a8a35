"""Structured Streaming jobs that apply landed polls to the lake as they arrive.

Each stream reads a landing folder of Parquet files with a declared schema
and applies every micro-batch with ``foreachBatch`` through the same keyed
upsert as the batch loads. The upsert keeps the winning landing order
``(poll_id, element_no)`` in the table, so:

* a late, older poll never overwrites newer rows;
* a batch that is replayed after a failure changes nothing (exactly-once effect
  from an at-least-once sink);
* the final table does not depend on how files are grouped into batches.

Progress is checkpointed in ``checkpoint``; a restarted stream resumes with
the files it has not yet committed. ``trigger(availableNow=True)`` processes
what has landed and stops, which is how a scheduled run uses it. No watermark
is set: corrections may arrive days later and must still apply.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railstats.config import DEFAULT, RailConfig
from railstats.functions.timefn import hour_start
from railstats.plans.alerts import connection_alerts, expected_times
from railstats.plans.lake import DAY, Lake, distinct_days
from railstats.plans.models import punctuality_aggs, stage_announcements
from railstats.functions.expressions import delay_minutes, effective_time
from railstats.plans.raw import station_candidates
from railstats.schemas import LANDED_ANNOUNCEMENT, LANDED_ANNOUNCEMENT_RESPONSE, LANDED_STATION_RESPONSE
from railstats.sources.responses import store_elements

PUNCTUALITY = "mart/stream_punctuality_by_day"
DEPARTURES = "mart/stream_departures_per_hour"
EXPECTED_TIMES = "raw/expected_times"
ALERTS = "mart/stream_connection_alerts"


def _run(source: DataFrame, apply, checkpoint: str, wait: bool = True) -> StreamingQuery:
    query = (
        source.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def _run_on_announcements(
    spark: SparkSession, landing: str, apply: Callable[[DataFrame], None], checkpoint: str, max_files_per_trigger: int | None
) -> StreamingQuery:
    """Call ``apply`` with the rows of newly landed announcement files.

    The rows that a stream hands over always carry all their columns. So the stream only
    tells which files are new, and each step reads the columns it needs from them.
    """
    reader = spark.readStream.schema(LANDED_ANNOUNCEMENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def read(batch: DataFrame, epoch_id: int) -> None:
        files = [unquote(r.file_path) for r in batch.distinct().collect()]
        if files:
            apply(spark.read.schema(LANDED_ANNOUNCEMENT).parquet(*files))

    return _run(reader.parquet(landing).select("_metadata.file_path"), read, checkpoint)


def stream_upsert(
    spark: SparkSession,
    landing: str,
    lake: Lake,
    checkpoint: str,
    stations: Sequence[str] | None = DEFAULT.watched_stations,
    max_files_per_trigger: int | None = None,
    refresh: Callable[[Lake, Sequence[date]], None] | None = None,
) -> StreamingQuery:
    """Apply newly landed announcement files to ``lake``'s raw table; optionally refresh derived tables.

    ``refresh(lake, days)`` is called after each batch with the operating days
    its rows fall on, changed or not: a batch repeated after a failure may find
    its rows stored already, but not yet what derives from them.
    """

    def apply(batch: DataFrame) -> None:
        days = lake.load_announcements(batch, None, stations).days
        if refresh is not None and days:
            refresh(lake, days)

    return _run_on_announcements(spark, landing, apply, checkpoint, max_files_per_trigger)


def stream_responses(
    spark: SparkSession,
    landing: str,
    lake: Lake,
    checkpoint: str,
    stations: Sequence[str] | None = DEFAULT.watched_stations,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Apply newly landed JSON responses to ``lake``'s raw table, with every field that they carry.

    The fields are found anew in each batch, so one that the source adds
    becomes a column (or a member of its array's elements) when it first comes.
    """
    reader = spark.readStream.schema(LANDED_ANNOUNCEMENT_RESPONSE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        lake.load_announcements(store_elements(batch), None, stations)

    return _run(reader.parquet(landing), apply, checkpoint)


def refresh_punctuality(lake: Lake, days: Sequence[date]) -> None:
    """Recompute per-station punctuality for ``days`` from the raw table and rewrite those days."""
    staged = stage_announcements(lake.raw_announcements().where(F.col(DAY).isin(list(days))))
    eff = effective_time(F.col("actual_time"), F.col("estimated_time"))
    passages = staged.withColumn("delay_minutes", delay_minutes(F.col("advertised_time"), eff))
    metrics = passages.groupBy("location_signature", DAY).agg(
        F.count("delay_minutes").alias("n_measured"), *punctuality_aggs(lake.cfg)
    )
    lake.write_days(metrics, PUNCTUALITY)


def refresh_departures(lake: Lake, days: Sequence[date]) -> None:
    """Recompute live scheduled departures per station and hour for ``days``, which may have none left."""
    raw = lake.raw_announcements().where(F.col(DAY).isin(list(days)))
    live = raw.where((F.col("activity_type") == "Avgang") & ~F.coalesce(F.col("deleted"), F.lit(False)))
    counts = live.groupBy(
        "location_signature", hour_start(F.col("advertised_time_at_location")).alias("hour_start"), DAY
    ).agg(F.count(F.lit(1)).alias("n_departures"))
    lake.write_days(counts, DEPARTURES, days)


def stream_punctuality(spark: SparkSession, landing: str, lake: Lake, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep punctuality per watched station and operating day current as polls land."""
    return stream_upsert(spark, landing, lake, checkpoint, lake.cfg.watched_stations, max_files_per_trigger, refresh_punctuality)


def stream_departures(spark: SparkSession, landing: str, lake: Lake, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep live scheduled departures per station and hour current over the whole network."""
    return stream_upsert(spark, landing, lake, checkpoint, None, max_files_per_trigger, refresh_departures)


def stream_alerts(spark: SparkSession, landing: str, lake: Lake, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the alerts of broken connections current as polls land.

    The expected times that each poll gave are stored per operating day. A batch adds
    its own and then judges the connections of its days anew, and of the days before:
    a train that arrives before midnight may connect to one after it.
    """

    def apply(batch: DataFrame) -> None:
        times = expected_times(batch, lake.cfg)
        days = distinct_days(times)
        if not days:
            return
        # Rows that land again, or are stored again after a failure, change no alert.
        lake.add_to_days(times, EXPECTED_TIMES)
        arrival_days = sorted({d - timedelta(days=n) for d in days for n in (0, 1)})
        needed = sorted({d + timedelta(days=n) for d in arrival_days for n in (0, 1)})
        alerts = connection_alerts(lake.read(EXPECTED_TIMES).where(F.col(DAY).isin(needed)))
        lake.write_days(alerts.where(F.col(DAY).isin(arrival_days)), ALERTS, arrival_days)

    return _run_on_announcements(spark, landing, apply, checkpoint, max_files_per_trigger)


def alerts_table(lake: Lake) -> DataFrame:
    return lake.read_days(ALERTS, "location_signature").drop(DAY)


def stream_station_upsert(
    spark: SparkSession, landing: str, lake: Lake, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Apply newly landed station response bodies to the raw stations table."""
    reader = spark.readStream.schema(LANDED_STATION_RESPONSE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        lake.merge_stations(station_candidates(batch, lake.cfg))

    return _run(reader.parquet(landing), apply, checkpoint)


def punctuality_table(lake: Lake) -> DataFrame:
    return lake.read(PUNCTUALITY).select("location_signature", DAY, "n_measured", "avg_delay", "on_time_share")


def departures_table(lake: Lake) -> DataFrame:
    return lake.read_days(DEPARTURES, "location_signature").select("location_signature", "hour_start", "n_departures")
