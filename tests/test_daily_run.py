"""The daily run, the load of a date range, the network summary, and the quality checks with one planted fault each."""

from datetime import date, datetime

from pyspark.sql import functions as F

from railstats.config import RUN_DATES
from railstats.jobs import ingest, marts
from railstats.operators.filters import resolve_window
from railstats.plans.quality import quality_checks


def test_each_planted_fault_is_reported_once(spark):
    now = datetime(2026, 3, 27, 8)
    east = "Mot Ystad/Simrishamn"
    good = ("1", "Srp", now, "Avgang", east, "Srp", "Sea")
    # Each row differs from the good one in one place; the unknown station is no watched one either.
    bad = [
        (None, *good[1:]),
        ("1", None, *good[2:]),
        ("1", "Srp", None, *good[3:]),
        ("1", "Lund", *good[2:]),
        (*good[:3], "Passage", *good[4:]),
        (*good[:4], "Mot Lund", *good[5:]),
    ]
    fact = spark.createDataFrame(
        [good, *bad],
        "train_ident string, location_signature string, advertised_time timestamp, activity_type string, direction string, from_signature string, to_signature string",
    )
    dimension = spark.createDataFrame([("1", "Tåg"), (None, "Tåg"), ("2", None)], "train_ident string, train_type string")
    summary = spark.createDataFrame([(now.date(),), (None,)], "operating_day date")
    stations = spark.createDataFrame([("Srp",), ("Sea",), (None,)], "location_signature string")

    faulty = quality_checks(fact, dimension, summary, stations).collect()
    assert len(faulty) == 10 and {(r.n_violations, r.passed) for r in faulty} == {(1, False)}
    sound = quality_checks(fact.limit(1), dimension.limit(1), summary.limit(1), stations).collect()
    assert len(sound) == 10 and {(r.n_violations, r.passed) for r in sound} == {(0, True)}


def test_daily_refresh_publishes_its_window(spark, sample):
    published = {r.table_name: r.n_rows for r in marts.daily_refresh(spark, sample).collect()}
    in_window = F.col("operating_day").between(*resolve_window(RUN_DATES.as_of).days)
    assert published == {
        "fct_train_passages": marts.passage_facts(spark, sample).where(in_window).count(),
        "agg_passages_daily": marts.daily_passage_summary(spark, sample).where(in_window).count(),
        "dim_trains": marts.train_dimension(spark, sample).where(in_window).count(),
        "stg_train_stations": marts.stage_stations(spark, sample).count(),
    }
    assert published["fct_train_passages"] > 0


def test_date_range_includes_its_last_day(spark, sample):
    first, last = date(2026, 3, 30), date(2026, 4, 1)
    local_day = F.to_date(F.from_utc_timestamp(F.to_utc_timestamp("advertised_time_at_location", F.current_timezone()), "Europe/Stockholm"))
    loaded = ingest.load_announcements_date_range(spark, sample, first, last)
    everything = ingest.rebuild_raw_announcements(spark, sample).where(local_day.between(first, last))
    key = ["advertised_train_ident", "location_signature", "activity_type", "advertised_time_at_location", "poll_id", "element_no"]
    assert sorted(loaded.select(key).collect()) == sorted(everything.select(key).collect())
    assert loaded.where(local_day == last).count() > 0


def test_network_summary_counts_every_passage(spark, sample):
    summed = marts.network_daily_summary(spark, sample).groupBy("operating_day").agg(F.sum("n_passages").alias("n"))
    counted = marts.network_passage_facts(spark, sample).groupBy("operating_day").count()
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, counted.collect()))
