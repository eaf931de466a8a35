"""Run, track and poll analytics and the two models on small made-up rows."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from railstats.config import DEFAULT
from railstats.plans.history import track_change_notices
from railstats.plans.prediction import delay_prediction_model, on_time_classifier, passage_features
from railstats.plans.raw import load_report, network_announcements, rebuild_raw_announcements
from railstats.plans.runs import missed_connections, route_variants, trains_between
from railstats.schemas import POLL_LOG
from tests.builders import announcement, landed


def at(clock, day="2026-03-27"):
    return f"{day}T{clock}:00.000+01:00"


def log(spark, *polls):
    rows = [(p, "announcements", "default", None, None, asked, got, 200, None) for p, asked, got in polls]
    return spark.createDataFrame(rows, POLL_LOG)


def test_missed_connections_in_full(spark):
    t = datetime(2026, 3, 27, 8)

    def passage(train, activity, due, late):
        return ("Srp", train, activity, t + timedelta(minutes=due), None if late is None else t + timedelta(minutes=due + late))

    rows = [
        passage("1", "Ankomst", 0, 9),
        passage("1", "Avgang", 2, 0),  # the same train
        passage("2", "Avgang", 1, 0),  # too soon to be planned
        passage("3", "Avgang", 2, 0),
        passage("4", "Avgang", 10, 0),
        passage("5", "Avgang", 10, 1),  # still two minutes to change
        passage("6", "Avgang", 11, -9),  # too late to be planned
        passage("7", "Avgang", 5, None),
    ]
    columns = "location_signature string, train_ident string, activity_type string, advertised_time timestamp, effective_time timestamp"
    found = missed_connections(spark.createDataFrame(rows, columns)).collect()
    arrival = ("Srp", "1", t)
    assert sorted(tuple(r) for r in found) == [
        (*arrival, "3", t + timedelta(minutes=2), 2, -7),
        (*arrival, "4", t + timedelta(minutes=10), 10, 1),
    ]


def test_load_report(spark):
    rows = [
        announcement(1, 0, "7", "Srp", "Avgang", at("08:00")),
        announcement(1, 0, "7", "Srp", "Avgang", at("08:00")),
        announcement(1, 1, None, "Srp", "Avgang", at("08:00")),
        announcement(2, 0, "7", "Elsewhere", "Avgang", at("08:00")),
        announcement(3, 0, "7", "Srp", "Avgang", at("08:00")),
        announcement(3, 1, "8", "Srp", "Avgang", at("08:00")),
    ]
    found = load_report(landed(spark, rows)).orderBy("poll_id").collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 1, 1, 0, 1), (2, 0, 0, 0, 0, 0, 1), (3, 2, 0, 2, 1, 1, 2)]


def test_track_changes_within_the_last_hour(spark):
    tracks = ["1", "1", "2", None, "3", "1"]
    rows = [announcement(p, 0, "7", "Srp", "Avgang", at("08:00"), TrackAtLocation=x) for p, x in enumerate(tracks, 1)]
    due = datetime.fromisoformat("2026-03-27T08:00:00+01:00")
    polls = log(spark, *[(p, due - timedelta(minutes=m), None) for p, m in ((1, 300), (2, 200), (3, 61), (5, 60), (6, 0))])
    assert [tuple(r) for r in track_change_notices(landed(spark, rows), polls).collect()] == [("Srp", date(2026, 3, 27), 1, 2)]


def run(train, day, *stops, **extra):
    return [announcement(1, i, train, s, a, at(f"08:{i:02d}", day), **extra) for i, (s, a) in enumerate(stops)]


def test_routes_and_the_unreported_stretch(spark):
    full = (("A", "Avgang"), ("Lmm", "Ankomst"), ("Lmm", "Avgang"), ("Srp", "Ankomst"))
    rows = run("7", "2026-03-25", *full) + run("7", "2026-03-26", *full[:2]) + run("7", "2026-03-27", *full)
    rows += run("8", "2026-03-27", *full, Canceled=True)
    landed_rows = landed(spark, [r | {"element_no": i} for i, r in enumerate(rows)])
    found = route_variants(network_announcements(landed_rows)).orderBy("first_day").collect()
    assert [(r.train_ident, r.stations, r.n_days, r.is_usual) for r in found] == [
        ("7", ["A", "Lmm", "Srp"], 2, True),
        ("7", ["A", "Lmm"], 1, False),
    ]
    trains = spark.createDataFrame([("7", date(2026, 3, 25), "Tåg")], "train_ident string, operating_day date, train_type string")
    current = rebuild_raw_announcements(landed_rows)
    passed = trains_between(current, trains, "Lmm", "Srp", "east", "west").orderBy("operating_day").collect()
    assert [(r.operating_day.day, r.direction, r.train_type) for r in passed] == [(25, "east", "Tåg"), (27, "east", None)]
    assert all(r.window_end - r.window_start == timedelta(minutes=1) for r in passed)


def made_up_traffic(spark):
    """Twenty days on which even train numbers run on time and odd ones twelve minutes late."""
    rows = spark.range(20 * 40).select(
        (F.col("id") % 40).cast("string").alias("train_ident"),
        F.date_add(F.lit("2026-03-01").cast("date"), F.floor(F.col("id") / 40).cast("int")).alias("operating_day"),
        F.lit("Srp").alias("location_signature"),
        F.lit("Avgang").alias("activity_type"),
        F.lit("Östtåg").alias("operator"),
        (F.col("id") % 2 * 12).alias("late"),
    )
    due = F.col("operating_day").cast("timestamp") + F.expr("INTERVAL 8 HOURS")
    return rows.withColumn("advertised_time", due).withColumn("actual_time", due + F.make_dt_interval(mins=F.col("late").cast("int")))


def test_models_learn_from_past_results(spark):
    passages = made_up_traffic(spark)
    features = passage_features(landed(spark, []), passages, log(spark), cfg=DEFAULT)
    delay = {r.split: r for r in delay_prediction_model(features).collect()}["test"]
    assert delay.rmse < delay.baseline_rmse / 2
    on_time = {r.split: r for r in on_time_classifier(features).collect()}["test"]
    assert on_time.auc > 0.95 and on_time.accuracy > on_time.on_time_rate


def test_features_use_no_later_poll(spark):
    due = datetime.fromisoformat("2026-03-27T08:00:00+01:00")
    rows = [announcement(p, 0, "7", "Srp", "Avgang", at("08:00"), EstimatedTimeAtLocation=at(f"08:{m}")) for p, m in ((1, 10), (2, 20), (3, 30))]
    passages = spark.createDataFrame(
        [("7", due.date(), "Srp", "Avgang", None, due, None)],
        "train_ident string, operating_day date, location_signature string, activity_type string, operator string, advertised_time timestamp, actual_time timestamp",
    )
    after = log(spark, *[(p, due + timedelta(minutes=p), None) for p in (1, 2, 3)])
    before = log(spark, (1, due + timedelta(minutes=1), None), (2, due - timedelta(minutes=5), None), (3, due - timedelta(hours=3), None))
    seen = [passage_features(landed(spark, rows), passages, polls).first() for polls in (after, before)]
    assert [(r.has_early_estimate, r.early_estimate, r.has_ahead_estimate, r.ahead_estimate, r.delay) for r in seen] == [
        (0.0, 0.0, 0.0, 0.0, None),
        (1.0, 20.0, 1.0, 30.0, None),
    ]
