"""Streams and refreshes: interrupted runs, repeated polls, days left empty, fields the source adds (made-up rows)."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from railstats.jobs import ingest
from railstats.plans.lake import DIM, Lake, read_published
from railstats.streaming import upserts
from tests.builders import announcement, landed, loc, responses, station, station_body

DAY = date(2026, 3, 29)
DUE = "2026-03-29T08:00:00.000+02:00"
LATE = "2026-03-29T08:20:00.000+02:00"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def land(spark, tmp_path, *rows):
    landed(spark, rows).write.mode("append").parquet(str(tmp_path / "landing"))


def paths(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "checkpoint")


def test_run_that_failed_before_the_derived_table_completes_it_later(spark, lake, tmp_path, monkeypatch):
    landing, checkpoint = paths(tmp_path)
    land(spark, tmp_path, announcement(1, 0, "7", "Srp", "Avgang", DUE, TimeAtLocation=DUE))
    upserts.stream_punctuality(spark, landing, lake, checkpoint)
    land(spark, tmp_path, announcement(2, 0, "7", "Srp", "Avgang", DUE, TimeAtLocation=LATE))

    def fail(lake, days):
        raise RuntimeError("stopped between the writes")

    with pytest.raises(Exception, match="stopped between the writes"):
        upserts.stream_upsert(spark, landing, lake, checkpoint, refresh=fail)
    assert [r.avg_delay for r in upserts.punctuality_table(lake).collect()] == [0.0]
    upserts.stream_punctuality(spark, landing, lake, checkpoint)
    assert [r.avg_delay for r in upserts.punctuality_table(lake).collect()] == [20.0]


def test_poll_that_lands_twice_counts_once(spark, lake, tmp_path):
    landing, checkpoint = paths(tmp_path)
    rows = [announcement(1, i, str(i), "Srp", "Avgang", DUE) for i in range(3)]
    for _ in range(2):
        land(spark, tmp_path, *rows)
        upserts.stream_departures(spark, landing, lake, checkpoint)
        assert [r.n_departures for r in upserts.departures_table(lake).collect()] == [3]


def test_withdrawn_last_departure_leaves_no_count(spark, lake, tmp_path):
    landing, checkpoint = paths(tmp_path)
    for poll, deleted, left in ((1, False, 1), (2, True, 0)):
        land(spark, tmp_path, announcement(poll, 0, "7", "Srp", "Avgang", DUE, Deleted=deleted))
        upserts.stream_departures(spark, landing, lake, checkpoint)
        assert upserts.departures_table(lake).count() == left


def test_refresh_drops_a_train_without_attributes_and_keeps_other_days(spark, lake, tmp_path):
    lake.load_stations(responses(spark, [(1, station_body([station("Srp", "Skurup")]))]))
    other = announcement(1, 1, "8", "Srp", "Avgang", "2026-03-30T08:00:00.000+02:00", Operator="Östtåg")
    lake.load_announcements(landed(spark, [announcement(1, 0, "7", "Srp", "Avgang", DUE, Operator="Östtåg"), other]), None)
    lake.build_marts()
    assert lake.dimension().count() == 2

    def files(day):
        return {p.name for t in (DIM, "mart/agg_passages_daily") for p in (tmp_path / "lake" / t / f"operating_day={day}").glob("*.parquet")}

    kept, replaced = files("2026-03-30"), files("2026-03-29")
    merge = lake.load_announcements(landed(spark, [announcement(2, 0, "7", "Srp", "Avgang", DUE)]), None)
    assert merge == ([DAY], [DAY], 1)
    lake.build_marts(merge.changed_days)
    assert [r.train_ident for r in lake.dimension().collect()] == ["8"]
    assert lake.summary().count() == 2
    assert files("2026-03-30") == kept and not files("2026-03-29") & replaced
    assert spark.table("stg_train_announcements").count() == 2


def test_fields_the_source_adds_are_kept_at_any_depth(spark, lake, tmp_path):
    landing, checkpoint = paths(tmp_path)

    def respond(response_id, poll_id, train, **fields):
        element = {"AdvertisedTrainIdent": train, "LocationSignature": "Srp", "ActivityType": "Avgang", "AdvertisedTimeAtLocation": DUE}
        body = json.dumps({"RESPONSE": {"RESULT": [{"TrainAnnouncement": [element | fields]}]}})
        columns = "response_id long, poll_id long, first_element_no long, body string"
        spark.createDataFrame([(response_id, poll_id, 0, body), (response_id + 1, poll_id, 9, "no JSON")], columns).write.mode("append").parquet(landing)
        upserts.stream_responses(spark, landing, lake, checkpoint)

    respond(1, 1, "7", Deviation=[{"Code": "A", "Description": "late"}])
    respond(3, 2, "8", Deviation=[{"Level": 2, "Description": "track", "Code": "B"}], NewEquipment=5, Share=0.5, Unset=None)
    respond(5, 3, "9", ToLocation=loc("Y"))
    found = {r.advertised_train_ident: r for r in lake.raw_announcements().collect()}
    assert {t: r.new_equipment for t, r in found.items()} == {"7": None, "8": 5, "9": None}
    assert [tuple(x) for t in "78" for x in found[t].deviation] == [("A", "late", None), ("B", "track", 2)]
    assert found["8"].share == 0.5 and "unset" not in found["8"]
    assert lake.child_table("to_location").select("location_name").collect() == [("Y",)]


def test_rejected_rows_are_stored_once(spark, lake):
    rows = landed(spark, [announcement(1, 0, " ", "Srp", "Avgang", DUE), announcement(1, 1, "7", "Srp", "Avgang", DUE)])
    for _ in range(2):
        lake.load_announcements(rows, None)
    assert [(r.element_no, r.reason) for r in lake.quarantined().collect()] == [(0, "missing train")]
    assert lake.raw_announcements().where(F.col("advertised_train_ident") == " ").count() == 0


def test_readers_see_the_snapshot_until_the_next_one(spark, lake, tmp_path):
    out = str(tmp_path / "published")
    lake.load_stations(responses(spark, [(1, station_body([station("Srp", "Skurup")]))]))
    for poll, train in ((1, "7"), (2, "8")):
        lake.load_announcements(landed(spark, [announcement(poll, 0, train, "Srp", "Avgang", DUE, Operator="Östtåg")]), None)
        lake.build_marts()
        if poll == 2:
            assert [r.train_ident for r in read_published(spark, out, "passages").collect()] == ["7"]
        assert {r.table_name: r.n_rows for r in lake.publish_snapshot(out).collect()} == {
            "fct_train_passages": poll, "agg_passages_daily": 1, "dim_trains": poll, "stg_train_stations": 1,
        }
    for name, source in (("passages", lake.fact()), ("daily", lake.summary())):
        copy = read_published(spark, out, name)
        assert copy.schema.simpleString() == source.schema.simpleString()
        assert sorted(map(str, copy.collect())) == sorted(map(str, source.collect()))


def test_load_all_reports_the_rows_of_both_tables(spark, sample):
    found = {r.table_name: r.n_rows for r in ingest.load_all(spark, sample).collect()}
    assert found == {
        "train_stations": ingest.load_stations(spark, sample).count(),
        "train_announcements": ingest.load_announcements(spark, sample).count(),
    }
