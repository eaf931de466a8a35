"""Scans of landed responses, station loading rules, child rows and the remaining history queries."""

import json
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from railstats.jobs import ingest
from railstats.plans import history as plan_history
from railstats.operators.children import attach_first_children, split_child_tables
from railstats.plans.models import stage_announcements
from railstats.plans.raw import load_stations, rebuild_raw_announcements
from railstats.sources.landed import LandedTables
from railstats.sources.responses import scan_announcement_files, scan_station_files, scan_stations
from tests.builders import announcement, landed, loc, responses, station, station_body


def test_station_bodies_dirty_cases(spark):
    # Made-up bodies: an empty result, an error object, a duplicate within a body, a rename in a later poll.
    bodies = [
        (1, station_body([station("A", "Alfa", "POINT (1 2)"), station("A", "Alfa bis"), station("B", "Beta", county=(13,))])),
        (2, json.dumps({"RESPONSE": {"RESULT": [{}]}})),
        (3, json.dumps({"RESPONSE": {"RESULT": [{"ERROR": {"MESSAGE": "too many objects"}}]}})),
        (4, station_body([station("C", "Ceta", omit_deleted=True)])),
        (5, station_body([station("A", "Alfa renamed")])),
    ]
    df = responses(spark, bodies)
    scanned = scan_stations(df)
    assert scanned.count() == 5
    assert [r["deleted"] for r in scanned.where("location_signature = 'C'").collect()] == [None]
    got = {r["location_signature"]: (r["advertised_location_name"], r["poll_id"], r["element_no"]) for r in load_stations(df).collect()}
    assert got == {"A": ("Alfa renamed", 5, 0), "C": ("Ceta", 4, 0)}


def land(folder, name, text):
    Path(folder).mkdir(parents=True, exist_ok=True)
    (Path(folder) / name).write_text(text, encoding="utf-8")


def test_station_files_equal_table_scan(spark, sample, tmp_path):
    t = LandedTables(spark, sample)
    folder = str(tmp_path / "stations")
    for r in t.station_responses().collect():
        land(folder, f"{r['poll_id']}.json", r["body"])
    from_files = scan_station_files(spark, folder)
    from_table = scan_stations(t.station_responses())
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))


def test_announcement_files_round_trip(spark, tmp_path):
    rows = [
        announcement(202603290410000, 0, "1", "Srp", "Avgang", "2026-03-29T08:00:00.000+02:00", ToLocation=loc("Y", "Sea")),
        announcement(202603290410000, 1, "2", "Lmm", "Ankomst", "2026-03-29T09:00:00.000+02:00"),
    ]
    folder = str(tmp_path / "announcements")
    elements = [{k: v for k, v in r.items() if k not in ("poll_id", "element_no") and v is not None} for r in rows]
    body = json.dumps({"RESPONSE": {"RESULT": [{"TrainAnnouncement": elements}]}})
    land(folder, "202603290410000.json", body)
    got = scan_announcement_files(spark, folder)
    expected = landed(spark, rows)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))


def test_first_elements_equal_child_join(spark, sample):
    current = rebuild_raw_announcements(LandedTables(spark, sample).announcement_polls())
    staged = stage_announcements(current)
    joined = attach_first_children(current.select(*current.columns[:4]), split_child_tables(current))
    cols = ["from_signature", "to_signature", "product_name", "traffic_type"]
    a = staged.select("train_ident", "location_signature", "activity_type", "advertised_time", *cols)
    b = joined.select(F.col("advertised_train_ident").alias("train_ident"), "location_signature", "activity_type",
                      F.col("advertised_time_at_location").alias("advertised_time"), *cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and joined.count() == current.count()


def test_child_rows_count(spark, sample):
    current = rebuild_raw_announcements(LandedTables(spark, sample).announcement_polls()).toPandas()
    want = sum(len(x) if x is not None else 0 for c in ("from_location", "to_location", "product_information", "type_of_traffic") for x in current[c])
    assert ingest.announcement_child_rows(spark, sample).count() == want


def test_scan_keeps_every_row(spark, sample):
    n = pd.read_parquet(f"{sample}/announcement_polls.parquet").shape[0]
    df = ingest.scan_announcements(spark, sample)
    assert df.count() == n and df.columns[:4] == ["advertised_train_ident", "location_signature", "activity_type", "advertised_time_at_location"]
    assert df.columns[-2:] == ["poll_id", "element_no"]


def test_station_history_versions(spark):
    bodies = [
        (1, station_body([station("A", "Alfa")])),
        (2, station_body([station("A", "Alfa"), station("B", "Beta")])),
        (3, station_body([station("B", "Beta")])),
        (4, station_body([station("A", "Alfa 2", deleted=True)])),
    ]
    got = plan_history.station_history(scan_stations(responses(spark, bodies))).orderBy("location_signature", "valid_from_poll")
    assert [tuple(r)[:4] for r in got.collect()] == [("A", 1, 4, "Alfa"), ("A", 4, None, "Alfa 2"), ("B", 2, None, "Beta")]
