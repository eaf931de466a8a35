"""Loads into a lake, nested fields and the station network on small made-up rows."""

from datetime import date

from pyspark.sql import functions as F

from railstats.jobs import ingest
from railstats.operators.normalize import normalize_announcements
from railstats.plans.lake import Lake
from railstats.plans.runs import station_components
from tests.builders import announcement, landed, loc


def test_emptied_array_replaces_its_elements(spark, tmp_path):
    key = ("1", "Srp", "Avgang", "2026-03-29T08:00:00.000+02:00")
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.load_announcements(landed(spark, [announcement(1, 0, *key, ToLocation=loc("Y", "Sea"))]), None)
    assert lake.child_table("to_location").count() == 2
    lake.load_announcements(landed(spark, [announcement(2, 0, *key)]), None)
    assert lake.child_table("to_location").count() == 0


def test_window_without_rows_loads_nothing(spark, sample):
    empty = ingest.load_announcements(spark, sample, as_of=date(2020, 1, 1))
    assert empty.count() == 0
    assert empty.columns == ingest.load_announcements(spark, sample).columns


def test_struct_fields_count_by_name(spark):
    rows = landed(spark, [announcement(1, 0, "1", "Srp", "Avgang", "2026-03-29T08:00:00.000+02:00", ToLocation=loc("Y", "Sea"))])
    turned = rows.withColumn(
        "ToLocation",
        F.transform("ToLocation", lambda x: F.struct(x["Order"].alias("Order"), F.lit(7).alias("Level"), x["LocationName"].alias("LocationName"), x["Priority"].alias("Priority"))),
    )
    old, new = (normalize_announcements(r).select(F.explode("to_location").alias("x")).select("x.*").collect() for r in (rows, turned))
    assert [r.asDict() | {"level": 7} for r in old] == [r.asDict() for r in new]


def test_long_line_is_one_component(spark):
    # One train along 150 stations, and one at a station of its own.
    stops = spark.range(150).selectExpr("'1' train_ident", "format_string('S%03d', id) location_signature", "id")
    stops = stops.unionByName(spark.sql("select '2' train_ident, 'X' location_signature, 0L id")).select(
        "train_ident",
        "location_signature",
        F.lit("2026-03-29").cast("date").alias("operating_day"),
        F.timestamp_seconds(F.col("id") * 60 + 1_774_800_000).alias("advertised_time"),
        F.lit("Avgang").alias("activity_type"),
    )
    found = {r.location_signature: (r.component_id, r.component_size) for r in station_components(stops).collect()}
    assert found == {f"S{i:03d}": ("S000", 150) for i in range(150)} | {"X": ("X", 1)}
