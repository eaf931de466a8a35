"""Fields that change their type between loads (all rows are made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from railstats.plans.lake import RAW_ANNOUNCEMENTS, Lake
from railstats.session import fresh_dir
from tests.builders import announcement, landed

DAYS = ("2026-03-29", "2026-03-30", "2026-03-31", "2026-04-01")
VALUES = (1, 1.5, "typ 1", None)


def load(lake, i):
    row = [announcement(i + 1, 0, str(i), "Srp", "Avgang", f"{DAYS[i]}T08:00:00.000+02:00")]
    batch = landed(lake.spark, row)
    lake.load_announcements(batch if VALUES[i] is None else batch.withColumn("NewX", F.lit(VALUES[i])), None)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (2, 3, 0, 1), (3, 1, 0, 2)])
def test_every_value_stays_readable_whatever_type_came_first(spark, order):
    lake = Lake(spark, fresh_dir(spark, "test-lake"))
    for n, i in enumerate(order):
        load(lake, i)
        assert lake.raw_announcements().count() == n + 1
    for i in order:
        load(lake, i)
    stored = {r["advertised_train_ident"]: r["new_x"] for r in lake.raw_announcements().collect()}
    assert stored == {"0": "1", "1": "1.5", "2": "typ 1", "3": None}


def test_whole_numbers_and_fractions_are_read_as_numbers(spark):
    lake = Lake(spark, fresh_dir(spark, "test-lake"))
    load(lake, 0)
    load(lake, 1)
    assert sorted(r["new_x"] for r in lake.raw_announcements().collect()) == [1.0, 1.5]


def test_members_of_array_elements_may_change_type_too(spark):
    lake = Lake(spark, fresh_dir(spark, "test-lake"))
    for i, level in enumerate((2, "high")):
        row = [announcement(i + 1, 0, str(i), "Srp", "Avgang", f"{DAYS[i]}T08:00:00.000+02:00", Deviation=[{"Code": "A", "Description": "b"}])]
        batch = landed(spark, row).withColumn("level", F.lit(level))
        lake.load_announcements(batch.withColumn("Deviation", F.transform("Deviation", lambda d: d.withField("Level", F.col("level")))).drop("level"), None)
    rows = lake.raw_announcements().orderBy("poll_id").collect()
    assert [r["deviation"][0].asDict() for r in rows] == [
        {"code": "A", "description": "b", "level": "2"},
        {"code": "A", "description": "b", "level": "high"},
    ]


def test_a_merge_opens_no_file_of_other_days(spark):
    lake = Lake(spark, fresh_dir(spark, "test-lake"))
    load(lake, 0)
    # A day whose file is no Parquet: whoever opens it fails.
    broken = f"{lake.path(RAW_ANNOUNCEMENTS)}/operating_day=2026-05-01"
    spark.createDataFrame([("made-up text",)], "value string").write.text(broken)
    load(lake, 1)
    days = lake.raw_announcements().where(F.col("operating_day") < "2026-05-01")
    assert days.count() == 2
