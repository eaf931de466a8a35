"""Lake loads: windows, replays, late polls, child replacement, schema growth and incremental marts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from railstats.jobs import ingest, marts
from railstats.operators.filters import resolve_window
from railstats.plans.lake import Lake
from railstats.plans.raw import rebuild_raw_announcements
from railstats.session import fresh_dir
from railstats.sources.landed import LandedTables
from tests.builders import announcement, landed, loc


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


KEYCOLS = ("advertised_train_ident", "location_signature", "activity_type", "advertised_time_at_location", "poll_id", "element_no")


def test_default_load_window_and_replay(spark, sample):
    t = LandedTables(spark, sample)
    lake = Lake(spark, fresh_dir(spark, "test-lake"))
    window = resolve_window(date(2026, 3, 29))
    lake.load_announcements(t.announcement_polls(), window)
    first = rows(lake.raw_announcements(), *KEYCOLS)
    lo, hi = window.bounds
    expected = rebuild_raw_announcements(t.announcement_polls()).where(
        (F.col("advertised_time_at_location") >= F.lit(lo)) & (F.col("advertised_time_at_location") < F.lit(hi))
    )
    assert first == rows(expected, *KEYCOLS)
    lake.load_announcements(t.announcement_polls(), window)
    assert rows(lake.raw_announcements(), *KEYCOLS) == first


def test_windowed_loads_in_any_order_equal_rebuild(spark, sample):
    t = LandedTables(spark, sample)
    lake = Lake(spark, fresh_dir(spark, "test-lake"))
    polls = t.announcement_polls()
    cut = 202604010000000
    lake.load_announcements(polls.where(F.col("poll_id") >= cut), None)
    lake.load_announcements(polls.where(F.col("poll_id") < cut), None)
    assert rows(lake.raw_announcements(), *KEYCOLS) == rows(rebuild_raw_announcements(polls), *KEYCOLS)


def test_resent_parent_replaces_children_and_new_field_is_added(spark):
    adv = "2026-03-29T08:00:00.000+02:00"
    first = [announcement(1, 0, "7", "Srp", "Avgang", adv, ToLocation=loc("Y", "Sea"))]
    second = [announcement(2, 0, "7", "Srp", "Avgang", adv, ToLocation=loc("Y"))]
    lake = Lake(spark, fresh_dir(spark, "test-lake"))
    lake.load_announcements(landed(spark, first), None)
    assert lake.child_table("to_location").count() == 2
    extra = landed(spark, second).withColumn("NewField", F.lit("x"))
    lake.load_announcements(extra, None)
    kids = lake.child_table("to_location").collect()
    assert [(r["list_idx"], r["location_name"]) for r in kids] == [(0, "Y")]
    raw = lake.raw_announcements()
    assert "new_field" in raw.columns and raw.first()["new_field"] == "x"


def test_late_older_poll_never_overwrites(spark):
    adv = "2026-03-29T08:00:00.000+02:00"
    newer = [announcement(5, 0, "7", "Srp", "Avgang", adv, TrackAtLocation="2")]
    older = [announcement(4, 3, "7", "Srp", "Avgang", adv, TrackAtLocation="1")]
    lake = Lake(spark, fresh_dir(spark, "test-lake"))
    lake.load_announcements(landed(spark, newer), None)
    lake.load_announcements(landed(spark, older), None)
    assert [r["track_at_location"] for r in lake.raw_announcements().collect()] == ["2"]


def test_incremental_refresh_equals_full_rebuild(spark, sample):
    inc = marts.incremental_fact_refresh(spark, sample)
    full = marts.passage_facts(spark, sample)
    cols = full.columns
    assert rows(inc, *cols) == rows(full, *cols)


def test_loads_reject_bad_window_arguments():
    with pytest.raises(ValueError):
        resolve_window(date(2026, 4, 1), first=date(2026, 3, 30))


def test_load_jobs_match_rebuild_over_window(spark, sample):
    out = ingest.load_announcements_days_back(spark, sample)
    lo, hi = resolve_window(date(2026, 4, 5), days_back=2).bounds
    polls = LandedTables(spark, sample).announcement_polls()
    exp = rebuild_raw_announcements(polls).where(
        (F.col("advertised_time_at_location") >= F.lit(lo)) & (F.col("advertised_time_at_location") < F.lit(hi))
    )
    assert out.columns == exp.columns
    assert rows(out, *KEYCOLS) == rows(exp, *KEYCOLS)
