"""Loads read and move only what they need (all rows are made up for the tests)."""

from railstats.operators.upsert import at_marked_positions, mark_positions
from railstats.plans.lake import Lake
from railstats.plans.raw import load_candidates
from railstats.session import fresh_dir
from railstats.streaming import upserts
from tests.builders import announcement, landed


def polls(spark, *poll_ids):
    times = {"AdvertisedTimeAtLocation": "2026-04-01T08:00:00.000+02:00", "EstimatedTimeAtLocation": "2026-04-01T08:05:00.000+02:00"}
    return landed(spark, [announcement(p, 0, "1", "Srp", "Avgang", times["AdvertisedTimeAtLocation"], **times) for p in poll_ids])


def test_only_rows_at_marked_positions_go_on(spark):
    positions = [(p, e) for p in (1, 2) for e in (0, 1, 7, 8, 32768, 32769, 70000)] + [(None, 1), (1, None)]
    rows = spark.createDataFrame(positions, "poll_id long, element_no long")
    newest = [(1, 0), (1, 8), (1, 32768), (2, 7), (2, 32769), (2, 70000)]
    kept = at_marked_positions(rows, mark_positions(spark.createDataFrame(newest, rows.schema)))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*newest, (None, 1), (1, None)], key=str)


def test_a_load_sorts_whole_rows_of_the_newest_poll_only(spark, monkeypatch):
    lake, merged = Lake(spark, fresh_dir(spark, "lake")), []
    merge = Lake.merge_announcements
    monkeypatch.setattr(Lake, "merge_announcements", lambda self, batch, *days: merged.append(batch.count()) or merge(self, batch, *days))
    assert lake.load_announcements(polls(spark, 1, 2, 3, 3), None).n_rows == 1
    assert merged == [2]
    assert [r.poll_id for r in lake.raw_announcements().collect()] == [3]


def test_stations_are_chosen_before_rows_are_checked(spark):
    plan = load_candidates(polls(spark, 1), ["Srp"])._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Filter" in line)
    assert condition.index("Srp") < condition.index("RLIKE")


def test_stream_steps_read_only_their_columns(spark):
    landing, plans = fresh_dir(spark, "landing") + "/new polls", []
    polls(spark, 1, 2).write.parquet(landing)

    def apply(batch):
        ids = batch.select("poll_id")
        plans.append((sorted(r.poll_id for r in ids.collect()), ids._jdf.queryExecution().executedPlan().toString()))

    upserts._run_on_announcements(spark, landing, apply, fresh_dir(spark, "checkpoint"), None)
    [(ids, plan)] = plans
    assert ids == [1, 2] and "ReadSchema: struct<poll_id:bigint>" in plan


def test_alerts_leave_stored_times_in_place(spark):
    lake, landing, checkpoint = Lake(spark, fresh_dir(spark, "lake")), fresh_dir(spark, "landing"), fresh_dir(spark, "checkpoint")
    stored = []
    for poll in (1, 2):
        polls(spark, poll).write.mode("append").parquet(landing)
        upserts.stream_alerts(spark, landing, lake, checkpoint)
        stored.append(set(lake.read(upserts.EXPECTED_TIMES).inputFiles()))
    assert stored[0] < stored[1]
