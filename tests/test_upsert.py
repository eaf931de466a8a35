"""Merge laws of the keyed upsert: idempotent, order-free, newest wins whole."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from railstats.operators.upsert import latest_by_key, upsert
from railstats.operators.validate import quarantine
from railstats.plans.raw import rebuild_raw_announcements
from tests.builders import announcement, landed

SCHEMA = "k string, poll_id bigint, element_no bigint, v string"


def state(df):
    return sorted(tuple(r) for r in df.collect())


def brute_force(rows):
    best = {}
    for r in rows:
        if r[0] not in best or (r[1], r[2]) > (best[r[0]][1], best[r[0]][2]):
            best[r[0]] = r
    return sorted(best.values())


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 4), st.integers(0, 3), st.one_of(st.none(), st.text("xyz", max_size=2))),
    min_size=1, max_size=20,
    unique_by=lambda r: (r[1], r[2]),
)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.integers(1, 4))
def test_any_split_and_order_gives_the_same_state(spark, rows, n_batches):
    expected = brute_force(rows)
    shuffled = rows[:]
    random.Random(n_batches).shuffle(shuffled)
    target = None
    for i in range(n_batches):
        part = shuffled[i::n_batches]
        if not part:
            continue
        target = upsert(target, spark.createDataFrame(part, SCHEMA), ["k"])
        target = spark.createDataFrame(target.collect(), SCHEMA)
    assert state(target) == expected
    again = upsert(target, spark.createDataFrame(rows, SCHEMA), ["k"])
    assert state(again) == expected


def test_newest_row_wins_whole_including_nulls(spark):
    rows = [("a", 1, 0, "old"), ("a", 2, 0, None), ("b", 1, 5, "x"), ("b", 1, 4, "y")]
    got = state(latest_by_key(spark.createDataFrame(rows, SCHEMA), ["k"]))
    assert got == [("a", 2, 0, None), ("b", 1, 5, "x")]


def test_rebuild_keeps_watched_valid_keys_and_copies_once(spark):
    # Made-up rows: a copy, a late older poll, a bad time, a missing train, another station.
    rows = [
        announcement(2, 0, "1", "Srp", "Avgang", "2026-03-29T08:00:00.000+02:00", TrackAtLocation="2"),
        announcement(2, 0, "1", "Srp", "Avgang", "2026-03-29T08:00:00.000+02:00", TrackAtLocation="2"),
        announcement(1, 9, "1", "Srp", "Avgang", "2026-03-29T06:00:00.000Z", TrackAtLocation="1"),
        announcement(3, 1, "2", "Srp", "Avgang", "29/03/2026 08:00"),
        announcement(3, 2, None, "Srp", "Avgang", "2026-03-29T08:00:00.000+02:00"),
        announcement(3, 3, "3", "Hc", "Avgang", "2026-03-29T08:00:00.000+02:00"),
        announcement(3, 4, "4", "Lmm", "Passage", "2026-03-29T08:00:00.000+02:00"),
    ]
    df = landed(spark, rows)
    raw = rebuild_raw_announcements(df).collect()
    assert [(r["advertised_train_ident"], r["poll_id"], r["track_at_location"]) for r in raw] == [("1", 2, "2")]
    reasons = {r["element_no"]: r["reason"] for r in quarantine(df).collect()}
    assert reasons == {1: "bad advertised time", 2: "missing train", 4: "unknown activity"}
