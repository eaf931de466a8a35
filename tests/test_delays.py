"""Delay causes, recovery, alerts and boards against plain recomputations (all traffic is made up for the tests)."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from railstats.plans.alerts import connection_alerts, expected_times
from railstats.plans.delays import first_causes, recovery_curve
from railstats.plans.history import board_as_known
from railstats.schemas import POLL_LOG
from tests.builders import announcement, landed, loc

START = datetime(2026, 3, 28, 20, 0, tzinfo=timezone.utc)
PASSAGE = "train_ident string, train_type string, location_signature string, activity_type string, advertised_time timestamp, effective_time timestamp, delay_minutes bigint"


def traffic(seed):
    """Trains over two nights, with pauses of more than six hours, late in spells."""
    rng, rows = random.Random(seed), []
    for train in "12345678":
        time, delay = START + timedelta(minutes=rng.randrange(60)), 0
        for stop in range(24):
            delay = rng.choice([delay, delay, 0, 7, 15])
            at = rng.choice("AB") if stop % 2 == 0 else rows[-1][2]
            effective = time + timedelta(minutes=delay, seconds=rng.randrange(60))
            rows.append((train, rng.choice(["x", None]), at, "Ankomst" if stop % 2 == 0 else "Avgang", time, effective, (minute(effective) - minute(time))))
            time += timedelta(minutes=rng.choice([1, 4, 9, 400 if stop % 2 else 2]))
    return rows


def minute(t):
    return int(t.timestamp() // 60)


def runs(rows):
    """Each train's rows in order, cut at gaps of more than six hours."""
    of_train = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[4], r[3] != "Ankomst", r[2])):
        of_train[r[0]].append(r)
    for train in of_train.values():
        run = [train[0]]
        for r in train[1:]:
            if r[4] - run[-1][4] > timedelta(hours=6):
                yield run
                run = []
            run.append(r)
        yield run


@pytest.mark.parametrize("seed", [1, 2])
def test_first_causes_equal_a_plain_walk(spark, seed):
    rows = traffic(seed)
    before = {r: run[i - 1] for run in runs(rows) for i, r in enumerate(run) if i}
    late = [r for r in rows if r[6] > 5]

    def root(r):
        while True:
            if r in before and before[r][6] > 5:
                r = before[r]
                continue
            awaited = [
                a for a in late
                if r[3] == "Avgang" and a[3] == "Ankomst" and a[0] != r[0] and a[2] == r[2] and a[4] < r[4] and r[4] <= a[5] <= r[5]
            ]
            if not awaited:
                return r
            r = min(awaited, key=lambda a: (-a[5].timestamp(), a[0], -a[4].timestamp()))

    expected = defaultdict(list)
    for r in late:
        expected[root(r)].append(r)
    got = first_causes(spark.createDataFrame(rows, PASSAGE)).withColumn("at", F.unix_seconds("advertised_time")).collect()
    assert sorted((r["train_ident"], r["location_signature"], r["activity_type"], r["at"], r["n_passages"], r["n_trains"], r["delay_minutes"]) for r in got) == sorted(
        (c[0], c[2], c[3], int(c[4].timestamp()), len(m), len({r[0] for r in m}), sum(r[6] for r in m)) for c, m in expected.items()
    )
    assert any(len({r[0] for r in m}) > 1 for m in expected.values())


def test_recovery_curve_counts_cut_off_spells_at_risk(spark):
    rows, spells = traffic(3), defaultdict(list)
    for run in runs(rows):
        for i, r in enumerate(run):
            if r[6] > 5 and (i == 0 or run[i - 1][6] <= 5):
                end = next((e for e in run[i + 1 :] if e[6] <= 5), None)
                spells[r[1]].append((max(0, minute((end or run[-1])[5]) - minute(r[5])), end is not None))
    expected = {}
    for kind, found in spells.items():
        share = 1.0
        for m in sorted({m for m, _ in found}):
            at_risk, recovered = sum(n >= m for n, _ in found), sum(n == m and ok for n, ok in found)
            share *= 1 - recovered / at_risk
            expected[kind, m] = (at_risk, recovered, pytest.approx(share))
    got = {(r[0], r[1]): tuple(r[2:]) for r in recovery_curve(spark.createDataFrame(rows, PASSAGE)).collect()}
    assert got == expected and {ok for s in spells.values() for _, ok in s} == {True, False}


def test_alerts_equal_a_replay_of_polls(spark):
    rng, rows, text = random.Random(5), [], "%Y-%m-%dT%H:%M:00.000+00:00"
    for train in range(10):
        arrives = train % 2 == 0
        planned = START + timedelta(minutes=rng.randrange(5) if arrives else rng.randrange(5, 13))
        for poll in sorted(rng.sample(range(1, 9), 4)):
            expected = rng.choice([None, planned + timedelta(minutes=rng.randrange(-1, 12))])
            rows.append((poll, str(train), "Ankomst" if arrives else "Avgang", planned, expected))
    batch = [
        announcement(p, i, t, "Srp", a, at.strftime(text), EstimatedTimeAtLocation=e and e.strftime(text)) for i, (p, t, a, at, e) in enumerate(rows)
    ]
    expected, state = {}, {}
    for poll in range(1, 9):
        state |= {(t, a, at): e for p, t, a, at, e in rows if p == poll}
        broken = {}
        for (one, a, arrival), came in state.items():
            for (other, d, departure), left in state.items():
                wait = (departure - arrival).total_seconds() / 60
                if (a, d) == ("Ankomst", "Avgang") and 2 <= wait <= 10 and came and left and left - came < timedelta(minutes=2):
                    broken[one, other] = int((left - came).total_seconds() // 60)
        for pair, minutes in broken.items():
            expected.setdefault(pair, [poll, minutes, False])
        for pair, alert in expected.items():
            alert[2] = pair in broken
    rng.shuffle(batch)
    got = connection_alerts(expected_times(landed(spark, batch + batch[:3]))).collect()
    assert {(r["arriving_train"], r["departing_train"]): [r["first_poll_id"], r["first_transfer_min"], r["came_true"]] for r in got} == expected
    assert {a[2] for a in expected.values()} == {True, False}


def test_board_shows_only_what_had_landed(spark):
    def sent(poll, train, track, deleted=None):
        return announcement(poll, 0, train, "Srp", "Avgang", "2026-03-29T10:00:00.000+02:00", TrackAtLocation=track, Deleted=deleted, ToLocation=loc("Y"))

    def poll(number, hour, minute):
        at = datetime(2026, 3, 29, hour, minute, tzinfo=timezone.utc)
        return tuple({"poll_id": number, "resource": "announcements", "landed_at": at}.get(f.name) for f in POLL_LOG.fields)

    # Departures are at 08:00 UTC: poll 3 landed in the last moment, poll 2 late, poll 4 never.
    log = spark.createDataFrame([poll(1, 6, 0), poll(2, 7, 31), poll(3, 7, 30), poll(5, 7, 0)], POLL_LOG)
    rows = [sent(1, "1", "1"), sent(2, "1", "2"), sent(1, "2", "1"), sent(3, "2", "3"), sent(4, "2", "4"), sent(2, "3", "1"), sent(1, "4", "1"), sent(5, "4", "1", True)]
    shown = board_as_known(landed(spark, rows), log).collect()
    assert sorted((r["train_ident"], r["track"], r["poll_id"], r["to_signature"]) for r in shown) == [("1", "1", 1, "Y"), ("2", "3", 3, "Y")]
