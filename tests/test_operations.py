"""Calendars, busy tracks, shifts in punctuality and period figures against plain recomputations (all traffic is made up for the tests)."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import combinations
from zoneinfo import ZoneInfo

import pytest

from railstats.plans.operations import running_calendars, track_occupancy
from railstats.plans.station_trends import change_points, period_statistics, store_daily_summaries
from railstats.session import fresh_dir

ZONE = ZoneInfo("Europe/Stockholm")
CURRENT = (
    "advertised_train_ident string, location_signature string, activity_type string, advertised_time_at_location timestamp,"
    "estimated_time_at_location timestamp, time_at_location timestamp, track_at_location string, deleted boolean, canceled boolean,"
    "scheduled_departure_date_time timestamp"
)
PASSAGE = "location_signature string, operating_day date, train_ident string, delay_minutes bigint"


def test_calendars_give_back_the_running_days(spark):
    rng, first = random.Random(5), date(2026, 3, 20)
    patterns = {"1": {0, 1, 2, 3, 4}, "2": {5}, "3": set(range(7)), "4": set()}
    runs = {(t, first + timedelta(d)) for t, on in patterns.items() for d in range(40) if ((first + timedelta(d)).weekday() in on) != (rng.random() < 0.15)}
    rows = []
    for t, day in runs:
        # Half past midnight local time is still the day before in UTC.
        departs = datetime(day.year, day.month, day.day, 0, 30, tzinfo=ZONE)
        rows += [(t, "A", "Avgang", departs, None, None, None, None, None, departs)] * 2
    rows += [("1", "A", "Avgang", departs, None, None, None, off, not off, departs + timedelta(days=90)) for off in (True, False)]
    rows.append(("5", "A", "Avgang", departs, None, None, None, None, None, None))
    found = {r.train_ident: r for r in running_calendars(spark.createDataFrame(rows, CURRENT)).collect()}
    assert set(found) == {t for t, _ in runs}
    for t, r in found.items():
        days = {d for train, d in runs if train == t}
        dates = [r.valid_from + timedelta(i) for i in range((r.valid_to - r.valid_from).days + 1)]
        assert (r.valid_from, r.valid_to) == (min(days), max(days))
        assert ({d for d in dates if d.isoweekday() in r.weekdays} | set(r.extra_days)) - set(r.missing_days) == days
        assert all(x == sorted(x) for x in (r.weekdays, r.extra_days, r.missing_days))
        fewest = min(
            sum((d.isoweekday() in chosen) != (d in days) for d in dates) for n in range(8) for chosen in combinations(range(1, 8), n)
        )
        assert len(r.extra_days) + len(r.missing_days) == fewest


@pytest.mark.parametrize("seed", [1, 2])
def test_occupancy_equals_all_pairs_and_minutes(spark, seed):
    # The night in which clocks go forward lies within.
    rng, start = random.Random(seed), datetime(2026, 3, 28, 19, 0, tzinfo=timezone.utc)
    rows, stays = [], []
    for train in range(40):
        time = start + timedelta(minutes=rng.randrange(300))
        for _ in range(6):
            at, tracks = rng.choice("AB"), [rng.choice(["1", "2", None]) for _ in range(2)]
            times = [time, time + timedelta(minutes=rng.choice([1, 3, 200]))]
            real = [t + timedelta(seconds=rng.choice([0, 30, 90, 400])) for t in times]
            kinds = rng.choice([("Ankomst", "Avgang"), ("Avgang",), ("Ankomst",)])
            for i, kind in enumerate(kinds):
                known = [(None, real[i]), (real[i], None), (start, real[i])][rng.randrange(3)]
                rows.append((str(train), at, kind, times[i], *known, tracks[i], None, rng.choice([None, False]), None))
            if len(kinds) == 2:
                stays.append((at, tracks[1] or tracks[0], real[0], real[1]))
            else:
                stays.append((at, tracks[0], real[0], real[0]))
            # A place between two stations keeps a lone arrival from pairing with a later departure.
            time = times[1] + timedelta(minutes=5)
            rows.append((str(train), "C", "Ankomst", time, None, None, None, None, None, None))
            stays.append(("C", None, time, time))
            time += timedelta(minutes=5)
    rows.append(("x", "A", "Ankomst", start, None, None, "1", None, True, None))

    def day(minute):
        return datetime.fromtimestamp(minute * 60, ZONE).date()

    spans = [(at, track, int(a.timestamp() // 60), int(b.timestamp() // 60)) for at, track, a, b in stays if b >= a]
    full = Counter((at, m) for at, _, a, b in spans for m in range(a, b + 1))
    shared = Counter(
        (x[0], day(max(x[2], y[2]))) for x, y in combinations(spans, 2) if x[:2] == y[:2] and x[1] is not None and max(x[2], y[2]) <= min(x[3], y[3])
    )
    best = {}
    for (at, m), n in full.items():
        best[at, day(m)] = min(best.get((at, day(m)), (0, 0)), (-n, m))
    expected = {(at, d, -n, m, shared[at, d]) for (at, d), (n, m) in best.items()}
    found = track_occupancy(spark.createDataFrame(rows, CURRENT)).selectExpr("*", "unix_seconds(max_at) div 60 as m").collect()
    assert {(r.location_signature, r.day, r.max_trains, r.m, r.n_shared) for r in found} == expected and len(found) == len(expected)
    assert sum(shared.values()) > 10


def splits(n):
    """All ways to cut n days into parts of at least three."""
    yield [n]
    for first in range(3, n - 2):
        for rest in splits(n - first):
            yield [first, *rest]


def test_change_points_are_the_cheapest_split(spark):
    rng, first = random.Random(3), date(2026, 3, 1)
    levels = {"shift": [9] * 8 + [3] * 8, "flat": [7] * 16, "noise": [rng.randrange(11) for _ in range(16)], "short": [0, 9, 0, 9, 9], "one": [4]}
    levels["noisy shift"] = [rng.choice([8, 9, 10]) for _ in range(7)] + [rng.choice([1, 2, 3]) for _ in range(9)]
    rows = [(s, first + timedelta(2 * i), "1", 0 if k < x else 9) for s, series in levels.items() for i, x in enumerate(series) for k in range(10)]
    rows.append(("flat", first - timedelta(1), "1", None))
    found = defaultdict(list)
    for r in sorted(change_points(spark.createDataFrame(rows, PASSAGE)).collect(), key=lambda r: r.first_day):
        found[r.location_signature].append(r)
    for s, series in levels.items():
        x = [min(v, 10) / 10 for v in series]
        noise = sum((a - b) ** 2 for a, b in zip(x, x[1:])) / max(1, len(x) - 1) / 2

        def cost(split):
            total, at = 3 * noise * math.log(len(x)) * len(split), 0
            for n in split:
                part = x[at : at + n]
                total, at = total + sum((v - sum(part) / n) ** 2 for v in part), at + n
            return round(total, 8), len(split), split

        assert [r.n_days for r in found[s]] == min(map(cost, splits(len(x))))[2]
        assert found[s][0].first_day == first and sum(r.n_days for r in found[s]) == len(x)
    assert len(found["shift"]) == len(found["noisy shift"]) == 2 and len(found["flat"]) == 1


def test_periods_from_stored_summaries(spark):
    rng, first = random.Random(4), date(2026, 3, 1)
    rows = [(rng.choice("AB"), first + timedelta(rng.randrange(6)), str(rng.randrange(900)), rng.choice([None, *range(-3, 60)])) for _ in range(6000)]
    rows.append(("C", first, "1", None))
    path = fresh_dir(spark, "summaries-test")
    passages = spark.createDataFrame(rows, PASSAGE)
    store_daily_summaries(passages.where("operating_day <= '2026-03-03'"), path)
    found = period_statistics(store_daily_summaries(passages.where("operating_day >= '2026-03-03'"), path)).collect()
    days = defaultdict(set)
    for r in rows:
        days[r[0]].add(r[1])
    assert len(found) == sum(len(d) * (len(d) + 1) // 2 for d in days.values())
    for r in found:
        inside = [x for x in rows if x[0] == r.location_signature and r.from_day <= x[1] <= r.to_day]
        trains, delays = len({x[2] for x in inside}), sorted(x[3] for x in inside if x[3] is not None)
        assert r.n_measured == len(delays) and abs(r.n_trains_est - trains) <= max(2, 0.05 * trains)
        if not delays:
            assert r.p50 is None and r.p90 is None
            continue
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            rank, slack = math.ceil(share * len(delays)), max(1, 0.02 * len(delays))
            assert any(d == value and abs(i - rank) <= slack for i, d in enumerate(delays, 1))
