"""Earliest arrivals on a small made-up timetable and against a search over the sample's timetable."""

from collections import defaultdict
from datetime import datetime

import pytest

from railstats.config import RUN_DATES
from railstats.jobs import network
from railstats.plans.journeys import earliest_arrivals
from railstats.plans.raw import network_announcements
from railstats.sources.landed import LandedTables
from tests.builders import announcement, landed

START = datetime.fromisoformat("2026-03-27T07:00:00+01:00")


def timetable(spark, *runs):
    rows = [
        announcement(1, 0, train, station, activity, f"{day}T{clock}:00.000+01:00", **extra)
        for train, day, stops, extra in runs
        for station, activity, clock in stops
    ]
    return network_announcements(landed(spark, [r | {"element_no": i} for i, r in enumerate(rows)]))


def ride(a, leave, b, reach):
    return [(a, "Avgang", leave), (b, "Ankomst", reach)]


def test_changes_take_time_and_may_wait_for_another_day(spark):
    current = timetable(
        spark,
        ("1", "2026-03-27", ride("A", "06:59", "B", "07:05"), {}),
        ("2", "2026-03-27", ride("A", "07:00", "B", "07:30"), {}),
        ("3", "2026-03-27", ride("B", "07:31", "C", "07:40"), {}),
        ("4", "2026-03-27", ride("B", "07:32", "C", "08:40"), {}),
        ("5", "2026-03-27", ride("B", "07:45", "C", "08:00"), {"Canceled": True}),
        # Leaves later than train 4 and overtakes it.
        ("6", "2026-03-27", ride("B", "07:50", "C", "08:20"), {}),
        ("7", "2026-03-30", ride("C", "05:00", "D", "06:00"), {}),
    )
    found = {(r.from_station, r.to_station): r.at for r in earliest_arrivals(current, START).selectExpr("*", "unix_seconds(arrival_time) at").collect()}
    expected = {"AB": "27T07:30", "AC": "27T08:20", "BC": "27T07:40", "AD": "30T06:00", "BD": "30T06:00", "CD": "30T06:00"}
    assert found == {tuple(k): datetime.fromisoformat(f"2026-03-{v}:00+01:00").timestamp() for k, v in expected.items()}


def test_nothing_runs_after_the_start(spark):
    assert earliest_arrivals(timetable(spark, ("1", "2026-03-27", ride("A", "06:59", "B", "07:05"), {})), START).count() == 0


def searched(rows, start):
    """Earliest arrivals by going through all stops in order of time, for one first station after another."""
    runs = defaultdict(list)
    for r in rows:
        runs[r.train, r.day].append((r.at, r.activity != "Ankomst", r.station))
    events = sorted((at, departs, station, run) for run, stops in runs.items() for at, departs, station in stops if at >= start)
    found = {}
    for first in {e[2] for e in events if e[1]}:
        reached, boarded = {}, set()
        for at, departs, station, run in events:
            if departs:
                if station == first or (station in reached and reached[station] + 120 <= at):
                    boarded.add(run)
            elif run in boarded and station != first:
                reached.setdefault(station, at)
        found |= {(first, station): at for station, at in reached.items()}
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_equals_search_in_order_of_time(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    current = network_announcements(LandedTables(spark, folder).announcement_polls())
    rows = current.where("not coalesce(deleted, false) and not coalesce(canceled, false)").selectExpr(
        "advertised_train_ident train",
        "to_date(from_utc_timestamp(to_utc_timestamp(advertised_time_at_location, current_timezone()), 'Europe/Stockholm')) day",
        "unix_seconds(advertised_time_at_location) at",
        "activity_type activity",
        "location_signature station",
    )
    arrivals = network.earliest_arrival_matrix(spark, folder).selectExpr("from_station", "to_station", "unix_seconds(arrival_time) at")
    assert {(r.from_station, r.to_station): r.at for r in arrivals.collect()} == searched(rows.collect(), RUN_DATES.journey_start.timestamp())
