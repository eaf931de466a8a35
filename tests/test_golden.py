"""The hand-worked fixture through staging, marts and every report."""

from datetime import date

import pytest

from railstats.plans import models, quality, reports
from railstats.plans.facts import facts_from_landed, staged_from_landed
from railstats.plans.raw import load_stations
from tests import golden
from tests.builders import landed, responses


@pytest.fixture(scope="module")
def fact(spark):
    f = facts_from_landed(landed(spark, golden.ROWS), responses(spark, [(1, golden.STATIONS)]))
    return f.cache()


@pytest.fixture(scope="module")
def stations(spark):
    return models.stage_stations(load_stations(responses(spark, [(1, golden.STATIONS)])))


def by_train(df, *cols):
    return {(r["train_ident"], r["location_signature"], r["activity_type"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_stations_staged(stations):
    got = {r["location_signature"]: (r["longitude"], r["latitude"]) for r in stations.collect()}
    assert got == {"Srp": (13.5, 55.48), "Lmm": (13.38, 55.49), "Y": (None, None), "Si": (None, None), "Hb": (None, 56.04)}


def test_fact_delay_direction_type(fact):
    got = by_train(fact, "delay_minutes", "direction", "train_type")
    y, m = "Mot Ystad/Simrishamn", "Mot Malmö/Helsingborg"
    assert got == {
        ("101", "Srp", "Ankomst"): (-1, y, "Pågatåg"),
        ("101", "Srp", "Avgang"): (5, y, "Pågatåg"),
        ("101", "Lmm", "Avgang"): (0, None, "Pågatåg"),
        ("102", "Srp", "Avgang"): (6, m, "Öresundståg"),
        ("103", "Srp", "Avgang"): (None, m, "Nattåg"),
        ("104", "Srp", "Avgang"): (11, None, "Godståg"),
        ("105", "Lmm", "Avgang"): (0, None, None),
        ("106", "Srp", "Avgang"): (10, y, "Övrigt"),
    }


def test_row_counts(spark, fact):
    staged = staged_from_landed(landed(spark, golden.ROWS))
    assert models.train_dimension(staged).count() == 5
    assert fact.count() == 8
    assert models.daily_passage_summary(fact).count() == 7


def test_summary_groups(fact):
    rows = {(r["location_signature"], r["train_type"]): r for r in models.daily_passage_summary(fact).collect()}
    g = rows[("Srp", "Pågatåg")]
    assert (g["n_trains"], g["n_passages"], g["n_cancelled"], g["avg_delay_min"], g["pct_on_time"]) == (1, 2, 0, 2.0, 1.0)
    g = rows[("Srp", "Nattåg")]
    assert (g["n_trains"], g["n_passages"], g["n_cancelled"], g["avg_delay_min"], g["pct_on_time"]) == (1, 1, 1, None, None)


def test_reports(fact):
    assert tuple(reports.train_counts(fact).first()) == (5, 2, 2)
    assert [tuple(r) for r in reports.trains_per_day(fact).collect()] == [
        (date(2026, 7, 14), 4, 1, 2),
        (date(2026, 7, 15), 1, 1, 0),
    ]
    assert reports.avg_trains_per_day(fact).first()["avg_trains"] == 3.0
    long = reports.trains_per_day_by_direction(fact).collect()
    assert len(long) == 4 and sum(1 for r in long if r["n_trains"] == 0) == 1
    assert [tuple(r) for r in reports.punctuality_by_day(fact).collect()] == [
        (date(2026, 7, 14), 4, 5.3, 0.5),
        (date(2026, 7, 15), 1, 10.0, 0.0),
    ]
    assert tuple(reports.punctuality_overall(fact).first()) == (6.2, 0.4, 11)
    buckets = {r["bucket"]: r["n"] for r in reports.delay_distribution(fact).collect()}
    assert buckets == {"I tid / före": 1, "1–5 min": 1, "6–10 min": 2, "> 10 min": 1}
    assert reports.latest_operating_day(fact).first()["operating_day"] == date(2026, 7, 15)
    board = reports.departure_board(fact, day="2026-07-14").collect()
    assert [r["train_ident"] for r in board] == ["101", "102", "103", "104"]


def test_quality(fact, stations):
    gaps = {r["signature"] for r in quality.check_station_coverage(fact, stations).collect()}
    assert gaps == {"Kg", "M", "Sea"}
    av = {r["column_name"]: r["n_violations"] for r in quality.check_accepted_values(fact, quality.accepted_value_rules()).collect()}
    assert av == {"location_signature": 0, "activity_type": 0, "direction": 0}


def test_empty_fact_reports(fact):
    empty = fact.where("false")
    assert tuple(reports.train_counts(empty).first()) == (0, 0, 0)
    assert tuple(reports.punctuality_overall(empty).first()) == (None, None, None)
    assert reports.latest_operating_day(empty).count() == 0
    assert reports.avg_trains_per_day(empty).first()["avg_trains"] is None
