"""Scalar semantics: time parsing, zones, clock changes, minute arithmetic, rounding, labels."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from railstats.functions import expressions as X
from railstats.functions import timefn
from railstats.functions.naming import snake_case, snake_names
from railstats.operators import filters


def one(spark, expr, schema, *values):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], schema).select(expr).collect()]


def test_snake_case():
    assert snake_case("AdvertisedTrainIdent") == "advertised_train_ident"
    assert snake_case("TimeAtLocationWithSeconds") == "time_at_location_with_seconds"
    assert snake_case("WGS84") == "wgs84"
    assert snake_case("SWEREF99TM") == "sweref99tm"
    with pytest.raises(ValueError):
        snake_names(["FooBar", "foo_bar"])


def test_parse_instant_requires_offset(spark):
    got = one(spark, timefn.parse_instant(F.col("s")), "s string",
              "2026-03-29T08:01:00.000+02:00", "2026-03-29", "garbage", None, "2026-03-29T06:01:00Z")
    assert got[1] is None and got[2] is None and got[3] is None
    assert got[0] == got[4]


def test_operating_day_independent_of_session_zone(spark):
    # 2026-03-28 23:30 UTC is 00:30 on the 29th in Stockholm.
    ts = datetime(2026, 3, 28, 23, 30, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(timefn.operating_day(F.col("t"), "Europe/Stockholm")).first()[0] == date(2026, 3, 29)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_minute_boundaries(spark):
    rows = [(datetime(2026, 1, 1, 10, 0, 0, tzinfo=timezone.utc), datetime(2026, 1, 1, 9, 59, 30, tzinfo=timezone.utc)),
            (datetime(2026, 1, 1, 10, 0, 0, tzinfo=timezone.utc), datetime(2026, 1, 1, 10, 5, 59, tzinfo=timezone.utc))]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    assert [r[0] for r in df.select(X.delay_minutes(F.col("a"), F.col("b"))).collect()] == [-1, 5]


def test_spring_clock_change_delay(spark):
    # Across 02:00 -> 03:00 on 2026-03-29, 01:58 CET to 03:03 CEST is 5 real minutes.
    a = datetime(2026, 3, 29, 0, 58, tzinfo=timezone.utc)
    b = datetime(2026, 3, 29, 1, 3, tzinfo=timezone.utc)
    df = spark.createDataFrame([(a, b)], "a timestamp, b timestamp")
    assert df.select(X.delay_minutes(F.col("a"), F.col("b"))).first()[0] == 5


def test_windows_at_clock_change():
    w = filters.window_default(date(2026, 3, 29))
    lo, hi = w.bounds
    assert lo.astimezone(timezone.utc) == datetime(2026, 3, 27, 23, 0, tzinfo=timezone.utc)
    assert hi.astimezone(timezone.utc) == datetime(2026, 3, 30, 22, 0, tzinfo=timezone.utc)
    autumn = filters.window_date_range(date(2026, 10, 25), date(2026, 10, 25))
    lo, hi = autumn.bounds
    assert (hi.astimezone(timezone.utc) - lo.astimezone(timezone.utc)).total_seconds() == 25 * 3600
    assert filters.window_lookback(1, date(2026, 3, 29)) == filters.window_default(date(2026, 3, 29))
    assert filters.window_lookback(0, date(2026, 3, 29)).first == date(2026, 3, 29)
    with pytest.raises(ValueError):
        filters.window_date_range(date(2026, 3, 30), None)
    with pytest.raises(ValueError):
        filters.resolve_window(date(2026, 3, 29), first=date(2026, 3, 30), last=date(2026, 4, 1), days_back=2)


def test_window_bounds_half_open(spark):
    w = filters.window_default(date(2026, 3, 29))
    lo, hi = w.bounds
    df = spark.createDataFrame([(lo,), (hi,)], "t timestamp")
    assert [r[0] for r in filters.apply_window(df, "t", w).collect()] == [lo.astimezone(timezone.utc).replace(tzinfo=None)]


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(201 / 400, -0.04, 2.5, 5.25)], "a double, b double, c double, d double")
    r = df.select(X.round_metric(F.col("a"), 3), X.round_metric(F.col("b"), 1), X.round_metric(F.col("c"), 0),
                  X.round_metric(F.col("d"), 1)).first()
    assert tuple(r) == (0.503, 0.0, 3.0, 5.3)
    assert str(r[1]) == "0.0"


def test_delay_bucket_and_on_time(spark):
    got = one(spark, X.delay_bucket(F.col("d")), "d bigint", -3, 0, 1, 5, 6, 10, 11, None)
    assert got == ["I tid / före", "I tid / före", "1–5 min", "1–5 min", "6–10 min", "6–10 min", "> 10 min", None]
    assert one(spark, X.on_time(F.col("d")), "d bigint", -2, 5, 6, None) == [1, 1, 0, None]


def test_direction(spark):
    got = one(spark, X.direction(F.col("s")), "s string", "Y", "Si", "Hb", "Kg", "M", "y", None)
    y, m = "Mot Ystad/Simrishamn", "Mot Malmö/Helsingborg"
    assert got == [y, y, m, m, None, None, None]


def test_train_type(spark):
    rows = [("PÅGATÅGEN EXPRESS", None, None), (" Pågatågen ", None, None), ("Pågatågen", None, None),
            ("Öresundståg", None, None), (None, "Godståg", None), (None, None, "Green Cargo"), ("Snälltåget", "Tåg", "OP"),
            (None, "Tåg", "OP")]
    df = spark.createDataFrame(rows, "p string, t string, o string")
    got = [r[0] for r in df.select(X.train_type(F.col("p"), F.col("t"), F.col("o"))).collect()]
    assert got == ["Pågatåg", "Pågatåg", "Pågatågen", "Öresundståg", "Godståg", "Godståg", "Snälltåget", "Övrigt"]


def test_point_coordinates(spark):
    df = spark.createDataFrame([("POINT (13.5 55.48)",), ("POINT EMPTY",), ("POINT(12.69 56.04)",), (None,), ("POINT (1.2.3 4)",)], "w string")
    lon, lat = X.point_coordinates(F.col("w"))
    assert [tuple(r) for r in df.select(lon, lat).collect()] == [(13.5, 55.48), (None, None), (None, 56.04), (None, None), (None, 4.0)]


def test_first_element_by_position(spark):
    df = spark.createDataFrame([([("a", 2, 1), ("b", 1, 0)],), ([],), (None,)], "x array<struct<n:string,p:bigint,o:bigint>>")
    assert [r[0] for r in df.select(X.first_element(F.col("x"), "n")).collect()] == ["a", None, None]
