"""Queries without reference SQL, against brute-force recomputations in pandas over the same inputs."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from railstats.jobs import marts, network

SCALE = "sf0.01"
ACT = {"Ankomst": 0, "Avgang": 1}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/{SCALE}"


@pytest.fixture(scope="module")
def fact(spark, folder):
    return marts.network_passage_facts(spark, folder).toPandas()


def frame(df):
    return df.toPandas()


def runs_of(fact):
    f = fact.copy()
    f["_a"] = f["activity_type"].map(ACT).fillna(2)
    f = f.sort_values(["train_ident", "operating_day", "advertised_time", "_a", "location_signature"])
    return f.groupby(["train_ident", "operating_day"], sort=False)


def nn(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v


def test_train_runs(spark, folder, fact):
    got = {(r.train_ident, r.operating_day): r for r in frame(network.train_runs(spark, folder)).itertuples()}
    assert len(got) == fact.groupby(["train_ident", "operating_day"]).ngroups
    for key, g in runs_of(fact):
        r = got[key]
        assert (r.first_station, r.last_station) == (g.iloc[0].location_signature, g.iloc[-1].location_signature)
        assert r.n_stops == g.location_signature.nunique()
        assert nn(r.final_delay) == nn(g.iloc[-1].delay_minutes)
        assert nn(r.max_delay) == nn(g.delay_minutes.max())
        assert bool(r.any_cancelled) == bool(g.canceled.fillna(False).astype(bool).any())


def test_delay_gain(spark, folder, fact):
    got = frame(network.delay_gain_between_stops(spark, folder))
    expected = 0
    for _, g in runs_of(fact):
        expected += len(g) - 1
    assert len(got) == expected
    sample = got.dropna(subset=["delay_gain"])
    assert (sample.delay_gain == sample.delay_minutes - sample.prev_delay).all()


def test_dwell_times(spark, folder, fact):
    got = frame(network.dwell_times(spark, folder))
    g = fact.groupby(["train_ident", "operating_day", "location_signature"])
    want = 0
    for _, grp in g:
        if (grp.activity_type == "Ankomst").sum() == 1 and (grp.activity_type == "Avgang").sum() == 1:
            want += 1
    assert len(got) == want
    assert (got.planned_dwell == ((got.departure_time - got.arrival_time).dt.total_seconds() // 60)).all()


def test_segment_running_times(spark, folder, fact):
    got = {(r.from_station, r.to_station): r for r in frame(network.segment_running_times(spark, folder)).itertuples()}
    trips = defaultdict(list)
    for _, g in runs_of(fact):
        rows = list(g.itertuples())
        for a, b in zip(rows, rows[1:]):
            if a.activity_type == "Avgang" and b.activity_type == "Ankomst" and a.location_signature != b.location_signature:
                planned = (b.advertised_time - a.advertised_time).total_seconds() // 60
                trips[(a.location_signature, b.location_signature)].append(planned)
    assert set(got) == set(trips)
    for k, v in trips.items():
        assert got[k].n_trips == len(v) and abs(got[k].avg_planned - np.mean(v)) < 1e-9


def test_missed_connections(spark, folder, fact):
    got = frame(network.missed_connections(spark, folder))
    arr = fact[fact.activity_type == "Ankomst"]
    dep = fact[fact.activity_type == "Avgang"]
    pairs = arr.merge(dep, on="location_signature", suffixes=("_a", "_d"))
    pairs = pairs[pairs.train_ident_a != pairs.train_ident_d]
    planned = (pairs.advertised_time_d - pairs.advertised_time_a).dt.total_seconds() / 60
    pairs = pairs[(planned >= 2) & (planned <= 10)]
    pairs = pairs[pairs.effective_time_a.notna() & pairs.effective_time_d.notna()]
    pairs = pairs[(pairs.effective_time_d - pairs.effective_time_a).dt.total_seconds() < 120]
    assert len(got) == len(pairs)


def episodes_brute(fact):
    late = fact[(fact.activity_type == "Avgang") & (fact.delay_minutes > 5)].sort_values(["location_signature", "advertised_time"])
    out = []
    for sig, g in late.groupby("location_signature"):
        cur = None
        for r in g.itertuples():
            if cur is not None and (r.advertised_time - cur[2]).total_seconds() <= 1800:
                cur = (cur[0], cur[1], r.advertised_time, cur[3] + 1, max(cur[4], r.delay_minutes))
            else:
                if cur:
                    out.append(cur)
                cur = (sig, r.advertised_time, r.advertised_time, 1, r.delay_minutes)
        if cur:
            out.append(cur)
    return sorted(out)


def test_delay_episodes(spark, folder, fact):
    got = sorted(tuple(r) for r in frame(network.delay_episodes(spark, folder)).itertuples(index=False))
    exp = episodes_brute(fact)
    assert [(a, b, c, d, int(e)) for a, b, c, d, e in got] == [(a, b, c, d, int(e)) for a, b, c, d, e in exp]


def links(fact):
    edges = set()
    for _, g in runs_of(fact):
        prev = None
        for s in g.location_signature:
            if prev is not None and s != prev:
                edges.add((prev, s))
            prev = s
    return edges


def test_components_and_reachability(spark, folder, fact):
    edges = links(fact)
    nodes = set(fact.location_signature)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(set)
    for n in nodes:
        comps[find(n)].add(n)
    want = {n: (min(c), len(c)) for c in comps.values() for n in c}
    got = {r.location_signature: (r.component_id, r.component_size) for r in frame(network.station_network_components(spark, folder)).itertuples()}
    assert got == want
    hops = {"Srp": 0}
    frontier = ["Srp"]
    while frontier:
        nxt = []
        for a in frontier:
            for x, b in edges:
                if x == a and b not in hops:
                    hops[b] = hops[a] + 1
                    nxt.append(b)
        frontier = nxt
    got = {r.location_signature: r.hops for r in frame(network.reachable_stations(spark, folder)).itertuples()}
    assert got == hops


def test_rolling_and_rankings(spark, folder, fact):
    m = fact[fact.delay_minutes.notna()]
    roll = frame(network.rolling_7day_punctuality(spark, folder))
    for r in roll.sample(min(40, len(roll)), random_state=1).itertuples():
        w = m[(m.location_signature == r.location_signature)
              & (pd.to_datetime(m.operating_day) <= pd.Timestamp(r.operating_day))
              & (pd.to_datetime(m.operating_day) >= pd.Timestamp(r.operating_day) - pd.Timedelta(days=6))]
        assert r.n_measured_7d == len(w)
        if len(w):
            assert abs(r.on_time_share_7d - (w.delay_minutes <= 5).mean()) < 1e-12
    top = frame(network.worst_delays_top10_per_day(spark, folder))
    for day, g in m.groupby("operating_day"):
        exp = g.sort_values(["delay_minutes", "train_ident", "location_signature", "activity_type", "advertised_time"],
                            ascending=[False, True, True, True, True]).head(10)
        assert list(top[top.operating_day == day].sort_values("rank").delay_minutes) == list(exp.delay_minutes)
    rank = frame(network.station_punctuality_ranking(spark, folder))
    per = m.groupby("location_signature").agg(n=("delay_minutes", "size"), s=("delay_minutes", lambda d: (d <= 5).mean()))
    per = per[per.n >= 100].reset_index().sort_values(["s", "location_signature"]).head(10)
    assert list(rank.location_signature) == list(per.location_signature)


def test_rollup_cancellations_profile(spark, folder, fact):
    m = fact[fact.delay_minutes.notna()]
    roll = frame(network.punctuality_rollup(spark, folder))
    total = roll[roll.level == 2].iloc[0]
    assert total.n_measured == len(m) and abs(total.on_time_share - (m.delay_minutes <= 5).mean()) < 1e-12
    assert roll[roll.level == 1].n_measured.sum() == len(m) == roll[roll.level == 0].n_measured.sum()
    canc = frame(network.cancellation_rates(spark, folder))
    f = fact.assign(op=fact.operator.fillna("\0"))
    exp = f.groupby(["op", "operating_day"]).agg(n=("train_ident", "nunique"),
                                                  c=("train_ident", lambda s: s[f.loc[s.index, "canceled"].fillna(False).astype(bool)].nunique()))
    assert canc.n_trains.sum() == exp.n.sum() and canc.n_cancelled_trains.sum() == exp.c.sum()
    prof = frame(network.hourly_departure_profile(spark, folder))
    assert prof.n_departures.sum() == (fact.activity_type == "Avgang").sum()


def test_approximations_within_bounds(spark, folder, fact):
    est = frame(network.approx_distinct_trains_per_station_day(spark, folder))
    exact = fact.groupby(["location_signature", "operating_day"]).train_ident.nunique()
    assert len(est) == len(exact)
    for r in est.itertuples():
        e = exact[(r.location_signature, r.operating_day)]
        assert abs(r.n_trains_est - e) <= max(0.05 * e, 2)
    pct = frame(network.delay_percentiles_by_station(spark, folder))
    m = fact[fact.delay_minutes.notna()]
    for r in pct.itertuples():
        d = np.sort(m[m.location_signature == r.location_signature].delay_minutes.to_numpy())
        n = len(d)
        assert r.n_measured == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            k = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = np.nonzero(d == v)[0] + 1
            assert len(ranks) and ranks.min() <= k + tol and ranks.max() >= k - tol


def test_trend_fit(spark, folder, fact):
    fit = frame(network.delay_trend_fit(spark, folder))
    m = fact[fact.delay_minutes.notna()].copy()
    local = m.advertised_time.dt.tz_localize("UTC").dt.tz_convert("Europe/Stockholm")
    m["x"] = local.dt.hour * 60 + local.dt.minute
    for r in fit.itertuples():
        g = m[m.location_signature == r.location_signature]
        slope, intercept = np.polyfit(g.x.astype(float), g.delay_minutes.astype(float), 1)
        assert r.n == len(g) and abs(r.slope - slope) < 1e-6 and abs(r.intercept - intercept) < 1e-6


@pytest.fixture(scope="module")
def keyed(data_root):
    df = pd.read_parquet(f"{data_root}/{SCALE}/announcement_polls.parquet")
    df = df[df.AdvertisedTrainIdent.notna() & df.AdvertisedTrainIdent.str.strip().ne("")]
    df = df.drop_duplicates(subset=["poll_id", "element_no"])
    df["adv"] = pd.to_datetime(df.AdvertisedTimeAtLocation, utc=True)
    return df.sort_values(["poll_id", "element_no"])


KEY = ["AdvertisedTrainIdent", "LocationSignature", "ActivityType", "adv"]
