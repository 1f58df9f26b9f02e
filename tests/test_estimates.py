"""Approximate reports, the exact-median helper, components and forecasts,
checked against brute force on the samples."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from forecourt import runs
from forecourt.operators.quantiles import exact_median
from forecourt.operators.spatial import connected_components, nearby_cheaper_station, station_identity_resolution
from tests.conftest import data_dir


def test_approx_distinct_stations_within_bound(spark):
    folder = data_dir("sf0.01")
    est = {(r.last_updated_date, r.retailer): r.n_stations_est for r in runs.run_approx_distinct_stations(spark, folder).collect()}
    priced = runs.run_prices_with_retailer(spark, folder).where(F.col("site_id").isNotNull())
    exact = defaultdict(set)
    for r in priced.select("last_updated_date", "retailer", "site_id").collect():
        exact[(r.last_updated_date, r.retailer)].add((r.retailer, r.site_id))
        exact[(r.last_updated_date, None)].add((r.retailer, r.site_id))
    dates = {r.last_updated_date for r in runs.run_prices_with_retailer(spark, folder).select("last_updated_date").collect()}
    assert {k[0] for k in est} == dates
    for key, value in est.items():
        truth = len(exact.get(key, ()))
        assert abs(value - truth) <= max(2, 0.05 * truth), (key, value, truth)


def test_approx_quartiles_within_rank_bound(spark):
    folder = data_dir("sf0.01")
    got = runs.run_approx_price_quantiles(spark, folder).collect()
    values = defaultdict(list)
    sd = runs.run_station_day_prices(spark, folder)
    for r in sd.collect():
        for fuel in ("B7", "E10", "E5", "SDV"):
            v = r[f"price_{fuel}"]
            if v is not None:
                values[(r.last_updated_date, fuel)].append(v)
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r.last_updated_date, r.fuel)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_exact_median_matches_sorting(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        n = [1, 2, 3, 50, 1001, 20000][g]
        for _ in range(n):
            rows.append((g, float(rng.choice([rng.random(), 0.5, 0.5, 0.25]))))
    rows.append((0, None))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    by = defaultdict(list)
    for g, v in rows:
        if v is not None:
            by[g].append(v)
    for g, vals in by.items():
        vals.sort()
        n = len(vals)
        want = vals[n // 2] if n % 2 else vals[n // 2 - 1] + (vals[n // 2] - vals[n // 2 - 1]) * 0.5
        assert math.isclose(got[g], want), (g, got[g], want)


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [("a", "b"), ("b", "c"), ("c", "d"), ("x", "x")]
    # A path of 150 nodes whose least node sits at the far end: more hops than
    # any fixed number of rounds a one-hop propagation would allow.
    path = [f"p{i:03d}" for i in range(150, 0, -1)]
    edges += list(zip(path, path[1:]))
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    want = {n: min(ms) for ms in members.values() for n in ms}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_forecast_uses_last_observation(spark):
    folder = data_dir("sf0.01")
    fc = runs.run_forecast_station_prices(spark, folder)
    sd = runs.run_station_day_prices(spark, folder)
    last = {}
    for r in sd.collect():
        for fuel in ("E10", "B7"):
            v = r[f"price_{fuel}"]
            if v is not None and 50 <= v <= 400:
                key = (r.retailer, r.site_id, fuel)
                if key not in last or r.last_updated_date > last[key][0]:
                    last[key] = (r.last_updated_date, v)
    rows = fc.collect()
    assert len(rows) == len(last)
    for r in rows:
        d, v = last[(r.retailer, r.site_id, r.fuel)]
        assert (r.last_date, r.last_price) == (d, v)
        assert (r.forecast_date - r.last_date).days == 1
        assert abs(r.forecast_price - r.last_price) < 25


def test_forecast_accuracy_equals_forecasts_on_cut_history(spark):
    import datetime as dt

    from forecourt.operators.forecast import forecast_accuracy, forecast_station_prices

    folder = data_dir("sf0.01")
    sd = runs.run_station_day_prices(spark, folder).cache()
    acc = {(r.fuel, r.forecast_date): r for r in forecast_accuracy(sd).collect()}
    days = sorted({r.last_updated_date for r in sd.select("last_updated_date").distinct().collect()})
    assert acc, "no forecast could be scored"
    actual = {}
    for r in sd.collect():
        for fuel in ("E10", "B7"):
            v = r[f"price_{fuel}"]
            if v is not None and 50 <= v <= 400:
                actual[(r.retailer, r.site_id, fuel, r.last_updated_date)] = v
    checked = 0
    for cut in days[len(days) // 3 :: max(1, len(days) // 3)][:2]:
        nxt = cut + dt.timedelta(days=1)
        errs = defaultdict(list)
        for f in forecast_station_prices(sd.where(F.col("last_updated_date") <= cut)).collect():
            seen = actual.get((f.retailer, f.site_id, f.fuel, nxt))
            if f.last_date == cut and seen is not None:
                errs[f.fuel].append((f.forecast_price - seen, f.last_price - seen))
        for fuel, e in errs.items():
            row = acc[(fuel, nxt)]
            assert row.n_forecasts == len(e)
            assert math.isclose(row.mae, sum(abs(a) for a, _ in e) / len(e), abs_tol=1e-9)
            assert math.isclose(row.bias, sum(a for a, _ in e) / len(e), abs_tol=1e-9)
            assert math.isclose(row.naive_mae, sum(abs(b) for _, b in e) / len(e), abs_tol=1e-9)
            checked += 1
        assert {k for k in acc if k[1] == nxt} == {(fuel, nxt) for fuel in errs}
    assert checked
    sd.unpersist()


def _haversine_m(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000.0 * math.asin(math.sqrt(min(1.0, max(0.0, a))))


def test_identity_resolution_with_a_crowded_point_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    # Forty stations at one point and postcode, as a feed repeating one site would give.
    rows += [(f"r{i % 3}", f"hot{i:02d}", "AB1 2CD", 51.5, -0.1) for i in range(40)]
    # Scattered stations, some within 50 m of each other or of the crowded point.
    for i in range(60):
        pc = rng.choice(["AB1 2CD", "ab12cd", "EF3 4GH", " ", None])
        lat = 51.5 + rng.uniform(-0.0006, 0.0006)
        lon = -0.1 + rng.uniform(-0.0009, 0.0009)
        rows.append((f"r{i % 4}", f"s{i:02d}", pc, lat, lon))
    rows.append(("r9", "nolat", "AB1 2CD", None, -0.1))
    latest = spark.createDataFrame(
        rows, "retailer string, site_id string, postcode string, latitude double, longitude double"
    )

    nodes = [
        (f"{r}|{s}", pc.upper().replace(" ", ""), lat, lon)
        for r, s, pc, lat, lon in rows
        if pc is not None and pc.strip() and lat is not None and lon is not None
    ]
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a

    for i, (n1, pc1, la1, lo1) in enumerate(nodes):
        for n2, pc2, la2, lo2 in nodes[i + 1 :]:
            if pc1 == pc2 and _haversine_m(la1, lo1, la2, lo2) <= 50.0:
                r1, r2 = find(n1), find(n2)
                if r1 != r2:
                    parent[max(r1, r2)] = min(r1, r2)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    want = {
        tuple(n.split("|", 1)): (min(ms), len(ms)) for ms in members.values() if len(ms) > 1 for n in ms
    }
    got = {
        (r.retailer, r.site_id): (r.entity, r.size)
        for r in station_identity_resolution(latest).collect()
    }
    assert got == want


def test_nearby_cheaper_finds_the_least_price_without_sorting_pairs(spark):
    """Pairs grow faster than stations, so only a plain least value is taken of them all."""
    days = "retailer string, site_id string, last_updated_date date, latitude double, longitude double, price_E10 double"
    plan = nearby_cheaper_station(spark.createDataFrame([], days))._jdf.queryExecution().optimizedPlan().toString()
    assert "min(o_price#" in plan


def test_nearby_cheaper_with_a_crowded_point_matches_brute_force(spark):
    import datetime as dt

    rng = random.Random(5)
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    rows = []
    for day in days:
        # Made-up stations: thirty at one point with few distinct prices, so
        # prices tie at one distance and the retailer and site_id decide.
        rows += [(f"r{i % 4}", f"hot{i:02d}", day, 51.5, -0.1, float(130 + i % 3)) for i in range(30)]
        # Scattered stations around it, some beyond 5 km, some on cell edges.
        for i in range(50):
            lat = 51.5 + rng.uniform(-0.08, 0.08)
            lon = -0.1 + rng.uniform(-0.12, 0.12)
            rows.append((f"r{i % 3}", f"s{i:02d}", day, lat, lon, float(rng.choice([125, 128, 130, 131, 140]))))
        # Rows the search must ignore: no coordinates, no price, implausible price.
        rows.append(("r9", "nolat", day, None, -0.1, 120.0))
        rows.append(("r9", "noprice", day, 51.5, -0.1, None))
        rows.append(("r9", "pounds", day, 51.5, -0.1, 1.2))
    station_days = spark.createDataFrame(
        rows,
        "retailer string, site_id string, last_updated_date date, latitude double, longitude double, price_E10 double",
    )

    usable = [r for r in rows if r[3] is not None and r[5] is not None and 50 <= r[5] <= 400]
    want = {}
    for r, s, day, la, lo, p in usable:
        cands = []
        for r2, s2, day2, la2, lo2, p2 in usable:
            if day2 == day and p2 < p:
                d = _haversine_m(la, lo, la2, lo2) / 1000
                if d <= 5.0:
                    cands.append((p2, d, r2, s2))
        if cands:
            p2, d, r2, s2 = min(cands)
            want[(r, s, day)] = (r2, s2, p2, round(d, 6), p - p2)
    got = {
        (x.retailer, x.site_id, x.last_updated_date): (
            x.other_retailer, x.other_site_id, x.other_price, round(x.distance_km, 6), x.saving
        )
        for x in nearby_cheaper_station(station_days).collect()
    }
    assert got == want


def test_exact_median_inside_a_wide_window_of_distinct_values(spark):
    # Groups large enough that the median lies strictly inside the rank window
    # among many distinct values: one of doubles, one of integers, one even-sized.
    rng = random.Random(5)
    rows = [("doubles", rng.random()) for _ in range(60001)]
    rows += [("integers", float(rng.randrange(10**9))) for _ in range(40000)]
    rows += [("spread", rng.uniform(-1e6, 1e6) ** 3) for _ in range(30000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    by = defaultdict(list)
    for g, v in rows:
        by[g].append(v)
    for g, vals in by.items():
        vals.sort()
        n = len(vals)
        want = vals[n // 2] if n % 2 else vals[n // 2 - 1] + (vals[n // 2] - vals[n // 2 - 1]) * 0.5
        assert math.isclose(got[g], want), (g, got[g], want)


def test_national_trend_ignores_who_reports(spark):
    from forecourt.operators.forecast import national_trend

    # Made up: a station without an earlier day joins on the 2nd; the one seen on both days rises by 1.
    rows = [("E10", "2026-01-01", None), ("E10", "2026-01-02", 1.0), ("E10", "2026-01-02", None)]
    changes = spark.createDataFrame(rows, "fuel string, day string, change double").select(
        "fuel", F.col("day").cast("date").alias("last_updated_date"), "change"
    )
    assert [r.national_trend for r in national_trend(changes).orderBy("last_updated_date").collect()] == [0.0, 1.0]
