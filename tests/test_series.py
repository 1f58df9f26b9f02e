"""Steps that split long series and busy days equal a plain computation over them."""

from __future__ import annotations

import random
from collections import defaultdict

from forecourt.operators.series import bucketed, day_bucket, running_sum, shifted


def _rows():
    rng = random.Random(7)
    rows = []
    # One long series over many days beside short ones, some days empty,
    # several snapshots on one day and a series of a single row.
    for key, n in (("busy", 300), ("quiet", 5), ("single", 1)):
        stamps = set()
        while len(stamps) < n:
            day = rng.choice([1, 2, 3, 5, 8, 9])
            stamps.add(f"2026-10-0{day} {rng.randrange(24):02d}:{rng.randrange(60):02d}:{rng.randrange(60):02d}")
        for t in stamps:
            value = rng.choice([None, 140.9, 141.9, 142.9])
            rows.append((key, "E10", t, value, rng.randrange(2)))
    return rows


def _walk(rows):
    series = defaultdict(list)
    for r in rows:
        series[(r[0], r[1])].append(r)
    prev, nxt, total = {}, {}, {}
    for items in series.values():
        items.sort(key=lambda r: r[2])
        run = 0
        for i, r in enumerate(items):
            k = (r[0], r[1], r[2])
            prev[k] = items[i - 1][3] if i else None
            nxt[k] = items[i + 1][3] if i + 1 < len(items) else None
            run += r[4]
            total[k] = run
    return prev, nxt, total


def test_shifted_and_running_sum_equal_a_plain_walk(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "station string, fuel string, ts string, price double, flag int")
    keys, order = ["station", "fuel"], ["ts"]
    df = bucketed(df, keys, day_bucket("ts"))
    prev, nxt, total = _walk(rows)

    back = shifted(df, keys, order, ["price"]).collect()
    fwd = shifted(df, keys, order, ["price"], prefix="next_", forward=True).collect()
    runs = running_sum(df, keys, order, "flag", "run").collect()

    assert len(back) == len(fwd) == len(runs) == len(rows)
    assert {(r.station, r.fuel, r.ts): r.prev_price for r in back} == prev
    assert {(r.station, r.fuel, r.ts): r.next_price for r in fwd} == nxt
    assert {(r.station, r.fuel, r.ts): r.run for r in runs} == total


def test_top_cheapest_keeps_ties_at_the_cut_like_a_full_ranking(spark):
    from forecourt.operators.reports import top_cheapest_stations

    rng = random.Random(11)
    rows = []
    # Prices drawn from a handful of values, so ties straddle the cut; one day
    # has fewer stations than k; some fuels are missing or implausible.
    for day, n in (("2026-10-01", 400), ("2026-10-02", 3)):
        for i in range(n):
            e10 = rng.choice([139.9, 140.9, 140.9, 141.9, None, 999.0])
            b7 = rng.choice([150.9, 151.9])
            rows.append((day, "R1" if i % 2 else "R2", f"s{i}", b7, e10, None, None))
    df = spark.createDataFrame(
        rows,
        "last_updated_date string, retailer string, site_id string, "
        "price_B7 double, price_E10 double, price_E5 double, price_SDV double",
    )
    k = 5
    got = {(r.last_updated_date, r.fuel, r.retailer, r.site_id): (r.rank, r.price)
           for r in top_cheapest_stations(df, k=k).collect()}

    want = {}
    groups = defaultdict(list)
    for day, retailer, site, b7, e10, _, _ in rows:
        for fuel, price in (("B7", b7), ("E10", e10)):
            if price is not None and 50.0 <= price <= 400.0:
                groups[(day, fuel)].append((retailer, site, price))
    for (day, fuel), items in groups.items():
        for retailer, site, price in items:
            rank = 1 + sum(1 for _, _, p in items if p < price)
            if rank <= k:
                want[(day, fuel, retailer, site)] = (rank, price)
    assert got == want


def test_day_index_lookups_equal_a_scan_of_the_sorted_times(spark):
    import datetime as dt

    from forecourt.operators.monitoring import count_before, day_index, first_at_or_after

    base = dt.datetime(2026, 10, 1)
    rng = random.Random(3)
    # Runs on some days only, several on one day, a repeated run and a NULL.
    runs = [base + dt.timedelta(days=d, hours=h) for d, h in ((0, 12), (0, 12), (2, 6), (2, 18), (2, 20), (6, 1))]
    runs_df = spark.createDataFrame([(r,) for r in runs] + [(None,)], "run_ts timestamp")
    # Times before, inside and after the span, on run days, between them and on a run itself.
    xs = [base + dt.timedelta(hours=rng.randrange(-48, 24 * 9)) for _ in range(200)] + runs + [None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x timestamp")
    index, summary = day_index(runs_df, "run_ts")
    got = {
        r.i: (r.n, r.first)
        for r in first_at_or_after(count_before(df, "x", index, summary, "n"), "x", index, summary, "first").collect()
    }
    distinct = sorted(set(runs))
    want = {}
    for i, x in enumerate(xs):
        if x is None:
            want[i] = (None, None)
        else:
            later = [r for r in distinct if r >= x]
            want[i] = (sum(1 for r in distinct if r < x), later[0] if later else None)
    assert got == want
