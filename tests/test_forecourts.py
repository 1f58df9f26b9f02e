"""Station positions, rivals, hours-weighted prices and table repair on made-up rows."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timezone

import duckdb
import pytest

from forecourt.operators import forecourts, rivals, time_weighted
from forecourt.plans import repair
from tests.frames import diff, duck_rows, spark_rows

UTC = timezone.utc
HISTORY = "retailer string, site_id string, last_updated string, fuel string, price double, repaired boolean"


def weighted(spark, *published):
    rows = [("acorn", "1", time, "E10", price, False) for time, price in published]
    found = time_weighted.time_weighted_prices(spark.createDataFrame(rows, HISTORY)).orderBy("price_date").collect()
    return [(r.price_date.day, round(r.avg_price, 6), r.hours, r.n_published) for r in found]


def test_prices_count_for_the_hours_they_hold(spark):
    first, last = ("2026-01-01 18:00:00", 100.0), ("2026-01-04 06:00:00", 160.0)
    expected = [(1, 100.0, 6.0, 1), (2, 100.0, 24.0, 0), (3, 100.0, 24.0, 0), (4, 100.0, 6.0, 1)]
    assert weighted(spark, first, last) == expected
    again = weighted(spark, first, ("2026-01-03 12:00:00", 100.0), last)
    assert [r[:3] for r in again] == [r[:3] for r in expected]
    assert weighted(spark, first, ("2026-01-01 21:00:00", 130.0), ("2026-01-02 00:00:00", 1.0)) == [(1, 115.0, 6.0, 2)]
    assert weighted(spark, first) == []


def test_positions_are_repaired_or_estimated(spark):
    rows = [
        ("a", "own", 1, "QX1 1AA", 51.0, 0.0),
        ("a", "own", 2, " ", 0.0, 0.0),
        ("a", "swapped", 1, "qx1 1ab", 1.0, 53.0),
        ("b", "near", 1, "QX11AC", None, None),
        ("b", "further", 1, "QX9 9ZZ", 90.0, 0.0),
        ("b", "nowhere", 1, "1AA", None, None),
    ]
    days = spark.createDataFrame(
        [(r, s, date(2026, 1, d), *rest) for r, s, d, *rest in rows],
        "retailer string, site_id string, last_updated_date date, postcode string, latitude double, longitude double",
    )
    got = {r.site_id: tuple(r)[2:] for r in forecourts.station_locations(days).collect()}
    assert got == {
        "own": (51.0, 0.0, "own", 0),
        "swapped": (53.0, 1.0, "swapped", 0),
        "near": (52.0, 0.5, "district", 2),
        "further": (52.0, 0.5, "area", 2),
        "nowhere": (None, None, "none", 0),
    }


def test_nearest_rivals_equal_all_pairs(spark):
    """A dense town, lonely places in every corner, shared points, and a fuel with few rivals."""
    pick = random.Random(5)
    spots = [(51.5 + pick.random() / 20, pick.random() / 10) for _ in range(150)]
    spots += [(pick.uniform(49, 61), pick.uniform(-9, 3)) for _ in range(60)] + [(49.0, -9.0), (61.0, 3.0), (61.0, -9.0), spots[0], spots[0]]
    rows = [
        (pick.choice("aaaab"), f"s{k:03d}", *at, float(pick.randrange(130, 150)), None, 150.0 if k % 70 == 0 else None, None)
        for k, at in enumerate(spots)
    ]
    directory = spark.createDataFrame(
        rows, "retailer string, site_id string, latitude double, longitude double, price_B7 double, price_E10 double, price_E5 double, price_SDV double"
    )
    con = duckdb.connect()
    con.register("directory", directory.toPandas())
    got = rivals.rival_price_gap(directory)
    want = duck_rows(con, "WITH sellers AS (" + rivals.RIVAL_PRICE_GAP_SQL.split("sellers AS (", 1)[1], got.columns)
    assert len(want) >= len(rows) and diff(spark_rows(got, got.columns), want) == ([], [])


def raw_zone(spark):
    def body(day):
        return json.dumps({"last_updated": f"2026-01-0{day} 08:00:00", "stations": [{"site_id": k, "prices": {"E10": 150}} for k in (1, 2, 2)]})

    rows = [(f"acorn_fuel_prices_2026-01-0{d}T08:00:00.json", datetime(2026, 1, d, 9, tzinfo=UTC), body(d)) for d in range(1, 5)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, body string")


def test_rival_search_starts_in_smaller_cells_where_sellers_are_many():
    few, many = rivals._first_cell(rivals.FIRST_CELL_SELLERS), rivals._first_cell(100 * rivals.FIRST_CELL_SELLERS)
    assert few == rivals.FIRST_CELL == rivals._first_cell(0)
    assert abs(many - few / 10) < 1e-9
