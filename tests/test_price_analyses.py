"""Comparable prices, schema changes, price leaders and restated figures on made-up rows."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone

import duckdb
from pyspark.sql import functions as F

from forecourt.operators import price_leaders, price_trends, restated, schema_drift
from tests.frames import diff, duck_rows, spark_rows

UTC = timezone.utc
RAW = "path string, modified_at timestamp, body string"
STATION_DAY = (
    "retailer string, site_id string, last_updated_date date, latitude double, longitude double, "
    "price_B7 double, price_E10 double, price_E5 double, price_SDV double"
)


def raw_object(spark, *bodies, day=1):
    rows = [(f"acorn_fuel_prices_2026-01-{day + k:02d}T08:00:00.json", datetime(2026, 1, day + k, 9, tzinfo=UTC), b) for k, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RAW)


def test_entries_are_repaired_only_where_no_proper_one_exists(spark):
    prices = (
        '{"E10": 1.5, "e10": 140, "b7": " 139.9p ", "B7": "1.2.3", "SDV": 5, "E5": true, "LPG": 80}',
        '{"E10": 149, "E10": 151, "e10": 399}',
        "[]",
        '{"B7": "4", "b7": 0.5, "SDV": "p"}',
    )
    stations = [f'{{"site_id": {k}, "prices": {p}}}' for k, p in enumerate(prices)] + ['{"prices": {"E10": 150}}', "null"]
    body = '{"last_updated": "2026-01-01 08:00:00", "stations": [' + ",".join(stations) + "]}"
    got = price_trends.clean_price_history(raw_object(spark, body, "junk")).collect()
    assert sorted((r.site_id, r.fuel, round(r.price, 6), r.repaired) for r in got) == [
        ("0", "B7", 139.9, True),
        ("0", "E10", 150.0, True),
        ("1", "E10", 151.0, False),
        ("3", "B7", 400.0, True),
    ]


def days(spark, rows):
    """Rows of (retailer, site_id, day of January, E10 price, latitude)."""
    full = [(r, s, date(2026, 1, 1) + timedelta(d - 1), lat, 0.0, None, p, None, None) for r, s, d, p, lat in rows]
    return spark.createDataFrame(full, STATION_DAY)


def test_new_and_missing_stations_never_move_the_index(spark):
    rows = [("a", "s", d, 100.0, 51.0) for d in range(1, 11)] + [("a", "new", 5, 300.0, 51.0), ("a", "new", 9, 330.0, 51.0)]
    got = {r.last_updated_date.day: (r.n_stations, round(r.price_index, 6)) for r in price_trends.chained_price_index(days(spark, rows)).collect()}
    assert got[1] == (0, 100.0) and got[5] == (1, 100.0) and got[8] == (2, 100.0)
    assert got[9] == got[10] == (2, round(100 * 1.1**0.5, 6))


def test_price_leaders_equal_all_pairs_on_dense_days(spark):
    """Hundreds of stations in one town, several on the same spot, over three weeks."""
    pick = random.Random(3)
    rows = []
    for k in range(150):
        lat, lon = 51 + pick.choice([0.0, 0.01, pick.random() / 6]), pick.choice([0.0, 0.02, pick.random() / 5])
        for d in sorted(pick.sample(range(21), 4)):
            rows.append((f"r{k % 3}", f"s{k}", date(2026, 1, 1) + timedelta(d), lat, lon, None, float(pick.randrange(100, 104)), None, None))
    frame = spark.createDataFrame(rows, STATION_DAY)
    con = duckdb.connect()
    station_days = frame.toPandas()
    con.register("station_days", station_days)
    sql = "WITH base AS (" + price_leaders.LOCAL_PRICE_LEADERS_SQL.split("base AS (", 1)[1]
    got = price_leaders.local_price_leaders(frame)
    want = duck_rows(con, sql, got.columns)
    assert len(want) == 6 and diff(spark_rows(got, got.columns), want) == ([], [])


def test_every_field_and_type_at_any_depth(spark):
    first = '{"a": [], "b": {"a.c": [[1, 2.5], {"x": null}], "x": true}, "b": "again", "C": {}}'
    got = schema_drift.feed_schema_drift(raw_object(spark, first, '{"a": [1]}', "[1]", "", '{"a": ')).collect()
    assert {(r.field, r.type, r.n_objects) for r in got} == {
        ("a", "array", 2), ("a[]", "number", 1), ("b", "object", 1), ("b", "string", 1), ("b.a.c", "array", 1),
        ("b.a.c[]", "array", 1), ("b.a.c[]", "object", 1), ("b.a.c[][]", "number", 1), ("b.a.c[].x", "null", 1),
        ("b.x", "boolean", 1), ("C", "object", 1),
    }
    both = next(r for r in got if r.n_objects == 2)
    assert both.last_seen - both.first_seen == timedelta(days=1)


def test_only_figures_changed_by_late_objects_are_restated(spark):
    def body(day, *prices):
        return json.dumps({"last_updated": f"2026-01-0{day} 08:00:00", "stations": [{"site_id": k, "prices": p} for k, p in enumerate(prices)]})

    rows = [
        ("acorn_fuel_prices_2026-01-01T08:00:00.json", 1, body(1, {"E10": 150, "B7": 160})),
        ("birch_fuel_prices_2026-01-01T08:00:00.json", 4, body(1, {"E10": 140})),
        ("birch_fuel_prices_2026-01-02T08:00:00.json", 4, body(2, {"E5": 170})),
        ("acorn_fuel_prices_2026-01-05T08:00:00.json", 6, body(5, {"E10": 150})),
    ]
    raw = spark.createDataFrame([(p, datetime(2026, 1, d, 9, tzinfo=UTC), b) for p, d, b in rows], RAW)
    marks = [(1, "price_report_export", datetime(2026, 1, 2, 23, tzinfo=UTC)), (2, "other", datetime(2026, 1, 9, tzinfo=UTC))]
    got = restated.restated_report_figures(raw, spark.createDataFrame(marks, "run_id long, job string, mark timestamp"))
    found = got.select(F.dayofmonth("last_updated_date"), "fuel", *got.columns[3:]).collect()
    assert sorted(map(tuple, found)) == [
        (1, "E10", 1, 2, 150.0, 140.0, 150.0, 150.0, 150.0, 145.0),
        (2, "E5", 0, 1, None, 170.0, None, 170.0, None, 170.0),
    ]
