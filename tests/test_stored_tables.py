"""Stored tables under late, repeated and stopped merges. Stations and prices are made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from forecourt.operators.history import station_attribute_history
from forecourt.operators.station_days import STATION_DAY_VALUES, STATION_KEY, latest_by
from forecourt.plans import compaction, station_tables
from forecourt.plans.workspace import new_workspace
from tests.frames import diff, spark_rows

PRICED = (
    "retailer string, path string, last_updated string, site_id string, brand string, address string, postcode string, "
    "latitude double, longitude double, price_B7 double, price_E10 double, price_E5 double, price_SDV double, "
    "last_updated_date date, last_updated_time string"
)


def priced(spark, *rows):
    """Rows of (site_id, day, brand, price)."""
    full = [
        ("acorn", f"p{day}-{brand}", f"2026-01-{day:02d} 08:00:00", site, brand, None, "AB1", 51.0, None, None, price, 1.5, None, None, "x")
        for site, day, brand, price in rows
    ]
    frame = spark.createDataFrame(full, PRICED)
    return frame.withColumn("last_updated_date", F.to_date(F.substring("last_updated", 1, 10)))


def test_history_merged_in_any_order_equals_a_full_rebuild(spark):
    """A, late B, A: the late one splits the first version."""
    days = [("s", 1, "A", 1.0), ("s", 2, "B", 1.0), ("s", 3, "A", 1.0), ("t", 2, None, 1.0)]
    want = station_attribute_history(priced(spark, *days))
    columns = want.columns
    want = spark_rows(want, columns)
    assert len(want) == 4
    for n, order in enumerate(itertools.permutations(days[:3])):
        ws = new_workspace(spark, f"test-history-{n}")
        for day in (*order[:2], order[1], order[2], days[3]):
            station_tables.merge_attribute_history(spark, priced(spark, day), f"{ws}/t", f"{ws}/s")
        assert diff(spark_rows(station_tables.read_attribute_history(spark, f"{ws}/t"), columns), want) == ([], [])


def test_current_prices_merge_in_any_order(spark):
    pick = random.Random(2)
    rows = [(f"s{pick.randrange(9)}", day, "A", pick.choice([None, 1.0, 2.0])) for day in range(1, 29)]
    want = latest_by(priced(spark, *rows), STATION_KEY, "last_updated", STATION_DAY_VALUES)
    ws = new_workspace(spark, "test-current")
    pick.shuffle(rows)
    for part in (rows[:10], rows[10:], rows[5:15]):
        station_tables.merge_current_prices(spark, priced(spark, *part), f"{ws}/t", f"{ws}/s")
    got = station_tables.read_current_prices(spark, f"{ws}/t")
    assert diff(spark_rows(got, want.columns), spark_rows(want, want.columns)) == ([], [])


def test_only_buckets_with_news_are_rewritten(spark):
    ws = new_workspace(spark, "test-buckets")
    place = f"{ws}/t", f"{ws}/s"
    station_tables.merge_current_prices(spark, priced(spark, *[(f"s{k}", 5, "A", 1.0) for k in range(60)]), *place)
    before = set(spark.read.parquet(place[0]).inputFiles())
    station_tables.merge_current_prices(spark, priced(spark, ("s1", 4, "A", 9.0)), *place)
    assert set(spark.read.parquet(place[0]).inputFiles()) == before
    station_tables.merge_current_prices(spark, priced(spark, ("s1", 6, "A", 9.0)), *place)
    after = set(spark.read.parquet(place[0]).inputFiles())
    assert len(before - after) == len(after - before) == 1


def _files(spark, ws):
    return {str(r.last_updated_date): r.n_files for r in compaction.files_per_date(spark, f"{ws}/t").collect()}
