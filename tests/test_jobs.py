"""Batch jobs: loads, reruns, backfills, landing, export and the catalog."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from forecourt import runs
from forecourt.operators.flatten import to_price_rows
from forecourt.plans import export
from forecourt.plans.marks import latest_instant
from forecourt.plans.workspace import new_workspace
from forecourt.sources import feeds, tables
from forecourt.sources.raw_zone import scan_raw_json
from tests.conftest import data_dir
from tests.frames import diff, spark_rows

UTC = timezone.utc


def _all_rows(spark, folder):
    return to_price_rows(scan_raw_json(tables.raw_files(spark, folder)))


def test_restamp_keeps_nested_stamps_and_unknown_fields(spark):
    body = '{"publisher":{"last_updated":"x","n":1.50},"last_updated":"1/2/2026 3:04:05","stations":[null]}'
    df = spark.createDataFrame([(body,)], "body string")
    doc = df.select(feeds.restamp_document(F.col("body"), F.lit("2026-02-01 03:04:05"))).first()[0]
    assert json.loads(doc) == {
        "publisher": {"last_updated": "x", "n": 1.5},
        "last_updated": "2026-02-01 03:04:05",
        "stations": [None],
    }


def test_export_writes_each_date_once(spark):
    folder = data_dir("sf0.001")
    raw = tables.raw_files(spark, folder)
    ws = new_workspace(spark, "test-export")
    stats = runs.run_daily_fuel_stats(spark, folder)
    latest = latest_instant(raw, "modified_at")
    first = export.export_daily_stats(spark, stats, f"{ws}/out", f"{ws}/state", latest)
    assert diff(spark_rows(first, first.columns), spark_rows(stats, first.columns)) == ([], [])
    later = datetime(2027, 1, 1, tzinfo=UTC)
    assert export.export_daily_stats(spark, stats, f"{ws}/out", f"{ws}/state", later).count() == 0


def test_flatten_plan_has_no_shuffle_and_no_python(spark):
    plan = _all_rows(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
