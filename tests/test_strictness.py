"""Exact JSON objects, UTC key times and repeated exports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from forecourt.functions.timeparse import parse_iso_stamp, utc_instant
from forecourt.plans.export import DAILY_FUEL_STATS_TYPE, export_daily_stats
from forecourt.plans.workspace import new_workspace
from forecourt.sources.raw_zone import is_json_object


def test_only_one_whole_json_object_counts(spark):
    bodies = {
        '{"a": 1}': True,
        ' {"a": {"b": [1, "x"]}}\n': True,
        "{}": True,
        '{"a": 1} junk': False,
        '{"a": 1}{"b": 2}': False,
        '{"a": 1}, {"b": 2}': False,
        "{'a': 1}": False,
        "[1]": False,
        '{"a": ': False,
        "": False,
        None: False,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r["body"]: r["ok"] for r in df.select("body", is_json_object(F.col("body")).alias("ok")).collect()}
    assert got == bodies


def test_wall_clock_times_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.createDataFrame([("2026-03-29 01:30:00",)], "t string")
        seconds = df.select(F.unix_seconds(utc_instant(parse_iso_stamp(F.col("t"))))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == datetime(2026, 3, 29, 1, 30, tzinfo=timezone.utc).timestamp()


def test_an_export_repeated_with_its_run_time_keeps_the_finished_one(spark):
    day = datetime(2026, 10, 5).date()
    stats = spark.createDataFrame([(day, "E10", 1, 1.0, 1.0, 1.0, 1.0)], DAILY_FUEL_STATS_TYPE)
    folder, run = new_workspace(spark, "export-test"), datetime(2026, 10, 6, tzinfo=timezone.utc)
    assert export_daily_stats(spark, stats, f"{folder}/out", f"{folder}/state", run).count() == 1
    assert export_daily_stats(spark, stats, f"{folder}/out", f"{folder}/state", run).count() == 0
    assert spark.read.option("header", "true").csv(f"{folder}/out/*").count() == 1
