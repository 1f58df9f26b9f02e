"""Column functions on hand-made rows, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from forecourt.functions.keys import (
    key_time,
    retailer_from_path,
    retailer_from_url,
    site_id_from_url,
    snapshot_key,
)
from forecourt.functions.text import lenient_double, normalize_brand, postcode_area
from forecourt.functions.timeparse import normalize_timestamp, stamp_date, stamp_time, utc_wall_clock


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_normalize_brand_trims_spaces_only_and_titles_space_words(spark):
    got = _one_col(spark, ["  QX ", "co-op", "a  b", "\tZEPH\t", "", None, "bp"], normalize_brand)
    assert got == ["Qx", "Co-op", "A  B", "\tzeph\t", "", None, "Bp"]


def test_day_first_stamps(spark):
    got = _one_col(
        spark,
        [
            "5/3/2026 7:8:9",
            "05/03/2026  07:08:09",
            "31/11/2026 10:00:00",
            "2026-11-22 10:00:00",
            "05/03/26 07:08:09",
            "05/03/2026 07:08",
            "x05/03/2026 07:08:09",
            "05/03/2026 24:00:00",
            "05/03/2026 07:08:09\n",
            "29/02/2028 00:00:00",
        ],
        normalize_timestamp,
    )
    assert got == [
        "2026-03-05 07:08:09",
        "2026-03-05 07:08:09",
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        "2028-02-29 00:00:00",
    ]


def test_iso_stamp_split_has_no_zone_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        vals = ["2026-10-25 01:30:00", "2026-03-29 01:30:00", "2026-02-30 10:00:00", "01/11/2026 14:00:00", None]
        dates = _one_col(spark, vals, stamp_date)
        times = _one_col(spark, vals, stamp_time)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert [str(d) if d else None for d in dates] == ["2026-10-25", "2026-03-29", None, None, None]
    assert times == ["01:30:00", "01:30:00", None, None, None]


def test_retailer_from_url_keeps_the_landing_quirks(spark):
    urls = [
        "https://api.x.co.uk/a.json",
        "https://www.x.org.uk/feed",
        "https://uk.x.com/f",
        "https://x.com:8443/f",
        "https://a.x.net/f",
        "no-scheme.co.uk/f",
        "https://prices.halvorn.co.uk/fuel/latest.json",
    ]
    got = _one_col(spark, urls, retailer_from_url)
    assert got == ["x", "org", "com", "unknown_retailer", "unknown_retailer", None, "halvorn"]


def test_keys_and_site_ids(spark):
    df = spark.createDataFrame([("x", "2026-11-22 07:08:09")], "r string, t string")
    assert df.select(snapshot_key(F.col("r"), F.col("t"), "_invented_infix_")).first()[0] == "x_invented_infix_2026-11-22T07:08:09.json"
    got = _one_col(
        spark,
        ["https://w.x.co.uk/stations/Oldtown", "https://w.x.co.uk/stations/Oldtown/", "https://w/s/Oldtown?src=list"],
        site_id_from_url,
    )
    assert got == ["Oldtown", "", "Oldtown?src=list"]
    assert _one_col(spark, ["a_invented_infix_2026.json", "run_marks.txt"], retailer_from_path) == ["a", "run_marks.txt"]


def test_key_time_is_utc_and_rejects_impossible_times(spark):
    got = _one_col(
        spark,
        ["x_invented_infix_2026-11-22T07:08:09.json", "x_invented_infix_2026-11-31T07:08:09.json", "x.txt"],
        lambda c: utc_wall_clock(key_time(c)),
    )
    assert got == ["2026-11-22 07:08:09", None, None]


def test_lenient_double(spark):
    got = _one_col(spark, ["1e2", "0", " 51.5 ", "", "139.9p", "Coordinates not found", "-.5", None, "NaN"], lenient_double)
    assert got == [100.0, 0.0, 51.5, None, None, None, -0.5, None, None]


def test_postcode_area(spark):
    got = _one_col(spark, ["qx12 3ab", " AB1 2CD", "12 3AB", "", None], postcode_area)
    assert got == ["QX", "AB", None, None, None]
