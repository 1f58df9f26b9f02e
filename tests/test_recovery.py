"""Rejects and their recovery, backfills after stopped loads, and feeds with odd documents.

All feeds, keys and prices here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from forecourt.functions.keys import stored_infix
from forecourt.functions.timeparse import parse_loose_stamp
from forecourt.sources import feeds

UTC = timezone.utc
RAW = "path string, modified_at timestamp, body string"
FETCH = (
    "fetch_id long, run_ts timestamp, source_pos long, url string, kind string, retailer string, "
    "brand string, status int, body string, error string"
)


def document(stamp, *prices, **more):
    stations = [{"site_id": f"s{k}", "prices": {"E10": p}} for k, p in enumerate(prices)]
    return json.dumps({"last_updated": stamp, "stations": stations} | more)


def stored(retailer, stamp, day, *prices, written=None):
    key = f"{retailer}_fuel_prices_{stamp.replace(' ', 'T')}.json"
    return key, datetime(2026, 1, day, tzinfo=UTC), document(written or stamp, *prices)


def fetched(n, body, url="https://www.acorn.co.uk/feed.json", status=200):
    return n, datetime(2026, 1, 20, n, tzinfo=UTC), n, url, "feed", None, None, status, body, None


def test_other_objects_dont_change_new_keys(spark):
    names = ["x_daily_report_2026-01-01.csv", "y_daily_report_2026-01-02.csv", "a_fuel_prices_2026-01-01T00:00:00.json"]
    assert stored_infix(spark.createDataFrame([(n,) for n in names], "path string")) == "_fuel_prices_"


def test_repeated_nested_names_and_long_numbers_pass(spark):
    body = (
        '{"publisher":{"last_updated":"no","n":1,"n":2},"size":12345678901234567890123456789012345678901234567890,'
        '"note":"a \\"last_updated\\": {", "last_updated" : "1/2/2026 3:04:05","stations":[null,{"last_updated":"{"}]}'
    )
    parsed = feeds.parse_feed_json(spark.createDataFrame([(body,), ('{"last_updated":5,"stations":null}',)], "body string"))
    first, second = parsed.select("doc_ok", "last_updated_raw", "n_stations").collect()
    assert tuple(first) == (True, "1/2/2026 3:04:05", 2) and tuple(second) == (True, None, None)
    new = "2026-02-01 03:04:05"
    got = parsed.limit(1).select(feeds.restamp_document(F.col("body"), F.lit(new))).first()[0]
    assert json.loads(got) == json.loads(body) | {"last_updated": new}
    assert "12345678901234567890123456789012345678901234567890" in got and '"n":1,"n":2' in got


def test_loose_stamps(spark):
    texts = {
        "2026-1-5 7:08": "2026-01-05 07:08:00",
        "5/1/2026  07:08:09": "2026-01-05 07:08:09",
        "31/11/2026 07:08": None,
        "2026-01-05T07:08:09": None,
        "5-1-2026 07:08": None,
        "2026-01-05 24:00": None,
        "2026-01-05 07:08:": None,
        None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.s for r in df.select("t", parse_loose_stamp(F.col("t")).alias("s")).collect()} == texts
