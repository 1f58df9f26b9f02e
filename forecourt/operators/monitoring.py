"""Source and raw-zone monitoring: rejects, outcomes, freshness, gaps and lags.

Run marks and feed runs are short dimension lists (one entry per scheduled
run). Where a row needs "the runs after me" or "the marks between two times",
the list is attached as one sorted array through a broadcast lookup whose
size is checked first, so no range join pairs data rows with runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.keys import key_retailer, key_time, retailer_from_url, stored_infix
from forecourt.functions.timeparse import normalize_timestamp, parse_day_first_stamp, utc_instant, utc_wall_clock
from forecourt.operators.flatten import snapshot_reject_reason
from forecourt.operators.landing import ingest_feeds
from forecourt.operators.quantiles import exact_median
from forecourt.sources.feeds import (
    FEED,
    PAGE,
    PARSED_FEEDS_SQL,
    feed_candidates,
    feed_reject_reason,
    parse_feed_json,
)
from forecourt.sources.pages import page_records, page_reject_reason
from forecourt.sources.raw_zone import parse_objects


def with_list(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row through a broadcast lookup."""
    key = "_list_key"
    lookup = F.broadcast(one_row.withColumn(key, F.lit(0)))
    return df.withColumn(key, F.lit(0)).join(lookup, key).drop(key)


def day_index(times: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """An index of the distinct non-NULL times of `col`, one row per day of their span.

    Rows (_d, _before, _today, _later): the number of times on earlier days,
    that day's times sorted, and the first time on a later day. Rows that look
    times up join it on their own day, so each sees only one day's times (a
    run schedule's worth), never the whole list. The index is as long as the
    span has days; its running counts are taken over those days alone. The
    second frame is one row of (_lo, _hi, _total, _first) for days outside
    the span.
    """
    t = times.select(F.col(col).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    per_day = t.groupBy(F.to_date("_t").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list("_t")).alias("_today"),
        F.min("_t").alias("_first"),
    )
    summary = per_day.agg(
        F.min("_d").alias("_lo"),
        F.max("_d").alias("_hi"),
        F.sum("_n").alias("_total"),
        F.min("_first").alias("_first"),
    )
    span = summary.select(F.explode(F.sequence("_lo", "_hi")).alias("_d"))
    days = span.join(per_day, "_d", "left")
    ordered = Window.orderBy("_d")
    index = days.select(
        "_d",
        F.coalesce(F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        "_today",
        F.min("_first").over(ordered.rowsBetween(1, Window.unboundedFollowing)).alias("_later"),
    )
    return index, summary


def _on_day(df: DataFrame, x: str, index: DataFrame, summary: DataFrame) -> DataFrame:
    return with_list(df.withColumn("_d", F.to_date(x)).join(index, "_d", "left"), summary)


_INDEX_COLUMNS = ("_d", "_before", "_today", "_later", "_lo", "_hi", "_total", "_first")


def count_before(df: DataFrame, x: str, index: DataFrame, summary: DataFrame, out: str) -> DataFrame:
    """Add `out`: how many indexed times are strictly earlier than `x` (NULL for NULL `x`)."""
    looked = _on_day(df, x, index, summary)
    n = (
        F.when(F.col(x).isNull(), F.lit(None))
        .when(F.col("_total").isNull() | (F.col("_d") < F.col("_lo")), F.lit(0))
        .when(F.col("_d") > F.col("_hi"), F.col("_total"))
        .otherwise(F.col("_before") + F.size(F.filter(F.coalesce("_today", F.array()), lambda t: t < F.col(x))))
    )
    return looked.withColumn(out, n.cast("long")).drop(*_INDEX_COLUMNS)


def first_at_or_after(df: DataFrame, x: str, index: DataFrame, summary: DataFrame, out: str) -> DataFrame:
    """Add `out`: the first indexed time at or after `x` (NULL if none or NULL `x`)."""
    looked = _on_day(df, x, index, summary)
    today = F.array_min(F.filter(F.coalesce("_today", F.array()), lambda t: t >= F.col(x)))
    first = (
        F.when(F.col(x).isNull() | F.col("_total").isNull(), F.lit(None))
        .when(F.col("_d") < F.col("_lo"), F.col("_first"))
        .when(F.col("_d") > F.col("_hi"), F.lit(None))
        .otherwise(F.coalesce(today, F.col("_later")))
    )
    return looked.withColumn(out, first).drop(*_INDEX_COLUMNS)


def raw_rejects(raw: DataFrame) -> DataFrame:
    """Raw objects the flatten rejects: (path, reason)."""
    parsed = parse_objects(raw)
    return parsed.select("path", snapshot_reject_reason(parsed).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def parsed_feeds(responses: DataFrame) -> DataFrame:
    """Every feed fetch with its decoded stamp and stations count."""
    feeds = responses.where(F.col("kind") == FEED)
    return parse_feed_json(feeds).withColumn(
        "last_updated", normalize_timestamp(F.col("last_updated_raw"))
    ).withColumn("doc_ok", F.coalesce(F.col("doc_ok"), F.lit(False)))


def parsed_pages(responses: DataFrame) -> DataFrame:
    """Every page fetch; those that passed carry their extraction and `reject`."""
    pages = responses.where(F.col("kind") == PAGE)
    extracted = page_records(responses).select("fetch_id", "reject")
    return pages.join(extracted, "fetch_id", "left")


def quarantine_bad_input(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """Every rejected fetch, page and raw object with its first reason."""
    feeds = parsed_feeds(responses).select(
        F.lit("feed").alias("origin"),
        F.col("fetch_id").cast("string").alias("ref"),
        feed_reject_reason().alias("reason"),
    )
    pages = parsed_pages(responses).select(
        F.lit("page").alias("origin"),
        F.col("fetch_id").cast("string").alias("ref"),
        page_reject_reason().alias("reason"),
    )
    raws = raw_rejects(raw).select(F.lit("raw").alias("origin"), F.col("path").alias("ref"), "reason")
    return feeds.unionByName(pages).unionByName(raws).where(F.col("reason").isNotNull())


def feed_health_daily(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per fetch: its outcome and station count."""
    landed = ingest_feeds(responses, raw).select("fetch_id", F.lit(True).alias("landed"))
    feeds = parsed_feeds(responses).join(landed, "fetch_id", "left").select(
        "fetch_id",
        "source_pos",
        "run_ts",
        "kind",
        F.coalesce(
            feed_reject_reason(),
            F.when(F.col("landed"), "landed").otherwise("duplicate"),
        ).alias("outcome"),
        F.col("n_stations").cast("int").alias("n_stations"),
    )
    pages = parsed_pages(responses).select(
        "fetch_id",
        "source_pos",
        "run_ts",
        "kind",
        F.coalesce(page_reject_reason(), F.lit("used")).alias("outcome"),
    )
    pages = pages.withColumn(
        "n_stations", F.when(F.col("outcome") == "used", F.lit(1)).cast("int")
    )
    return feeds.unionByName(pages)


def keyed_objects(raw: DataFrame) -> DataFrame:
    """Raw objects whose key is retailer + infix + a real time + `.json`."""
    return raw.select(
        "path",
        "modified_at",
        key_retailer(F.col("path")).alias("retailer"),
        key_time(F.col("path")).alias("key_time"),
    ).where(F.col("key_time").isNotNull())


def missing_snapshot_days(raw: DataFrame) -> DataFrame:
    """Days between a retailer's first and last snapshot day with no snapshot."""
    tz_free_date = F.to_date(F.regexp_extract(F.col("path"), r"([0-9]{4}-[0-9]{2}-[0-9]{2})T", 1))
    present = keyed_objects(raw).select("retailer", tz_free_date.alias("d")).distinct()
    span = present.groupBy("retailer").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    every = span.select("retailer", F.explode(F.sequence("lo", "hi")).alias("d"))
    return every.join(present, ["retailer", "d"], "left_anti").select(
        "retailer", F.col("d").alias("missing_date")
    )


def publish_lag(raw: DataFrame) -> DataFrame:
    """Per retailer: objects, median and maximum arrival lag, and those over a day."""
    lag = (F.unix_micros("modified_at") - F.unix_micros("key_time")) / 1e6
    objs = keyed_objects(raw).withColumn("lag_s", lag)
    stats = objs.groupBy("retailer").agg(
        F.count("*").alias("n_objects"),
        F.max("lag_s").alias("max_lag_s"),
        F.sum((F.col("lag_s") > 86400).cast("long")).alias("n_late"),
    )
    med = exact_median(objs, ["retailer"], "lag_s", "median_lag_s")
    return stats.join(med, "retailer").select(
        "retailer", "n_objects", "median_lag_s", "max_lag_s", "n_late"
    )


def late_arrivals(raw: DataFrame, marks: DataFrame, job: str = "raw_to_prices") -> DataFrame:
    """Objects stored after a run had already passed their stated time."""
    index, summary = day_index(marks.where(F.col("job") == job), "mark")
    objs = count_before(keyed_objects(raw), "key_time", index, summary, "_before_key")
    objs = count_before(objs, "modified_at", index, summary, "_before_stored")
    # Marks at or after the stated time and before the object was stored.
    missed = F.greatest(F.col("_before_stored") - F.col("_before_key"), F.lit(0))
    tz_free_date = F.to_date(F.regexp_extract(F.col("path"), r"([0-9]{4}-[0-9]{2}-[0-9]{2})T", 1))
    return objs.select(
        "path",
        "retailer",
        tz_free_date.alias("snapshot_date"),
        "modified_at",
        missed.cast("long").alias("runs_missed"),
    ).where(F.col("runs_missed") > 0)


def snapshot_freshness(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """At each feed run, the age of each retailer's newest known snapshot."""
    stored = keyed_objects(raw).select(
        "retailer", F.col("modified_at").alias("known_at"), F.col("key_time").alias("t")
    )
    fetched = feed_candidates(responses, stored_infix(raw)).select(
        F.col("retailer"),
        F.col("run_ts").alias("known_at"),
        utc_instant(parse_day_first_stamp(F.col("last_updated_raw"))).alias("t"),
    )
    index, summary = day_index(responses.where(F.col("kind") == FEED), "run_ts")

    def by_first_run(known: DataFrame) -> DataFrame:
        return (
            first_at_or_after(known, "known_at", index, summary, "run_ts")
            .where(F.col("run_ts").isNotNull())
            .groupBy("retailer", "run_ts")
            .agg(F.max("t").alias("t"))
        )

    per_run = (
        by_first_run(stored)
        .unionByName(by_first_run(fetched))
        .groupBy("retailer", "run_ts")
        .agg(F.max("t").alias("t"))
    )
    first = with_list(per_run.groupBy("retailer").agg(F.min("run_ts").alias("first")), summary)
    days = first.select("retailer", "first", F.explode(F.sequence(F.to_date("first"), F.col("_hi"))).alias("_d"))
    grid = (
        days.join(index, "_d")
        .select("retailer", "first", F.explode("_today").alias("run_ts"))
        .where(F.col("run_ts") >= F.col("first"))
        .select("retailer", "run_ts")
    )
    w = Window.partitionBy("retailer").orderBy("run_ts").rowsBetween(Window.unboundedPreceding, 0)
    newest = grid.join(per_run, ["retailer", "run_ts"], "left").withColumn(
        "newest_ts", F.max("t").over(w)
    )
    age = (F.unix_micros("run_ts") - F.unix_micros("newest_ts")) / 3.6e9
    return newest.select(
        "run_ts", "retailer", utc_wall_clock(F.col("newest_ts")).alias("newest"), age.alias("age_hours")
    )


# Reference SQL (DuckDB) of the raw-zone monitoring, used by the tests.

KEYED_OBJECTS_SQL = r"""WITH keyed AS (
  SELECT path, modified_at, retailer, key_date, key_time FROM (
    SELECT path, modified_at,
      regexp_extract(path, '^(.*?)_[a-z]+_[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.json$', 1) AS retailer,
      regexp_extract(path, '^(.*?)_[a-z]+_[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.json$', 2) AS d,
      CAST(regexp_extract(path, '^(.*?)_[a-z]+_[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.json$', 3) AS INTEGER) AS h,
      CAST(regexp_extract(path, '^(.*?)_[a-z]+_[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.json$', 4) AS INTEGER) AS mi,
      CAST(regexp_extract(path, '^(.*?)_[a-z]+_[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.json$', 5) AS INTEGER) AS s,
      TRY_CAST(regexp_extract(path, '^(.*?)_[a-z]+_[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.json$', 2) AS DATE) AS key_date,
      TRY_CAST(regexp_extract(path, '^(.*?)_[a-z]+_[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.json$', 2) || ' ' ||
               regexp_extract(path, '^(.*?)_[a-z]+_[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.json$', 3) || ':' ||
               regexp_extract(path, '^(.*?)_[a-z]+_[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.json$', 4) || ':' ||
               regexp_extract(path, '^(.*?)_[a-z]+_[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.json$', 5) || '+00'
               AS TIMESTAMPTZ) AS key_time
    FROM raw_files
    WHERE regexp_matches(path, '^(.*?)_[a-z]+_[a-z]+_([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\.json$'))
  WHERE h <= 23 AND mi <= 59 AND s <= 59 AND key_date IS NOT NULL AND key_time IS NOT NULL
)"""

MISSING_SNAPSHOT_DAYS_SQL = KEYED_OBJECTS_SQL + """,
present AS (SELECT DISTINCT retailer, key_date AS d FROM keyed),
span AS (SELECT retailer, min(d) AS lo, max(d) AS hi FROM present GROUP BY retailer),
every AS (
  SELECT retailer, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span
)
SELECT e.retailer, e.d AS missing_date FROM every e
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.retailer = e.retailer AND p.d = e.d)"""

PUBLISH_LAG_SQL = KEYED_OBJECTS_SQL + """,
lags AS (SELECT retailer, (epoch_us(modified_at) - epoch_us(key_time)) / 1e6 AS lag_s FROM keyed)
SELECT retailer, count(*) AS n_objects, median(lag_s) AS median_lag_s, max(lag_s) AS max_lag_s,
       count(*) FILTER (WHERE lag_s > 86400) AS n_late
FROM lags GROUP BY retailer"""

LATE_ARRIVALS_SQL = KEYED_OBJECTS_SQL + """
SELECT k.path, k.retailer, k.key_date AS snapshot_date, k.modified_at, count(*) AS runs_missed
FROM keyed k JOIN run_marks m
  ON m.job = 'raw_to_prices' AND m.mark >= k.key_time AND m.mark < k.modified_at
GROUP BY k.path, k.retailer, k.key_date, k.modified_at"""

LIST_NEW_FILES_SQL = """
SELECT path, modified_at FROM raw_files
WHERE modified_at > TIMESTAMPTZ '2026-11-17 12:15:04.221+00'
  AND modified_at <= TIMESTAMPTZ '2026-11-21 00:00:00+00'"""

HIGH_WATER_MARK_SQL = """
WITH m AS (
  SELECT coalesce(max(mark), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS mark
  FROM run_marks WHERE job = 'raw_to_prices'
)
SELECT path, modified_at, m.mark FROM raw_files, m
WHERE modified_at > m.mark AND modified_at <= (SELECT max(modified_at) FROM raw_files)"""

SNAPSHOT_FRESHNESS_SQL = KEYED_OBJECTS_SQL + ",\n" + PARSED_FEEDS_SQL.removeprefix("WITH ") + """,
runs AS (SELECT DISTINCT run_ts FROM responses WHERE kind = 'feed'),
known AS (
  SELECT retailer, modified_at AS known_at, key_time AS t FROM keyed
  UNION ALL
  SELECT retailer_key, run_ts, CAST(normalized || '+00' AS TIMESTAMPTZ) FROM candidates
),
latest AS (
  SELECT r.run_ts, k.retailer, max(k.t) AS newest_ts
  FROM runs r JOIN known k ON k.known_at <= r.run_ts
  GROUP BY r.run_ts, k.retailer
)
SELECT run_ts, retailer, strftime(newest_ts, '%Y-%m-%d %H:%M:%S') AS newest,
       (epoch_us(run_ts) - epoch_us(newest_ts)) / 3.6e9 AS age_hours
FROM latest"""
