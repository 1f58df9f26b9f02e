"""Prices made comparable: one history in pence, and an index over matched stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.keys import retailer_from_path
from forecourt.functions.text import lenient_double, strip_space
from forecourt.operators.flatten import usable_condition
from forecourt.operators.raw_zone_sql import NUMBER_SQL, STATION_DAY_VALUES_SQL, STATION_ELEMENTS_SQL, VALID_STAMP_SQL
from forecourt.operators.station_days import STATION_KEY, fuel_values
from forecourt.sources.raw_zone import evaluate_once, is_json_object

PENCE = (50.0, 400.0)
POUNDS = (0.5, 4.0)
#: A station's price counts for this many days after the day it was seen.
CARRY_DAYS = 6

# Prices with whatever names a document gives them.
OPEN_PRICES = "last_updated string, stations array<struct<site_id:string, prices:map<string,string>>>"


def clean_price_history(raw: DataFrame) -> DataFrame:
    """One price in pence per station, time and fuel, from the entries as published.

    Fuel codes count in any case, prices in pounds are converted and a `p` behind
    the number is dropped. Such repaired entries only count where the station has
    no proper one at that time; among equals the greatest price does.
    """
    body = F.col("body")
    docs = evaluate_once(raw.select("path", "body"), _ok=is_json_object(body), _doc=F.from_json(body, OPEN_PRICES))
    docs = docs.select("path", (~F.col("_ok")).alias("corrupt"), "_doc.*")
    # As in the flatten: unusable documents explode to nothing instead of being filtered.
    stations = docs.withColumn("stations", F.when(usable_condition(), F.col("stations"))).select(
        retailer_from_path(F.col("path")).alias("retailer"), "last_updated", F.explode("stations").alias("s")
    )
    entries = stations.select("retailer", "s.site_id", "last_updated", F.explode("s.prices").alias("name", "text"))
    text = strip_space(F.col("text"))
    value = lenient_double(F.regexp_replace(text, r"(?<=[0-9.])p\z", ""))
    pence = F.when(value.between(*PENCE), value).when(value.between(*POUNDS), value * 100)
    known = F.col("site_id").isNotNull() & F.col("name").rlike(r"^(?i)(B7|E10|E5|SDV)\z")
    fuel = F.upper("name")
    repaired = (fuel != F.col("name")) | text.endswith("p") | value.between(*POUNDS)
    priced = entries.where(known).select(*STATION_KEY, "last_updated", fuel.alias("fuel"), pence.alias("price"), repaired.alias("repaired"))
    best = F.max(F.struct((~F.col("repaired")).alias("proper"), "price"))
    found = priced.where(F.col("price").isNotNull()).groupBy(*STATION_KEY, "last_updated", "fuel").agg(best.alias("best"))
    return found.select(*STATION_KEY, "last_updated", "fuel", "best.price", (~F.col("best.proper")).alias("repaired"))


def chained_price_index(station_days: DataFrame) -> DataFrame:
    """National price level per fuel, 100 on its first date, from stations compared with themselves.

    Each date's change is the geometric mean over the stations with a price on
    that date and on the fuel's previous one. A station's price counts until its
    next one, for `CARRY_DAYS` at most, so short gaps drop no station.
    """
    values = fuel_values(station_days, (*STATION_KEY, "last_updated_date"), low=PENCE[0], high=PENCE[1])
    # One row per fuel and date with any price: short, however many stations there are.
    by_fuel = Window.partitionBy("fuel").orderBy("day")
    dates = values.select("fuel", F.col("last_updated_date").alias("day")).distinct()
    dates = dates.withColumn("previous_day", F.lag("day").over(by_fuel))
    series = Window.partitionBy(*STATION_KEY, "fuel")
    following = F.lead("last_updated_date").over(series.orderBy("last_updated_date"))
    last = F.least(F.date_add("last_updated_date", CARRY_DAYS), F.date_sub(following, 1))
    held = values.withColumn("last", last).select(
        *STATION_KEY, "fuel", "price", F.explode(F.sequence("last_updated_date", "last")).alias("day")
    )
    before = series.orderBy("day")
    compared = held.join(dates, ["fuel", "day"]).select(
        "fuel",
        "day",
        F.when(F.lag("day").over(before) == F.col("previous_day"), F.ln(F.col("price") / F.lag("price").over(before))).alias("change"),
    )
    changes = compared.groupBy("fuel", "day").agg(F.count("change").alias("n_stations"), F.avg("change").alias("change"))
    return changes.select(
        "fuel",
        F.col("day").alias("last_updated_date"),
        "n_stations",
        (100 * F.exp(F.sum(F.coalesce("change", F.lit(0.0))).over(by_fuel))).alias("price_index"),
    )


# Reference SQL (DuckDB), used by the tests.

CLEAN_PRICE_HISTORY_SQL = STATION_ELEMENTS_SQL + """,
named AS (
  SELECT path, last_updated, site_id, prices, unnest(json_keys(prices)) AS name
  FROM fields WHERE site_id IS NOT NULL AND prices IS NOT NULL AND """ + VALID_STAMP_SQL.format(x="last_updated") + r"""
),
entries AS (
  SELECT CASE WHEN regexp_matches(path, '^.*?_[a-z]+_[a-z]+_[0-9]') THEN regexp_extract(path, '^(.*?)_[a-z]+_[a-z]+_[0-9]', 1)
              ELSE path END AS retailer,
         site_id, last_updated, name, regexp_replace(prices->>name, '^\s+|\s+$', '', 'g') AS text
  FROM named WHERE upper(name) IN ('B7', 'E10', 'E5', 'SDV')
),
numbers AS (SELECT *, """ + NUMBER_SQL.format(x="regexp_replace(text, '([0-9.])p$', '\\1')") + """ AS value FROM entries),
pence AS (
  SELECT retailer, site_id, last_updated, upper(name) AS fuel,
         CASE WHEN value BETWEEN 50 AND 400 THEN value WHEN value BETWEEN 0.5 AND 4 THEN value * 100 END AS price,
         name <> upper(name) OR text LIKE '%p' OR value BETWEEN 0.5 AND 4 AS repaired
  FROM numbers
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY retailer, site_id, last_updated, fuel ORDER BY repaired, price DESC) AS rn
  FROM pence WHERE price IS NOT NULL
)
SELECT retailer, site_id, last_updated, fuel, price, repaired FROM ranked WHERE rn = 1"""

CHAINED_PRICE_INDEX_SQL = STATION_DAY_VALUES_SQL + """,
v AS (SELECT * FROM sdv WHERE price BETWEEN 50 AND 400),
dates AS (
  SELECT fuel, d, lag(d) OVER (PARTITION BY fuel ORDER BY d) AS before
  FROM (SELECT DISTINCT fuel, last_updated_date AS d FROM v)
),
held AS (
  SELECT t.fuel, t.d, t.before, v.retailer, v.site_id, arg_max(v.price, v.last_updated_date) AS price
  FROM dates t JOIN v ON v.fuel = t.fuel AND v.last_updated_date BETWEEN t.d - 6 AND t.d
  GROUP BY ALL
),
changes AS (
  SELECT a.fuel, a.d, count(*) AS n, avg(ln(a.price / b.price)) AS change
  FROM held a JOIN held b ON a.fuel = b.fuel AND a.before = b.d AND a.retailer = b.retailer AND a.site_id = b.site_id
  GROUP BY a.fuel, a.d
)
SELECT t.fuel, t.d AS last_updated_date, coalesce(n, 0) AS n_stations,
       100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY t.fuel ORDER BY t.d)) AS price_index
FROM dates t LEFT JOIN changes c ON t.fuel = c.fuel AND t.d = c.d"""
