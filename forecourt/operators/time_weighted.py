"""Daily prices weighted by the hours they were charged.

A price holds from the time it was published until the station's next price for
the fuel. Rows are summed up by station, fuel and day first; only that small
table is put in order to carry prices over midnight and over days without a
snapshot, so a station that publishes every minute is still many tasks' work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.price_trends import CLEAN_PRICE_HISTORY_SQL
from forecourt.operators.station_days import STATION_KEY

DAY_SECONDS = 86_400


def time_weighted_prices(history: DataFrame) -> DataFrame:
    """One row per station, fuel and date on which a price holds for any time.

    `history` is the clean price history. Times are wall-clock times and every
    day has 24 hours. A station's last price holds for no time.
    """
    series = (*STATION_KEY, "fuel")
    time = F.col("last_updated")
    second = time.substr(12, 2).cast("int") * 3600 + time.substr(15, 2).cast("int") * 60 + time.substr(18, 2).cast("int")
    rows = history.select(*series, time.substr(1, 10).cast("date").alias("price_date"), second.alias("second"), "price")
    within = Window.partitionBy(*series, "price_date").orderBy("second")
    until_next = F.coalesce(F.lead("second").over(within) - F.col("second"), F.lit(0))
    days = rows.repartition(*series, "price_date").withColumn("held", until_next).groupBy(*series, "price_date").agg(
        F.sum(F.col("price") * F.col("held")).alias("within_day"),
        F.min("second").alias("first"),
        F.max(F.struct("second", "price")).alias("last"),
        F.count("*").alias("n_published"),
    )
    by_day = Window.partitionBy(*series).orderBy("price_date")
    days = days.withColumn("carried", F.lag("last.price").over(by_day)).withColumn("next_date", F.lead("price_date").over(by_day))
    before = F.when(F.col("carried").isNotNull(), F.col("first")).otherwise(0)
    after = F.when(F.col("next_date").isNotNull(), DAY_SECONDS - F.col("last.second")).otherwise(0)
    total = F.coalesce("carried", F.lit(0.0)) * before + F.col("within_day") + F.col("last.price") * after
    published = days.select(
        *series, "price_date", total.alias("total"), (before + F.col("last.second") - F.col("first") + after).alias("seconds"), "n_published"
    ).where("seconds > 0")
    silent = F.when(
        F.datediff("next_date", "price_date") > 1, F.sequence(F.date_add("price_date", 1), F.date_sub("next_date", 1))
    )
    carried = days.select(*series, F.explode(silent).alias("price_date"), F.col("last.price").alias("avg_price"))
    return published.select(
        *series, "price_date", (F.col("total") / F.col("seconds")).alias("avg_price"), (F.col("seconds") / 3600).alias("hours"), "n_published"
    ).unionByName(carried.select("*", F.lit(24.0).alias("hours"), F.lit(0).cast("long").alias("n_published")))


# Reference SQL (DuckDB), used by the tests: every price is cut at each midnight.

TIME_WEIGHTED_PRICES_SQL = "WITH history AS (" + CLEAN_PRICE_HISTORY_SQL + """),
spans AS (
  SELECT *, CAST(last_updated AS TIMESTAMP) AS start,
         lead(CAST(last_updated AS TIMESTAMP)) OVER (PARTITION BY retailer, site_id, fuel ORDER BY last_updated) AS stop
  FROM history
),
dates AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('day', start), date_trunc('day', stop), INTERVAL 1 DAY)) AS TIMESTAMP) AS midnight
  FROM spans WHERE stop IS NOT NULL
),
parts AS (
  SELECT retailer, site_id, fuel, price, CAST(midnight AS DATE) AS price_date,
         epoch(least(stop, midnight + INTERVAL 1 DAY)) - epoch(greatest(start, midnight)) AS seconds
  FROM dates
),
published AS (
  SELECT retailer, site_id, fuel, CAST(start AS DATE) AS price_date, count(*) AS n FROM spans GROUP BY ALL
)
SELECT p.retailer, p.site_id, p.fuel, p.price_date, sum(price * seconds) / sum(seconds) AS avg_price,
       sum(seconds) / 3600 AS hours, coalesce(any_value(n), 0) AS n_published
FROM parts p LEFT JOIN published q USING (retailer, site_id, fuel, price_date)
WHERE seconds > 0 GROUP BY ALL"""
