"""Daily reporting over priced rows and station-day rows.

Aggregations group on low-cardinality keys (day, fuel, brand, retailer,
area), so each runs as a partial aggregation before the shuffle. Exact
medians use Spark's `percentile`, whose buffer is a count per distinct value:
prices carry one decimal, so the buffer stays small however many rows a day has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import normalize_brand, postcode_area
from forecourt.operators.raw_zone_sql import (
    BRAND_SQL,
    PRICED_COLUMNS_SQL,
    PRICED_ROWS_SQL,
    STATION_DAY_VALUES_SQL,
    STATION_DAYS_SQL,
)
from forecourt.operators.station_days import STATION_DAY_KEY, fuel_values

DAY_FUEL = ("last_updated_date", "fuel")
PLAUSIBLE_LOW = 50.0
PLAUSIBLE_HIGH = 400.0


def daily_brand_unleaded(prices: DataFrame) -> DataFrame:
    """Per day and brand: station rows and the lowest, highest and mean E10."""
    tenths = F.round(F.col("price_E10") * 10).cast("long")
    return prices.groupBy("last_updated_date", "brand").agg(
        F.count("*").alias("n_stations"),
        F.min("price_E10").alias("min_e10"),
        F.max("price_E10").alias("max_e10"),
        (F.sum(tenths).cast("double") / (10 * F.count("price_E10"))).alias("avg_e10"),
    )


def daily_fuel_stats(station_days: DataFrame) -> DataFrame:
    """Per day and fuel: count, lowest, highest, mean and exact median."""
    v = fuel_values(station_days, ("last_updated_date",))
    return v.groupBy(*DAY_FUEL).agg(
        F.count("price").alias("n"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.percentile("price", 0.5).alias("median_price"),
    )


def brand_fuel_rollup(station_days: DataFrame) -> DataFrame:
    """Mean price per fuel and brand with a subtotal per fuel (grouping sets)."""
    v = fuel_values(station_days, ("brand",))
    r = v.rollup("fuel", "brand").agg(
        F.count("price").alias("n"),
        F.avg("price").alias("mean_price"),
        F.grouping_id().alias("gid"),
    )
    return r.where(F.col("gid") < 3).select(
        "fuel",
        "brand",
        F.when(F.col("gid") == 0, "brand").otherwise("fuel").alias("level"),
        "n",
        "mean_price",
    )


def retailer_daily_summary(priced: DataFrame, station_days: DataFrame) -> DataFrame:
    """Per retailer and day: snapshots, stations, mean E10 and B7 station-day prices."""
    keys = ("retailer", "last_updated_date")
    counts = priced.groupBy(*keys).agg(
        F.countDistinct("path").alias("n_snapshots"),
        F.countDistinct("site_id").alias("n_stations"),
    )
    means = station_days.groupBy(*keys).agg(
        F.avg("price_E10").alias("mean_e10"), F.avg("price_B7").alias("mean_b7")
    )
    return counts.join(means, list(keys), "left")


def cheapest_per_postcode_area(station_days: DataFrame) -> DataFrame:
    """Per day, fuel and postcode area, the cheapest station or stations."""
    v = fuel_values(
        station_days.withColumn("area", postcode_area(F.col("postcode"))).where(
            F.col("area").isNotNull()
        ),
        ("last_updated_date", "area", "retailer", "site_id"),
        low=PLAUSIBLE_LOW,
        high=PLAUSIBLE_HIGH,
    )
    # The minimum is combined map-side and joined back, rather than taken over
    # a window, so a busy area-day is never sorted or held in one task.
    group = ["last_updated_date", "fuel", "area"]
    low = v.groupBy(*group).agg(F.min("price").alias("price"))
    return v.join(low, [*group, "price"]).select(
        "last_updated_date", "fuel", "area", "retailer", "site_id", "price"
    )


# Slices of a day and fuel (by station hash) that pick top-k candidates apart.
TOP_K_SLICES = 256


def top_cheapest_stations(station_days: DataFrame, k: int = 10) -> DataFrame:
    """Per day and fuel, the `k` cheapest stations nationally, ties at the cut kept.

    Exact without ranking a whole day in one task: each slice of a day and fuel
    keeps its `k` lowest prices, and the day's `k` lowest prices (repeats
    counted) lie among those, so the greatest of them is the day's cut. Rows at
    or under the cut are the answer; a row's rank is one more than the number
    of rows strictly cheaper, counted per distinct price under the cut (at most
    `k` of them).
    """
    v = fuel_values(
        station_days,
        ("last_updated_date", "retailer", "site_id"),
        low=PLAUSIBLE_LOW,
        high=PLAUSIBLE_HIGH,
    )
    sliced = v.withColumn("_slice", F.pmod(F.xxhash64("retailer", "site_id"), F.lit(TOP_K_SLICES)))
    in_slice = Window.partitionBy(*DAY_FUEL, "_slice").orderBy("price")
    candidates = sliced.withColumn("_n", F.row_number().over(in_slice)).where(F.col("_n") <= k)
    overall = Window.partitionBy(*DAY_FUEL).orderBy("price")
    cut = (
        candidates.withColumn("_n", F.row_number().over(overall))
        .where(F.col("_n") <= k)
        .groupBy(*DAY_FUEL)
        .agg(F.max("price").alias("_cut"))
    )
    answer = v.join(cut, list(DAY_FUEL)).where(F.col("price") <= F.col("_cut"))
    cheaper = Window.partitionBy(*DAY_FUEL).orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        answer.groupBy(*DAY_FUEL, "price")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("rank", (F.coalesce(F.sum("_rows").over(cheaper), F.lit(0)) + 1).cast("int"))
    )
    return answer.join(ranks, [*DAY_FUEL, "price"]).select(
        "last_updated_date", "fuel", "retailer", "site_id", "rank", "price"
    )


def fuel_spread_per_station(station_days: DataFrame) -> DataFrame:
    """Premium of E5 over E10 and of SDV over B7 per station and day."""
    e5 = F.col("price_E5") - F.col("price_E10")
    sdv = F.col("price_SDV") - F.col("price_B7")
    return station_days.select(
        "retailer",
        "site_id",
        "last_updated_date",
        e5.alias("e5_minus_e10"),
        sdv.alias("sdv_minus_b7"),
    ).where(F.col("e5_minus_e10").isNotNull() | F.col("sdv_minus_b7").isNotNull())


def retailer_price_index(station_days: DataFrame) -> DataFrame:
    """100 x the retailer's median price over the national median, per day and fuel."""
    v = fuel_values(
        station_days,
        ("retailer", "site_id", "last_updated_date"),
        low=PLAUSIBLE_LOW,
        high=PLAUSIBLE_HIGH,
    )
    national = v.groupBy(*DAY_FUEL).agg(F.percentile("price", 0.5).alias("national"))
    own = v.groupBy("retailer", *DAY_FUEL).agg(
        F.count("price").alias("n_stations"), F.percentile("price", 0.5).alias("own")
    )
    return own.join(national, list(DAY_FUEL)).select(
        "retailer",
        "last_updated_date",
        "fuel",
        "n_stations",
        (100 * F.col("own") / F.col("national")).alias("price_index"),
    )


def brand_normalization_audit(priced: DataFrame) -> DataFrame:
    """Each raw brand spelling with its cleaned form, rows and stations."""
    station = F.when(F.col("site_id").isNotNull(), F.struct("retailer", "site_id"))
    counts = priced.groupBy("brand_raw").agg(
        F.count("*").alias("n_rows"), F.countDistinct(station).alias("n_stations")
    )
    return counts.select(
        "brand_raw", normalize_brand(F.col("brand_raw")).alias("brand_clean"), "n_rows", "n_stations"
    )


def regional_grid_prices(station_days: DataFrame, cell_deg: float = 0.5) -> DataFrame:
    """Mean E10 per day on a half-degree grid over Great Britain."""
    ok = (
        F.col("latitude").between(49, 61)
        & F.col("longitude").between(-9, 3)
        & F.col("price_E10").between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
    )
    def cell(c: str):
        return (F.floor(F.col(c) / cell_deg) * cell_deg).cast("double")

    return (
        station_days.where(ok)
        .groupBy(
            "last_updated_date",
            cell("latitude").alias("cell_lat"),
            cell("longitude").alias("cell_lon"),
        )
        .agg(F.count("*").alias("n_stations"), F.avg("price_E10").alias("mean_e10"))
    )


def partition_row_counts(priced: DataFrame) -> DataFrame:
    """Rows, stations and snapshots per date partition."""
    station = F.when(F.col("site_id").isNotNull(), F.struct("retailer", "site_id"))
    return priced.groupBy("last_updated_date").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct(station).alias("n_stations"),
        F.countDistinct("path").alias("n_snapshots"),
    )


def price_anomalies(station_days: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Station-day E10 and B7 prices more than `threshold` MADs from the day's median."""
    v = fuel_values(
        station_days,
        STATION_DAY_KEY,
        codes=("E10", "B7"),
        low=PLAUSIBLE_LOW,
        high=PLAUSIBLE_HIGH,
    )
    med = v.groupBy(*DAY_FUEL).agg(F.percentile("price", 0.5).alias("med"))
    dev = v.join(med, list(DAY_FUEL)).withColumn("dev", F.abs(F.col("price") - F.col("med")))
    mad = dev.groupBy(*DAY_FUEL).agg(F.percentile("dev", 0.5).alias("mad"))
    return (
        dev.join(mad, list(DAY_FUEL))
        .where((F.col("mad") > 0) & (F.col("dev") > threshold * F.col("mad")))
        .select(
            "retailer",
            "site_id",
            "last_updated_date",
            "fuel",
            "price",
            "med",
            "mad",
            ((F.col("price") - F.col("med")) / F.col("mad")).alias("score"),
        )
    )


def price_unit_outliers(priced: DataFrame) -> DataFrame:
    """Prices that cannot be pence per litre, with the likely issue."""
    v = fuel_values(priced, ("path", "retailer", "site_id"))
    p = F.col("price")
    issue = (
        F.when(p == 0, "zero")
        .when(p.between(0.5, 4), "pounds")
        .when(p > PLAUSIBLE_HIGH, "too_high")
        .otherwise("other")
    )
    return v.where(~p.between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH)).select(
        "path", "retailer", "site_id", "fuel", "price", issue.alias("issue")
    )


def duplicate_station_rows(priced: DataFrame, columns) -> DataFrame:
    """Stations listed more than once in one snapshot, and whether copies agree."""
    return (
        priced.where(F.col("site_id").isNotNull())
        .groupBy("path", "site_id")
        .agg(
            F.count("*").alias("copies"),
            (F.countDistinct(F.struct(*columns)) == 1).alias("identical"),
        )
        .where(F.col("copies") > 1)
    )


# Reference SQL (DuckDB) of the reports, used by the tests.

DAILY_BRAND_UNLEADED_SQL = PRICED_ROWS_SQL + """
SELECT last_updated_date, brand, count(*) AS n_stations,
       min(price_E10) AS min_e10, max(price_E10) AS max_e10,
       CAST(sum(CAST(round(price_E10 * 10) AS BIGINT)) AS DOUBLE)
         / nullif(10 * count(price_E10), 0) AS avg_e10
FROM priced GROUP BY last_updated_date, brand"""

DAILY_FUEL_STATS_SQL = STATION_DAY_VALUES_SQL + """
SELECT last_updated_date, fuel, count(*) AS n, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price, median(price) AS median_price
FROM sdv GROUP BY last_updated_date, fuel"""

BRAND_FUEL_ROLLUP_SQL = STATION_DAY_VALUES_SQL + """
SELECT fuel, brand, 'brand' AS level, count(*) AS n, avg(price) AS mean_price
FROM sdv GROUP BY fuel, brand
UNION ALL
SELECT fuel, NULL AS brand, 'fuel' AS level, count(*) AS n, avg(price) AS mean_price
FROM sdv GROUP BY fuel"""

RETAILER_DAILY_SUMMARY_SQL = STATION_DAYS_SQL + """,
counts AS (
  SELECT retailer, last_updated_date, count(DISTINCT path) AS n_snapshots,
         count(DISTINCT site_id) AS n_stations
  FROM priced GROUP BY retailer, last_updated_date
),
means AS (
  SELECT retailer, last_updated_date, avg(price_E10) AS mean_e10, avg(price_B7) AS mean_b7
  FROM station_days GROUP BY retailer, last_updated_date
)
SELECT c.retailer, c.last_updated_date, n_snapshots, n_stations, mean_e10, mean_b7
FROM counts c LEFT JOIN means m
  ON c.retailer = m.retailer AND c.last_updated_date = m.last_updated_date"""

CHEAPEST_PER_POSTCODE_AREA_SQL = STATION_DAY_VALUES_SQL + """,
v AS (
  SELECT *, regexp_extract(upper(trim(postcode, ' ')), '^([A-Z]+)', 1) AS area
  FROM sdv WHERE price BETWEEN 50 AND 400
),
ranked AS (
  SELECT *, min(price) OVER (PARTITION BY last_updated_date, fuel, area) AS low
  FROM v WHERE area <> ''
)
SELECT last_updated_date, fuel, area, retailer, site_id, price FROM ranked WHERE price = low"""

TOP_CHEAPEST_STATIONS_SQL = STATION_DAY_VALUES_SQL + """,
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY last_updated_date, fuel ORDER BY price) AS INTEGER) AS rank
  FROM sdv WHERE price BETWEEN 50 AND 400
)
SELECT last_updated_date, fuel, retailer, site_id, rank, price FROM ranked WHERE rank <= 10"""

FUEL_SPREAD_PER_STATION_SQL = STATION_DAYS_SQL + """
SELECT retailer, site_id, last_updated_date,
       price_E5 - price_E10 AS e5_minus_e10, price_SDV - price_B7 AS sdv_minus_b7
FROM station_days
WHERE (price_E5 IS NOT NULL AND price_E10 IS NOT NULL)
   OR (price_SDV IS NOT NULL AND price_B7 IS NOT NULL)"""

RETAILER_PRICE_INDEX_SQL = STATION_DAY_VALUES_SQL + """,
v AS (SELECT * FROM sdv WHERE price BETWEEN 50 AND 400),
nat AS (SELECT last_updated_date, fuel, median(price) AS national FROM v GROUP BY 1, 2),
own AS (
  SELECT retailer, last_updated_date, fuel, count(*) AS n_stations, median(price) AS own
  FROM v GROUP BY 1, 2, 3
)
SELECT o.retailer, o.last_updated_date, o.fuel, o.n_stations, 100 * o.own / n.national AS price_index
FROM own o JOIN nat n ON o.last_updated_date = n.last_updated_date AND o.fuel = n.fuel"""

BRAND_NORMALIZATION_AUDIT_SQL = PRICED_ROWS_SQL + """
SELECT brand_raw, """ + BRAND_SQL.format(x="brand_raw") + """ AS brand_clean,
       count(*) AS n_rows,
       count(DISTINCT CASE WHEN site_id IS NOT NULL THEN retailer || chr(1) || site_id END) AS n_stations
FROM priced GROUP BY brand_raw"""

REGIONAL_GRID_PRICES_SQL = STATION_DAYS_SQL + """
SELECT last_updated_date, floor(latitude / 0.5) * 0.5 AS cell_lat,
       floor(longitude / 0.5) * 0.5 AS cell_lon,
       count(*) AS n_stations, avg(price_E10) AS mean_e10
FROM station_days
WHERE latitude BETWEEN 49 AND 61 AND longitude BETWEEN -9 AND 3
  AND price_E10 BETWEEN 50 AND 400
GROUP BY 1, 2, 3"""

PARTITION_ROW_COUNTS_SQL = PRICED_ROWS_SQL + """
SELECT last_updated_date, count(*) AS n_rows,
       count(DISTINCT CASE WHEN site_id IS NOT NULL THEN retailer || chr(1) || site_id END) AS n_stations,
       count(DISTINCT path) AS n_snapshots
FROM priced GROUP BY last_updated_date"""

PRICE_ANOMALIES_SQL = STATION_DAY_VALUES_SQL + """,
v AS (SELECT * FROM sdv WHERE price BETWEEN 50 AND 400 AND fuel IN ('E10', 'B7')),
med AS (SELECT last_updated_date, fuel, median(price) AS med FROM v GROUP BY 1, 2),
dev AS (
  SELECT v.*, med.med, abs(v.price - med.med) AS dev
  FROM v JOIN med USING (last_updated_date, fuel)
),
mad AS (SELECT last_updated_date, fuel, median(dev) AS mad FROM dev GROUP BY 1, 2)
SELECT retailer, site_id, last_updated_date, fuel, price, med, mad, (price - med) / mad AS score
FROM dev JOIN mad USING (last_updated_date, fuel)
WHERE mad > 0 AND dev > 4 * mad"""

PRICE_UNIT_OUTLIERS_SQL = PRICED_ROWS_SQL + """,
v AS (
  SELECT path, retailer, site_id, 'B7' AS fuel, price_B7 AS price FROM priced
  UNION ALL SELECT path, retailer, site_id, 'E10', price_E10 FROM priced
  UNION ALL SELECT path, retailer, site_id, 'E5', price_E5 FROM priced
  UNION ALL SELECT path, retailer, site_id, 'SDV', price_SDV FROM priced
)
SELECT path, retailer, site_id, fuel, price,
       CASE WHEN price = 0 THEN 'zero' WHEN price BETWEEN 0.5 AND 4 THEN 'pounds'
            WHEN price > 400 THEN 'too_high' ELSE 'other' END AS issue
FROM v WHERE price IS NOT NULL AND NOT (price BETWEEN 50 AND 400)"""

DUPLICATE_STATION_ROWS_SQL = PRICED_ROWS_SQL + """
SELECT path, site_id, count(*) AS copies,
       count(DISTINCT (""" + PRICED_COLUMNS_SQL + """)) = 1 AS identical
FROM priced WHERE site_id IS NOT NULL
GROUP BY path, site_id HAVING count(*) > 1"""
