"""Per-station price histories: changes, spells, smoothing and attribute versions.

Steps along a station's series of snapshots (previous price, spell numbers,
previous attributes) run per station and day, with what crosses midnight
carried by a per-station-day table, so one very busy station is spread over
as many tasks as it has days. Series built from station-days (smoothing,
volatility) hold at most one row per day and use plain per-station windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.raw_zone_sql import PRICED_ROWS_SQL, STATION_DAY_VALUES_SQL
from forecourt.operators.series import BUCKET, bucketed, day_bucket, running_sum, shifted
from forecourt.operators.station_days import STATION_KEY, fuel_values

SERIES_KEY = ("retailer", "site_id", "fuel")
TRACKED = ("brand", "address", "postcode", "latitude", "longitude")


def price_series(priced: DataFrame) -> DataFrame:
    """Per station and fuel, one entry per distinct `last_updated` with a price.

    A time carried by several rows takes the greatest price.
    """
    rows = priced.where(F.col("site_id").isNotNull())
    values = fuel_values(rows, ("retailer", "site_id", "last_updated"))
    return values.groupBy(*SERIES_KEY, "last_updated").agg(F.max("price").alias("price"))


def _ordered(series: DataFrame) -> DataFrame:
    by_day = bucketed(series, SERIES_KEY, day_bucket("last_updated"))
    return shifted(by_day, SERIES_KEY, ["last_updated"], ["price"])


def price_changes(priced: DataFrame) -> DataFrame:
    """Each change of a station's fuel price between consecutive snapshots."""
    s = _ordered(price_series(priced))
    return s.where(F.col("prev_price").isNotNull() & (F.col("prev_price") != F.col("price"))).select(
        *SERIES_KEY,
        F.col("last_updated").alias("changed_at"),
        F.col("prev_price").alias("old_price"),
        F.col("price").alias("new_price"),
        (F.col("price") - F.col("prev_price")).alias("delta"),
    )


def price_spells(priced: DataFrame) -> DataFrame:
    """Maximal runs of unchanged price per station and fuel."""
    s = _ordered(price_series(priced))
    starts = F.when(
        F.col("prev_price").isNull() | (F.col("prev_price") != F.col("price")), 1
    ).otherwise(0)
    s = running_sum(s.withColumn("_start", starts), SERIES_KEY, ["last_updated"], "_start", "spell")
    return s.groupBy(*SERIES_KEY, "spell").agg(
        F.min("last_updated").alias("first_seen"),
        F.max("last_updated").alias("last_seen"),
        F.first("price").alias("price"),
        F.count("*").alias("n_snapshots"),
    ).select(*SERIES_KEY, "first_seen", "last_seen", "price", "n_snapshots")


def rolling_7day_price(station_days: DataFrame) -> DataFrame:
    """Seven-calendar-day trailing mean of each station's daily price per fuel."""
    v = fuel_values(station_days, ("retailer", "site_id", "last_updated_date"))
    day = F.datediff(F.col("last_updated_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(*SERIES_KEY).orderBy(day).rangeBetween(-6, 0)
    return v.select(
        *SERIES_KEY,
        "last_updated_date",
        F.avg("price").over(w).alias("avg_7d"),
        F.count("price").over(w).cast("int").alias("n_days"),
    )


def stale_prices(spells: DataFrame, min_days: int = 14) -> DataFrame:
    """Stations whose last price spell for a fuel has lasted at least `min_days`."""
    last = spells.groupBy(*SERIES_KEY).agg(
        F.max(F.struct("first_seen", "last_seen", "price")).alias("s")
    )
    days = F.datediff(F.to_date(F.col("s.last_seen").substr(1, 10)), F.to_date(F.col("s.first_seen").substr(1, 10)))
    return last.select(
        *SERIES_KEY,
        F.col("s.price").alias("price"),
        F.col("s.first_seen").alias("since"),
        days.cast("int").alias("days_unchanged"),
    ).where(F.col("days_unchanged") >= min_days)


def fields_differ(prefix: str) -> F.Column:
    same = None
    for c in TRACKED:
        eq = F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
        same = eq if same is None else same & eq
    return ~same


def attribute_versions(entries: DataFrame) -> DataFrame:
    """Type-2 versions from entries (retailer, site_id, last_updated, path, tracked...)."""
    order = ["last_updated", "path", *TRACKED]
    e = entries.select(*STATION_KEY, *order).dropDuplicates([*STATION_KEY, *order])
    e = shifted(bucketed(e, STATION_KEY, day_bucket("last_updated")), STATION_KEY, order, [*TRACKED, "last_updated"])
    starts = e.where(F.col("prev_last_updated").isNull() | fields_differ("prev_"))
    starts = starts.select(*STATION_KEY, *order, BUCKET)
    versions = shifted(starts, STATION_KEY, order, ["last_updated"], prefix="next_", forward=True)
    out = versions.select(
        *STATION_KEY,
        F.col("last_updated").alias("valid_from"),
        F.col("next_last_updated").alias("valid_to"),
        *TRACKED,
    )
    return out.select(
        *STATION_KEY,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *TRACKED,
    )


def station_attribute_history(priced: DataFrame) -> DataFrame:
    """Type-2 history of brand, address, postcode and coordinates per station."""
    rows = priced.where(F.col("site_id").isNotNull()).select(
        *STATION_KEY, "last_updated", "path", *TRACKED
    )
    return attribute_versions(rows)


def station_first_last_seen(priced: DataFrame) -> DataFrame:
    """First and last appearance of each station, with snapshot and day counts."""
    return (
        priced.where(F.col("site_id").isNotNull())
        .groupBy(*STATION_KEY)
        .agg(
            F.min("last_updated").alias("first_seen"),
            F.max("last_updated").alias("last_seen"),
            F.countDistinct("path").alias("n_snapshots"),
            F.countDistinct("last_updated_date").alias("n_days"),
        )
    )


def station_dropouts(priced: DataFrame) -> DataFrame:
    """Stations present in a retailer's previous snapshot but absent from this one."""
    snaps = priced.select("retailer", "path", "last_updated").distinct()
    by_day = bucketed(snaps, ["retailer"], day_bucket("last_updated"))
    snaps = shifted(by_day, ["retailer"], ["last_updated", "path"], ["path"], prefix="previous_")
    snaps = snaps.where(F.col("previous_path").isNotNull()).drop(BUCKET)
    present = priced.where(F.col("site_id").isNotNull()).select("path", "site_id").distinct()
    before = snaps.join(
        present.withColumnRenamed("path", "previous_path"), "previous_path"
    )
    return before.join(present, ["path", "site_id"], "left_anti").select(
        "path", "site_id", "retailer", "last_updated", "previous_path"
    )


def price_volatility(station_days: DataFrame, low=50.0, high=400.0) -> DataFrame:
    """Count, mean, population standard deviation and range per station and fuel."""
    v = fuel_values(station_days, STATION_KEY, low=low, high=high)
    return (
        v.groupBy(*SERIES_KEY)
        .agg(
            F.count("price").alias("n_days"),
            F.avg("price").alias("mean_price"),
            F.stddev_pop("price").alias("stddev_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("n_days") >= 2)
    )


def synchronized_price_moves(changes: DataFrame, station_days: DataFrame) -> DataFrame:
    """Per retailer, day and fuel: stations moving up or down, and their share."""
    moves = changes.withColumn("change_date", F.to_date(F.col("changed_at").substr(1, 10)))
    counts = moves.groupBy("retailer", "change_date", "fuel").agg(
        F.sum(F.when(F.col("delta") > 0, 1).otherwise(0)).cast("long").alias("n_up"),
        F.sum(F.when(F.col("delta") < 0, 1).otherwise(0)).cast("long").alias("n_down"),
        F.countDistinct("site_id").alias("n_stations_changed"),
    )
    base = (
        fuel_values(station_days, ("retailer", "site_id", "last_updated_date"))
        .groupBy("retailer", F.col("last_updated_date").alias("change_date"), "fuel")
        .agg(F.countDistinct("site_id").alias("n_base"))
    )
    return counts.join(base, ["retailer", "change_date", "fuel"], "left").select(
        "retailer",
        "change_date",
        "fuel",
        "n_up",
        "n_down",
        "n_stations_changed",
        (F.col("n_stations_changed") / F.col("n_base")).alias("share"),
    )


def brand_switches(priced: DataFrame) -> DataFrame:
    """Changes of a station's cleaned brand between consecutive snapshots that name one.

    A snapshot time carried by several rows of one station takes the greatest
    brand, so copies collapse map-side before the per-station window.
    """
    rows = priced.where(F.col("site_id").isNotNull() & F.col("brand").isNotNull())
    series = rows.groupBy(*STATION_KEY, "last_updated").agg(F.max("brand").alias("brand"))
    by_day = bucketed(series, STATION_KEY, day_bucket("last_updated"))
    s = shifted(by_day, STATION_KEY, ["last_updated"], ["brand"], prefix="old_")
    return s.where(F.col("old_brand").isNotNull() & (F.col("old_brand") != F.col("brand"))).select(
        *STATION_KEY,
        F.col("last_updated").alias("changed_at"),
        "old_brand",
        F.col("brand").alias("new_brand"),
    )


def price_change_frequency(priced: DataFrame) -> DataFrame:
    """Per retailer, fuel and week (starting Monday): how often its stations reprice.

    A station counts in a week when it carries the fuel in any snapshot of that
    week; a change counts in the week of the snapshot that shows the new price.
    Changes are summed per station and week first, so the final grouping sees
    one row per station-week.
    """
    s = _ordered(price_series(priced))
    changed = (F.col("prev_price").isNotNull() & (F.col("prev_price") != F.col("price"))).cast("long")
    week = F.trunc(F.to_date(F.col("last_updated").substr(1, 10)), "week")
    per_station = s.groupBy("retailer", "fuel", week.alias("week_start"), "site_id").agg(
        F.sum(changed).alias("n_changes")
    )
    return per_station.groupBy("retailer", "fuel", "week_start").agg(
        F.count("*").alias("n_stations"),
        F.sum("n_changes").alias("n_changes"),
    ).withColumn("changes_per_station", F.col("n_changes") / F.col("n_stations"))


# Reference SQL (DuckDB) of the histories, used by the tests.

PRICE_SERIES_SQL = PRICED_ROWS_SQL + """,
pv AS (
  SELECT retailer, site_id, last_updated, 'B7' AS fuel, price_B7 AS price FROM priced
  UNION ALL SELECT retailer, site_id, last_updated, 'E10', price_E10 FROM priced
  UNION ALL SELECT retailer, site_id, last_updated, 'E5', price_E5 FROM priced
  UNION ALL SELECT retailer, site_id, last_updated, 'SDV', price_SDV FROM priced
),
series AS (
  SELECT retailer, site_id, fuel, last_updated, max(price) AS price
  FROM pv WHERE site_id IS NOT NULL AND price IS NOT NULL
  GROUP BY 1, 2, 3, 4
),
ordered AS (
  SELECT *, lag(price) OVER (PARTITION BY retailer, site_id, fuel ORDER BY last_updated) AS prev_price
  FROM series
)"""

PRICE_CHANGES_SQL = PRICE_SERIES_SQL + """
SELECT retailer, site_id, fuel, last_updated AS changed_at, prev_price AS old_price,
       price AS new_price, price - prev_price AS delta
FROM ordered WHERE prev_price IS NOT NULL AND prev_price <> price"""

PRICE_SPELLS_CTE_SQL = PRICE_SERIES_SQL + """,
marked AS (
  SELECT *, sum(CASE WHEN prev_price IS NULL OR prev_price <> price THEN 1 ELSE 0 END)
    OVER (PARTITION BY retailer, site_id, fuel ORDER BY last_updated
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
  FROM ordered
),
spells AS (
  SELECT retailer, site_id, fuel, min(last_updated) AS first_seen, max(last_updated) AS last_seen,
         min(price) AS price, count(*) AS n_snapshots
  FROM marked GROUP BY retailer, site_id, fuel, spell
)"""

PRICE_SPELLS_SQL = PRICE_SPELLS_CTE_SQL + "\nSELECT * FROM spells"

STALE_PRICES_SQL = PRICE_SPELLS_CTE_SQL + """,
last_spell AS (
  SELECT *, row_number() OVER (PARTITION BY retailer, site_id, fuel ORDER BY first_seen DESC) AS rn
  FROM spells
)
SELECT retailer, site_id, fuel, price, first_seen AS since,
       CAST(CAST(substr(last_seen, 1, 10) AS DATE) - CAST(substr(first_seen, 1, 10) AS DATE) AS INTEGER)
         AS days_unchanged
FROM last_spell
WHERE rn = 1
  AND CAST(substr(last_seen, 1, 10) AS DATE) - CAST(substr(first_seen, 1, 10) AS DATE) >= 14"""

ROLLING_7DAY_PRICE_SQL = STATION_DAY_VALUES_SQL + """
SELECT a.retailer, a.site_id, a.fuel, a.last_updated_date, avg(b.price) AS avg_7d,
       CAST(count(b.price) AS INTEGER) AS n_days
FROM sdv a JOIN sdv b
  ON a.retailer = b.retailer AND a.site_id = b.site_id AND a.fuel = b.fuel
 AND b.last_updated_date BETWEEN a.last_updated_date - 6 AND a.last_updated_date
GROUP BY a.retailer, a.site_id, a.fuel, a.last_updated_date"""

STATION_FIRST_LAST_SEEN_SQL = PRICED_ROWS_SQL + """
SELECT retailer, site_id, min(last_updated) AS first_seen, max(last_updated) AS last_seen,
       count(DISTINCT path) AS n_snapshots, count(DISTINCT last_updated_date) AS n_days
FROM priced WHERE site_id IS NOT NULL GROUP BY retailer, site_id"""

STATION_DROPOUTS_SQL = PRICED_ROWS_SQL + """,
snaps AS (
  SELECT DISTINCT retailer, path, last_updated FROM priced
),
prev AS (
  SELECT *, lag(path) OVER (PARTITION BY retailer ORDER BY last_updated, path) AS previous_path
  FROM snaps
),
present AS (SELECT DISTINCT path, site_id FROM priced WHERE site_id IS NOT NULL)
SELECT p.path, s.site_id, p.retailer, p.last_updated, p.previous_path
FROM prev p JOIN present s ON s.path = p.previous_path
WHERE NOT EXISTS (SELECT 1 FROM present c WHERE c.path = p.path AND c.site_id = s.site_id)"""

PRICE_VOLATILITY_SQL = STATION_DAY_VALUES_SQL + """
SELECT retailer, site_id, fuel, count(*) AS n_days, avg(price) AS mean_price,
       stddev_pop(price) AS stddev_price, min(price) AS min_price, max(price) AS max_price
FROM sdv WHERE price BETWEEN 50 AND 400
GROUP BY retailer, site_id, fuel HAVING count(*) >= 2"""

SYNCHRONIZED_PRICE_MOVES_SQL = STATION_DAY_VALUES_SQL + """,
pv AS (
  SELECT retailer, site_id, last_updated, 'B7' AS fuel, price_B7 AS price FROM priced
  UNION ALL SELECT retailer, site_id, last_updated, 'E10', price_E10 FROM priced
  UNION ALL SELECT retailer, site_id, last_updated, 'E5', price_E5 FROM priced
  UNION ALL SELECT retailer, site_id, last_updated, 'SDV', price_SDV FROM priced
),
series AS (
  SELECT retailer, site_id, fuel, last_updated, max(price) AS price
  FROM pv WHERE site_id IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2, 3, 4
),
ordered AS (
  SELECT *, lag(price) OVER (PARTITION BY retailer, site_id, fuel ORDER BY last_updated) AS prev_price
  FROM series
),
changes AS (
  SELECT retailer, site_id, fuel, CAST(substr(last_updated, 1, 10) AS DATE) AS change_date,
         price - prev_price AS delta
  FROM ordered WHERE prev_price IS NOT NULL AND prev_price <> price
),
counts AS (
  SELECT retailer, change_date, fuel,
         sum(CASE WHEN delta > 0 THEN 1 ELSE 0 END) AS n_up,
         sum(CASE WHEN delta < 0 THEN 1 ELSE 0 END) AS n_down,
         count(DISTINCT site_id) AS n_stations_changed
  FROM changes GROUP BY 1, 2, 3
),
base AS (
  SELECT retailer, last_updated_date AS change_date, fuel, count(DISTINCT site_id) AS n_base
  FROM sdv GROUP BY 1, 2, 3
)
SELECT c.retailer, c.change_date, c.fuel, CAST(n_up AS BIGINT) AS n_up, CAST(n_down AS BIGINT) AS n_down,
       n_stations_changed, n_stations_changed / n_base AS share
FROM counts c LEFT JOIN base b
  ON c.retailer = b.retailer AND c.change_date = b.change_date AND c.fuel = b.fuel"""

STATION_ATTRIBUTE_HISTORY_SQL = PRICED_ROWS_SQL + """,
entries AS (
  SELECT DISTINCT retailer, site_id, last_updated, path, brand, address, postcode, latitude, longitude
  FROM priced WHERE site_id IS NOT NULL
),
lagged AS (
  SELECT *,
    lag(last_updated) OVER w AS prev_lu,
    lag(brand) OVER w AS p_brand, lag(address) OVER w AS p_address, lag(postcode) OVER w AS p_postcode,
    lag(latitude) OVER w AS p_latitude, lag(longitude) OVER w AS p_longitude
  FROM entries
  WINDOW w AS (PARTITION BY retailer, site_id
               ORDER BY last_updated, path, brand, address, postcode, latitude, longitude)
),
starts AS (
  SELECT * FROM lagged
  WHERE prev_lu IS NULL
     OR brand IS DISTINCT FROM p_brand OR address IS DISTINCT FROM p_address
     OR postcode IS DISTINCT FROM p_postcode OR latitude IS DISTINCT FROM p_latitude
     OR longitude IS DISTINCT FROM p_longitude
)
SELECT retailer, site_id, last_updated AS valid_from,
       lead(last_updated) OVER w2 AS valid_to,
       lead(last_updated) OVER w2 IS NULL AS is_current,
       brand, address, postcode, latitude, longitude
FROM starts
WINDOW w2 AS (PARTITION BY retailer, site_id
              ORDER BY last_updated, path, brand, address, postcode, latitude, longitude)"""

BRAND_SWITCHES_SQL = PRICED_ROWS_SQL + """,
bs AS (
  SELECT retailer, site_id, last_updated, max(brand) AS brand
  FROM priced WHERE site_id IS NOT NULL AND brand IS NOT NULL
  GROUP BY 1, 2, 3
),
bl AS (
  SELECT *, lag(brand) OVER (PARTITION BY retailer, site_id ORDER BY last_updated) AS old_brand FROM bs
)
SELECT retailer, site_id, last_updated AS changed_at, old_brand, brand AS new_brand
FROM bl WHERE old_brand IS NOT NULL AND old_brand <> brand"""

PRICE_CHANGE_FREQUENCY_SQL = PRICE_SERIES_SQL + """
SELECT retailer, fuel, date_trunc('week', CAST(substr(last_updated, 1, 10) AS DATE))::DATE AS week_start,
       count(DISTINCT site_id) AS n_stations,
       sum(CASE WHEN prev_price IS NOT NULL AND prev_price <> price THEN 1 ELSE 0 END) AS n_changes,
       sum(CASE WHEN prev_price IS NOT NULL AND prev_price <> price THEN 1 ELSE 0 END)
         / count(DISTINCT site_id) AS changes_per_station
FROM ordered GROUP BY 1, 2, 3"""
