"""Where stations are, and which of them are one forecourt.

Stations can be listed without a position, with its two values exchanged, or by
several retailers at once. The reports here give maps one usable position per
station and one entry per real forecourt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import normalized_postcode
from forecourt.operators.raw_zone_sql import STATION_DAYS_SQL
from forecourt.operators.spatial import LATEST_PRICE_PER_STATION_SQL, STATION_IDENTITY_RESOLUTION_SQL, station_identity_resolution
from forecourt.operators.station_days import STATION_KEY
from forecourt.schemas import FUEL_CODES

LATITUDES = (49, 61)
LONGITUDES = (-9, 3)
DETAILS = ("last_updated", "brand", "address", "postcode", "latitude", "longitude")


def _usable(latitude: str, longitude: str) -> Column:
    return F.col(latitude).between(*LATITUDES) & F.col(longitude).between(*LONGITUDES)


def station_locations(station_days: DataFrame) -> DataFrame:
    """One position per station, with where it comes from.

    `own` and `swapped` positions are the station's latest usable ones. Others
    are the median of these in the station's postcode district or area, with
    `n_used` positions behind it; `none` is left without a position.
    """
    day = F.col("last_updated_date").alias("day")
    found = F.when(
        _usable("latitude", "longitude"), F.struct(day, "latitude", "longitude", F.lit("own").alias("source"))
    ).when(
        _usable("longitude", "latitude"),
        F.struct(day, F.col("longitude").alias("latitude"), F.col("latitude").alias("longitude"), F.lit("swapped").alias("source")),
    )
    pc = normalized_postcode(F.col("postcode"))
    stations = station_days.groupBy(*STATION_KEY).agg(
        F.max(found).alias("at"), F.max(F.when(pc.isNotNull(), F.struct(day, pc.alias("postcode"))))["postcode"].alias("pc")
    )
    district = F.expr("left(pc, greatest(length(pc) - 3, 0))")
    area = F.regexp_extract("pc", "^[A-Z]*", 0)
    stations = stations.select(
        *STATION_KEY, "at", *[F.when(part != "", part).alias(name) for name, part in (("district", district), ("area", area))]
    )
    # One row per station, however many snapshots it appears in.
    for name in ("district", "area"):
        medians = stations.where(F.col("at").isNotNull()).groupBy(name).agg(
            F.struct(
                F.median("at.latitude").alias("latitude"), F.median("at.longitude").alias("longitude"), F.count("*").alias("n_used")
            ).alias(f"in_{name}")
        )
        stations = stations.join(medians, name, "left")
    own = F.struct("at.latitude", "at.longitude", "at.source", F.lit(0).cast("long").alias("n_used"))
    estimates = [
        F.when(F.col(f"in_{n}").isNotNull(), F.struct(f"in_{n}.latitude", f"in_{n}.longitude", F.lit(n).alias("source"), f"in_{n}.n_used"))
        for n in ("district", "area")
    ]
    nowhere = F.struct(
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"), F.lit("none").alias("source"), F.lit(0).cast("long").alias("n_used")
    )
    return stations.select(*STATION_KEY, F.coalesce(F.when(F.col("at").isNotNull(), own), *estimates, nowhere).alias("p")).select(*STATION_KEY, "p.*")


def forecourt_directory(latest: DataFrame) -> DataFrame:
    """One row per real forecourt, from the current details of the stations that list it.

    Details come from the station updated last, each price from the one updated
    last that has it. A forecourt is named by its least station.
    """
    entities = station_identity_resolution(latest).select(*STATION_KEY, "entity")
    # The digits of a stamp order as it does; their negative lets one minimum find the newest and then the least station.
    age = -F.regexp_replace("last_updated", "[^0-9]", "").cast("long")
    alone = [F.when(F.col("entity").isNull(), F.col(c)).alias(f"alone_{c}") for c in STATION_KEY]
    listed = latest.join(entities, list(STATION_KEY), "left").select("*", *alone, age.alias("age"))
    order = ("age", *STATION_KEY)
    prices = [f"price_{code}" for code in FUEL_CODES]
    merged = listed.groupBy("entity", *[f"alone_{c}" for c in STATION_KEY]).agg(
        F.min(F.struct(*STATION_KEY)).alias("name"),
        F.count("*").alias("n_listings"),
        F.min(F.struct(*order, *DETAILS)).alias("newest"),
        *[F.min(F.when(F.col(p).isNotNull(), F.struct(*order, p)))[p].alias(p) for p in prices],
    )
    return merged.select("name.*", "n_listings", *[F.col("newest")[c].alias(c) for c in DETAILS], *prices)


# Reference SQL (DuckDB), used by the tests.

STATION_LOCATIONS_SQL = STATION_DAYS_SQL + """,
positions AS (
  SELECT retailer, site_id, last_updated_date AS day, latitude, longitude, 'own' AS source
  FROM station_days WHERE latitude BETWEEN 49 AND 61 AND longitude BETWEEN -9 AND 3
  UNION ALL
  SELECT retailer, site_id, last_updated_date, longitude, latitude, 'swapped'
  FROM station_days WHERE longitude BETWEEN 49 AND 61 AND latitude BETWEEN -9 AND 3
),
placed AS (
  SELECT * FROM positions QUALIFY row_number() OVER (PARTITION BY retailer, site_id ORDER BY day DESC) = 1
),
codes AS (
  SELECT retailer, site_id, upper(regexp_replace(postcode, '\\s+', '', 'g')) AS pc FROM station_days WHERE pc <> ''
  QUALIFY row_number() OVER (PARTITION BY retailer, site_id ORDER BY last_updated_date DESC) = 1
),
stations AS (
  SELECT s.*, p.latitude, p.longitude, p.source,
         nullif(left(pc, greatest(length(pc) - 3, 0)), '') AS district, nullif(regexp_extract(pc, '^[A-Z]*'), '') AS area
  FROM (SELECT DISTINCT retailer, site_id FROM station_days) s
  LEFT JOIN placed p USING (retailer, site_id) LEFT JOIN codes USING (retailer, site_id)
),
districts AS (SELECT district, median(latitude) AS lat, median(longitude) AS lon, count(*) AS n FROM stations WHERE source IS NOT NULL GROUP BY 1),
areas AS (SELECT area, median(latitude) AS lat, median(longitude) AS lon, count(*) AS n FROM stations WHERE source IS NOT NULL GROUP BY 1)
SELECT retailer, site_id, coalesce(latitude, d.lat, a.lat) AS latitude, coalesce(longitude, d.lon, a.lon) AS longitude,
       CASE WHEN source IS NOT NULL THEN source WHEN d.n > 0 THEN 'district' WHEN a.n > 0 THEN 'area' ELSE 'none' END AS source,
       CASE WHEN source IS NOT NULL THEN 0 ELSE coalesce(d.n, a.n, 0) END AS n_used
FROM stations s LEFT JOIN districts d ON s.district = d.district LEFT JOIN areas a ON s.area = a.area"""

FORECOURT_DIRECTORY_SQL = "WITH entities AS (" + STATION_IDENTITY_RESOLUTION_SQL + "),\ncurrent_prices AS (" + LATEST_PRICE_PER_STATION_SQL + """
  SELECT * FROM latest),
listed AS (
  SELECT c.*, coalesce(entity, c.retailer || '|' || c.site_id) AS forecourt
  FROM current_prices c LEFT JOIN entities e ON c.retailer = e.retailer AND c.site_id = e.site_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY forecourt ORDER BY last_updated DESC, retailer, site_id) AS place FROM listed
)
SELECT min(struct_pack(r := retailer, s := site_id)).r AS retailer, min(struct_pack(r := retailer, s := site_id)).s AS site_id,
       count(*) AS n_listings, """ + ", ".join(f"max({c}) FILTER (place = 1) AS {c}" for c in DETAILS) + ", " + ", ".join(
    f"arg_min(price_{c}, place) FILTER (price_{c} IS NOT NULL) AS price_{c}" for c in FUEL_CODES
) + """
FROM ranked GROUP BY forecourt"""
