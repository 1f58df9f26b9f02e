"""Each forecourt's prices against its nearest rivals, at any distance.

The search widens in rounds: a forecourt meets those in its own and neighbouring
grid cells, and only the ones that didn't find enough rivals within a safe distance
go on to larger cells. So towns are settled among near neighbours, and only remote
places are compared with a whole region.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.geo import haversine_m, lat_cell, lon_cell
from forecourt.lineage import checkpointed
from forecourt.operators.forecourts import FORECOURT_DIRECTORY_SQL, LATITUDES, LONGITUDES
from forecourt.operators.price_trends import PENCE
from forecourt.operators.spatial import HAVERSINE_M_SQL
from forecourt.operators.station_days import STATION_KEY, fuel_values

RIVALS = 5
#: Cells are at most this many degrees high in the first round, twice as wide, and grow by GROWTH.
FIRST_CELL = 0.1
GROWTH = 3
#: Where there are more sellers than this, the first cells are smaller, so that each still meets only a few.
FIRST_CELL_SELLERS = 10_000
#: Neighbouring cells hold everything within this many kilometres for each degree of
#: their height: 111 km to the north, and a little less to the east at latitude 61.
SAFE_KM = 105


def rival_price_gap(directory: DataFrame) -> DataFrame:
    """One row per forecourt and fuel that it sells, if another retailer sells it too.

    Compares its price with those of the `RIVALS` nearest forecourts of other
    retailers. Forecourts without a usable position take no part.
    """
    inside = directory.where(F.col("latitude").between(*LATITUDES) & F.col("longitude").between(*LONGITUDES))
    sellers = checkpointed(fuel_values(inside, (*STATION_KEY, "latitude", "longitude"), low=PENCE[0], high=PENCE[1]))
    found, left, size = [], sellers, _first_cell(sellers.count())
    while size * SAFE_KM < 111 * (LATITUDES[1] - LATITUDES[0]) * 2:
        gaps = checkpointed(_gaps(left, sellers, size))
        found.append(gaps.where((F.col("n_rivals") == RIVALS) & (F.col("reach_km") <= size * SAFE_KM)))
        left = left.join(found[-1], [*STATION_KEY, "fuel"], "left_anti")
        size *= GROWTH
    # By now the neighbouring cells cover the whole map.
    return reduce(DataFrame.unionByName, [*found, _gaps(left, sellers, size)])


def _first_cell(sellers: int) -> float:
    """The height of the first round's cells: a cell holds about as many sellers however many there are."""
    return FIRST_CELL * min(1.0, (FIRST_CELL_SELLERS / max(1, sellers)) ** 0.5)


def _gaps(left: DataFrame, sellers: DataFrame, size: float) -> DataFrame:
    """The nearest rivals of the forecourts in `left` among those in neighbouring cells of the given size."""
    key = [*STATION_KEY, "fuel"]
    steps = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    placed = left.select("*", F.explode(steps).alias("step")).select(
        *left.columns,
        (lat_cell(F.col("latitude"), size) + F.col("step.y")).alias("cy"),
        (lon_cell(F.col("longitude"), 2 * size) + F.col("step.x")).alias("cx"),
    )
    others = sellers.select(
        "fuel",
        lat_cell(F.col("latitude"), size).alias("cy"),
        lon_cell(F.col("longitude"), 2 * size).alias("cx"),
        *[F.col(c).alias(f"other_{c}") for c in (*STATION_KEY, "latitude", "longitude", "price")],
    )
    km = haversine_m(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude")) / 1000
    met = placed.join(others, ["fuel", "cy", "cx"]).where("retailer <> other_retailer").withColumn("km", km)
    nearest = Window.partitionBy(*key).orderBy("km", "other_retailer", "other_site_id")
    rivals = met.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= RIVALS)
    gaps = rivals.groupBy(*key, "price").agg(
        F.count("*").alias("n_rivals"),
        F.max("km").alias("reach_km"),
        F.avg("other_price").alias("rival_price"),
        F.count_if(F.col("other_price") < F.col("price")).alias("n_cheaper"),
    )
    relative = (100 * F.col("price") / F.col("rival_price")).alias("relative_price")
    return gaps.select(*key, "price", "n_rivals", "reach_km", "rival_price", relative, "n_cheaper")


# Reference SQL (DuckDB), used by the tests: every pair is compared.

RIVAL_PRICE_GAP_SQL = "WITH directory AS (" + FORECOURT_DIRECTORY_SQL + """),
sellers AS (
  SELECT retailer, site_id, latitude, longitude, fuel, price FROM (
    SELECT *, 'B7' AS fuel, price_B7 AS price FROM directory
    UNION ALL SELECT *, 'E10', price_E10 FROM directory
    UNION ALL SELECT *, 'E5', price_E5 FROM directory
    UNION ALL SELECT *, 'SDV', price_SDV FROM directory)
  WHERE latitude BETWEEN 49 AND 61 AND longitude BETWEEN -9 AND 3 AND price BETWEEN 50 AND 400
),
pairs AS (
  SELECT a.retailer, a.site_id, a.fuel, a.price, b.retailer AS other_retailer, b.site_id AS other_site_id, b.price AS other_price,
         """ + HAVERSINE_M_SQL.format(lat1="a.latitude", lon1="a.longitude", lat2="b.latitude", lon2="b.longitude") + """ / 1000 AS km
  FROM sellers a JOIN sellers b ON a.fuel = b.fuel AND a.retailer <> b.retailer
),
nearest AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY retailer, site_id, fuel ORDER BY km, other_retailer, other_site_id) <= 5
)
SELECT retailer, site_id, fuel, price, count(*) AS n_rivals, max(km) AS reach_km, avg(other_price) AS rival_price,
       100 * price / avg(other_price) AS relative_price, count(*) FILTER (other_price < price) AS n_cheaper
FROM nearest GROUP BY retailer, site_id, fuel, price"""
