"""Which retailers move their local unleaded price first, and who follows.

A move's rivals are moves in the same direction within `REACH_M` and `DAYS`. Whether
there are any, and how near in time the next one is, needs no list of them, so dense
towns are summed up first: any two points of one grid cell lie within reach, and a
cell's moves of a day shrink to two retailers, since another one than the mover's
own is all that counts. Only moves that this leaves open are compared with single
points, in the cells around them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.geo import haversine_m, lat_cell, lon_cell
from forecourt.operators.raw_zone_sql import STATION_DAYS_SQL
from forecourt.operators.spatial import HAVERSINE_M_SQL
from forecourt.operators.station_days import STATION_KEY

REACH_M = 5_000.0
DAYS = 7
# From latitude 49 to 61 a cell is 3.3 km high and 2.7 to 3.7 km wide: at most 4.95 km
# from corner to corner, and two cells on are always further than the reach.
LAT_CELL, LON_CELL = 0.03, 0.05
CELLS_ON = 2

_WHERE = ("direction", "y", "x")


def price_moves(station_days: DataFrame) -> DataFrame:
    """Each day on which a station's E10 price is above or below its last one, with its place."""
    base = station_days.where(
        F.col("latitude").between(49, 61) & F.col("longitude").between(-9, 3) & F.col("price_E10").between(50, 400)
    )
    before = F.lag("price_E10").over(Window.partitionBy(*STATION_KEY).orderBy("last_updated_date"))
    moves = base.withColumn("before", before).where("price_E10 <> before")
    return moves.select(
        "retailer",
        F.when(F.col("price_E10") > F.col("before"), "up").otherwise("down").alias("direction"),
        F.unix_date("last_updated_date").alias("day"),
        "latitude",
        "longitude",
        lat_cell(F.col("latitude"), LAT_CELL).alias("y"),
        lon_cell(F.col("longitude"), LON_CELL).alias("x"),
    )


def _summary(moves: DataFrame, *place: str) -> DataFrame:
    """The first and last retailer that moved, per place, direction and day."""
    return moves.groupBy(*_WHERE, "day", *place).agg(F.min("retailer").alias("one"), F.max("retailer").alias("other"))


def _has_rival():
    return (F.col("one") != F.col("retailer")) | (F.col("other") != F.col("retailer"))


def _nearest():
    """Whether a rival moved before, and after how many days the next one did."""
    return [
        F.max(F.col("apart") < 0).alias("led"),
        F.min(F.when(F.col("apart") > 0, F.col("apart"))).alias("days"),
    ]


def _in_own_cell(movers: DataFrame, moves: DataFrame) -> DataFrame:
    cells = _summary(moves).select(
        *_WHERE, "one", "other", F.explode(F.sequence(F.lit(-DAYS), F.lit(DAYS))).alias("apart"), (F.col("day") - F.col("apart")).alias("day")
    )
    own = movers.select(*_WHERE, "day", "retailer").distinct()
    return (
        own.join(cells.where("apart <> 0"), [*_WHERE, "day"]).where(_has_rival()).groupBy(*_WHERE, "day", "retailer").agg(*_nearest())
    )


def _in_cells_around(movers: DataFrame, moves: DataFrame) -> DataFrame:
    """Movers compared with the points of other cells, both dealt by cell and week."""
    week = F.floor(F.col("day") / DAYS)
    points = _summary(moves, "latitude", "longitude").select(
        "direction",
        F.col("y").alias("to_y"),
        F.col("x").alias("to_x"),
        week.alias("week"),
        F.col("day").alias("to_day"),
        F.col("latitude").alias("to_latitude"),
        F.col("longitude").alias("to_longitude"),
        "one",
        "other",
    )
    cells = moves.select(*_WHERE).distinct()
    steps = F.sequence(F.lit(-CELLS_ON), F.lit(CELLS_ON))
    around = cells.select("*", F.explode(steps).alias("up")).select("*", F.explode(steps).alias("right")).where("up <> 0 or right <> 0")
    around = around.select(*_WHERE, (F.col("y") + F.col("up")).alias("to_y"), (F.col("x") + F.col("right")).alias("to_x"))
    occupied = cells.select("direction", F.col("y").alias("to_y"), F.col("x").alias("to_x"))
    around = around.join(occupied, ["direction", "to_y", "to_x"], "left_semi")
    met = (
        movers.join(around, list(_WHERE))
        .withColumn("week", F.explode(F.array(week - 1, week, week + 1)))
        .join(points, ["direction", "to_y", "to_x", "week"])
        .withColumn("apart", F.col("to_day") - F.col("day"))
    )
    near = haversine_m(F.col("latitude"), F.col("longitude"), F.col("to_latitude"), F.col("to_longitude")) <= REACH_M
    return (
        met.where((F.col("apart") != 0) & F.col("apart").between(-DAYS, DAYS) & _has_rival() & near)
        .groupBy("direction", "day", "latitude", "longitude", "retailer")
        .agg(*_nearest())
    )


def local_price_leaders(station_days: DataFrame) -> DataFrame:
    """Per retailer and direction: moves, first moves, those that rivals followed, and after how many days."""
    moves = price_moves(station_days)
    mover = [*_WHERE, "day", "latitude", "longitude", "retailer"]
    movers = moves.groupBy(*mover).agg(F.count("*").alias("n"))
    seen = movers.join(_in_own_cell(movers, moves), [*_WHERE, "day", "retailer"], "left")
    # A move that was led is not first, whatever else happened around it.
    open_moves = seen.where("not coalesce(led, false)").select(*mover)
    around = _in_cells_around(open_moves, moves).withColumnsRenamed({"led": "led_around", "days": "days_around"})
    judged = seen.join(around, ["direction", "day", "latitude", "longitude", "retailer"], "left").select(
        "retailer",
        "direction",
        "n",
        (~(F.coalesce("led", F.lit(False)) | F.coalesce("led_around", F.lit(False)))).alias("first"),
        F.least("days", "days_around").alias("days"),
    )
    followed = F.col("first") & F.col("days").isNotNull()
    total = judged.groupBy("retailer", "direction").agg(
        F.sum("n").alias("n_moves"),
        F.sum(F.when(F.col("first"), F.col("n")).otherwise(0)).alias("n_first"),
        F.sum(F.when(followed, F.col("n")).otherwise(0)).alias("n_followed"),
        F.sum(F.when(followed, F.col("n") * F.col("days"))).alias("days"),
    )
    return total.withColumn("mean_days", F.try_divide(F.col("days").cast("double"), "n_followed")).drop("days")


# Reference SQL (DuckDB), used by the tests: all pairs of moves.

LOCAL_PRICE_LEADERS_SQL = STATION_DAYS_SQL + """,
base AS (
  SELECT *, lag(price_E10) OVER (PARTITION BY retailer, site_id ORDER BY last_updated_date) AS old
  FROM station_days
  WHERE latitude BETWEEN 49 AND 61 AND longitude BETWEEN -9 AND 3 AND price_E10 BETWEEN 50 AND 400
),
moves AS (
  SELECT retailer, site_id, last_updated_date AS d, latitude, longitude, CASE WHEN price_E10 > old THEN 'up' ELSE 'down' END AS direction
  FROM base WHERE price_E10 <> old
),
judged AS (
  SELECT a.retailer, a.direction, a.site_id, a.d, coalesce(bool_or(b.d < a.d), false) AS led, min(CASE WHEN b.d > a.d THEN b.d - a.d END) AS days
  FROM moves a LEFT JOIN moves b
    ON a.direction = b.direction AND a.retailer <> b.retailer AND b.d <> a.d AND b.d BETWEEN a.d - 7 AND a.d + 7
   AND """ + HAVERSINE_M_SQL.format(lat1="a.latitude", lon1="a.longitude", lat2="b.latitude", lon2="b.longitude") + """ <= 5000
  GROUP BY ALL
)
SELECT retailer, direction, count(*) AS n_moves, count(*) FILTER (NOT led) AS n_first,
       count(*) FILTER (NOT led AND days IS NOT NULL) AS n_followed,
       avg(days) FILTER (NOT led AND days IS NOT NULL) AS mean_days
FROM judged GROUP BY retailer, direction"""
