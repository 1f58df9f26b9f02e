"""Spatial matching of stations: duplicates across retailers, shared forecourts
and cheaper stations nearby.

Pairs are never formed across a whole group. Stations are keyed by a grid
cell whose size is at least the match radius, and each station meets only the
stations in its own and neighbouring cells; the exact great-circle distance
then decides. Matching by postcode adds the postcode to the key, so a
postcode shared by thousands of stations still pairs only neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.geo import haversine_m
from forecourt.functions.text import normalized_postcode
from forecourt.lineage import checkpointed
from forecourt.operators.raw_zone_sql import STATION_DAYS_SQL

# 0.001 degree of latitude is 111 m on the sphere: wider than the 50 m radius.
SAME_SITE_M = 50.0
SAME_SITE_LAT_CELL = 0.001

NEARBY_M = 5_000.0
# 0.05 degree of latitude is 5.6 km; 0.1 degree of longitude is at least
# 5.4 km up to latitude 61, the northern limit of the stations compared.
NEARBY_LAT_CELL = 0.05
NEARBY_LON_CELL = 0.1


def _site_nodes(latest: DataFrame) -> DataFrame:
    pc = normalized_postcode(F.col("postcode"))
    return latest.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        "retailer",
        "site_id",
        pc.alias("pc"),
        "latitude",
        "longitude",
        F.floor(F.col("latitude") / SAME_SITE_LAT_CELL).cast("long").alias("cell"),
    ).where(F.col("pc").isNotNull())


def same_site_pairs(latest: DataFrame, across_retailers_only: bool) -> DataFrame:
    """Pairs with equal normalised postcode within 50 m, a < b by (retailer, site_id)."""
    return _pairs_within(_site_nodes(latest), across_retailers_only)


def _pairs_within(a: DataFrame, across_retailers_only: bool) -> DataFrame:
    b = a.select(
        *[F.col(c).alias(f"{c}_b") for c in ("retailer", "site_id", "latitude", "longitude")],
        F.col("pc").alias("pc_b"),
        F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)).alias("cell_b"),
    )
    pairs = a.join(b, (F.col("pc") == F.col("pc_b")) & (F.col("cell") == F.col("cell_b")))
    order = (F.col("retailer") < F.col("retailer_b")) | (
        (F.col("retailer") == F.col("retailer_b")) & (F.col("site_id") < F.col("site_id_b"))
    )
    if across_retailers_only:
        order = F.col("retailer") < F.col("retailer_b")
    dist = haversine_m(F.col("latitude"), F.col("longitude"), F.col("latitude_b"), F.col("longitude_b"))
    return (
        pairs.where(order)
        .withColumn("distance_m", dist)
        .where(F.col("distance_m") <= SAME_SITE_M)
        .select(
            F.col("retailer").alias("retailer_a"),
            F.col("site_id").alias("site_id_a"),
            F.col("retailer_b"),
            F.col("site_id_b"),
            F.col("pc").alias("postcode"),
            "distance_m",
        )
    )


def cross_retailer_duplicates(latest: DataFrame) -> DataFrame:
    """Forecourts listed by two retailers: same postcode, within 50 m."""
    return same_site_pairs(latest, across_retailers_only=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst) text ids.

    Min-label propagation with pointer jumping: every node takes the least
    label among its own, its neighbours' and its label's label, until no label
    changes. A label is always a node of the same component and never above
    the node itself, so the fixed point labels each component with its least
    node; jumping halves long chains every round instead of moving one hop.
    Each round's labels are checkpointed to cut the lineage. Returns
    (node, component) for nodes that have an edge.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    both = checkpointed(both.distinct())
    labels = checkpointed(
        both.groupBy(F.col("src").alias("node")).agg(
            F.least(F.min("dst"), F.first("src")).alias("component")
        )
    )
    while True:
        proposed = both.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy(
            F.col("src").alias("node")
        ).agg(F.min("component").alias("proposed"))
        jumped = labels.select(F.col("node").alias("component"), F.col("component").alias("jumped"))
        updated = checkpointed(
            labels.join(proposed, "node")
            .join(jumped, "component", "left")
            .select("node", F.least("component", "proposed", "jumped").alias("component"))
        )
        changed = updated.join(labels, ["node", "component"], "left_anti").limit(1).count()
        labels = updated
        if changed == 0:
            return labels


def station_identity_resolution(latest: DataFrame) -> DataFrame:
    """Stations that are the same forecourt, linked transitively, under one entity.

    Stations with the same normalised postcode and the same coordinates are
    copies of one point: each is linked to the point's least station, so a
    point listed by many stations adds one edge per station, not one per pair.
    Only one station per point then takes part in the pair search.
    """
    nodes = _site_nodes(latest).withColumn("node", F.concat_ws("|", "retailer", "site_id"))
    point = ["pc", "latitude", "longitude"]
    nodes = nodes.join(nodes.groupBy(*point).agg(F.min("node").alias("rep")), point)
    copies = nodes.where(F.col("node") != F.col("rep")).select(
        F.col("rep").alias("src"), F.col("node").alias("dst")
    )
    reps = nodes.where(F.col("node") == F.col("rep")).drop("node", "rep")
    pairs = _pairs_within(reps, across_retailers_only=False)
    edges = pairs.select(
        F.concat_ws("|", "retailer_a", "site_id_a").alias("src"),
        F.concat_ws("|", "retailer_b", "site_id_b").alias("dst"),
    ).unionByName(copies)
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(sizes, "component").select(
        F.substring_index("node", "|", 1).alias("retailer"),
        F.expr("substring(node, instr(node, '|') + 1)").alias("site_id"),
        F.col("component").alias("entity"),
        F.col("size").cast("long").alias("size"),
    )


def nearby_cheaper_station(station_days: DataFrame) -> DataFrame:
    """For each station-day, the cheapest E10 within 5 km that beats its own price.

    Candidates rank by price first, so the best candidate a station can have
    is the best one around its point that day, taken over all stations: if
    that one is not cheaper than the station's own price, none is. The search
    therefore runs over distinct (date, point) pairs, not over stations. Copies
    of one point (a forecourt listed by many retailers, or repeated entries)
    stand as one candidate, the point's cheapest station, since every station
    sees them at the same distance. Points meet only points in their own and
    neighbouring cells of that date; the result joins back to the stations on
    their point and keeps the strictly cheaper matches.
    """
    base = station_days.where(
        F.col("latitude").between(49, 61)
        & F.col("longitude").between(-9, 3)
        & F.col("price_E10").between(50, 400)
    ).select(
        "retailer",
        "site_id",
        "last_updated_date",
        "latitude",
        "longitude",
        F.col("price_E10").alias("price"),
    )
    point = ["last_updated_date", "latitude", "longitude"]
    points = base.groupBy(*point).agg(
        F.min(F.struct("price", "retailer", "site_id")).alias("c")
    ).select(
        *point,
        F.floor(F.col("latitude") / NEARBY_LAT_CELL).cast("long").alias("cy"),
        F.floor(F.col("longitude") / NEARBY_LON_CELL).cast("long").alias("cx"),
        "c",
    )
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    other = points.select(
        F.col("last_updated_date").alias("o_date"),
        F.col("latitude").alias("o_latitude"),
        F.col("longitude").alias("o_longitude"),
        F.col("c.price").alias("o_price"),
        F.col("c.retailer").alias("o_retailer"),
        F.col("c.site_id").alias("o_site_id"),
        F.explode(F.transform(offsets, lambda d: F.col("cy") + d)).alias("o_cy"),
        "cx",
    ).select("*", F.explode(F.transform(offsets, lambda d: F.col("cx") + d)).alias("o_cx")).drop("cx")
    same_cell = (
        (F.col("last_updated_date") == F.col("o_date"))
        & (F.col("cy") == F.col("o_cy"))
        & (F.col("cx") == F.col("o_cx"))
    )
    dist_km = haversine_m(F.col("latitude"), F.col("longitude"), F.col("o_latitude"), F.col("o_longitude")) / 1000

    def near(points: DataFrame, condition: Column) -> DataFrame:
        met = points.join(other, condition).withColumn("distance_km", dist_km)
        return met.where(F.col("distance_km") <= NEARBY_M / 1000)

    # The least price alone is aggregated as pairs are formed, without sorting or storing
    # them. Only the few neighbours with that price are then compared by distance.
    lowest = near(points.drop("c"), same_cell).groupBy(*point, "cy", "cx").agg(F.min("o_price").alias("lowest"))
    best = near(lowest, same_cell & (F.col("lowest") == F.col("o_price"))).groupBy(*point).agg(
        F.min(F.struct("o_price", "distance_km", "o_retailer", "o_site_id")).alias("b")
    )
    return (
        base.join(best, point)
        .where(F.col("b.o_price") < F.col("price"))
        .select(
            "retailer",
            "site_id",
            "last_updated_date",
            F.col("b.o_retailer").alias("other_retailer"),
            F.col("b.o_site_id").alias("other_site_id"),
            F.col("b.o_price").alias("other_price"),
            F.col("b.distance_km").alias("distance_km"),
            (F.col("price") - F.col("b.o_price")).alias("saving"),
        )
    )


# Reference SQL (DuckDB), used by the tests: the same matches found by
# comparing every pair within a postcode or a day, which is fine for samples.

LATEST_PRICE_PER_STATION_SQL = STATION_DAYS_SQL + """,
latest AS (
  SELECT * EXCLUDE (rn, last_updated_date) FROM (
    SELECT *, row_number() OVER (PARTITION BY retailer, site_id ORDER BY last_updated DESC) AS rn
    FROM station_days) WHERE rn = 1
)"""

HAVERSINE_M_SQL = """(2 * 6371000.0 * asin(sqrt(least(1.0, greatest(0.0,
  pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
  + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))))"""

SAME_SITE_PAIRS_SQL = LATEST_PRICE_PER_STATION_SQL + """,
nodes AS (
  SELECT retailer, site_id, latitude, longitude,
         nullif(upper(regexp_replace(postcode, '\\s+', '', 'g')), '') AS pc
  FROM latest WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND postcode IS NOT NULL
),
pairs AS (
  SELECT a.retailer AS retailer_a, a.site_id AS site_id_a, b.retailer AS retailer_b,
         b.site_id AS site_id_b, a.pc AS postcode,
         """ + HAVERSINE_M_SQL.format(lat1="a.latitude", lon1="a.longitude", lat2="b.latitude", lon2="b.longitude") + """ AS distance_m
  FROM nodes a JOIN nodes b ON a.pc = b.pc
  WHERE a.pc IS NOT NULL
    AND (a.retailer < b.retailer OR (a.retailer = b.retailer AND a.site_id < b.site_id))
)"""

CROSS_RETAILER_DUPLICATES_SQL = SAME_SITE_PAIRS_SQL + """
SELECT * FROM pairs WHERE retailer_a < retailer_b AND distance_m <= 50"""

STATION_IDENTITY_RESOLUTION_SQL = SAME_SITE_PAIRS_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """,
edges AS (
  SELECT retailer_a || '|' || site_id_a AS src, retailer_b || '|' || site_id_b AS dst
  FROM pairs WHERE distance_m <= 50
  UNION SELECT retailer_b || '|' || site_id_b, retailer_a || '|' || site_id_a
  FROM pairs WHERE distance_m <= 50
),
reach(node, other) AS (
  SELECT src, src FROM edges
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other
),
comp AS (SELECT node, min(other) AS entity FROM reach GROUP BY node)
SELECT split_part(node, '|', 1) AS retailer, substr(node, strpos(node, '|') + 1) AS site_id,
       entity, count(*) OVER (PARTITION BY entity) AS size
FROM comp"""

NEARBY_CHEAPER_STATION_SQL = STATION_DAYS_SQL + """,
base AS (
  SELECT retailer, site_id, last_updated_date, latitude, longitude, price_E10 AS price
  FROM station_days
  WHERE latitude BETWEEN 49 AND 61 AND longitude BETWEEN -9 AND 3 AND price_E10 BETWEEN 50 AND 400
),
cand AS (
  SELECT a.retailer, a.site_id, a.last_updated_date, b.retailer AS other_retailer,
         b.site_id AS other_site_id, b.price AS other_price, a.price AS own_price,
         """ + HAVERSINE_M_SQL.format(lat1="a.latitude", lon1="a.longitude", lat2="b.latitude", lon2="b.longitude") + """ / 1000 AS distance_km
  FROM base a JOIN base b ON a.last_updated_date = b.last_updated_date AND b.price < a.price
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY retailer, site_id, last_updated_date
    ORDER BY other_price, distance_km, other_retailer, other_site_id) AS rn
  FROM cand WHERE distance_km <= 5
)
SELECT retailer, site_id, last_updated_date, other_retailer, other_site_id, other_price, distance_km,
       own_price - other_price AS saving
FROM best WHERE rn = 1"""
