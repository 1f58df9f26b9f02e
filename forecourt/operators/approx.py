"""Cheap estimates for dashboards at scale: distinct stations and price quartiles.

Both use mergeable sketches, so partial results combine before the shuffle:
HyperLogLog++ for distinct counts (relative standard deviation 1%) and the
Greenwald-Khanna summary behind `percentile_approx` (rank error at most
n / 10,000).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.station_days import fuel_values

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_stations(priced: DataFrame) -> DataFrame:
    """Estimated distinct stations per (day, retailer) and per day (retailer NULL)."""
    station = F.when(F.col("site_id").isNotNull(), F.concat_ws("|", "retailer", "site_id"))
    r = priced.rollup("last_updated_date", "retailer").agg(
        F.approx_count_distinct(station, DISTINCT_RSD).alias("n_stations_est"),
        F.grouping_id().alias("gid"),
    )
    return r.where(F.col("gid") < 3).select(
        "last_updated_date", "retailer", F.col("n_stations_est").cast("long")
    )


def approx_price_quantiles(station_days: DataFrame) -> DataFrame:
    """Approximate quartiles of station-day prices per day and fuel, with exact counts."""
    v = fuel_values(station_days, ("last_updated_date",))
    q = v.groupBy("last_updated_date", "fuel").agg(
        F.count("price").alias("n"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "last_updated_date",
        "fuel",
        "n",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )
