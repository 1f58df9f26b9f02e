"""Next-day price forecasts per station for E10 and B7.

The forecast for the day after a station's last observed day is its last
price moved by a blend of two trends over the trailing week: the station's own
mean day-over-day change and that of all stations seen on both days. Stations with little history lean on the national trend. All inputs
are station-day rows; everything runs as windows per station and a small
national aggregate per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.station_days import fuel_values

FORECAST_FUELS = ("E10", "B7")
TREND_DAYS = 7
OWN_WEIGHT_FULL = 0.2


def national_trend(changes: DataFrame) -> DataFrame:
    """Per fuel and day: the mean daily change over the trailing week.

    `changes` has fuel, last_updated_date and change, the station's change since
    the day before (null if it wasn't seen then). Only stations seen on both days
    count, so the trend doesn't move when other stations report.
    """
    daily = changes.groupBy("fuel", "last_updated_date").agg(F.avg("change").alias("change"))
    day = F.datediff("last_updated_date", F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("fuel").orderBy(day).rangeBetween(-(TREND_DAYS - 1), 0)
    return daily.select(
        "fuel", "last_updated_date", F.coalesce(F.avg("change").over(trailing), F.lit(0.0)).alias("national_trend")
    )


def _trended(station_days: DataFrame, low: float, high: float) -> DataFrame:
    """Station-day E10 and B7 prices with the station's trailing-week trend as of that day."""
    v = fuel_values(
        station_days,
        ("retailer", "site_id", "last_updated_date"),
        codes=FORECAST_FUELS,
        low=low,
        high=high,
    )
    day = F.datediff("last_updated_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("retailer", "site_id", "fuel").orderBy(day)
    own = (
        v.withColumn("prev", F.lag("price").over(w))
        .withColumn("prev_day", F.lag(day).over(w))
        .withColumn(
            "change",
            F.when(day - F.col("prev_day") == 1, F.col("price") - F.col("prev")),
        )
    )
    trailing = w.rangeBetween(-(TREND_DAYS - 1), 0)
    return own.withColumn("own_trend", F.avg("change").over(trailing)).withColumn(
        "n_changes", F.count("change").over(trailing)
    ).withColumn(
        "n_history", F.count("price").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn(
        "next_day_price", F.lead("price").over(w)
    ).withColumn(
        "next_day", F.date_add("last_updated_date", 1)
    ).withColumn(
        "next_seen", F.lead("last_updated_date").over(w)
    )


def _forecast(price: str = "price") -> F.Column:
    """Next-day price from the day's price, own trend and national trend."""
    weight = F.least(F.lit(1.0), F.col("n_changes") / TREND_DAYS) * OWN_WEIGHT_FULL
    step = weight * F.coalesce("own_trend", F.lit(0.0)) + (1 - weight) * F.coalesce(
        "national_trend", F.lit(0.0)
    )
    return F.round(F.col(price) + step, 1)


def forecast_station_prices(station_days: DataFrame, low=50.0, high=400.0) -> DataFrame:
    """One forecast per station and fuel for the day after its last observation."""
    own = _trended(station_days, low, high)
    last = own.groupBy("retailer", "site_id", "fuel").agg(
        F.max_by(
            F.struct("last_updated_date", "price", "own_trend", "n_changes", "n_history"),
            F.col("last_updated_date"),
        ).alias("s")
    ).select("retailer", "site_id", "fuel", "s.*")
    nat = national_trend(own.select("fuel", "last_updated_date", "change"))
    joined = last.join(nat, ["fuel", "last_updated_date"], "left")
    return joined.select(
        "retailer",
        "site_id",
        "fuel",
        F.col("last_updated_date").alias("last_date"),
        F.col("price").alias("last_price"),
        F.date_add("last_updated_date", 1).alias("forecast_date"),
        _forecast().alias("forecast_price"),
        F.col("n_history").cast("long").alias("n_history"),
    )


def forecast_accuracy(station_days: DataFrame, low=50.0, high=400.0) -> DataFrame:
    """Held-out next-day error of the forecast, per fuel and forecast day.

    Every station-day is a forecast origin: the forecast is made from the
    station's history up to that day and the national trend up to that day,
    exactly as `forecast_station_prices` would make it on history cut at that
    day, and scored against the station's observed price on the next day.
    Origins whose station has no observation on the next day are not scored.
    The error of carrying the last price forward is given beside it, so the
    trend blend can be judged against the naive forecast.
    """
    own = _trended(station_days, low, high)
    nat = national_trend(own.select("fuel", "last_updated_date", "change"))
    scored = (
        own.where(F.col("next_seen") == F.col("next_day"))
        .join(nat, ["fuel", "last_updated_date"], "left")
        .select(
            "fuel",
            F.col("next_day").alias("forecast_date"),
            (_forecast() - F.col("next_day_price")).alias("err"),
            (F.col("price") - F.col("next_day_price")).alias("naive_err"),
        )
    )
    return scored.groupBy("fuel", "forecast_date").agg(
        F.count("*").alias("n_forecasts"),
        F.avg(F.abs("err")).alias("mae"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.avg("err").alias("bias"),
        F.avg(F.abs("naive_err")).alias("naive_mae"),
    )
