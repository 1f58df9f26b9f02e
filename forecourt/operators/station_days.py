"""Priced rows and station-day rows: the two shapes most reports start from.

Priced rows are the price table rows with the retailer and object key that the
table itself lacks. Station-day rows reduce them to one row per station
(retailer, site_id) and day, from the station's last snapshot of that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.flatten import station_entries
from forecourt.schemas import FUEL_CODES
from forecourt.operators.raw_zone_sql import PRICED_COLUMNS_SQL, PRICED_ROWS_SQL, STATION_DAYS_SQL
from forecourt.sources.raw_zone import scan_raw_json

STATION_KEY = ("retailer", "site_id")
STATION_DAY_KEY = ("retailer", "site_id", "last_updated_date")
STATION_DAY_VALUES = (
    "brand",
    "address",
    "postcode",
    "latitude",
    "longitude",
    "price_B7",
    "price_E10",
    "price_E5",
    "price_SDV",
)


def priced_rows(raw: DataFrame) -> DataFrame:
    """Every price row of every usable raw object, with its retailer and path."""
    return station_entries(scan_raw_json(raw))


def latest_by(df: DataFrame, keys, order_col: str, values) -> DataFrame:
    """Per key, the values of the rows with the greatest `order_col`.

    Rows tied on `order_col` combine column by column, each taking its greatest
    non-NULL value, so the result does not depend on row order.
    """
    aggs = [F.max(order_col).alias(order_col)]
    aggs += [F.max(F.struct(F.col(order_col), F.col(v)))[v].alias(v) for v in values]
    return df.groupBy(*keys).agg(*aggs)


def station_day_prices(priced: DataFrame) -> DataFrame:
    """One row per station and day from its last snapshot of that day."""
    # Priced rows always carry a date: the flatten drops snapshots without a
    # valid stamp. Filtering on it again would let the optimizer push the
    # stamp check, and with it the JSON parse, below the scan's exchange.
    rows = priced.where(F.col("site_id").isNotNull())
    return latest_by(rows, STATION_DAY_KEY, "last_updated", STATION_DAY_VALUES).select(
        *STATION_DAY_KEY, "last_updated", *STATION_DAY_VALUES
    )


def fuel_values(df: DataFrame, keys, codes=FUEL_CODES, low=None, high=None) -> DataFrame:
    """Melt `price_<code>` columns into (keys..., fuel, price), non-NULL only.

    With `low`/`high`, only prices in [low, high] are kept.
    """
    stacked = ", ".join(f"'{c}', price_{c}" for c in codes)
    out = df.select(*keys, F.expr(f"stack({len(codes)}, {stacked}) as (fuel, price)"))
    out = out.where(F.col("price").isNotNull())
    if low is not None:
        out = out.where(F.col("price") >= low)
    if high is not None:
        out = out.where(F.col("price") <= high)
    return out


# Reference SQL (DuckDB) of priced rows and station-day rows, used by the tests.

PRICES_WITH_RETAILER_SQL = PRICED_ROWS_SQL + (
    "\nSELECT retailer, path, " + PRICED_COLUMNS_SQL + " FROM priced"
)

STATION_DAY_PRICES_SQL = STATION_DAYS_SQL + "\nSELECT * FROM station_days"
