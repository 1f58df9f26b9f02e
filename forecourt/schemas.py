"""Declared schemas of the raw snapshots and of the price table."""

from __future__ import annotations

from pyspark.sql import types as T

# Top-level fuel codes kept by the flatten, in the order of the price columns.
FUEL_CODES = ("B7", "E10", "E5", "SDV")

LOCATION_TYPE = T.StructType(
    [
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)

# Prices are read as a struct of the known codes: field names match exactly,
# other codes are never materialised and repeated keys cannot fail the read.
PRICES_TYPE = T.StructType([T.StructField(code, T.StringType()) for code in FUEL_CODES])

STATION_TYPE = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("location", LOCATION_TYPE),
        T.StructField("prices", PRICES_TYPE),
    ]
)

# Every leaf is text: a JSON number read into a string field keeps its text as
# written, so ids and coordinates survive unchanged until they are cast.
SNAPSHOT_TYPE = T.StructType(
    [
        T.StructField("last_updated", T.StringType()),
        T.StructField("stations", T.ArrayType(STATION_TYPE)),
    ]
)

RAW_OBJECT_TYPE = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

PRICE_COLUMNS = (
    "last_updated",
    "site_id",
    "brand",
    "address",
    "postcode",
    "latitude",
    "longitude",
    "price_B7",
    "price_E10",
    "price_E5",
    "price_SDV",
    "last_updated_date",
    "last_updated_time",
)

PRICE_TABLE_TYPE = T.StructType(
    [
        T.StructField("last_updated", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("price_B7", T.DoubleType()),
        T.StructField("price_E10", T.DoubleType()),
        T.StructField("price_E5", T.DoubleType()),
        T.StructField("price_SDV", T.DoubleType()),
        T.StructField("last_updated_date", T.DateType()),
        T.StructField("last_updated_time", T.StringType()),
    ]
)

PAGE_STATION_TYPE = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("latitude", T.DoubleType()),
                    T.StructField("longitude", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("prices", T.MapType(T.StringType(), T.DoubleType())),
    ]
)
