"""Flattening snapshots into price rows.

Every step is a narrow projection over the parsed snapshots, so the whole
flatten runs inside one whole-stage-codegen span with no exchange and no
Python: explode the stations, lift their fields, cast coordinates and prices,
clean the brand and split the stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.keys import retailer_from_path
from forecourt.functions.text import lenient_double, normalize_brand
from forecourt.functions.timeparse import parse_iso_stamp, stamp_date, stamp_time
from forecourt.operators.raw_zone_sql import (
    BRAND_SQL,
    NUMBER_SQL,
    PRICED_COLUMNS_SQL,
    PRICED_ROWS_SQL,
    RAW_DOCS_SQL,
    STATION_ELEMENTS_SQL,
    VALID_STAMP_SQL,
)
from forecourt.schemas import FUEL_CODES, PRICE_COLUMNS, STATION_TYPE
from forecourt.sources.raw_zone import parse_objects




def explode_stations(snapshots: DataFrame) -> DataFrame:
    """One row per stations element with its 0-based `pos`.

    Empty, null or absent arrays give no row; a null element gives a row with
    `station_null` true and a null `station`. The outer explode followed by a
    filter on `pos` keeps the optimizer from inferring a filter on the array
    and pushing it (and so the JSON parse) below an exchange.
    """
    rows = snapshots.select("*", F.posexplode_outer("stations").alias("pos", "station"))
    return (
        rows.where(F.col("pos").isNotNull())
        .drop("stations")
        .withColumn("pos", F.col("pos").cast("int"))
        .withColumn("station_null", F.col("station").isNull())
    )


def flatten_station(stations: DataFrame) -> DataFrame:
    """Lift id, brand, address, postcode and raw coordinates to text columns."""
    s = F.col("station")
    return stations.select(
        "*",
        s["site_id"].alias("site_id"),
        s["brand"].alias("brand"),
        s["address"].alias("address"),
        s["postcode"].alias("postcode"),
        s["location"]["latitude"].alias("latitude_raw"),
        s["location"]["longitude"].alias("longitude_raw"),
    )


def cast_coordinates(df: DataFrame) -> DataFrame:
    """Raw coordinate text to doubles, each on its own; non-numbers become NULL."""
    return df.withColumn("latitude", lenient_double(F.col("latitude_raw"))).withColumn(
        "longitude", lenient_double(F.col("longitude_raw"))
    )


def conform_prices(df: DataFrame, codes=FUEL_CODES) -> DataFrame:
    """One double column `price_<code>` per known code, NULL when absent."""
    for code in codes:
        df = df.withColumn(f"price_{code}", lenient_double(F.col("station")["prices"][code]))
    return df


def split_date_time(df: DataFrame) -> DataFrame:
    """`last_updated_date` and `last_updated_time` from the wall-clock stamp."""
    return df.withColumn("last_updated_date", stamp_date(F.col("last_updated"))).withColumn(
        "last_updated_time", stamp_time(F.col("last_updated"))
    )


def usable_condition():
    """True for snapshots the flatten accepts: JSON, a stations array, a valid stamp."""
    return (
        ~F.col("corrupt")
        & F.col("stations").isNotNull()
        & parse_iso_stamp(F.col("last_updated")).isNotNull()
    )


def usable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots the flatten accepts: JSON, a stations array and a valid stamp."""
    return snapshots.where(usable_condition())


def snapshot_reject_reason(snapshots: DataFrame):
    """The first reason a parsed snapshot is unusable, NULL when usable."""
    return (
        F.when(F.col("corrupt"), F.lit("bad_json"))
        .when(F.col("stations").isNull(), F.lit("no_stations"))
        .when(parse_iso_stamp(F.col("last_updated")).isNull(), F.lit("bad_timestamp"))
    )


def station_entries(snapshots: DataFrame) -> DataFrame:
    """Price rows with their object key and position: the flatten before selection.

    Columns: path, pos, retailer, brand_raw and the thirteen price columns.
    """
    # Unusable snapshots get a NULL array, which explodes to nothing. A filter
    # here would be pushed below the parse and evaluate it more than once.
    gated = snapshots.withColumn("stations", F.when(usable_condition(), F.col("stations")))
    return _price_columns(gated)


def entries_and_rejects(raw: DataFrame) -> DataFrame:
    """The price rows of all raw objects, and one row for each object that has to be rejected.

    Rows of rejected objects have a `reason` and the body as `payload`; both are
    NULL for price rows. Each body is parsed once for either.
    """
    parsed = parse_objects(raw)
    parsed = parsed.withColumn("reason", snapshot_reject_reason(parsed))
    rejected = F.col("reason").isNotNull()
    one_null = F.array(F.lit(None).cast(STATION_TYPE))
    gated = parsed.withColumn("payload", F.when(rejected, F.col("body"))).withColumn(
        "stations", F.when(rejected, one_null).otherwise(F.col("stations"))
    )
    return _price_columns(gated.drop("body"), "reason", "payload")


def _price_columns(snapshots: DataFrame, *others: str) -> DataFrame:
    # All stations of a snapshot share its stamp, so it is read before they become rows.
    rows = explode_stations(split_date_time(snapshots))
    rows = flatten_station(rows).withColumnRenamed("brand", "brand_raw")
    rows = conform_prices(cast_coordinates(rows))
    rows = rows.withColumn("brand", normalize_brand(F.col("brand_raw")))
    return rows.select(
        "path",
        "pos",
        retailer_from_path(F.col("path")).alias("retailer"),
        "brand_raw",
        *PRICE_COLUMNS,
        *others,
    )


def to_price_rows(snapshots: DataFrame) -> DataFrame:
    """The price table rows (thirteen columns) of usable parsed snapshots."""
    return station_entries(snapshots).select(*PRICE_COLUMNS)


# Reference SQL (DuckDB) of the scan and flatten steps, used by the tests.

SCAN_RAW_JSON_SQL = r"""
WITH valid AS (
  SELECT path, CASE WHEN json_valid(body) THEN body END AS v
  FROM raw_files WHERE trim(body, ' ') <> ''
),
objects AS (
  SELECT path, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM valid
)
SELECT path, json_extract_string(j, '$.last_updated') AS last_updated,
       CASE WHEN json_type(json_extract(j, '$.stations')) = 'ARRAY'
            THEN CAST(json_array_length(json_extract(j, '$.stations')) AS INTEGER) END AS n_stations,
       j IS NULL AS corrupt
FROM objects"""

EXPLODE_STATIONS_SQL = STATION_ELEMENTS_SQL + """
SELECT path, pos, last_updated, station_null FROM fields"""

FLATTEN_STATION_SQL = STATION_ELEMENTS_SQL + """
SELECT path, pos, site_id, brand, address, postcode, latitude_raw, longitude_raw FROM fields"""

CAST_COORDINATES_SQL = STATION_ELEMENTS_SQL + """
SELECT path, pos, """ + NUMBER_SQL.format(x="latitude_raw") + """ AS latitude,
       """ + NUMBER_SQL.format(x="longitude_raw") + """ AS longitude FROM fields"""

CONFORM_PRICES_SQL = STATION_ELEMENTS_SQL + """
SELECT path, pos, """ + ",\n       ".join(
    NUMBER_SQL.format(x=f"prices->>'{c}'") + f" AS price_{c}" for c in ("B7", "E10", "E5", "SDV")
) + " FROM fields"

NORMALIZE_BRAND_SQL = STATION_ELEMENTS_SQL + """
SELECT path, pos, brand, """ + BRAND_SQL.format(x="brand") + """ AS brand_clean FROM fields"""

SPLIT_DATE_TIME_SQL = RAW_DOCS_SQL + """
SELECT path, last_updated,
       CASE WHEN """ + VALID_STAMP_SQL.format(x="last_updated") + """
            THEN CAST(substr(last_updated, 1, 10) AS DATE) END AS last_updated_date,
       CASE WHEN """ + VALID_STAMP_SQL.format(x="last_updated") + """
            THEN substr(last_updated, 12, 8) END AS last_updated_time
FROM docs"""

ALL_PRICE_ROWS_SQL = PRICED_ROWS_SQL + "\nSELECT " + PRICED_COLUMNS_SQL + " FROM priced"

# The batch load over the objects stored after the job's last mark.
RAW_TO_PRICES_SQL = PRICED_ROWS_SQL + """
SELECT """ + PRICED_COLUMNS_SQL + """ FROM priced
WHERE path IN (
  SELECT path FROM raw_files
  WHERE modified_at > coalesce((SELECT max(mark) FROM run_marks WHERE job = 'raw_to_prices'),
                               TIMESTAMPTZ '1970-01-01 00:00:00+00')
    AND modified_at <= (SELECT max(modified_at) FROM raw_files))"""
