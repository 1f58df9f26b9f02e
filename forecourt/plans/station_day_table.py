"""An incrementally maintained station-day table.

The table holds one row per station and day, partitioned by date. New raw
objects are reduced to station-day rows and merged by key with the
station-day rule (a later snapshot replaces, an equal one combines column by
column, an earlier one is ignored), which is associative and idempotent, so
late objects correct old days and merging the same objects twice changes
nothing. Only the dates the new rows touch are rewritten, through a staging
copy.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators.station_days import (
    STATION_DAY_KEY,
    STATION_DAY_VALUES,
    latest_by,
    priced_rows,
    station_day_prices,
)

DATE = "last_updated_date"

STATION_DAY_TYPE = T.StructType(
    [
        T.StructField("retailer", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("last_updated_date", T.DateType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("price_B7", T.DoubleType()),
        T.StructField("price_E10", T.DoubleType()),
        T.StructField("price_E5", T.DoubleType()),
        T.StructField("price_SDV", T.DoubleType()),
    ]
)
COLUMNS = [f.name for f in STATION_DAY_TYPE.fields]


def read_station_days(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(STATION_DAY_TYPE).parquet(path).select(*COLUMNS)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or "") or "Path does not exist" in str(err):
            return spark.createDataFrame([], STATION_DAY_TYPE)
        raise


def _replace_dates(spark: SparkSession, rows: DataFrame, path: str, staging: str) -> None:
    rows.select(*COLUMNS).write.mode("overwrite").partitionBy(DATE).parquet(staging)
    spark.read.schema(STATION_DAY_TYPE).parquet(staging).select(*COLUMNS).hint(
        "rebalance", DATE
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE).parquet(path)


def build_station_days(spark: SparkSession, raw: DataFrame, path: str, staging: str) -> None:
    """Write the station-day rows of `raw` as the table's starting content."""
    _replace_dates(spark, station_day_prices(priced_rows(raw)), path, staging)


def merge_station_days(spark: SparkSession, new_raw: DataFrame, path: str, staging: str) -> None:
    """Upsert the station-day rows of newly arrived objects into the table."""
    new = station_day_prices(priced_rows(new_raw))
    touched = new.select(DATE).distinct()
    old = read_station_days(spark, path).join(touched, DATE, "left_semi")
    merged = latest_by(old.unionByName(new), STATION_DAY_KEY, "last_updated", STATION_DAY_VALUES)
    _replace_dates(spark, merged.select(*COLUMNS), path, staging)
