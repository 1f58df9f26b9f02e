"""Stored tables with one entry per station, kept up to date as snapshots arrive.

Both tables are partitioned by a hash of the station, and a merge rewrites only the
buckets whose stations have something new. Snapshots may arrive in any order and
more than once: the tables always end as if built from all snapshots at once.

* Current prices: the values of each station's newest snapshot.
* Attribute history: the versions of each station's brand, address, postcode and
  coordinates. A version keeps the times at which it was seen, so a late snapshot
  that falls inside it can split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators.history import TRACKED, attribute_versions, fields_differ
from forecourt.operators.station_days import STATION_DAY_VALUES, STATION_KEY, latest_by
from forecourt.plans.station_day_table import STATION_DAY_TYPE
from forecourt.plans.swaps import finish_swaps, read_partitioned, replace_partitions

BUCKETS = 16
BUCKET = "bucket"

CURRENT_COLUMNS = [*STATION_KEY, "last_updated", *STATION_DAY_VALUES]
CURRENT_TYPE = T.StructType([STATION_DAY_TYPE[c] for c in CURRENT_COLUMNS] + [T.StructField(BUCKET, T.IntegerType())])

SIGHTING_TYPE = T.StructType([T.StructField("last_updated", T.StringType()), T.StructField("path", T.StringType())])
VERSION_TYPE = T.StructType(
    [STATION_DAY_TYPE[c] for c in (*STATION_KEY, *TRACKED)]
    + [T.StructField("seen", T.ArrayType(SIGHTING_TYPE)), T.StructField(BUCKET, T.IntegerType())]
)


def _with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(*STATION_KEY), F.lit(BUCKETS)).cast("int"))


def _only_buckets_of(table: DataFrame, new: DataFrame) -> DataFrame:
    """The table's rows in the buckets that new rows touch; the list has at most BUCKETS entries."""
    touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
    return table.where(F.col(BUCKET).isin(touched)) if touched else table.limit(0)


def merge_current_prices(spark: SparkSession, station_days: DataFrame, table_dir: str, swaps_dir: str) -> None:
    """Merge station-day rows into the current-price table; an older row never replaces a newer one."""
    place = (table_dir, swaps_dir, BUCKET, CURRENT_TYPE)
    finish_swaps(spark, *place)
    table = read_partitioned(spark, table_dir, CURRENT_TYPE)
    new = _with_bucket(latest_by(station_days, STATION_KEY, "last_updated", STATION_DAY_VALUES))
    known = table.select(*STATION_KEY, F.col("last_updated").alias("known"))
    # Rows of stations whose stored snapshot is newer change nothing and need no bucket rewritten.
    new = new.join(known, list(STATION_KEY), "left").where("known is null or last_updated >= known").drop("known")
    new = new.select(*CURRENT_TYPE.names)
    old = _only_buckets_of(table, new)
    merged = latest_by(old.unionByName(new), (*STATION_KEY, BUCKET), "last_updated", STATION_DAY_VALUES)
    replace_partitions(merged.repartition(BUCKET), *place)


def read_current_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per station with the values of its newest snapshot."""
    return read_partitioned(spark, table_dir, CURRENT_TYPE).drop(BUCKET)


def _runs_of_equal_fields(sightings: DataFrame) -> DataFrame:
    """Gather consecutive sightings of a station with equal tracked fields into one version."""
    station = Window.partitionBy(*STATION_KEY).orderBy("last_updated", "path", *TRACKED)
    before = [F.lag(c).over(station).alias(f"prev_{c}") for c in ("path", *TRACKED)]
    changed = F.col("prev_path").isNull() | fields_differ("prev_")
    numbered = sightings.select("*", *before).withColumn("version", F.sum(changed.cast("int")).over(station))
    seen = F.array_sort(F.collect_set(F.struct("last_updated", "path"))).alias("seen")
    return numbered.groupBy(*STATION_KEY, BUCKET, "version", *TRACKED).agg(seen).select(*VERSION_TYPE.names)


def merge_attribute_history(spark: SparkSession, priced: DataFrame, table_dir: str, swaps_dir: str) -> None:
    """Merge priced rows of new snapshots: extend, close, open or split versions as their times demand."""
    place = (table_dir, swaps_dir, BUCKET, VERSION_TYPE)
    finish_swaps(spark, *place)
    fields = [*STATION_KEY, "last_updated", "path", *TRACKED]
    new = _with_bucket(priced.where(F.col("site_id").isNotNull()).select(*fields).distinct())
    table = read_partitioned(spark, table_dir, VERSION_TYPE)
    old = _only_buckets_of(table, new).select("*", F.inline("seen")).select(*fields, BUCKET)
    replace_partitions(_runs_of_equal_fields(old.unionByName(new).distinct()).repartition(BUCKET), *place)


def read_attribute_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per version with its validity, as `station_attribute_history` gives for all snapshots."""
    first = F.col("seen")[0]
    versions = read_partitioned(spark, table_dir, VERSION_TYPE).select(
        *STATION_KEY, first["last_updated"].alias("last_updated"), first["path"].alias("path"), *TRACKED
    )
    return attribute_versions(versions)
