"""Merging the small files that loads leave in each date of the price table.

Only dates with more files than their data needs are rewritten, all in one job, and
swapped in as whole partitions. Rows go to files by a hash of their values, so that a
task that is run again writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.plans.price_table import DATE, TABLE_COLUMNS
from forecourt.plans.swaps import finish_swaps, read_partitioned, replace_partitions
from forecourt.schemas import PRICE_TABLE_TYPE

FILE_BYTES = 128 << 20
TABLE_TYPE = T.StructType([PRICE_TABLE_TYPE[c] for c in TABLE_COLUMNS])


def files_per_date(spark: SparkSession, table_dir: str) -> DataFrame:
    """The number and size of each date's files: last_updated_date, n_files, n_bytes. Reads no file's content."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(table_dir)
    date = F.regexp_extract("path", f"{DATE}=([0-9-]+)/", 1).try_cast("date")
    return listed.groupBy(date.alias(DATE)).agg(F.count("*").alias("n_files"), F.sum("length").alias("n_bytes"))


def compact_price_table(
    spark: SparkSession, table_dir: str, swaps_dir: str, file_bytes: int = FILE_BYTES, table_name: str | None = None
) -> list:
    """Rewrite dates with too many files; returns those dates.

    A date gets one file per `file_bytes` of its data, and never more than it had.
    With `table_name`, the SQL table over the folder forgets the old files.
    """
    finish_swaps(spark, table_dir, swaps_dir, DATE, TABLE_TYPE)
    needed = F.ceil(F.col("n_bytes") / file_bytes)
    crowded = files_per_date(spark, table_dir).where(needed < F.col("n_files")).select(DATE, needed.alias("needed"))
    # One entry per date, however large the table is.
    files = {r[DATE]: r["needed"] for r in crowded.collect()}
    if files:
        rows = read_partitioned(spark, table_dir, TABLE_TYPE).where(F.col(DATE).isin(list(files)))
        count = spark.createDataFrame(list(files.items()), f"{DATE} date, needed bigint")
        place = F.pmod(F.xxhash64(*TABLE_COLUMNS), F.col("needed"))
        dealt = rows.join(F.broadcast(count), DATE).withColumn("place", place).repartition(sum(files.values()), DATE, "place")
        replace_partitions(dealt, table_dir, swaps_dir, DATE, TABLE_TYPE)
    if table_name:
        spark.catalog.refreshTable(table_name)
    return sorted(files)
