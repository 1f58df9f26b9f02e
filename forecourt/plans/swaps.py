"""Replacing partitions of a Parquet table so that a stop at any point loses nothing.

The new partitions are first written in full to a folder of their own. Only then do
they replace the table's, and a marker is set when that is done. A stop in between
leaves a complete copy without a marker; the next job on the table applies it again,
which gives the same table however far the first attempt came.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forecourt.plans.marks import path_missing
from forecourt.plans.storage import add_marker, child_folders, has_file

APPLIED = "_APPLIED"


def read_partitioned(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The table, empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(table_dir).select(*schema.names)
    except AnalysisException as err:
        if path_missing(err):
            return spark.createDataFrame([], schema)
        raise


def _apply(spark: SparkSession, copy: str, table_dir: str, partition: str, schema: T.StructType) -> None:
    rows = read_partitioned(spark, copy, schema)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition).parquet(table_dir)
    add_marker(spark, f"{copy}/{APPLIED}")


def finish_swaps(spark: SparkSession, table_dir: str, swaps_dir: str, partition: str, schema: T.StructType) -> None:
    """Apply complete copies that a stopped job left; call it before reading the table for a change."""
    for name in child_folders(spark, swaps_dir):
        copy = f"{swaps_dir}/{name}"
        if has_file(spark, f"{copy}/_SUCCESS") and not has_file(spark, f"{copy}/{APPLIED}"):
            _apply(spark, copy, table_dir, partition, schema)


def replace_partitions(rows: DataFrame, table_dir: str, swaps_dir: str, partition: str, schema: T.StructType) -> None:
    """Replace exactly the partitions that `rows` hold; `rows` decides how many files each gets."""
    spark = rows.sparkSession
    copy = f"{swaps_dir}/swap-{len(child_folders(spark, swaps_dir)):08d}"
    rows.select(*schema.names).write.partitionBy(partition).parquet(copy)
    _apply(spark, copy, table_dir, partition, schema)
