"""Intermediate tables written to the shared folder, so that lost executors cost no rerun."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.workspace import new_workspace


def written(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write `df` as Parquet below the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = new_workspace(spark, label)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """As `written`, but the files are removed at the end of the `with` block."""
    spark = df.sparkSession
    path = new_workspace(spark, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def release(spark: SparkSession) -> None:
    """Drop the plans, broadcasts and shuffle files of finished jobs.

    Spark drops them only once nothing in Python refers to them and the driver's
    JVM collects garbage. Between the stages of a long job, this keeps the
    driver's memory and the executors' disks at what one stage needs.
    """
    # The last job is held on to until another has run.
    spark.range(1).count()
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def texts(column: pa.Array) -> list[str]:
    """The strings of an Arrow column, null as the empty string."""
    return [t or "" for t in column.to_pylist()]
