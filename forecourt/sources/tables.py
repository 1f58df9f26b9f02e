"""Loading the input tables of a data set folder.

A data set folder holds one Parquet file or folder per table: the source list
`price_sources`, the fetch log `responses`, the raw zone `raw_files` and the
run marks `run_marks`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("price_sources", "responses", "raw_files", "run_marks")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data set folder."""
    return spark.read.parquet(table_path(data_dir, name))


def price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_sources")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_files")


def run_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_marks")

