"""Finding and repairing dates of the price table that lost or repeated rows.

The stored rows are compared with those that the raw zone gives, as multisets over
all columns. Only dates that differ are rewritten, by the same swap as compaction:
a stop leaves every date as it was or repaired, and the next job finishes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.flatten import to_price_rows
from forecourt.plans.compaction import TABLE_TYPE
from forecourt.plans.marks import MarkStore
from forecourt.plans.price_table import DATE, TABLE_COLUMNS, finish_stopped_loads
from forecourt.plans.swaps import finish_swaps, read_partitioned, replace_partitions
from forecourt.plans.workspace import new_workspace
from forecourt.sources.raw_zone import EPOCH, scan_raw_json


def dates_at_fault(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Dates on which the two sets of price rows differ: n_expected, n_missing and n_surplus, every copy counted."""
    sides = [
        rows.select(*TABLE_COLUMNS, F.lit(int(rows is expected)).alias("due"), F.lit(int(rows is stored)).alias("found"))
        for rows in (expected, stored)
    ]
    counted = sides[0].union(sides[1]).groupBy(*TABLE_COLUMNS).agg(F.sum("due").alias("due"), F.sum("found").alias("found"))
    by_date = counted.groupBy(DATE).agg(
        F.sum("due").alias("n_expected"),
        F.sum(F.greatest(F.col("due") - F.col("found"), F.lit(0))).alias("n_missing"),
        F.sum(F.greatest(F.col("found") - F.col("due"), F.lit(0))).alias("n_surplus"),
    )
    return by_date.where("n_missing > 0 or n_surplus > 0")


def repair_price_table(
    spark: SparkSession, raw: DataFrame, table_dir: str, state_dir: str, job: str = "raw_to_prices"
) -> DataFrame:
    """Rewrite the dates at fault from the raw zone; returns them as they were found.

    Loads and swaps that stopped halfway are finished first. Objects stored since
    `job`'s last load aren't missing: its next load adds them. Its mark stays.
    """
    place = (table_dir, f"{state_dir}/repairs", DATE, TABLE_TYPE)
    finish_stopped_loads(spark, state_dir, table_dir)
    finish_swaps(spark, *place)
    mark = MarkStore(spark, f"{state_dir}/marks").last(job)
    if mark > EPOCH:
        raw = raw.where(F.col("modified_at") <= F.lit(mark))
    ws = new_workspace(spark, "repair")
    # Every body is parsed once; the repair then reads only the dates it needs.
    to_price_rows(scan_raw_json(raw)).select(*TABLE_COLUMNS).hint("rebalance", DATE).write.partitionBy(DATE).parquet(f"{ws}/expected")
    expected = read_partitioned(spark, f"{ws}/expected", TABLE_TYPE)
    dates_at_fault(expected, read_partitioned(spark, table_dir, TABLE_TYPE)).write.parquet(f"{ws}/faults")
    faults = spark.read.parquet(f"{ws}/faults")
    # One entry per date, however large the table is.
    found = {r[DATE]: r["n_expected"] for r in faults.collect()}
    rebuilt = [day for day, n in found.items() if n]
    if rebuilt:
        replace_partitions(expected.where(F.col(DATE).isin(rebuilt)).hint("rebalance", DATE), *place)
    for day in found.keys() - set(rebuilt):
        expected.drop(DATE).limit(0).write.mode("overwrite").parquet(f"{table_dir}/{DATE}={day}")
    return faults
