"""Exporting the daily fuel statistics as CSV, once per date.

Each export run writes the dates later than the job's last mark (UTC date) to
a new folder named after the run, with a header row, and only then stores its
own mark, so a second export writes nothing new.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions.timeparse import utc_wall_clock
from forecourt.operators.reports import DAILY_FUEL_STATS_SQL
from forecourt.plans.marks import MarkStore
from forecourt.plans.price_table import _token

EXPORT_JOB = "price_report_export"

DAILY_FUEL_STATS_TYPE = T.StructType(
    [
        T.StructField("last_updated_date", T.DateType()),
        T.StructField("fuel", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("mean_price", T.DoubleType()),
        T.StructField("median_price", T.DoubleType()),
    ]
)


def export_daily_stats(
    spark: SparkSession,
    stats: DataFrame,
    out_dir: str,
    state_dir: str,
    run_ts: datetime,
    job: str = EXPORT_JOB,
    seed_marks: DataFrame | None = None,
) -> DataFrame:
    """Export rows dated after the last export mark; returns them read back.

    A run that is not later than the last mark has nothing to export and leaves
    finished exports as they are.
    """
    marks = MarkStore(spark, f"{state_dir}/marks", seed_marks)
    if marks.last(job) >= run_ts:
        return spark.createDataFrame([], DAILY_FUEL_STATS_TYPE)
    latest = marks.table().where(F.col("job") == job).agg(F.max("mark").alias("m"))
    cut = F.to_date(F.substring(utc_wall_clock(latest.select("m").scalar()), 1, 10))
    todo = stats.where(cut.isNull() | (F.col("last_updated_date") > cut))
    target = f"{out_dir}/run={_token(run_ts)}"
    todo.select(*[f.name for f in DAILY_FUEL_STATS_TYPE.fields]).coalesce(1).write.mode(
        "overwrite"
    ).option("header", "true").csv(target)
    marks.append(job, run_ts)
    return spark.read.option("header", "true").schema(DAILY_FUEL_STATS_TYPE).csv(target)


# Reference SQL (DuckDB) of one export run over the given marks, used by the tests.
PRICE_REPORT_EXPORT_SQL = "SELECT * FROM (" + DAILY_FUEL_STATS_SQL + """)
WHERE (SELECT max(mark) FROM run_marks WHERE job = 'price_report_export') IS NULL
   OR last_updated_date > CAST(timezone('UTC', (SELECT max(mark) FROM run_marks
                                               WHERE job = 'price_report_export')) AS DATE)"""
