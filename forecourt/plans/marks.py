"""Run marks: the start instant of each completed batch run, per job.

Marks live in a small Parquet table (run_id, job, mark) outside the raw zone,
optionally on top of an existing marks table (`seed`) that is read, never
rewritten. A job's lower bound is its greatest mark, or 1970-01-01 UTC when it
has none; a new mark is appended only after the job's output is written. A
missing folder means "no marks yet"; one that exists but cannot be read fails
the run instead of silently reloading all history.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.sources.raw_zone import EPOCH

MARKS_TYPE = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("job", T.StringType(), False),
        T.StructField("mark", T.TimestampType(), False),
    ]
)


def micros_to_utc(micros: int) -> datetime:
    """Microseconds since the epoch as an aware UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def latest_instant(df: DataFrame, col: str) -> datetime:
    """The greatest value of a timestamp column as an aware UTC datetime."""
    row = df.agg(F.unix_micros(F.max(col))).first()
    if row is None or row[0] is None:
        raise ValueError(f"no {col} values")
    return micros_to_utc(row[0])


def path_missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err.getCondition() or "") or "Path does not exist" in str(err)


class MarkStore:
    """The marks of one state folder, over an optional read-only seed table."""

    def __init__(self, spark: SparkSession, marks_dir: str, seed: DataFrame | None = None):
        self.spark = spark
        self.marks_dir = marks_dir
        self.seed = seed

    def table(self) -> DataFrame:
        try:
            own = self.spark.read.schema(MARKS_TYPE).parquet(self.marks_dir)
        except AnalysisException as err:
            if not path_missing(err):
                raise
            own = self.spark.createDataFrame([], MARKS_TYPE)
        if self.seed is None:
            return own
        seed = self.seed.select(*[F.col(f.name).cast(f.dataType) for f in MARKS_TYPE.fields])
        return seed.unionByName(own)

    def last(self, job: str) -> datetime:
        """The job's greatest mark, the epoch when it has none."""
        row = self.table().where(F.col("job") == job).agg(F.unix_micros(F.max("mark"))).first()
        return EPOCH if row is None or row[0] is None else micros_to_utc(row[0])

    def append(self, job: str, run_ts: datetime) -> None:
        """Store run_ts as the job's newest mark."""
        row = self.table().agg(F.max("run_id")).first()
        run_id = (row[0] or 0) + 1
        df = self.spark.createDataFrame([(run_id, job, run_ts)], MARKS_TYPE)
        df.coalesce(1).write.mode("append").parquet(self.marks_dir)


def high_water_mark(raw: DataFrame, marks: DataFrame, job: str, run_ts) -> DataFrame:
    """Objects stored in (the job's last mark, run_ts], with the mark used.

    The mark is the greatest of the job's marks, or the epoch; it reaches the
    executors as a scalar subquery, so the filter is a plain range predicate.
    """
    latest = marks.where(F.col("job") == job).agg(F.max("mark").alias("m"))
    mark = F.coalesce(latest.select("m").scalar(), F.lit(EPOCH))
    return (
        raw.select("path", "modified_at")
        .withColumn("mark", mark)
        .where((F.col("modified_at") > F.col("mark")) & (F.col("modified_at") <= F.lit(run_ts)))
    )
