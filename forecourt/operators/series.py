"""Ordered-series steps that stay parallel when one series is very long.

A window partitioned by a series key alone puts the whole series in one task:
if one station held a third of all rows, that task would hold a third of the
data. These steps work on a frame from `bucketed`, which adds a bucket column
(a day) that never decreases along the series order and hash-partitions the
rows by (key, bucket). That is the one shuffle of the big side: every window
here is partitioned by (key, bucket) and every per-bucket aggregate groups by
(key, bucket), so both reuse that partitioning and each bucket is one task's
worth of work. What crosses bucket edges is carried by a small table with one
row per key and bucket (the bucket's edge row or its total), ordered per key
by bucket, and joined back on (key, bucket); only that small table moves.

Keys must be non-NULL and the order must be unique within a key, as it is for
every series these steps serve. Outputs keep the bucket column, so steps can
be chained on one partitioning; drop it at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def day_bucket(order_col: str) -> Column:
    """The date prefix of a `yyyy-MM-dd ...` text; never decreases as the text grows.

    A NULL text takes the empty bucket, which sorts first, as NULLs do in the
    series order, and still matches itself when carried rows are joined back.
    """
    return F.coalesce(F.col(order_col).substr(1, 10), F.lit(""))


def bucketed(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Add the bucket column and hash-partition the rows by (keys, bucket)."""
    return df.withColumn(BUCKET, bucket).repartition(*keys, BUCKET)


def shifted(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
    forward: bool = False,
) -> DataFrame:
    """Add `<prefix><v>`: each value on the previous row of its key's series.

    With `forward`, the next row instead. Ordered by `order` within a key; the
    first (last) row of a series gets NULL. `df` comes from `bucketed`.
    """
    ordering = [F.col(c).desc_nulls_last() if forward else F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*keys, BUCKET).orderBy(*ordering)
    within = df.select(
        "*",
        *[F.lag(v).over(w).alias(f"_in_{v}") for v in values],
        F.row_number().over(w).alias("_rn"),
    )
    # The bucket's last row (first, going forward); struct order is ascending
    # with NULLs first, as the window's.
    pick = F.min_by if forward else F.max_by
    edges = df.groupBy(*keys, BUCKET).agg(pick(F.struct(*values), F.struct(*order)).alias("_edge"))
    step = F.lead if forward else F.lag
    carry = edges.select(
        *keys, BUCKET, step("_edge").over(Window.partitionBy(*keys).orderBy(BUCKET)).alias("_carry")
    )
    joined = within.join(carry, [*keys, BUCKET], "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_rn") == 1, F.col(f"_carry.{v}")).otherwise(F.col(f"_in_{v}")).alias(f"{prefix}{v}")
            for v in values
        ],
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    col: str,
    name: str,
) -> DataFrame:
    """Add `name`: the sum of `col` over the key's series up to and including each row.

    `df` comes from `bucketed` (or a step over it).
    """
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    within = df.select("*", F.sum(col).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_in"))
    totals = df.groupBy(*keys, BUCKET).agg(F.sum(col).alias("_total"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, BUCKET, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    joined = within.join(offsets, [*keys, BUCKET], "left")
    return joined.select(*df.columns, (F.col("_in") + F.col("_offset")).alias(name))
