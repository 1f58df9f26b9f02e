"""Exact medians without gathering a group's values in one place.

Spark's exact `percentile` merges a count per distinct value of a group in a
single task, which is fine for prices (a few thousand distinct values a day)
but not for values that rarely repeat, such as arrival lags. `exact_median`
narrows each group with `percentile_approx` to a window of ranks known to hold
the median and counts what lies below and on the window's edges. A middle
rank strictly inside the window is found in two more combined counts: an
equal-width histogram of the window's values gives the bin holding the rank,
and counts per distinct value of that bin alone, ordered, give the value. No
step holds more than one bin's distinct values of a group in one task. Groups
whose window misses the median rank (not expected, the window is wider than
the sketch's error) fall back to the exact aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
MARGIN = 4.0 / ACCURACY
# Equal-width bins laid over a group's rank window.
WINDOW_BINS = 4096


def _bin(lo, hi):
    """The bin of `_v` in (lo, hi); never decreases as `_v` grows."""
    width = hi.cast("double") - lo.cast("double")
    raw = F.floor((F.col("_v").cast("double") - lo.cast("double")) / width * WINDOW_BINS)
    return F.least(raw, F.lit(WINDOW_BINS - 1)).cast("int")


def _ranked_in_window(inside: DataFrame, targets: DataFrame, keys) -> DataFrame:
    """(keys, _which, _value): the `_m`-th smallest `_v` of each group's window.

    `inside` holds (keys, _lo, _hi, _v) for values strictly inside the window;
    `targets` holds (keys, _which, _m) with 1 <= _m <= the group's count there.
    """
    binned = inside.withColumn("_bin", _bin(F.col("_lo"), F.col("_hi")))
    by_bin = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = (
        binned.groupBy(*keys, "_bin")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_c0", F.coalesce(F.sum("_c").over(by_bin), F.lit(0)))
    )
    hits = (
        targets.join(hist, keys)
        .where((F.col("_m") > F.col("_c0")) & (F.col("_m") <= F.col("_c0") + F.col("_c")))
        .select(*keys, "_which", "_bin", (F.col("_m") - F.col("_c0")).alias("_mb"))
    )
    by_value = Window.partitionBy(*keys, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    values = (
        binned.join(hits.select(*keys, "_bin").distinct(), [*keys, "_bin"], "left_semi")
        .groupBy(*keys, "_bin", "_v")
        .agg(F.count(F.lit(1)).alias("_d"))
        .withColumn("_d0", F.coalesce(F.sum("_d").over(by_value), F.lit(0)))
    )
    return (
        hits.join(values, [*keys, "_bin"])
        .where((F.col("_mb") > F.col("_d0")) & (F.col("_mb") <= F.col("_d0") + F.col("_d")))
        .select(*keys, "_which", F.col("_v").alias("_value"))
    )


def _kth(k, below, eq_lo, n_mid, eq_hi, lo, hi, mid_value):
    """The k-th smallest (1-based) from a window's summary, NULL if outside it."""
    r = k - below
    return (
        F.when(r < 1, F.lit(None))
        .when(r <= eq_lo, lo)
        .when(r <= eq_lo + n_mid, mid_value)
        .when(r <= eq_lo + n_mid + eq_hi, hi)
    )


def exact_median(df: DataFrame, keys, value: str, out: str = "median") -> DataFrame:
    """Per group of `keys`, the median of non-NULL `value` (mean of the two middle
    values for an even count), as column `out`."""
    keys = list(keys)
    v = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    bounds = v.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - MARGIN), min(1.0, 0.5 + MARGIN)], ACCURACY).alias("_b"),
    ).select(*keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    tagged = v.join(bounds, keys)
    is_mid = (F.col("_v") > F.col("_lo")) & (F.col("_v") < F.col("_hi"))
    summary = tagged.groupBy(*keys, "_n", "_lo", "_hi").agg(
        F.sum((F.col("_v") < F.col("_lo")).cast("long")).alias("_below"),
        F.sum((F.col("_v") == F.col("_lo")).cast("long")).alias("_eq_lo"),
        F.sum(((F.col("_v") == F.col("_hi")) & (F.col("_hi") != F.col("_lo"))).cast("long")).alias("_eq_hi"),
        F.sum(is_mid.cast("long")).alias("_n_mid"),
    )
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.ceil((F.col("_n") + 1) / 2)
    targets = summary.select(*keys, F.lit(1).alias("_which"), (k1 - F.col("_below") - F.col("_eq_lo")).alias("_m"))
    targets = targets.unionByName(
        summary.select(*keys, F.lit(2).alias("_which"), (k2 - F.col("_below") - F.col("_eq_lo")).alias("_m"))
    ).join(summary.select(*keys, "_n_mid"), keys).where((F.col("_m") >= 1) & (F.col("_m") <= F.col("_n_mid")))
    picked = _ranked_in_window(
        tagged.where(is_mid).select(*keys, "_lo", "_hi", "_v"), targets.select(*keys, "_which", "_m"), keys
    )
    mids = picked.groupBy(*keys).agg(
        F.max(F.when(F.col("_which") == 1, F.col("_value"))).alias("_mid_a"),
        F.max(F.when(F.col("_which") == 2, F.col("_value"))).alias("_mid_b"),
    )
    args = [F.col(c) for c in ("_below", "_eq_lo", "_n_mid", "_eq_hi", "_lo", "_hi")]
    with_mids = summary.join(mids, keys, "left")
    a = _kth(k1, *args, F.col("_mid_a"))
    b = _kth(k2, *args, F.col("_mid_b"))
    found = with_mids.select(*keys, a.alias("_a"), b.alias("_b"))
    ok = found.where(F.col("_a").isNotNull() & F.col("_b").isNotNull()).select(
        *keys, (F.col("_a") + (F.col("_b") - F.col("_a")) * 0.5).alias(out)
    )
    missed = found.where(F.col("_a").isNull() | F.col("_b").isNull()).select(*keys)
    fallback = (
        v.join(missed, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.percentile("_v", 0.5).alias(out))
    )
    return ok.unionByName(fallback)
