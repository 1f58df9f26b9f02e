"""Published daily figures that late snapshots have changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.monitoring import day_index, first_at_or_after
from forecourt.operators.raw_zone_sql import PRICED_ROWS_SQL
from forecourt.operators.reports import DAY_FUEL, daily_fuel_stats
from forecourt.operators.station_days import priced_rows, station_day_prices

EXPORT_JOB = "price_report_export"
FIGURES = ("min", "max", "median")


def restated_report_figures(raw: DataFrame, marks: DataFrame, job: str = EXPORT_JOB) -> DataFrame:
    """Dates and fuels whose published count or prices differ from the current ones.

    A date was published by the first export run of that day or later, from the
    objects stored until then. Only dates with an object stored after that can
    have changed, so only those are worked out, once as published and once as now.
    """
    index, summary = day_index(marks.where(F.col("job") == job), "mark")
    rows = priced_rows(raw).join(raw.select("path", "modified_at"), "path")
    dates = rows.groupBy("last_updated_date").agg(F.max("modified_at").alias("latest"))
    dates = first_at_or_after(dates.withColumn("day", F.col("last_updated_date").cast("timestamp")), "day", index, summary, "published_at")
    late = dates.where("latest > published_at").select("last_updated_date", "published_at")
    rows = rows.join(late, "last_updated_date")

    def stats(of: DataFrame, side: str) -> DataFrame:
        figures = daily_fuel_stats(station_day_prices(of))
        return figures.select(*DAY_FUEL, F.col("n").alias(f"{side}_n"), *[F.col(f"{f}_price").alias(f"{side}_{f}") for f in FIGURES])

    both = stats(rows.where("modified_at <= published_at"), "published").join(stats(rows, "current"), list(DAY_FUEL), "full")
    both = both.na.fill(0, ["published_n", "current_n"])
    same = F.lit(True)
    for f in ("n", *FIGURES):
        same = same & F.col(f"published_{f}").eqNullSafe(F.col(f"current_{f}"))
    columns = [f"{side}_{f}" for f in ("n", *FIGURES) for side in ("published", "current")]
    return both.where(~same).join(late, "last_updated_date").select(*DAY_FUEL, "published_at", *columns)


# Reference SQL (DuckDB), used by the tests.

_STATS_SQL = """
{side}_rows AS (
  SELECT *, max(last_updated) OVER (PARTITION BY retailer, site_id, last_updated_date) AS mx FROM dated WHERE {cond}
),
{side}_days AS (
  SELECT retailer, site_id, last_updated_date, max(price_B7) AS B7, max(price_E10) AS E10, max(price_E5) AS E5, max(price_SDV) AS SDV
  FROM {side}_rows WHERE last_updated = mx GROUP BY ALL
),
{side} AS (
  SELECT last_updated_date, fuel, count(*) AS n, min(price) AS lo, max(price) AS hi, median(price) AS mid
  FROM (UNPIVOT {side}_days ON B7, E10, E5, SDV INTO NAME fuel VALUE price) GROUP BY ALL
)"""

RESTATED_REPORT_FIGURES_SQL = PRICED_ROWS_SQL + """,
exports AS (SELECT mark, CAST(timezone('UTC', mark) AS DATE) AS d FROM run_marks WHERE job = 'price_report_export'),
published_on AS (
  SELECT last_updated_date AS d, (SELECT min(mark) FROM exports e WHERE e.d >= last_updated_date) AS published_at
  FROM (SELECT DISTINCT last_updated_date FROM priced)
),
dated AS (
  SELECT p.*, r.modified_at, o.published_at FROM priced p JOIN raw_files r USING (path) JOIN published_on o ON o.d = p.last_updated_date
  WHERE site_id IS NOT NULL AND published_at IS NOT NULL
),""" + _STATS_SQL.format(side="old", cond="modified_at <= published_at") + "," + _STATS_SQL.format(side="cur", cond="true") + """
SELECT last_updated_date, fuel, o.published_at, coalesce(old.n, 0) AS published_n, coalesce(cur.n, 0) AS current_n,
       old.lo AS published_min, cur.lo AS current_min, old.hi AS published_max, cur.hi AS current_max,
       old.mid AS published_median, cur.mid AS current_median
FROM old FULL JOIN cur USING (last_updated_date, fuel) JOIN published_on o ON o.d = last_updated_date
WHERE old.n IS DISTINCT FROM cur.n OR old.lo IS DISTINCT FROM cur.lo OR old.hi IS DISTINCT FROM cur.hi OR old.mid IS DISTINCT FROM cur.mid"""
