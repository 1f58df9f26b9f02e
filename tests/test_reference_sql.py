"""Every job and report with reference SQL equals it, on the small and odd samples.

The odd sample holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from forecourt import runs
from forecourt.oracles import ORACLE_SQL
from tests.conftest import data_dir
from tests.frames import diff, duck_rows, spark_rows

LIBRARY_QUERIES = sorted(n for n in ORACLE_SQL if hasattr(runs, f"run_{n}"))


def _check(spark, con, folder, name):
    df = getattr(runs, f"run_{name}")(spark, data_dir(folder))
    cols = df.columns
    left, right = spark_rows(df, cols), duck_rows(con, ORACLE_SQL[name], cols)
    only_spark, only_sql = diff(left, right)
    assert not only_spark and not only_sql, (name, only_spark, only_sql)
    return len(left)


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_matches_reference_on_odd_rows(spark, duck_odd, name):
    _check(spark, duck_odd, "odd", name)


@pytest.mark.parametrize(
    "name",
    ["prices_with_retailer", "station_day_prices", "daily_fuel_stats", "price_changes", "snapshot_freshness"],
)
def test_matches_reference_on_smallest_sample(spark, duck_small, name):
    _check(spark, duck_small, "sf0.001", name)
