"""Stream jobs over made-up objects that arrive in one file."""

from __future__ import annotations

import pytest

from forecourt.operators.flatten import entries_and_rejects, to_price_rows
from forecourt.schemas import RAW_OBJECT_TYPE
from forecourt.sources.raw_zone import scan_raw_json


@pytest.fixture
def uneven_tasks(spark):
    """Keeps every shuffle partition, as a large input does."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("flattened", [lambda raw: to_price_rows(scan_raw_json(raw)), entries_and_rejects])
def test_a_stamp_is_read_once_per_snapshot_and_not_per_station(spark, flattened):
    plan = flattened(spark.createDataFrame([], RAW_OBJECT_TYPE).repartition(2))._jdf.queryExecution().analyzed().toString()
    per_station, per_snapshot = plan.split("posexplode", 1)
    assert "make_timestamp" not in per_station
    assert "make_timestamp" in per_snapshot
