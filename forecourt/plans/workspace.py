"""Fresh working folders for job runs, below the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from forecourt.lineage import shared_root


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new folder for one run of a job: `<shared root>/forecourt/<label>-<id>`."""
    return f"{shared_root(spark)}/forecourt/{label}-{uuid.uuid4().hex[:12]}"
