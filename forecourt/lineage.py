"""Shared working storage and lineage cuts.

Iterative jobs cut their lineage with `checkpoint()`, which writes to the
shared folder the cluster names in `spark.checkpoint.dir`. When the setting
is unset (a local session, say) a folder below the warehouse directory is
registered instead; a machine-local temporary folder is never used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared working folder: `spark.checkpoint.dir`, set if it was unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "forecourt-checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise `df` reliably in the checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
