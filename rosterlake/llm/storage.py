"""Cutting lineage through storage that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame

from ..session import checkpoint_dir


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    The folder is the one the session names in ``spark.checkpoint.dir``; a
    session without one (a local run) gets a new temporary folder.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint(eager=True)
