"""Intermediate results on storage that driver and executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def cut(frame: DataFrame) -> DataFrame:
    """Write the rows to the session's checkpoint folder and go on from there, with no lineage before it.

    On a cluster ``spark.checkpoint.dir`` names the folder. A local session
    without one gets a temporary folder.
    """
    spark = frame.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if named is None and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="rillet-"))
    return frame.checkpoint()
