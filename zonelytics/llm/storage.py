"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``; where it is unset, a new local folder if all runs on one machine."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="zonelytics-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


#: Setting by which Spark deletes a query's shuffle files at its end, not some time later.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared folder and read it back: lineage ends there, lost tasks reread it.

    Nothing needs the shuffle files any more then, so they go at once: the disk
    holds those of one table, not of a whole chain.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/zonelytics/{name}-{uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)
