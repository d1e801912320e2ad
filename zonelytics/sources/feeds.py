"""Scans of landed feeds and lookup tables.

A landed feed keeps every line of every file exactly as received, one row per
line: ``file_name``, ``line_no`` (1-based within the file), ``loaded_at``
(when the file landed) and the raw text (``line``, or ``doc`` for review
documents).  Cleaning jobs parse that text themselves, so the scan is a plain
Parquet read and Spark prunes columns and pushes filters into it.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("ridership_feed", "arrest_feed", "inspection_feed", "review_docs")
LOOKUP_TABLES = ("zip_centroids", "zip_boundaries")

# Order in which lines arrive: by landing time, then file, then line.
ARRIVAL_ORDER = ("loaded_at", "file_name", "line_no")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(root, name))


#: Tasks that a small feed is spread over at most.
MANY_SPLITS = 32
#: Lines that one task parses at most, about; a larger feed gets more tasks, not longer ones.
LINES_PER_TASK = 250_000


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than its lines ask for.

    Parsing raw lines is CPU-bound, and they compress so well that one split may
    hold millions of them.  If there are fewer splits than cores, or than it
    takes to keep each task short, the lines are dealt out evenly.
    """
    cores = min(df.sparkSession.sparkContext.defaultParallelism, MANY_SPLITS)
    wanted = max(cores, math.ceil(df.count() / LINES_PER_TASK))
    return df.repartition(wanted) if df.rdd.getNumPartitions() < wanted else df


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed feed table (lines with their file, line number and landing time)."""
    if name not in FEED_TABLES:
        raise ValueError(f"not a feed table: {name}")
    return spread_narrow_scan(read_table(spark, root, name))


def read_centroids(spark: SparkSession, root: str) -> DataFrame:
    """ZIP centroids: ``zipcode`` (5-digit text), ``lat`` and ``lon`` doubles."""
    return read_table(spark, root, "zip_centroids").select("zipcode", "lat", "lon")


def read_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """ZIP boundary rows in file order, failing when the table is missing.

    The arrest job must not run without its zones: a missing boundary table
    is an error, never an empty join.
    """
    path = table_path(root, "zip_boundaries")
    if "://" not in path and not os.path.exists(path):
        raise FileNotFoundError(f"boundary table not found: {path}")
    return spark.read.parquet(path)
