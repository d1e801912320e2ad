"""Top-k reports and rankings over ZIP-level and cuisine-level aggregates.

The inputs here are already aggregated to one row per ZIP or per cuisine, so
their size is bounded by the number of zones or cuisines, not by the data.
Top-k uses ``orderBy().limit()``, which Spark plans as a distributed
take-ordered (each task keeps its own k best).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.functions.parsing import round_ratio
from zonelytics.operators.metrics import with_zip_int

NIGHT_FROM_HOUR = 22
NIGHT_TO_HOUR = 4


def nightlife_top(ridership: DataFrame, k: int = 10, min_rides: int = 10_000) -> DataFrame:
    """The k ZIPs with the highest late-night share of rides (hours 22-4), among busy ZIPs."""
    hour = F.col("hour")
    night = (hour >= NIGHT_FROM_HOUR) | (hour <= NIGHT_TO_HOUR)
    per_zip = (with_zip_int(ridership).groupBy("zip_int").agg(
        F.max("borough").alias("borough"),
        F.sum("ridership").alias("total_rides"),
        F.sum(F.when(night, F.col("ridership")).otherwise(F.lit(0))).alias("night_rides"))
        .where(F.col("total_rides") > min_rides)
        .withColumn("nightlife_pct", round_ratio(F.col("night_rides"), F.col("total_rides"), 2, scale=100)))
    order = [F.desc("nightlife_pct"), F.asc("zip_int")]
    top = per_zip.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "zip_int", "borough", "total_rides", "night_rides", "nightlife_pct",
    )


def cuisine_cleanliness(inspections: DataFrame, min_rows: int = 50) -> DataFrame:
    """Cuisines by the share of all their rows graded A, best first, for cuisines with many rows."""
    per_cuisine = (inspections.groupBy("cuisine_description").agg(
        F.count(F.lit(1)).alias("total_inspections"),
        F.count_if(F.col("grade") == "A").alias("grade_a_count"))
        .where(F.col("total_inspections") > min_rows)
        .withColumn("pct_clean",
                    round_ratio(F.col("grade_a_count"), F.col("total_inspections"), 1, scale=100)))
    order = Window.orderBy(F.desc("pct_clean"), F.asc_nulls_last("cuisine_description"))
    return per_cuisine.select(
        F.row_number().over(order).cast("int").alias("position"),
        "cuisine_description", "total_inspections", "grade_a_count", "pct_clean",
    )


def satisfaction_rank(dashboard: DataFrame) -> DataFrame:
    """ZIPs ranked by satisfaction index, best first; ties share a rank."""
    zips = dashboard.select("zipcode", "borough", "tourist_satisfaction_index").distinct()
    order = Window.orderBy(F.desc("tourist_satisfaction_index"))
    return zips.withColumn("satisfaction_rank", F.rank().over(order).cast("int"))
