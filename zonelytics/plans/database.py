"""Both dashboards from the clean tables of a named database.

``fill_database`` stores the four clean tables once; from then on the
dashboards are rebuilt by table name, without the raw feeds.  The tables of the
two dashboards carry their family's name, so neither overwrites the other's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.parsing import zip_int
from zonelytics.plans import dashboards as D
from zonelytics.sinks.catalog import read_named_tables, replace_named_table, replace_named_view

# In the order in which the dashboards take them.
CLEAN_TABLES = ("mta_ridership", "hotel_reviews", "restaurant_inspections", "nypd_arrests")


def fill_database(database: str, clean: tuple[DataFrame, ...]) -> None:
    """Store the clean tables, given in the order of ``CLEAN_TABLES``."""
    for name, rows in zip(CLEAN_TABLES, clean, strict=True):
        replace_named_table(rows, database, name)


def rebuild_dashboards(spark: SparkSession, database: str) -> None:
    """Write both dashboards, and the analytics that other sessions read as the view ``neighborhood_analytics``."""
    clean = read_named_tables(spark, database, CLEAN_TABLES)
    replace_named_table(D.master_dashboard(*clean), database, "master_dashboard")
    replace_named_table(D.analysis_dashboard(*clean), database, "analysis_dashboard")
    replace_named_table(D.neighborhood_analytics(*clean), database, "analysis_neighborhoods")
    replace_named_view(spark, database, "neighborhood_analytics", f"SELECT * FROM `{database}`.analysis_neighborhoods")


def compare_indexes(spark: SparkSession, database: str) -> DataFrame:
    """Each ZIP of the analysis dashboard with the satisfaction index that either dashboard gives it.

    A source that lists a ZIP under several boroughs gives it several analysis
    rows, hence a lowest and a highest index.  A ZIP that the master dashboard
    doesn't have gets a null ``master_index``.
    """
    master, analysis = read_named_tables(spark, database, ("master_dashboard", "neighborhood_analytics"))
    index = F.col("tourist_satisfaction_index")
    # Tied cuisines repeat a master row with the same index.
    by_zip = master.groupBy(F.col("zipcode").alias("zip_int")).agg(F.max(index).alias("master_index"))
    ranges = analysis.groupBy("zipcode").agg(
        F.max("borough").alias("borough"), F.min(index).alias("analysis_index_low"), F.max(index).alias("analysis_index_high"))
    return ranges.withColumn("zip_int", zip_int("zipcode")).join(by_zip, "zip_int", "left").select(
        "zipcode", "borough", "master_index", "analysis_index_low", "analysis_index_high")
