"""Full refresh: clean every feed, then rebuild and export both dashboards.

Order matters: the four clean tables are written first and the dashboards
are computed from the written tables, not from the cleaning plans, so each
dashboard job starts from compact Parquet and a lost executor never forces
the feeds to be parsed again.  Each cleaning job's side outputs (rejects,
audit, statistics) come from the same persisted parse as its clean table.
Every write replaces its target, so a second run gives the same tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.operators import arrests as A
from zonelytics.operators import inspections as I
from zonelytics.operators import metrics as M
from zonelytics.operators import profiling as P
from zonelytics.operators import reviews as R
from zonelytics.operators import ridership as T
from zonelytics.plans import dashboards as D
from zonelytics.sinks.tables import export_directory, replace_table, write_csv, write_profile_report, write_tsv
from zonelytics.sources.feeds import read_boundaries, read_centroids, read_feed

# Clean tables and the query each one holds.
CLEAN_TABLES = ("mta_ridership", "nypd_arrests", "restaurant_inspections", "hotel_reviews")
DASHBOARDS = ("master_dashboard", "analysis_dashboard")


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def refresh_ridership(spark: SparkSession, root: str, out: str) -> None:
    ranked = _persisted(T.rank_deliveries(T.parse_ridership(read_feed(spark, root, "ridership_feed"))))
    try:
        replace_table(T.clean_from_ranked(ranked, read_centroids(spark, root)), f"{out}/mta_ridership")
        replace_table(T.rejects_from_ranked(ranked), f"{out}/side/ridership_rejects")
    finally:
        ranked.unpersist()
    write_csv(spark.read.parquet(f"{out}/mta_ridership"), f"{out}/csv/mta_ridership")
    write_profile_report(P.profile_report(P.profile(read_feed(spark, root, "ridership_feed"))),
                         f"{out}/side/ridership_profile_report")


def refresh_arrests(spark: SparkSession, root: str, out: str) -> None:
    boundaries = read_boundaries(spark, root)
    located = _persisted(A.locate_arrests(A.parse_arrests(read_feed(spark, root, "arrest_feed")), boundaries))
    try:
        clean = located.where(F.col("reason").isNull()).select(*A.CLEAN_COLUMNS)
        replace_table(clean, f"{out}/nypd_arrests")
        replace_table(located.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line"),
                      f"{out}/side/arrest_rejects")
        replace_table(A.audit_located(located), f"{out}/side/arrest_audit")
    finally:
        located.unpersist()
    written = spark.read.parquet(f"{out}/nypd_arrests")
    write_csv(written, f"{out}/csv/nypd_arrests")
    write_tsv(A.arrest_stats_report(written), f"{out}/side/arrest_stats_report")


def refresh_inspections(spark: SparkSession, root: str, out: str) -> None:
    parsed = _persisted(I.parse_inspections(read_feed(spark, root, "inspection_feed")))
    try:
        replace_table(I.to_clean(parsed.where(F.col("reason").isNull())), f"{out}/restaurant_inspections")
        replace_table(parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line"),
                      f"{out}/side/inspection_rejects")
        replace_table(I.audit_parsed(parsed), f"{out}/side/inspection_audit")
    finally:
        parsed.unpersist()
    written = spark.read.parquet(f"{out}/restaurant_inspections")
    write_csv(written, f"{out}/csv/restaurant_inspections")
    replace_table(I.inspections_by_borough(written), f"{out}/side/inspections_by_borough")


def refresh_reviews(spark: SparkSession, root: str, out: str) -> None:
    docs = read_feed(spark, root, "review_docs")
    replace_table(R.clean_reviews(docs), f"{out}/hotel_reviews")
    write_tsv(spark.read.parquet(f"{out}/hotel_reviews"), f"{out}/tsv/hotel_reviews")
    write_tsv(R.review_summary_lines(R.review_summary(docs)).orderBy("position").select("label", "value"),
              f"{out}/side/review_summary")
    replace_table(R.review_audit(docs), f"{out}/side/review_audit")


def _metric_tables(ridership: DataFrame, reviews: DataFrame, inspections: DataFrame,
                   arrests: DataFrame) -> dict[str, dict[str, DataFrame]]:
    """Each dashboard's intermediate tables, by family."""
    return {
        "master": {
            "zip_spine": M.zip_spine_master(ridership),
            "transit_stats": M.transit_stats_by_zip(ridership),
            "leisure_ratio": M.leisure_ratio_by_zip(ridership),
            "hotel_stats": M.hotel_stats_by_zip(reviews),
            "restaurant_stats": M.restaurant_stats_by_zip(inspections),
            "crime_stats": M.crime_stats_by_zip(arrests),
            "cuisine_counts": M.cuisine_counts_by_zip(inspections),
            "dominant_cuisine": M.dominant_cuisine_master(inspections),
        },
        "analysis": {
            "zip_spine": M.zip_spine_modal(ridership),
            "transit_detail": M.transit_detail(ridership, 2024),
            "hotel_detail": M.hotel_detail_by_zip(reviews),
            "restaurant_detail": M.restaurant_detail_by_zip_boro(inspections),
            "crime_detail": M.crime_detail_by_zip_boro(arrests),
            "transit_patterns": M.transit_patterns_by_zip_boro(ridership),
            "cuisine_rank": M.cuisine_rank_by_zip(inspections),
            "dominant_cuisine": M.dominant_cuisine_ranked(inspections),
        },
    }


def refresh_dashboards(spark: SparkSession, out: str) -> None:
    """Rebuild both dashboards from the written clean tables.

    Each family's tables are written under its own folder (``master/`` and
    ``analysis/``) and registered as views with the family as prefix, so the
    two dashboards never share or overwrite a table.  Both dashboards are
    exported as headerless CSV.
    """
    clean = [spark.read.parquet(f"{out}/{name}") for name in CLEAN_TABLES]
    ridership, arrests, inspections, reviews = clean
    for family, tables in _metric_tables(ridership, reviews, inspections, arrests).items():
        for name, frame in tables.items():
            replace_table(frame, f"{out}/{family}/{name}")
            spark.read.parquet(f"{out}/{family}/{name}").createOrReplaceTempView(f"{family}_{name}")
    built = {
        "master/master_dashboard": D.master_dashboard(ridership, reviews, inspections, arrests),
        "analysis/neighborhood_analytics": D.neighborhood_analytics(ridership, reviews, inspections, arrests),
        "analysis/analysis_dashboard": D.analysis_dashboard(ridership, reviews, inspections, arrests),
    }
    for path, frame in built.items():
        name = path.split("/")[1]
        replace_table(frame, f"{out}/{path}")
        written = spark.read.parquet(f"{out}/{path}")
        written.createOrReplaceTempView(name)
        if name.endswith("_dashboard"):
            export_directory(written, f"{out}/exports/{name}")


def refresh_all(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run every job in dependency order; one row per main table with its row count."""
    refresh_ridership(spark, root, out)
    refresh_arrests(spark, root, out)
    refresh_inspections(spark, root, out)
    refresh_reviews(spark, root, out)
    refresh_dashboards(spark, out)
    paths = {name: f"{out}/{name}" for name in CLEAN_TABLES}
    paths.update({name: f"{out}/{name.split('_')[0]}/{name}" for name in DASHBOARDS})
    counts = None
    for name, path in paths.items():
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
