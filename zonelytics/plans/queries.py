"""Named queries over a folder of landed tables.

Each function takes a session and the folder holding the tables
(``ridership_feed``, ``arrest_feed``, ``inspection_feed``, ``review_docs``,
``zip_centroids`` and ``zip_boundaries``, one Parquet table each) and returns
a lazy DataFrame.  Nothing runs until the caller acts on the result, so
Catalyst sees each query whole: cleaning, spatial joins, aggregation and
joins form one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonelytics.operators import arrests as A
from zonelytics.operators import inspections as I
from zonelytics.operators import metrics as M
from zonelytics.operators import rankings as K
from zonelytics.operators import review_rating as RR
from zonelytics.operators import reviews as R
from zonelytics.operators import ridership as T
from zonelytics.operators import stations as ST
from zonelytics.operators.spatial import boundary_summary
from zonelytics.plans import comparisons as C
from zonelytics.plans import dashboards as D
from zonelytics.plans.database import compare_indexes, fill_database, rebuild_dashboards
from zonelytics.plans.handover import hand_over
from zonelytics.plans.refresh import refresh_all
from zonelytics.sinks.catalog import create_database
from zonelytics.sources.feeds import read_boundaries, read_centroids, read_feed


# --- clean tables -------------------------------------------------------------

def ridership_table(spark: SparkSession, root: str) -> DataFrame:
    return T.clean_ridership(read_feed(spark, root, "ridership_feed"), read_centroids(spark, root))


def arrests_table(spark: SparkSession, root: str) -> DataFrame:
    return A.clean_arrests(read_feed(spark, root, "arrest_feed"), read_boundaries(spark, root))


def inspections_table(spark: SparkSession, root: str) -> DataFrame:
    return I.clean_inspections(read_feed(spark, root, "inspection_feed"))


def reviews_table(spark: SparkSession, root: str) -> DataFrame:
    return R.clean_reviews(read_feed(spark, root, "review_docs"))


def _clean_four(spark: SparkSession, root: str):
    return (ridership_table(spark, root), reviews_table(spark, root), inspections_table(spark, root),
            arrests_table(spark, root))


# --- ridership ----------------------------------------------------------------

def clean_ridership(spark: SparkSession, root: str) -> DataFrame:
    """Typed, ZIP-tagged, de-duplicated hourly ridership records."""
    return ridership_table(spark, root)


def ridership_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Ridership lines the cleaning drops, with the first reason."""
    return T.ridership_rejects(read_feed(spark, root, "ridership_feed"))


def station_nearest_zip(spark: SparkSession, root: str) -> DataFrame:
    """Nearest ZIP centroid of every parsed ridership coordinate pair."""
    return T.station_nearest_zip(read_feed(spark, root, "ridership_feed"), read_centroids(spark, root))


# --- arrests ------------------------------------------------------------------

def clean_arrests(spark: SparkSession, root: str) -> DataFrame:
    """Typed arrest rows with decoded codes, age bounds and a containing ZIP."""
    return arrests_table(spark, root)


def arrest_rejects(spark: SparkSession, root: str) -> DataFrame:
    return A.arrest_rejects(read_feed(spark, root, "arrest_feed"), read_boundaries(spark, root))


def arrest_containing_zip(spark: SparkSession, root: str) -> DataFrame:
    return A.arrest_containing_zip(read_feed(spark, root, "arrest_feed"), read_boundaries(spark, root))


def boundary_polygons(spark: SparkSession, root: str) -> DataFrame:
    return boundary_summary(read_boundaries(spark, root))


def arrests_merge_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Clean arrests keyed by arrest key, the latest delivery of each key."""
    return A.arrests_merge_by_key(read_feed(spark, root, "arrest_feed"), read_boundaries(spark, root))


def arrest_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.arrest_audit(read_feed(spark, root, "arrest_feed"), read_boundaries(spark, root))


def arrest_stats_report(spark: SparkSession, root: str) -> DataFrame:
    return A.arrest_stats_report(arrests_table(spark, root))


def arrests_by_borough_year(spark: SparkSession, root: str) -> DataFrame:
    return A.arrests_by_borough_year(arrests_table(spark, root))


def arrests_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return A.arrests_by_zip(arrests_table(spark, root))


def misdemeanors_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return A.misdemeanors_by_zip(arrests_table(spark, root))


def arrests_by_sex_year(spark: SparkSession, root: str) -> DataFrame:
    return A.arrests_by_sex_year(arrests_table(spark, root))


def top_age_group(spark: SparkSession, root: str) -> DataFrame:
    return A.top_age_group(arrests_table(spark, root))


# --- inspections --------------------------------------------------------------

def clean_inspections(spark: SparkSession, root: str) -> DataFrame:
    return inspections_table(spark, root)


def inspection_rejects(spark: SparkSession, root: str) -> DataFrame:
    return I.inspection_rejects(read_feed(spark, root, "inspection_feed"))


def inspection_audit(spark: SparkSession, root: str) -> DataFrame:
    return I.inspection_audit(read_feed(spark, root, "inspection_feed"))


def inspections_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return I.inspections_by_borough(inspections_table(spark, root))


# --- reviews ------------------------------------------------------------------

def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews_table(spark, root)


def review_rows_all(spark: SparkSession, root: str) -> DataFrame:
    return R.review_rows_all(read_feed(spark, root, "review_docs"))


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.review_summary(read_feed(spark, root, "review_docs"))


def review_audit(spark: SparkSession, root: str) -> DataFrame:
    return R.review_audit(read_feed(spark, root, "review_docs"))


# --- master dashboard metrics -------------------------------------------------

def zip_spine_master(spark: SparkSession, root: str) -> DataFrame:
    return M.zip_spine_master(ridership_table(spark, root))


def transit_stats_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return M.transit_stats_by_zip(ridership_table(spark, root))


def leisure_ratio_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return M.leisure_ratio_by_zip(ridership_table(spark, root))


def hotel_stats_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return M.hotel_stats_by_zip(reviews_table(spark, root))


def restaurant_stats_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return M.restaurant_stats_by_zip(inspections_table(spark, root))


def crime_stats_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return M.crime_stats_by_zip(arrests_table(spark, root))


def cuisine_counts_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return M.cuisine_counts_by_zip(inspections_table(spark, root))


def dominant_cuisine_master(spark: SparkSession, root: str) -> DataFrame:
    return M.dominant_cuisine_master(inspections_table(spark, root))


def nightlife_top10(spark: SparkSession, root: str) -> DataFrame:
    return K.nightlife_top(ridership_table(spark, root), k=10, min_rides=10_000)


def cuisine_cleanliness(spark: SparkSession, root: str) -> DataFrame:
    return K.cuisine_cleanliness(inspections_table(spark, root), min_rows=50)


def satisfaction_components_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return D.satisfaction_components_by_zip(*_clean_four(spark, root))


def master_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return D.master_dashboard(*_clean_four(spark, root))


def zip_satisfaction_rank(spark: SparkSession, root: str) -> DataFrame:
    return K.satisfaction_rank(master_dashboard(spark, root))


# --- analysis dashboard metrics -----------------------------------------------

def zip_spine_modal(spark: SparkSession, root: str) -> DataFrame:
    return M.zip_spine_modal(ridership_table(spark, root))


def transit_detail_2024(spark: SparkSession, root: str) -> DataFrame:
    return M.transit_detail(ridership_table(spark, root), year=2024)


def hotel_detail_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return M.hotel_detail_by_zip(reviews_table(spark, root))


def restaurant_detail_by_zip_boro(spark: SparkSession, root: str) -> DataFrame:
    return M.restaurant_detail_by_zip_boro(inspections_table(spark, root))


def crime_detail_by_zip_boro(spark: SparkSession, root: str) -> DataFrame:
    return M.crime_detail_by_zip_boro(arrests_table(spark, root))


def transit_patterns_by_zip_boro(spark: SparkSession, root: str) -> DataFrame:
    return M.transit_patterns_by_zip_boro(ridership_table(spark, root))


def cuisine_rank_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return M.cuisine_rank_by_zip(inspections_table(spark, root))


def dominant_cuisine_ranked(spark: SparkSession, root: str) -> DataFrame:
    return M.dominant_cuisine_ranked(inspections_table(spark, root))


def neighborhood_analytics(spark: SparkSession, root: str) -> DataFrame:
    return D.neighborhood_analytics(*_clean_four(spark, root))


def analysis_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return D.analysis_dashboard(*_clean_four(spark, root))


# --- ridership data-quality profile -------------------------------------------


# --- stations, restaurants and the index in use -----------------------------------

def ridership_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Ridership records delivered again with another count."""
    return T.ridership_revisions(read_feed(spark, root, "ridership_feed"))


def ridership_station_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typical rides per station, weekday and hour."""
    return ST.hourly_profile(ridership_table(spark, root))


def station_area_arrests(spark: SparkSession, root: str) -> DataFrame:
    """Arrests within 500 metres of each station location, by year."""
    places = A.arrest_places(read_feed(spark, root, "arrest_feed"), read_boundaries(spark, root))
    return ST.area_arrests(ridership_table(spark, root), places, radius_m=500)


def zip_month_trends(spark: SparkSession, root: str) -> DataFrame:
    """Each ZIP month by month, with the index as it stood."""
    return C.month_trends(*_clean_four(spark, root))


def hotel_satisfaction_rank(spark: SparkSession, root: str) -> DataFrame:
    """Hotels ranked by their own rating and their ZIP's dining, safety and mobility."""
    return C.hotel_rank(*_clean_four(spark, root))


def satisfaction_rank_robustness(spark: SparkSession, root: str) -> DataFrame:
    """How far each ZIP's rank depends on the weights of the index."""
    return C.rank_robustness(*_clean_four(spark, root))


def dashboard_zip_coverage(spark: SparkSession, root: str) -> DataFrame:
    """ZIPs of each source that the dashboards show or leave out."""
    return C.zip_coverage(*_clean_four(spark, root))


# --- sketches -------------------------------------------------------------------

def approx_zip_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-ZIP HyperLogLog estimates of stations, hotels, restaurants and cuisines."""
    return M.approx_zip_distinct_counts(ridership_table(spark, root), reviews_table(spark, root),
                                        inspections_table(spark, root))


# --- full refresh ----------------------------------------------------------------

def output_root(spark: SparkSession) -> str:
    """Folder the refresh writes to.

    ``spark.zonelytics.output.dir`` when set; otherwise a folder under the
    session's shared checkpoint folder; otherwise under the session's table
    warehouse, where Spark keeps managed tables.
    """
    configured = spark.conf.get("spark.zonelytics.output.dir", None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    base = shared or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/zonelytics-refresh"


def refresh_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Clean all feeds, rebuild and export both dashboards; row count of each main table."""
    return refresh_all(spark, root, output_root(spark))


def dashboards_from_database(spark: SparkSession, root: str) -> DataFrame:
    """Fill a database with the clean tables, rebuild both dashboards from it and compare their indexes.

    ``spark.zonelytics.database`` names the database (``city_analytics`` if unset).
    """
    database = spark.conf.get("spark.zonelytics.database", "city_analytics")
    create_database(spark, database, f"{output_root(spark)}/{database}")
    fill_database(database, _clean_four(spark, root))
    rebuild_dashboards(spark, database)
    return compare_indexes(spark, database)


def clean_files_handover(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean tables as text files and describe every column as a reader gets it."""
    ridership, reviews, inspections, arrests = _clean_four(spark, root)
    return hand_over(spark, {"mta_ridership": ridership, "nypd_arrests": arrests, "restaurant_inspections": inspections,
                             "hotel_reviews": reviews}, f"{output_root(spark)}/handover")


# --- review rating model ----------------------------------------------------------

def review_overall_from_text(spark: SparkSession, root: str) -> DataFrame:
    """Fit the rating model on training reviews, save it, predict held-out reviews."""
    docs = read_feed(spark, root, "review_docs")
    model_path = f"{output_root(spark)}/models/review_overall"
    return RR.train_and_predict(R.clean_reviews(docs, with_arrival=True), model_path=model_path)
