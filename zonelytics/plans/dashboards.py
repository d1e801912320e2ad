"""The two ZIP dashboards built from the four clean tables.

* **Master** (``master_dashboard``): one row per ZIP integer with transit,
  hotel, restaurant and crime figures over all years, the satisfaction index,
  the weekend ratio with its label and the dominant cuisine (a ZIP with tied
  cuisines has one row per cuisine).
* **Analysis** (``neighborhood_analytics`` and ``analysis_dashboard``): keyed
  by the ZIP text of 2024 ridership, with borough-level detail.  Sources with
  several borough rows for a ZIP multiply its rows, because the join is on the
  ZIP alone; the result is a multiset.

The index is computed from the unfilled metrics; missing metrics are then
shown as 0 (and, on the master dashboard, a missing cuisine as ``Unknown``).
Each source is aggregated to ZIP level before any join, so the joins combine
small tables and the fact tables are scanned once per aggregate family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.operators import metrics as M
from zonelytics.operators.scoring import index_components, neighborhood_type, satisfaction_index

MASTER_COLUMNS = (
    "zipcode", "borough", "station_count", "total_ridership", "hotel_count", "avg_hotel_rating",
    "restaurant_count", "pct_restaurants_grade_a", "cuisine_diversity", "total_arrests",
    "tourist_satisfaction_index", "leisure_score", "neighborhood_type", "dominant_cuisine",
)
ANALYTICS_COLUMNS = (
    "zipcode", "borough", "station_count", "total_ridership", "avg_hourly_ridership", "hotel_count",
    "avg_hotel_rating", "avg_hotel_value", "restaurant_count", "pct_restaurants_grade_a",
    "cuisine_diversity", "total_arrests", "felony_arrests", "tourist_satisfaction_index",
)
ANALYSIS_COLUMNS = ANALYTICS_COLUMNS + ("leisure_intensity_score", "neighborhood_type", "dominant_cuisine")


def _zero(col: str, kind: str = "bigint"):
    """The metric, or 0 when the ZIP has no matching row; keeps the column name."""
    return F.coalesce(F.col(col), F.lit(0).cast(kind)).alias(col)


def _master_base(ridership: DataFrame, reviews: DataFrame, inspections: DataFrame,
                 arrests: DataFrame) -> DataFrame:
    transit = M.master_transit(ridership)
    return (transit
            .join(M.hotel_stats_by_zip(reviews), "zip_int", "left")
            .join(M.restaurant_stats_by_zip(inspections), "zip_int", "left")
            .join(M.crime_stats_by_zip(arrests), "zip_int", "left"))


def satisfaction_components_by_zip(ridership: DataFrame, reviews: DataFrame, inspections: DataFrame,
                                   arrests: DataFrame) -> DataFrame:
    """Each master ZIP's index with its four unrounded components."""
    base = _master_base(ridership, reviews, inspections, arrests)
    args = (F.col("avg_overall_rating"), F.col("pct_grade_a"), F.col("total_arrests"), F.col("total_ridership"))
    parts = index_components(*args)
    return base.select(
        "zip_int",
        *[parts[name].cast("double").alias(name)
          for name in ("lodging_score", "dining_score", "safety_score", "mobility_score")],
        satisfaction_index(*args).alias("tourist_satisfaction_index"),
    )


def exact_components(ridership: DataFrame, reviews: DataFrame, inspections: DataFrame, arrests: DataFrame) -> DataFrame:
    """The four scores of each master ZIP as exact decimals."""
    base = _master_base(ridership, reviews, inspections, arrests)
    parts = index_components(F.col("avg_overall_rating"), F.col("pct_grade_a"), F.col("total_arrests"), F.col("total_ridership"))
    return base.select("zip_int", *[part.alias(name) for name, part in parts.items()])


def master_dashboard(ridership: DataFrame, reviews: DataFrame, inspections: DataFrame,
                     arrests: DataFrame) -> DataFrame:
    """The master dashboard: 14 columns per ZIP integer (and per tied dominant cuisine)."""
    base = _master_base(ridership, reviews, inspections, arrests)
    leisure = _zero("leisure_intensity_score", "double")
    return (base.join(M.dominant_cuisine_master(inspections).select("zip_int", "dominant_cuisine"),
                      "zip_int", "left")
            .select(
                F.col("zip_int").alias("zipcode"), "borough",
                _zero("station_count"), _zero("total_ridership"), _zero("hotel_count"),
                _zero("avg_overall_rating", "double").alias("avg_hotel_rating"),
                _zero("restaurant_count"),
                _zero("pct_grade_a", "double").alias("pct_restaurants_grade_a"),
                _zero("cuisine_diversity"), _zero("total_arrests"),
                satisfaction_index(F.col("avg_overall_rating"), F.col("pct_grade_a"), F.col("total_arrests"),
                                   F.col("total_ridership")).alias("tourist_satisfaction_index"),
                leisure.alias("leisure_score"),
                neighborhood_type(leisure).alias("neighborhood_type"),
                F.coalesce(F.col("dominant_cuisine"), F.lit("Unknown")).alias("dominant_cuisine"),
            ))


def neighborhood_analytics(ridership: DataFrame, reviews: DataFrame, inspections: DataFrame,
                           arrests: DataFrame, year: int = 2024) -> DataFrame:
    """The analysis view: the modal-borough ZIP spine joined on ZIP text with four detail tables."""
    spine = M.zip_spine_modal(ridership)
    transit = M.transit_detail(ridership, year).drop("borough")
    hotels = M.hotel_detail_by_zip(reviews)
    dining = M.restaurant_detail_by_zip_boro(inspections).drop("boro")
    crime = M.crime_detail_by_zip_boro(arrests).drop("borough")
    joined = (spine.join(transit, "zipcode", "left").join(hotels, "zipcode", "left")
              .join(dining, "zipcode", "left").join(crime, "zipcode", "left"))
    return joined.select(
        "zipcode", "borough",
        _zero("station_count"), _zero("total_ridership"),
        _zero("avg_hourly_ridership", "double"),
        _zero("hotel_count"),
        _zero("avg_overall_rating", "double").alias("avg_hotel_rating"),
        _zero("avg_value_rating", "double").alias("avg_hotel_value"),
        _zero("restaurant_count"),
        _zero("pct_grade_a", "double").alias("pct_restaurants_grade_a"),
        _zero("cuisine_diversity"), _zero("total_arrests"),
        _zero("felony_count").alias("felony_arrests"),
        satisfaction_index(F.col("avg_overall_rating"), F.col("pct_grade_a"), F.col("total_arrests"),
                           F.col("total_ridership")).alias("tourist_satisfaction_index"),
    )


def analysis_dashboard(ridership: DataFrame, reviews: DataFrame, inspections: DataFrame,
                       arrests: DataFrame, year: int = 2024) -> DataFrame:
    """The analysis dashboard: the view plus weekend ratio, label and ranked dominant cuisine."""
    view = neighborhood_analytics(ridership, reviews, inspections, arrests, year)
    patterns = M.transit_patterns_by_zip_boro(ridership).select("zipcode", "leisure_intensity_score")
    cuisine = M.dominant_cuisine_ranked(inspections).select("zipcode", "dominant_cuisine")
    return (view.join(patterns, "zipcode", "left").join(cuisine, "zipcode", "left")
            .select(*ANALYTICS_COLUMNS, "leisure_intensity_score",
                    neighborhood_type(F.col("leisure_intensity_score")).alias("neighborhood_type"),
                    "dominant_cuisine"))
