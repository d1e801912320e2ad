"""Per-ZIP metrics over the clean tables.

Two families of aggregates feed the two dashboards:

* **Master** metrics group by ``zip_int``, the integer of the first five
  digits of the ZIP once non-digits are removed, so ``10468.0``,
  ``10468-1234`` and ``NY 10468`` meet.  ZIPs with fewer than five digits are
  left out.
* **Analysis** metrics group by the ZIP text as stored (``10468.0`` and
  ``10468`` differ) and, except for hotels, by borough too.

Every aggregate is a single hash aggregation with map-side partial
aggregation; distinct counts are exact.  Percentages and means are rounded
half up from their exact rational value (see ``round_ratio``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.functions.parsing import round_ratio, zip_int

WEEKEND = ("Saturday", "Sunday")


def with_zip_int(df: DataFrame) -> DataFrame:
    """Rows whose ZIP has at least five digits, with ``zip_int`` added."""
    return df.withColumn("zip_int", zip_int("zipcode")).where(F.col("zip_int").isNotNull())


def _non_empty_zip(df: DataFrame) -> DataFrame:
    return df.where(F.col("zipcode").isNotNull() & (F.col("zipcode") != ""))


def _sum_if(cond, value: str = "ridership"):
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0)))


def _mean(col: str, places: int):
    """Mean of non-NULL values rounded half up from the exact decimal sum."""
    value = F.col(col).cast("decimal(20,6)")
    return round_ratio(F.sum(value), F.count(value), places)


# --- master dashboard metrics (by zip_int) ----------------------------------

def zip_spine_master(ridership: DataFrame) -> DataFrame:
    """Every ZIP with ridership and its greatest borough name."""
    return with_zip_int(ridership).groupBy("zip_int").agg(F.max("borough").alias("borough"))


def transit_stats_by_zip(ridership: DataFrame) -> DataFrame:
    return with_zip_int(ridership).groupBy("zip_int").agg(
        F.count_distinct("station_id").alias("station_count"),
        F.sum("ridership").alias("total_ridership"),
    )


def _weekend_ratio(weekend, weekday):
    return round_ratio(weekend, weekday, 2)


def leisure_ratio_by_zip(ridership: DataFrame) -> DataFrame:
    """Weekend over weekday ridership, rounded to 2 places; NULL when weekdays sum to 0."""
    weekend = F.col("day_of_week").isin(*WEEKEND)
    return (with_zip_int(ridership).groupBy("zip_int")
            .agg(_sum_if(weekend).alias("weekend"), _sum_if(~weekend).alias("weekday"))
            .select("zip_int", _weekend_ratio(F.col("weekend"), F.col("weekday")).alias("leisure_intensity_score")))


def master_transit(ridership: DataFrame) -> DataFrame:
    """Spine, transit totals and weekend ratio in one aggregation (one ridership scan)."""
    weekend = F.col("day_of_week").isin(*WEEKEND)
    return (with_zip_int(ridership).groupBy("zip_int").agg(
        F.max("borough").alias("borough"),
        F.count_distinct("station_id").alias("station_count"),
        F.sum("ridership").alias("total_ridership"),
        _sum_if(weekend).alias("weekend"), _sum_if(~weekend).alias("weekday"))
        .select("zip_int", "borough", "station_count", "total_ridership",
                _weekend_ratio(F.col("weekend"), F.col("weekday")).alias("leisure_intensity_score")))


def hotel_stats_by_zip(reviews: DataFrame) -> DataFrame:
    return with_zip_int(reviews).groupBy("zip_int").agg(
        F.count_distinct("offering_id").alias("hotel_count"),
        _mean("overall", 2).alias("avg_overall_rating"),
    )


def _pct_grade_a():
    graded = F.count_if(F.col("grade").isin("A", "B", "C"))
    return round_ratio(F.count_if(F.col("grade") == "A"), graded, 1, scale=100)


def restaurant_stats_by_zip(inspections: DataFrame) -> DataFrame:
    return with_zip_int(inspections).groupBy("zip_int").agg(
        F.count_distinct("camis").alias("restaurant_count"),
        _pct_grade_a().alias("pct_grade_a"),
        F.count_distinct("cuisine_description").alias("cuisine_diversity"),
    )


def crime_stats_by_zip(arrests: DataFrame) -> DataFrame:
    return with_zip_int(arrests).groupBy("zip_int").agg(F.count(F.lit(1)).alias("total_arrests"))


def cuisine_counts_by_zip(inspections: DataFrame) -> DataFrame:
    return (with_zip_int(inspections).groupBy("zip_int", "cuisine_description")
            .agg(F.count(F.lit(1)).alias("count")))


def dominant_cuisine_master(inspections: DataFrame) -> DataFrame:
    """Cuisines whose row count equals the greatest in their ZIP; ties all kept."""
    counts = cuisine_counts_by_zip(inspections)
    top = Window.partitionBy("zip_int")
    return (counts.withColumn("top", F.max("count").over(top))
            .where(F.col("count") == F.col("top"))
            .select("zip_int", F.col("cuisine_description").alias("dominant_cuisine"), "count"))


# --- analysis dashboard metrics (by ZIP text) -------------------------------

def zip_spine_modal(ridership: DataFrame) -> DataFrame:
    """Five-character ZIPs with the borough of most rows; ties to the smallest, NULL last."""
    rows = ridership.where(F.col("zipcode").isNotNull() & (F.length("zipcode") == 5))
    counts = rows.groupBy("zipcode", "borough").agg(F.count(F.lit(1)).alias("n"))
    pick = F.min(F.struct((-F.col("n")).alias("neg"), F.col("borough").isNull().alias("is_null"), "borough"))
    return counts.groupBy("zipcode").agg(pick.alias("p")).select("zipcode", F.col("p.borough").alias("borough"))


def transit_detail(ridership: DataFrame, year: int = 2024) -> DataFrame:
    hour = F.col("hour")
    rows = _non_empty_zip(ridership.where(F.col("year") == year))
    return (rows.groupBy("zipcode", "borough").agg(
        F.count_distinct("station_id").alias("station_count"),
        F.sum("ridership").alias("total_ridership"),
        F.avg("ridership").alias("avg_hourly_ridership"),
        _sum_if(hour.between(7, 9)).alias("morning_rush_ridership"),
        _sum_if(hour.between(17, 19)).alias("evening_rush_ridership"),
        _sum_if((hour >= 22) | (hour <= 5)).alias("late_night_ridership"))
        .withColumn("late_night_pct",
                    round_ratio(F.col("late_night_ridership"), F.col("total_ridership"), 2, scale=100)))


def hotel_detail_by_zip(reviews: DataFrame) -> DataFrame:
    rows = _non_empty_zip(reviews).where(F.col("overall").isNotNull())
    return rows.groupBy("zipcode").agg(
        F.count_distinct("offering_id").alias("hotel_count"),
        F.count(F.lit(1)).alias("review_count"),
        _mean("overall", 2).alias("avg_overall_rating"),
        _mean("service", 2).alias("avg_service_rating"),
        _mean("cleanliness", 2).alias("avg_cleanliness_rating"),
        _mean("location_rating", 2).alias("avg_location_rating"),
        _mean("sleep_quality", 2).alias("avg_sleep_quality"),
        _mean("value_rating", 2).alias("avg_value_rating"),
        _mean("rooms", 2).alias("avg_rooms_rating"),
    )


def restaurant_detail_by_zip_boro(inspections: DataFrame) -> DataFrame:
    positive = F.when(F.col("score") > 0, F.col("score"))
    return _non_empty_zip(inspections).groupBy("zipcode", "boro").agg(
        F.count_distinct("camis").alias("restaurant_count"),
        F.count(F.lit(1)).alias("total_inspections"),
        F.count_if(F.col("grade") == "A").alias("grade_a_count"),
        _pct_grade_a().alias("pct_grade_a"),
        round_ratio(F.sum(positive), F.count(positive), 1).alias("avg_score"),
        F.count_if(F.col("critical_flag") == "Critical").alias("critical_violation_count"),
        F.count_distinct("cuisine_description").alias("cuisine_diversity"),
    )


def crime_detail_by_zip_boro(arrests: DataFrame) -> DataFrame:
    felonies = F.count_if(F.col("law_cat_cd") == "Felony")
    return (_non_empty_zip(arrests).groupBy("zipcode", F.col("arrest_boro").alias("borough")).agg(
        F.count(F.lit(1)).alias("total_arrests"),
        felonies.alias("felony_count"),
        F.count_if(F.col("ofns_desc").contains("ASSAULT")).alias("assault_count"),
        F.count_if(F.col("ofns_desc").contains("ROBBERY")).alias("robbery_count"))
        .select("zipcode", "borough", "total_arrests", "felony_count",
                round_ratio(F.col("felony_count"), F.col("total_arrests"), 1, scale=100).alias("felony_pct"),
                "assault_count", "robbery_count"))


def transit_patterns_by_zip_boro(ridership: DataFrame) -> DataFrame:
    day = F.col("day_of_week")
    weekend = day.isin(*WEEKEND)
    weekday = day.isNotNull() & ~weekend
    return (ridership.where(F.col("zipcode").isNotNull()).groupBy("zipcode", "borough")
            .agg(_sum_if(weekend).alias("weekend_ridership"), _sum_if(weekday).alias("weekday_ridership"))
            .withColumn("leisure_intensity_score",
                        _weekend_ratio(F.col("weekend_ridership"), F.col("weekday_ridership"))))


def cuisine_rank_by_zip(inspections: DataFrame) -> DataFrame:
    """Cuisines ranked by row count within each ZIP; ties share a rank and leave gaps."""
    counts = (inspections.where(F.col("zipcode").isNotNull())
              .groupBy("zipcode", "cuisine_description").agg(F.count(F.lit(1)).alias("restaurant_count")))
    order = Window.partitionBy("zipcode").orderBy(F.desc("restaurant_count"))
    return counts.withColumn("rank_in_zip", F.rank().over(order))


def dominant_cuisine_ranked(inspections: DataFrame) -> DataFrame:
    return (cuisine_rank_by_zip(inspections).where(F.col("rank_in_zip") == 1)
            .select("zipcode", F.col("cuisine_description").alias("dominant_cuisine"), "restaurant_count"))


# --- approximate distinct counts ---------------------------------------------

# Relative standard deviation of the HyperLogLog++ sketches.  At 1% almost every
# estimate lands within 5% of the exact count; small counts are counted exactly
# by the sketch's sparse mode.
APPROX_RSD = 0.01


def approx_zip_distinct_counts(ridership: DataFrame, reviews: DataFrame, inspections: DataFrame,
                               rsd: float = APPROX_RSD) -> DataFrame:
    """Per-ZIP sketch estimates of stations, hotels, restaurants and cuisines.

    Each estimate is a fixed-size HyperLogLog++ buffer merged map-side, so,
    unlike an exact distinct count, no per-ZIP set of ids is shuffled or held
    in memory.  The three per-ZIP results (one row per ZIP each) are joined
    with full outer joins; a column is NULL where its source has no row.
    """
    stations = with_zip_int(ridership).groupBy("zip_int").agg(
        F.approx_count_distinct("station_id", rsd).alias("approx_station_count"))
    hotels = with_zip_int(reviews).groupBy("zip_int").agg(
        F.approx_count_distinct("offering_id", rsd).alias("approx_hotel_count"))
    dining = with_zip_int(inspections).groupBy("zip_int").agg(
        F.approx_count_distinct("camis", rsd).alias("approx_restaurant_count"),
        F.approx_count_distinct("cuisine_description", rsd).alias("approx_cuisine_diversity"))
    return (
        stations.join(hotels, "zip_int", "full").join(dining, "zip_int", "full")
        .select("zip_int", "approx_station_count", "approx_hotel_count", "approx_restaurant_count",
                "approx_cuisine_diversity")
    )
