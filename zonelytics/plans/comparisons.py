"""Views that put the satisfaction index to use and to the test.

The dashboards give one index per ZIP.  These jobs follow it over time, carry
it over to single hotels, show how far its ranking depends on the chosen
weights, and list the ZIPs that the dashboards leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.functions.parsing import round_ratio, zip_int
from zonelytics.operators import metrics as M
from zonelytics.operators.scoring import DEFAULT_WEIGHTS, satisfaction_index
from zonelytics.plans.dashboards import exact_components


def month_trends(ridership: DataFrame, reviews: DataFrame, inspections: DataFrame, arrests: DataFrame) -> DataFrame:
    """Arrests, inspections and rides of each ZIP and month, with the index as it stood at the month's end.

    Each source is summed by ZIP and month before they meet, so the running
    totals go over a few hundred rows for each ZIP.  Reviews have no month that
    counts here: the index takes all of them.
    """
    sums = ("arrests", "inspections", "grade_a", "graded", "rides")

    def monthly(rows: DataFrame, date: str, **found) -> DataFrame:
        columns = [found.get(name, F.lit(0)).cast("bigint").alias(name) for name in sums]
        return M.with_zip_int(rows).groupBy("zip_int", F.trunc(F.col(date).cast("date"), "month").alias("month")).agg(*columns)

    one, grade = F.count(F.lit(1)), F.col("grade")
    months = monthly(arrests, "arrest_date", arrests=one).union(
        monthly(inspections, "inspection_date", inspections=one, grade_a=F.count_if(grade == "A"), graded=F.count_if(grade.isin("A", "B", "C")))
    ).union(monthly(ridership, "transit_timestamp", rides=F.sum("ridership")))
    months = months.groupBy("zip_int", "month").agg(*[F.sum(name).alias(name) for name in sums])
    so_far = Window.partitionBy("zip_int").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    months = months.withColumns({f"{name}_so_far": F.sum(name).over(so_far) for name in sums})
    months = months.join(M.hotel_stats_by_zip(reviews).select("zip_int", "avg_overall_rating"), "zip_int", "left")
    return months.select(
        "zip_int", "month", F.col("arrests").alias("total_arrests"), F.col("inspections").alias("total_inspections"),
        round_ratio("grade_a", "graded", 1, scale=100).alias("pct_grade_a"), F.col("rides").alias("total_ridership"),
        satisfaction_index(F.col("avg_overall_rating"), round_ratio("grade_a_so_far", "graded_so_far", 1, scale=100),
                           F.col("arrests_so_far"), F.col("rides_so_far")).alias("index_to_date"))


def hotel_rank(ridership: DataFrame, reviews: DataFrame, inspections: DataFrame, arrests: DataFrame) -> DataFrame:
    """Hotels ranked by the index, with the hotel's own rating in place of its ZIP's; ties share a rank.

    The index has two decimals, so hotels are counted by its few values, and
    the rank follows from those counts without sorting all hotels in one task.
    """
    rated = reviews.where(F.col("offering_id").isNotNull() & F.col("overall").isNotNull())
    stars = F.col("overall").cast("decimal(20,6)")
    hotels = rated.groupBy("offering_id").agg(
        F.max("name").alias("name"), F.max(zip_int("zipcode")).alias("zip_int"), F.count(F.lit(1)).alias("review_count"),
        round_ratio(F.sum(stars), F.count(stars), 2).alias("avg_overall_rating"))
    for table in (M.restaurant_stats_by_zip(inspections).select("zip_int", "pct_grade_a"), M.crime_stats_by_zip(arrests),
                  M.transit_stats_by_zip(ridership).select("zip_int", "total_ridership")):
        hotels = hotels.join(table, "zip_int", "left")
    index = satisfaction_index(F.col("avg_overall_rating"), F.col("pct_grade_a"), F.col("total_arrests"), F.col("total_ridership"))
    hotels = hotels.withColumn("hotel_index", F.when(F.col("zip_int").isNotNull(), index))
    values = hotels.where("hotel_index IS NOT NULL").groupBy("hotel_index").agg(F.count(F.lit(1)).alias("n"))
    better = F.sum("n").over(Window.orderBy(F.desc("hotel_index")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = values.select("hotel_index", (F.coalesce(better, F.lit(0)) + 1).cast("int").alias("hotel_rank"))
    return hotels.join(ranks, "hotel_index", "left").select(
        "offering_id", "name", "zip_int", "review_count", "avg_overall_rating", "hotel_index", "hotel_rank")


def rank_robustness(ridership: DataFrame, reviews: DataFrame, inspections: DataFrame, arrests: DataFrame) -> DataFrame:
    """Each ZIP's best and worst rank over all weightings of the four scores in steps of a tenth.

    The ZIPs are a bounded list and there are 286 weightings, so each ZIP is
    simply scored under every one of them.
    """
    scores = exact_components(ridership, reviews, inspections, arrests)
    names = ("lodging", "dining", "safety", "mobility")
    grid = scores
    for name in names[:-1]:
        grid = grid.withColumn(f"w_{name}", F.explode(F.sequence(F.lit(0), F.lit(10))))
    grid = grid.withColumn("w_mobility", 10 - F.col("w_lodging") - F.col("w_dining") - F.col("w_safety")).where("w_mobility >= 0")
    tenths = sum((F.col(f"{name}_score") * F.col(f"w_{name}").cast("decimal(2,0)") for name in names), F.lit(0).cast("decimal(1,0)"))
    weights = [f"w_{name}" for name in names]
    rank = F.rank().over(Window.partitionBy(*weights).orderBy(F.desc("index")))
    ranked = grid.withColumn("index", F.round(tenths, 1)).withColumn("rank", rank)
    current = F.lit(True)
    for name in names:
        current = current & (F.col(f"w_{name}") == int(float(getattr(DEFAULT_WEIGHTS, name)) * 10 + 0.5))
    return ranked.groupBy("zip_int").agg(
        F.max(F.when(current, F.col("rank"))).alias("current_rank"), F.min("rank").alias("best_rank"), F.max("rank").alias("worst_rank"),
        F.count_if(F.col("rank") <= 10).cast("int").alias("top10_count"))


def zip_coverage(ridership: DataFrame, reviews: DataFrame, inspections: DataFrame, arrests: DataFrame) -> DataFrame:
    """Rows of each source by ZIP as written, and whether the dashboards show that ZIP.

    Both dashboards list the ZIPs of ridership: the master one by number, the
    analysis one by texts of five characters.  Everything follows from the counts.
    """
    sources = {"mta_ridership": ridership, "nypd_arrests": arrests, "restaurant_inspections": inspections, "hotel_reviews": reviews}
    counts = None
    for name, table in sources.items():
        rows = table.groupBy("zipcode").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("source"), "zipcode", "row_count")
        counts = rows if counts is None else counts.union(rows)
    counts = counts.withColumn("zip_int", zip_int("zipcode"))
    rides = F.col("source") == "mta_ridership"
    listed = lambda column, also: F.col(column).isNotNull() & F.max(rides & also).over(Window.partitionBy(column))
    return counts.select(
        "source", "zipcode", "zip_int", "row_count", listed("zip_int", F.lit(True)).alias("in_master"),
        listed("zipcode", F.coalesce(F.length("zipcode") == 5, F.lit(False))).alias("in_analysis"))
