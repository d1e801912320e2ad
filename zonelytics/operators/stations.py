"""Station-level views: typical rides by weekday and hour, and arrests close by.

ZIP zones are too coarse to tell a quiet station from a busy one, or a safe
corner from an unsafe one, so these jobs keep stations and their exact
locations apart.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def hourly_profile(ridership: DataFrame) -> DataFrame:
    """Rides per ZIP, station, weekday and hour: days observed, total, mean, median and share of the ZIP's rides.

    A day without records of a station and hour is no observation.  The records
    are summed by day first, so that the median's state holds one number for
    each day, however many payment methods and fare classes there are.
    """
    group = ["zipcode", "station_id", "day_of_week", "hour"]
    days = ridership.groupBy(*group, F.to_date("transit_timestamp").alias("day")).agg(F.sum("ridership").alias("rides"))
    typical = days.groupBy(*group).agg(
        F.count(F.lit(1)).alias("observations"), F.sum("rides").alias("total_ridership"), F.median("rides").alias("median_ridership"))
    in_zip = F.sum("total_ridership").over(Window.partitionBy("zipcode"))
    return typical.select(
        *group, "observations", "total_ridership", (F.col("total_ridership") / F.col("observations")).alias("avg_ridership"),
        "median_ridership", F.when(in_zip != 0, F.col("total_ridership") / in_zip).alias("zip_share"))


HOURLY_PROFILE_SQL = """
WITH days AS (
  SELECT zipcode, station_id, day_of_week, hour, CAST(transit_timestamp AS DATE) AS day, sum(ridership) AS rides
  FROM clean_ridership GROUP BY ALL),
zips AS (SELECT zipcode, sum(ridership) AS rides FROM clean_ridership GROUP BY zipcode)
SELECT d.zipcode, station_id, day_of_week, hour, count(*), sum(d.rides), sum(d.rides) / count(*), median(d.rides),
       sum(d.rides) / nullif(any_value(z.rides), 0)
FROM days d JOIN zips z USING (zipcode) GROUP BY d.zipcode, station_id, day_of_week, hour
"""


def on_earth(lat: Column, lon: Column) -> Column:
    """Whether the two are a latitude and a longitude in degrees; NaN isn't."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in metres on a sphere, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def cube(lat: Column, lon: Column, size_m: float) -> Column:
    """The cube of this size that a place lies in, in a grid through the whole globe.

    Places up to ``size_m`` apart are in the same cube or in neighbours, also
    across the poles and the date line, where cells of degrees would fail.
    """
    flat = EARTH_RADIUS_M * F.cos(F.radians(lat))
    at = (flat * F.cos(F.radians(lon)), flat * F.sin(F.radians(lon)), EARTH_RADIUS_M * F.sin(F.radians(lat)))
    return F.struct(*[F.floor(v / size_m).alias(name) for name, v in zip("xyz", at)])


def with_neighbours(places: DataFrame, size_m: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Each place once for its own cube and each of the 26 around it, as ``cube``."""
    steps = F.array(*[F.lit(i).cast("bigint") for i in (-1, 0, 1)])
    around = F.flatten(F.flatten(F.transform(steps, lambda x: F.transform(steps, lambda y: F.transform(steps, lambda z: F.struct(
        (F.col("home.x") + x).alias("x"), (F.col("home.y") + y).alias("y"), (F.col("home.z") + z).alias("z")))))))
    return places.withColumn("home", cube(F.col(lat), F.col(lon), size_m)).withColumn("cube", F.explode(around)).drop("home")


def area_arrests(ridership: DataFrame, arrests: DataFrame, radius_m: float = 500) -> DataFrame:
    """Arrests within a radius of each station location, beside its rides, by year.

    ``arrests`` has ``arrest_date``, ``law_cat_cd``, ``latitude`` and
    ``longitude``.  They are counted by exact place and year before they meet
    any location, so a place with a large share of all arrests is one row.
    Only the locations, which are few, are listed in several cubes.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    yearly = ridership.where(on_earth(lat, lon)).groupBy("latitude", "longitude", "year").agg(F.sum("ridership").alias("total_ridership"))
    counted = arrests.where(on_earth(lat, lon)).groupBy(
        lat.alias("arrest_lat"), lon.alias("arrest_lon"), F.year("arrest_date").alias("year")).agg(
        F.count(F.lit(1)).alias("arrests"), F.count_if(F.col("law_cat_cd") == "Felony").alias("felonies"))
    size = radius_m * 1.001 + 0.001  # wider than the radius by more than any rounding of the cubes
    counted = counted.withColumn("cube", cube(F.col("arrest_lat"), F.col("arrest_lon"), size))
    near = with_neighbours(yearly.select("latitude", "longitude", "year"), size).join(counted, ["cube", "year"])
    near = near.where(distance_m(lat, lon, F.col("arrest_lat"), F.col("arrest_lon")) <= radius_m)
    near = near.groupBy("latitude", "longitude", "year").agg(F.sum("arrests").alias("arrests"), F.sum("felonies").alias("felonies"))
    count = lambda name: F.coalesce(name, F.lit(0))
    return yearly.join(near, ["latitude", "longitude", "year"], "left").select(
        "latitude", "longitude", "year", "total_ridership", count("arrests").alias("nearby_arrests"), count("felonies").alias("nearby_felonies"),
        F.when(F.col("total_ridership") > 0, 1e6 * count("arrests") / F.col("total_ridership")).alias("arrests_per_million_rides"))


#: Cube sizes in metres in which the nearest places are sought, the last one holding the whole globe.
REACH_M = (500.0, 4_000.0, 32_000.0, 2.0 * math.pi * EARTH_RADIUS_M)


def nearest_restaurants(ridership: DataFrame, restaurants: DataFrame, count: int = 5) -> DataFrame:
    """The nearest restaurants of each station location, however far, by distance and then ``camis``.

    ``restaurants`` has ``camis``, ``dba``, ``latitude`` and ``longitude``.  A
    location is settled by the first cube size within which it has enough of
    them; all others lie farther away.  The rest look farther.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    is_open = ridership.where(on_earth(lat, lon)).select("latitude", "longitude").distinct()
    there = restaurants.select("camis", "dba", F.col("latitude").alias("r_lat"), F.col("longitude").alias("r_lon"))
    order = Window.partitionBy("latitude", "longitude").orderBy("distance_m", "camis")
    found = None
    for size in REACH_M:
        listed = there.withColumn("cube", cube(F.col("r_lat"), F.col("r_lon"), size * 1.001))
        near = with_neighbours(is_open, size * 1.001).join(listed, "cube").withColumn("distance_m", distance_m(lat, lon, F.col("r_lat"), F.col("r_lon")))
        near = near.where(F.col("distance_m") <= size).withColumn("position", F.row_number().over(order)).where(F.col("position") <= count)
        near = near.select("latitude", "longitude", "position", "camis", "dba", "distance_m")
        if size != REACH_M[-1]:
            settled = near.where(F.col("position") == count).select("latitude", "longitude")
            near = near.join(settled, ["latitude", "longitude"], "left_semi")
            is_open = is_open.join(settled, ["latitude", "longitude"], "left_anti")
        found = near if found is None else found.union(near)
    return found
