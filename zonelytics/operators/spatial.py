"""Spatial joins of points to ZIP zones.

Two joins place records in ZIP zones:

* ``nearest_zone`` -- nearest centroid by squared distance in raw degrees
  (latitude and longitude differences squared and added), no distance limit,
  ties to the lowest ZIP.  Used for transit stations.
* ``containing_zone`` -- the first zone polygon, in file order, that strictly
  contains a point (inside the outer ring, outside every hole, on no edge or
  vertex).  Used for arrests.

Both joins look a record up by the grid cell that it lies in.  The zones are
gathered into one row per cell first, with all that a record there can need, so
each record meets at most one row per cell size and finds its zone by looking
through that row's short list.  Records are neither shuffled nor regrouped while
the lookup is small enough for Spark to broadcast it; a larger lookup is joined
through a shuffle on the cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelytics.functions.parsing import is_finite

# Cell sizes in degrees.  A zone is listed in cells of the first size of which at most
# COVER x COVER, or one more each way, cover it; the last size holds everything in four cells.
ZONE_CELLS = (1 / 64, 1.0, 1e300)
COVER = 16
# For centroids: the first size settles every point within 1/16 degree of a centroid, the last all others.
CENTROID_CELLS = (1 / 16, 1e300)
# Each of them is cut into so many parts each way, and a part lists only what can be nearest to a point in it.
CENTROID_PARTS = (8, 1)


def _cell(value: Column, size: float) -> Column:
    return F.floor(value / F.lit(size)).cast("bigint")


def _with_list(rows: DataFrame, lists: DataFrame, level: int, size: float, wanted: Column) -> DataFrame:
    """Add ``found``, the list of the cell of this size that each wanted row lies in; null if there is none."""
    at = lists.where(F.col("level") == level).select(F.col("y").alias("at_y"), F.col("x").alias("at_x"), F.col("found"))
    keyed = rows.withColumns({"at_y": F.when(wanted, _cell(F.col("p_lat"), size)), "at_x": F.when(wanted, _cell(F.col("p_lon"), size))})
    return keyed.join(at, ["at_y", "at_x"], "left").drop("at_y", "at_x")


def _centroid_lists(centroids: DataFrame) -> DataFrame:
    """For each part of a cell, the centroids of the 3 x 3 block of cells around it that can be nearest to a point there."""
    block = F.array(*[F.struct(F.lit(y).alias("dy"), F.lit(x).alias("dx")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    sizes = F.array(*[F.struct(F.lit(i).alias("level"), F.lit(size).alias("size"), F.lit(parts).alias("parts"))
                      for i, (size, parts) in enumerate(zip(CENTROID_CELLS, CENTROID_PARTS, strict=True))])
    known = centroids.where(is_finite(F.col("lat")) & is_finite(F.col("lon")))
    cells = known.select("*", F.inline(sizes)).select("*", F.inline(block))
    cells = cells.groupBy(
        "level", "size", "parts", (F.floor(F.col("lat") / F.col("size")) + F.col("dy")).alias("y"), (F.floor(F.col("lon") / F.col("size")) + F.col("dx")).alias("x")
    ).agg(F.collect_list(F.struct("zipcode", "lat", "lon")).alias("found"))
    part = lambda at: F.explode(F.sequence(F.col(at) * F.col("parts"), (F.col(at) + 1) * F.col("parts") - 1))
    cells = cells.withColumn("y", part("y")).withColumn("x", part("x")).withColumn("width", F.col("size") / F.col("parts"))

    def distance(centroid: Column, farthest: bool) -> Column:
        """Squared distance from a centroid to the nearest or the farthest point of the part."""
        total = F.lit(0.0)
        for value, at in ((centroid["lat"], "y"), (centroid["lon"], "x")):
            below, above = F.col(at) * F.col("width") - value, value - (F.col(at) + 1) * F.col("width")
            away = F.greatest(F.abs(below), F.abs(above)) if farthest else F.greatest(below, above, F.lit(0.0))
            total = total + away * away
        return total

    # Through an array of one value, the reach is worked out once per part. The margin is far above any rounding.
    reach = F.array(F.array_min(F.transform("found", lambda c: distance(c, True))) * F.lit(1 + 1e-9))
    near = F.transform(reach, lambda r: F.filter("found", lambda c: distance(c, False) <= r))[0]
    return cells.select("level", "y", "x", near.alias("found"))


def attach_nearest_zone(rows: DataFrame, centroids: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """The rows with ``zone``: ``dist_sq``, ``zipcode``, ``lat`` and ``lon`` of the nearest ZIP centroid.

    The best centroid of the block around a row's cell is final if it lies
    within one cell width, because every centroid outside is farther than that.
    The block of the last size holds every centroid.  A row with a coordinate
    that is no finite number gets the ZIP ``00000`` without centroid and
    distance; a null coordinate gives a null ``zone``.
    """
    lists = _centroid_lists(centroids)
    p_lat, p_lon = F.col("p_lat"), F.col("p_lon")
    finite = is_finite(p_lat) & is_finite(p_lon)
    out = rows.withColumns({"p_lat": F.col(lat), "p_lon": F.col(lon), "zone": F.lit(None).cast("struct<dist_sq:double,zipcode:string,lat:double,lon:double>")})
    bound = 0.0
    for level, size in enumerate(CENTROID_CELLS):
        in_range = (F.abs(p_lat) < F.lit(1e12 * size)) & (F.abs(p_lon) < F.lit(1e12 * size))
        is_open = finite & in_range & (F.col("zone").isNull() | (F.col("zone.dist_sq") > F.lit(bound)))
        best = F.array_min(F.transform("found", lambda c: F.struct(
            ((p_lat - c["lat"]) * (p_lat - c["lat"]) + (p_lon - c["lon"]) * (p_lon - c["lon"])).alias("dist_sq"),
            c["zipcode"].alias("zipcode"), c["lat"].alias("lat"), c["lon"].alias("lon"))))
        out = _with_list(out, lists, level, size / CENTROID_PARTS[level], is_open).withColumn("zone", F.coalesce(best, "zone")).drop("found")
        bound = size * size
    nowhere = F.struct(F.lit(None).cast("double").alias("dist_sq"), F.lit("00000").alias("zipcode"),
                       F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"))
    return out.withColumn("zone", F.when(finite, F.col("zone")).when(p_lat.isNotNull() & p_lon.isNotNull(), nowhere)).drop("p_lat", "p_lon")


def nearest_zone(points: DataFrame, centroids: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Nearest ZIP centroid of each distinct point: ``zipcode``, ``centroid_lat``, ``centroid_lon`` and ``dist_sq``."""
    return attach_nearest_zone(points.select(lat, lon).distinct(), centroids, lat, lon).select(
        lat, lon, F.col("zone.zipcode").alias("zipcode"), F.col("zone.lat").alias("centroid_lat"),
        F.col("zone.lon").alias("centroid_lon"), F.col("zone.dist_sq").alias("dist_sq"))


# --- polygons -------------------------------------------------------------

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_PT = rf"{_NUM}\s+{_NUM}"


def _well_formed(geom: Column) -> Column:
    """Whether the text is a whole ``POLYGON`` or ``MULTIPOLYGON``, however many points it has.

    One pattern for the whole text would need stack space for every point.
    Instead points, then rings, then polygons are each cut down to one mark.
    """
    def one_mark(text: Column, item: str, mark: str) -> Column:
        return F.regexp_replace(F.regexp_replace(text, item, mark), f"{mark},(?={mark})", "")

    rings = one_mark(F.regexp_replace(F.regexp_replace(geom, _PT, "@"), r"\s+", ""), "@", "@")
    polygons = one_mark(rings, r"\(@\)", "#")
    return (geom.rlike(r"^\s*(?i:MULTI)?(?i:POLYGON)\s*\(") & ~geom.rlike("[@#]")
            & (polygons.rlike(r"^(?i:POLYGON)\(#\)$") | one_mark(polygons, r"\(#\)", "@").rlike(r"^(?i:MULTIPOLYGON)\(@\)$")))


def boundary_polygons(boundaries: DataFrame, zip_col: str = "modzcta", wkt_col: str = "the_geom",
                      order_col: str = "line_no") -> DataFrame:
    """Parse WKT zone boundaries into one row per polygon part.

    Keeps rows whose geometry is a well-formed ``POLYGON`` or ``MULTIPOLYGON``
    (longitude first); empty or truncated geometries are left out.  Columns:
    ``line_no``, ``zipcode``, ``part`` (0-based polygon index), ``polygon_count``,
    ``rings`` (``array<array<struct<x,y>>>``, outer ring first) and the part's
    bounding box.
    """
    geom = F.col(wkt_col)
    polys = F.regexp_extract_all(geom, F.lit(rf"\(\s*\([^()]*\)(?:\s*,\s*\([^()]*\))*\s*\)"), 0)
    parsed = (
        boundaries.where(_well_formed(geom))
        .select(F.col(order_col).alias("line_no"), F.col(zip_col).alias("zipcode"), polys.alias("polys"))
        .select("line_no", "zipcode", F.size("polys").alias("polygon_count"),
                F.posexplode("polys").alias("part", "poly_text"))
    )
    rings = F.transform(
        F.regexp_extract_all(F.col("poly_text"), F.lit(r"\(([^()]*)\)"), 1),
        lambda ring: F.transform(
            F.split(F.trim(ring), r"\s*,\s*"),
            lambda pt: F.struct(
                F.split(F.trim(pt), r"\s+").getItem(0).cast("double").alias("x"),
                F.split(F.trim(pt), r"\s+").getItem(1).cast("double").alias("y"),
            ),
        ),
    )
    out = parsed.select("line_no", "zipcode", "polygon_count", "part", rings.alias("rings"))
    points = F.flatten(F.col("rings"))
    return out.select(
        "*",
        F.array_min(F.transform(points, lambda p: p["x"])).alias("min_x"),
        F.array_min(F.transform(points, lambda p: p["y"])).alias("min_y"),
        F.array_max(F.transform(points, lambda p: p["x"])).alias("max_x"),
        F.array_max(F.transform(points, lambda p: p["y"])).alias("max_y"),
    )


def boundary_summary(boundaries: DataFrame, zip_col: str = "modzcta", wkt_col: str = "the_geom",
                     order_col: str = "line_no") -> DataFrame:
    """One row per parsed boundary: shape counts and bounding box, in file order."""
    parts = boundary_polygons(boundaries, zip_col, wkt_col, order_col)
    return (
        parts.groupBy("line_no", "zipcode")
        .agg(
            F.first("polygon_count").cast("int").alias("polygon_count"),
            F.sum(F.size("rings")).cast("int").alias("ring_count"),
            F.sum(F.size(F.flatten("rings"))).cast("int").alias("point_count"),
            F.min("min_x").alias("min_lon"), F.min("min_y").alias("min_lat"),
            F.max("max_x").alias("max_lon"), F.max("max_y").alias("max_lat"),
        )
        .orderBy("line_no")
    )


def _edges(rings: Column) -> Column:
    """All edges of all rings as ``struct<x1,y1,x2,y2>``; each ring is closed implicitly."""
    return F.flatten(F.transform(rings, lambda ring: F.transform(
        ring,
        lambda p, i: F.struct(
            p["x"].alias("x1"), p["y"].alias("y1"),
            F.element_at(ring, F.pmod(i + 1, F.size(ring)) + 1)["x"].alias("x2"),
            F.element_at(ring, F.pmod(i + 1, F.size(ring)) + 1)["y"].alias("y2"),
        ),
    )))


def _strictly_inside(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd ray test over all edges, false for a point on any edge or vertex."""
    def on_edge(e):
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        return ((cross == 0)
                & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
                & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))

    def crosses(e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return straddles & (px < x_at)

    odd = (F.size(F.filter(edges, crosses)) % 2) == 1
    return odd & ~F.exists(edges, on_edge)


def _zone_lists(parts: DataFrame) -> DataFrame:
    """For each cell, the polygon parts whose box reaches it, with the edges that a ray from there can meet."""
    extent = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    level = F.lit(len(ZONE_CELLS) - 1)
    for i in reversed(range(len(ZONE_CELLS) - 1)):
        level = F.when(extent <= COVER * ZONE_CELLS[i], i).otherwise(level)
    size = F.element_at(F.array(*map(F.lit, ZONE_CELLS)), F.col("level") + 1)
    reach = lambda low, high: F.sequence(F.floor(F.col(low) / F.col("size")), F.floor(F.col(high) / F.col("size")))
    cells = parts.withColumn("edges", _edges(F.col("rings"))).withColumn("level", level).withColumn("size", size)
    cells = cells.select("*", F.explode(reach("min_y", "max_y")).alias("y")).select("*", F.explode(reach("min_x", "max_x")).alias("x"))
    low, high, left = F.col("y") * F.col("size"), (F.col("y") + 1) * F.col("size"), F.col("x") * F.col("size")
    near = F.filter("edges", lambda e: (F.greatest(e["y1"], e["y2"]) >= low) & (F.least(e["y1"], e["y2"]) <= high) & (F.greatest(e["x1"], e["x2"]) >= left))
    return cells.groupBy("level", "y", "x").agg(F.collect_list(F.struct(
        "line_no", "zipcode", "min_x", "min_y", "max_x", "max_y", near.alias("edges"))).alias("found"))


def attach_containing_zone(rows: DataFrame, boundaries: DataFrame, lat: str = "latitude", lon: str = "longitude",
                           zip_col: str = "modzcta", wkt_col: str = "the_geom", order_col: str = "line_no") -> DataFrame:
    """The rows with ``zone``: ``line_no`` and ``zipcode`` of the first zone, in file order, that strictly contains them.

    ``zone`` is null where no zone does, or where a coordinate is null or no finite number.
    """
    lists = _zone_lists(boundary_polygons(boundaries, zip_col, wkt_col, order_col))
    p_lat, p_lon = F.col("p_lat"), F.col("p_lon")
    usable = is_finite(p_lat) & is_finite(p_lon) & (F.abs(p_lat) < 1e9) & (F.abs(p_lon) < 1e9)
    out = rows.withColumns({"p_lat": F.col(lat), "p_lon": F.col(lon)})
    hits = []
    for level, size in enumerate(ZONE_CELLS):
        inside = F.filter("found", lambda z: (p_lon >= z["min_x"]) & (p_lon <= z["max_x"]) & (p_lat >= z["min_y"]) & (p_lat <= z["max_y"])
                          & _strictly_inside(p_lon, p_lat, z["edges"]))
        first = F.array_min(F.transform(inside, lambda z: F.struct(z["line_no"].alias("line_no"), z["zipcode"].alias("zipcode"))))
        out = _with_list(out, lists, level, size, usable).withColumn(f"hit_{level}", first).drop("found")
        hits.append(f"hit_{level}")
    return out.withColumn("zone", F.least(*hits)).drop("p_lat", "p_lon", *hits)


def containing_zone(points: DataFrame, boundaries: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """First zone strictly containing each distinct point: ``zipcode`` and ``boundary_line_no``, null if there is none."""
    return attach_containing_zone(points.select(lat, lon).distinct(), boundaries, lat, lon).select(
        lat, lon, F.col("zone.zipcode").alias("zipcode"), F.col("zone.line_no").alias("boundary_line_no"))
