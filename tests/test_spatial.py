import math
import random
import re

from pyspark.sql import functions as F

from zonelytics.operators import arrests as A
from zonelytics.operators import ridership as T
from zonelytics.operators.spatial import _centroid_lists, _zone_lists, boundary_polygons, boundary_summary, containing_zone, nearest_zone
from zonelytics.sources.feeds import read_boundaries, read_centroids, read_feed

_POLY = re.compile(r"\(\s*\([^()]*\)(?:\s*,\s*\([^()]*\))*\s*\)")
_RING = re.compile(r"\(([^()]*)\)")
_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_PT = rf"{_NUM}\s+{_NUM}"
_RING_RE = rf"\(\s*{_PT}(?:\s*,\s*{_PT})*\s*\)"
_POLY_RE = rf"\(\s*{_RING_RE}(?:\s*,\s*{_RING_RE})*\s*\)"
_VALID = re.compile(rf"^\s*(?:(?i:POLYGON)\s*{_POLY_RE}|(?i:MULTIPOLYGON)\s*\(\s*{_POLY_RE}(?:\s*,\s*{_POLY_RE})*\s*\))\s*$")


def _zones(spark, root):
    rows = read_boundaries(spark, root).select("line_no", "modzcta", "the_geom").orderBy("line_no").collect()
    zones = []
    for r in rows:
        if not _VALID.match(r.the_geom):
            continue
        polys = []
        for poly in _POLY.findall(r.the_geom):
            rings = [[tuple(float(v) for v in pt.split()) for pt in ring.split(",")] for ring in _RING.findall(poly)]
            polys.append(rings)
        zones.append((r.line_no, r.modzcta, polys))
    return zones


def _on_segment(px, py, a, b):
    (x1, y1), (x2, y2) = a, b
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def _in_ring(px, py, ring):
    inside = False
    for i in range(len(ring)):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % len(ring)]
        if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def _strictly_in_polygon(px, py, rings):
    for ring in rings:
        for i in range(len(ring)):
            if _on_segment(px, py, ring[i], ring[(i + 1) % len(ring)]):
                return False
    return _in_ring(px, py, rings[0]) and not any(_in_ring(px, py, hole) for hole in rings[1:])


def _first_zone(zones, lat, lon):
    for line_no, zip_code, polys in zones:
        if any(_strictly_in_polygon(lon, lat, rings) for rings in polys):
            return zip_code, line_no
    return None, None


def _nearest(centroids, lat, lon):
    if not (math.isfinite(lat) and math.isfinite(lon)):
        return "00000", None
    return min(((lat - c.lat) ** 2 + (lon - c.lon) ** 2, c.zipcode) for c in centroids)[::-1]


def _point_frame(spark, pts):
    return spark.createDataFrame(pts, "latitude double, longitude double")


def test_nearest_zone_matches_brute_force(spark, small, odd):
    centroids = read_centroids(spark, small).collect()
    pts = set()
    for root in (small, odd):
        parsed = T.parse_ridership(read_feed(spark, root, "ridership_feed")).where(F.col("reason").isNull())
        pts |= {(r.latitude, r.longitude) for r in parsed.select("latitude", "longitude").distinct().collect()}
    # Made-up extreme points: far away, non-finite, and exactly between two centroids.
    a, b = centroids[0], centroids[1]
    pts |= {(0.0, 0.0), (1e6, -1e6), (float("nan"), -73.9), (40.7, float("inf")),
            ((a.lat + b.lat) / 2, (a.lon + b.lon) / 2), (a.lat, a.lon)}
    got = {(r.latitude, r.longitude): (r.zipcode, r.dist_sq)
           for r in nearest_zone(_point_frame(spark, sorted(pts, key=str)), read_centroids(spark, small)).collect()}
    assert len(got) == len(pts)
    for (lat, lon), (zip_code, dist) in got.items():
        want_zip, want_dist = _nearest(centroids, lat, lon)
        assert zip_code == want_zip, (lat, lon)
        if want_dist is None:
            assert dist is None
        else:
            assert math.isclose(dist, want_dist, rel_tol=1e-12, abs_tol=1e-15)


def test_containing_zone_matches_brute_force(spark, small, odd):
    zones = _zones(spark, small)
    pts = set()
    for root in (small, odd):
        parsed = A.parse_arrests(read_feed(spark, root, "arrest_feed")).where(F.col("stage_reason").isNull())
        pts |= {(r.latitude, r.longitude) for r in parsed.select("latitude", "longitude").distinct().collect()}
    # Vertices, edge midpoints and random points around a sample of zones: the hard cases.
    rng = random.Random(7)
    for _, _, polys in zones[:40]:
        for rings in polys:
            for ring in rings:
                for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
                    pts.add((y1, x1))
                    pts.add(((y1 + y2) / 2, (x1 + x2) / 2))
            xs = [x for x, _ in rings[0]]
            ys = [y for _, y in rings[0]]
            for _ in range(20):
                pts.add((rng.uniform(min(ys), max(ys)), rng.uniform(min(xs), max(xs))))
    pts.add((0.0, 0.0))
    got = containing_zone(_point_frame(spark, sorted(pts)), read_boundaries(spark, small)).collect()
    assert len(got) == len(pts)
    for r in got:
        assert (r.zipcode, r.boundary_line_no) == _first_zone(zones, r.latitude, r.longitude), (r.latitude, r.longitude)


def test_boundary_polygons_skip_bad_geometry(spark, small):
    parts = boundary_polygons(read_boundaries(spark, small))
    parsed_lines = {r.line_no for r in parts.select("line_no").distinct().collect()}
    assert parsed_lines == {line_no for line_no, _, _ in _zones(spark, small)}


def test_boundary_of_many_points(spark):
    """A ring of 50,000 points with a hole and a second island parses whole; damaged text is left out."""
    ring = ", ".join(f"{math.cos(i * math.tau / 50_000) / 50:.9f} {math.sin(i * math.tau / 50_000) / 50:.9f}" for i in range(50_000))
    whole = f"MULTIPOLYGON ((({ring}), (-0.001 -0.001, 0.001 -0.001, 0.001 0.001, -0.001 0.001)), ((1 1, 1.01 1, 1.01 1.01)))"
    damaged = [whole[:-1], whole[:400_000], whole.replace(", ", " ", 1), "POLYGON EMPTY", "POLYGON ((@, @, @))",
               "POLYGON ((1 1, 2 2), 3 3)", "POLYGON (((1 1, 2 2, 3 1)))", "MULTIPOLYGON ((1 1, 2 2, 3 1))", "POLYGON ((1 1 1, 2 2, 3 1))", None]
    zones = spark.createDataFrame(list(enumerate(["00001"] * (len(damaged) + 1))), "line_no long, modzcta string").join(
        spark.createDataFrame(list(enumerate([whole, *damaged])), "line_no long, the_geom string"), "line_no")
    assert [(r.line_no, r.polygon_count, r.ring_count, r.point_count) for r in boundary_summary(zones).collect()] == [(0, 2, 3, 50_007)]
    points = spark.createDataFrame([(0.0, 0.0), (0.01, 0.01), (0.0, 0.0199), (0.0, 0.0201)], "latitude double, longitude double")
    found = {(r.latitude, r.longitude): r.zipcode for r in containing_zone(points, zones).collect()}
    assert found == {(0.0, 0.0): None, (0.01, 0.01): "00001", (0.0, 0.0199): "00001", (0.0, 0.0201): None}


def test_stray_vertex_needs_few_cells(spark):
    """A zone whose ring strays to the origin is listed in a few hundred cells and still found."""
    zones = spark.createDataFrame([(1, "00001", "POLYGON ((-74 40, -73.9 40, 0 0, -73.9 40.1, -74 40.1))"),
                                   (2, "00002", "POLYGON ((-73.99 40.01, -73.98 40.01, -73.98 40.02, -73.99 40.02))"),
                                   (3, "00003", "POLYGON ((-1e8 50, 1e8 50, 1e8 60, -1e8 60))")], "line_no long, modzcta string, the_geom string")
    assert _zone_lists(boundary_polygons(zones)).count() < 400
    points = _point_frame(spark, [(40.05, -73.95), (40.015, -73.985), (20.02, -36.95), (40.5, -73.95), (55.0, 3.0)])
    found = {r.latitude: r.zipcode for r in containing_zone(points, zones).collect()}
    assert found == {40.05: "00001", 40.015: "00001", 20.02: "00001", 40.5: None, 55.0: "00003"}


def test_records_are_not_shuffled_by_place(spark, small):
    """Only the keys of duplicate records deal ridership out anew, and nothing does so with arrests."""
    ridership = T.clean_ridership(spark.read.parquet(f"{small}/ridership_feed.parquet"), read_centroids(spark, small))
    arrests = A.clean_arrests(spark.read.parquet(f"{small}/arrest_feed.parquet"), read_boundaries(spark, small))
    plans = [t._jdf.queryExecution().executedPlan().toString() for t in (ridership, arrests)]
    assert all("SortMergeJoin" not in p for p in plans)
    exchanges = [[line for line in p.splitlines() if "Exchange hashpartitioning" in line and "level#" not in line] for p in plans]
    assert len(exchanges[0]) == 1 and "transit_timestamp" in exchanges[0][0] and "latitude" not in exchanges[0][0]
    assert exchanges[1] == [] and plans[1].count("arrest_feed") == 1


def test_dense_centroids_make_short_lists(spark):
    """Of thousands of made-up centroids close together, a record is compared with few, the nearest among them."""
    step = 1 / 256
    zones = [(f"{i:05}", 40 + step * (i // 40), -74 + step * (i % 40)) for i in range(1600)]
    centroids = spark.createDataFrame(zones, "zipcode string, lat double, lon double")
    assert _centroid_lists(centroids).where("level = 0").selectExpr("max(size(found))").first()[0] < 100
    points = [(40 + step * y, -74 + step * x) for y in (-3, 0.5, 7.3, 20, 39.5) for x in (-2, 0, 0.5, 11.7, 39)]
    found = {(r.latitude, r.longitude): r.zipcode for r in nearest_zone(_point_frame(spark, points), centroids).collect()}
    assert found == {p: min(((p[0] - lat) * (p[0] - lat) + (p[1] - lon) * (p[1] - lon), name) for name, lat, lon in zones)[1] for p in points}
