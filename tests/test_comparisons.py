"""Station surroundings, revisions and the uses of the index, against plain Python over the same rows."""

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

from pyspark.sql import functions as F

from zonelytics.operators import arrests as A
from zonelytics.operators import metrics as M
from zonelytics.operators import ridership as T
from zonelytics.operators import stations as ST
from zonelytics.plans import comparisons as C
from zonelytics.plans import dashboards as D
from zonelytics.sources.feeds import read_boundaries, read_feed


def four(tables):
    return [tables[f"clean_{name}"] for name in ("ridership", "reviews", "inspections", "arrests")]


def metres(a, b):
    (p, q), (r, s) = [[math.radians(v) for v in place] for place in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))


def test_arrests_near_stations(spark, small, clean):
    ridership = clean[0]["clean_ridership"]
    arrests = A.arrest_places(read_feed(spark, small, "arrest_feed"), read_boundaries(spark, small))
    places = arrests.collect()
    rides = defaultdict(int)
    for r in ridership.collect():
        if -90 <= r.latitude <= 90 and -180 <= r.longitude <= 180:
            rides[r.latitude, r.longitude, r.year] += r.ridership
    want = {}
    for (lat, lon, year), total in rides.items():
        near = [a for a in places if a.arrest_date.year == year and metres((lat, lon), (a.latitude, a.longitude)) <= 2000]
        want[lat, lon, year] = (total, len(near), sum(a.law_cat_cd == "Felony" for a in near), 1e6 * len(near) / total if total > 0 else None)
    found = ST.area_arrests(ridership, arrests, radius_m=2000).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want and any(w[1] for w in want.values())


def test_places_meet_across_the_date_line_and_the_pole(spark):
    stations = spark.createDataFrame([(0.0, 179.999, 2020, 5), (89.999, 10.0, 2020, 0), (95.0, 0.0, 2020, 1), (float("nan"), 0.0, 2020, 1)],
                                     "latitude double, longitude double, year int, ridership long")
    arrests = spark.createDataFrame([("2020-01-01", "Felony", 0.0, -179.999), ("2020-01-01", None, 89.999, -170.0), ("2021-01-01", None, 0.0, 179.999)],
                                    "arrest_date string, law_cat_cd string, latitude double, longitude double")
    found = {tuple(r)[3:] for r in ST.area_arrests(stations, arrests).collect()}
    assert found == {(5, 1, 1, 200000.0), (0, 1, 0, None)}


def test_revisions(spark, small):
    feed = read_feed(spark, small, "ridership_feed")
    keys = defaultdict(list)
    for r in T.parse_ridership(feed).where("reason IS NULL").collect():
        keys[r.transit_timestamp, r.station_raw or None, r.payment_raw or None, r.fare_raw or None].append(
            ((r.loaded_at, r.file_name, r.line_no), r.ridership))
    want = {}
    for key, found in keys.items():
        first, latest = min(found)[1], max(found)[1]
        if first != latest:
            want[key] = (len(found), first, latest, latest - first)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in T.ridership_revisions(feed).collect()} == want


def test_month_trends(clean):
    ridership, reviews, inspections, arrests = tables = four(clean[0])
    found = C.month_trends(*tables).persist()
    assert found.count() == found.select("zip_int", "month").distinct().count()
    totals = found.agg(F.sum("total_arrests"), F.sum("total_inspections"), F.sum("total_ridership")).first()
    counted = [M.with_zip_int(t) for t in (arrests, inspections, ridership)]
    assert tuple(totals) == (counted[0].count(), counted[1].count(), counted[2].agg(F.sum("ridership")).first()[0])
    for month, end in (("2023-05-01", "2023-06-01"), ("2024-03-01", "2024-04-01")):
        parts = D.satisfaction_components_by_zip(
            ridership.where(F.col("transit_timestamp") < end), reviews, inspections.where(F.col("inspection_date") < end), arrests.where(F.col("arrest_date") < end))
        want = {r.zip_int: r.tourist_satisfaction_index for r in parts.collect()}
        got = {r.zip_int: r.index_to_date for r in found.where(F.col("month") == month).collect() if r.zip_int in want}
        assert got == {z: want[z] for z in got}


def test_hotel_ranks(clean):
    ridership, reviews, inspections, arrests = four(clean[0])
    table = lambda rows, column: {r.zip_int: r[column] for r in rows.collect()}
    grades, crimes, rides = (table(M.restaurant_stats_by_zip(inspections), "pct_grade_a"), table(M.crime_stats_by_zip(arrests), "total_arrests"),
                             table(M.transit_stats_by_zip(ridership), "total_ridership"))
    number = lambda v, missing: Decimal(str(missing if v is None else v))
    found = C.hotel_rank(ridership, reviews, inspections, arrests).collect()
    for r in found:
        z = r.zip_int
        index = (number(r.avg_overall_rating, 3) * 2 * 3 + number(grades.get(z), 50) / 10 * 2 + (10 - min(number(crimes.get(z), 0) / 50, 10)) * 3
                 + min(number(rides.get(z), 0) / 500000, 10) * 2) / 10
        assert r.hotel_index == (None if z is None else float(index.quantize(Decimal("0.01"), ROUND_HALF_UP)))
        assert r.hotel_rank == (None if z is None else 1 + sum((o.hotel_index or -99) > r.hotel_index for o in found))
    stars = defaultdict(list)
    for r in reviews.where("offering_id IS NOT NULL AND overall IS NOT NULL").collect():
        stars[r.offering_id].append(r.overall)
    assert {r.offering_id: r.review_count for r in found} == {h: len(s) for h, s in stars.items()}


def test_ranks_under_all_weightings(clean):
    scores = {r.zip_int: [Decimal(v) for v in list(r)[1:]] for r in D.exact_components(*four(clean[0])).collect()}
    ranks = defaultdict(dict)
    for w in product(range(11), repeat=4):
        if sum(w) == 10:
            index = {z: (sum(a * b for a, b in zip(w, s)) / 10).quantize(Decimal("0.01"), ROUND_HALF_UP) for z, s in scores.items()}
            ordered = sorted(index.values(), reverse=True)
            for z, value in index.items():
                ranks[z][w] = 1 + ordered.index(value)
    want = {z: (r[3, 2, 3, 2], min(r.values()), max(r.values()), sum(v <= 10 for v in r.values())) for z, r in ranks.items()}
    assert {r[0]: tuple(r)[1:] for r in C.rank_robustness(*four(clean[0])).collect()} == want


def test_zip_coverage(clean):
    tables = four(clean[0])
    found = C.zip_coverage(*tables).collect()
    master = {r.zip_int for r in M.zip_spine_master(tables[0]).collect()}
    analysis = {r.zipcode for r in M.zip_spine_modal(tables[0]).collect()}
    names = ("mta_ridership", "hotel_reviews", "restaurant_inspections", "nypd_arrests")
    want = Counter((name, r.zipcode) for name, t in zip(names, tables) for r in t.select("zipcode").collect())
    assert {(r.source, r.zipcode): r.row_count for r in found} == want
    assert all(r.in_master is (r.zip_int in master) and r.in_analysis is (r.zipcode in analysis) for r in found)
