import tempfile

from pyspark.sql import functions as F

from zonelytics.operators import arrests as A
from zonelytics.operators import metrics as M
from zonelytics.operators import inspections as I
from zonelytics.operators import reviews as R
from zonelytics.operators import ridership as T
from zonelytics.sinks.tables import current_version, merge_latest, read_snapshot
from zonelytics.sources.feeds import read_boundaries, read_centroids, read_feed

ORDER = ("loaded_at", "file_name", "line_no")


def test_merge_by_key_keeps_latest_delivery(spark, odd):
    feed = read_feed(spark, odd, "arrest_feed")
    bounds = read_boundaries(spark, odd)
    rows = A.clean_arrests(feed, bounds, with_arrival=True)
    merged = A.arrests_merge_by_key(feed, bounds)
    assert merged.count() == rows.select("arrest_key").distinct().count()
    latest = A.latest_by_key(rows)
    assert latest.select(*A.CLEAN_COLUMNS).exceptAll(merged).count() == 0


def test_file_by_file_merge_is_idempotent_and_matches_batch(spark, odd):
    feed = read_feed(spark, odd, "arrest_feed")
    bounds = read_boundaries(spark, odd)
    rows = A.clean_arrests(feed, bounds, with_arrival=True)
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/arrests"
    files = [r.file_name for r in feed.select("loaded_at", "file_name").distinct().orderBy(*ORDER[:2]).collect()]
    for name in files:
        merge_latest(spark, table, rows.where(F.col("file_name") == name), "arrest_key", ORDER)
    after = read_snapshot(spark, table)
    version = current_version(spark, table)
    # Re-merging a file already merged changes nothing.
    merge_latest(spark, table, rows.where(F.col("file_name") == files[0]), "arrest_key", ORDER)
    again = read_snapshot(spark, table)
    assert current_version(spark, table) == version + 1
    assert again.exceptAll(after).count() == 0 and after.exceptAll(again).count() == 0
    batch = A.latest_by_key(rows)
    assert after.select(*batch.columns).exceptAll(batch).count() == 0
    assert after.count() == batch.count()


def test_sketch_counts_within_tolerance(spark, small):
    rid = T.clean_ridership(read_feed(spark, small, "ridership_feed"), read_centroids(spark, small))
    rev = R.clean_reviews(read_feed(spark, small, "review_docs"))
    ins = I.clean_inspections(read_feed(spark, small, "inspection_feed"))
    approx = {r.zip_int: r for r in M.approx_zip_distinct_counts(rid, rev, ins).collect()}
    exact = {}
    for df, cols in ((M.transit_stats_by_zip(rid), {"station_count": "approx_station_count"}),
                     (M.hotel_stats_by_zip(rev), {"hotel_count": "approx_hotel_count"}),
                     (M.restaurant_stats_by_zip(ins), {"restaurant_count": "approx_restaurant_count",
                                                       "cuisine_diversity": "approx_cuisine_diversity"})):
        for r in df.collect():
            for src, dst in cols.items():
                exact[(r.zip_int, dst)] = r[src]
    assert {z for z, _ in exact} == set(approx)
    for (zip_int, col), value in exact.items():
        assert abs(approx[zip_int][col] - value) <= max(1, 0.05 * value)
    for zip_int, row in approx.items():
        for col in ("approx_station_count", "approx_hotel_count", "approx_restaurant_count"):
            assert (row[col] is None) == ((zip_int, col) not in exact)
