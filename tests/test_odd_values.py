"""Unusual values in otherwise sound records; all rows are made up for these tests."""

import json
import time

import pytest

from zonelytics.operators import arrests as A
from zonelytics.operators import reviews as R

LANDED = "'f' AS file_name", "1L AS line_no", "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS loaded_at"


def documents(spark, *docs):
    return spark.createDataFrame([(json.dumps(d) if isinstance(d, dict) else d,) for d in docs], "doc string").selectExpr("*", *LANDED)


def test_zone_without_a_whole_number_is_rejected(spark):
    line = ["1", "01/02/2016", "", "", "", "", "", "F", "K", "14", "", "18-24", "M", "", "", "", "40.5", "-73.5", ""]
    feed = spark.createDataFrame([(",".join(line),)], "line string").selectExpr("*", *LANDED)
    for zone, reason in (("1000X", "zip_range"), ("99999", "zip_range"), ("10001", None)):
        zones = spark.createDataFrame([(1, zone, "POLYGON ((-74 40, -73 40, -73 41, -74 41))")], "line_no long, modzcta string, the_geom string")
        assert [r.reason for r in A.locate_arrests(A.parse_arrests(feed), zones).collect()] == [reason]


def test_review_numbers_and_rows(spark):
    docs = documents(
        spark,
        {"text": {"0": "a", "1": None, "2": ""}, "offering_id": {"0": 93466.0, "1": "93466.5", "2": "x"},
         "date_reviewed": {"0": "1.3543e12", "1": 1354300000000, "3": 5}, "overall": {"0": "4.5", "1": "4d", "2": " 3 "}, "title": {"0": "", "9": "t"}},
        {"title": {"0": "no text"}}, "{broken", {"text": {"0": "b"}}, {"text": {"0": "b"}})
    rows = sorted(map(str, R.review_rows_all(docs).select("text", "title", "offering_id", "date_reviewed", "overall").collect()))
    want = [("a", None, 93466, 1354300000000, 4.5), (None, None, 93466, 1354300000000, None), (None, None, None, None, 3.0),
            ("b", None, None, None, None), ("b", None, None, None, None)]
    names = ("text", "title", "offering_id", "date_reviewed", "overall")
    assert rows == sorted(f"Row({', '.join(f'{n}={v!r}' for n, v in zip(names, w))})" for w in want)


def test_pivot_grows_with_the_document(spark):
    """Eight times the reviews in one document take nowhere near sixty-four times as long."""
    def seconds(n):
        docs = documents(spark, {c: {str(i): f"{c} {i}" for i in range(n)} for c in R.DOC_COLUMNS}).persist()
        docs.count()
        began = time.time()
        assert R.review_rows_all(docs).where("text IS NOT NULL").count() == n
        return time.time() - began
    seconds(100)
    assert seconds(16_000) < 16 * max(seconds(2_000), 0.5)
