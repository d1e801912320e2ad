from pyspark.sql import functions as F

from zonelytics.operators import arrests as A
from zonelytics.operators import inspections as I
from zonelytics.operators import reviews as R
from zonelytics.operators import ridership as T
from zonelytics.sources.feeds import read_boundaries, read_centroids, read_feed


def test_ridership_lines_are_kept_or_rejected(spark, small, odd):
    for root in (small, odd):
        feed = read_feed(spark, root, "ridership_feed")
        clean = T.clean_ridership(feed, read_centroids(spark, root))
        rejects = T.ridership_rejects(feed)
        assert clean.count() + rejects.count() == feed.count()
        assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= set(T.REJECT_REASONS)
        assert clean.columns == list(T.CLEAN_COLUMNS)


def test_ridership_keeps_earliest_delivery(spark, odd):
    feed = read_feed(spark, odd, "ridership_feed")
    parsed = T.parse_ridership(feed).where(F.col("reason").isNull())
    keys = parsed.select(*T.DEDUPE_KEY).distinct().count()
    clean = T.clean_ridership(feed, read_centroids(spark, odd))
    assert clean.count() == keys
    # The kept copy of every key is its first delivery.
    first = (parsed.groupBy(*T.DEDUPE_KEY).agg(F.min(F.struct("loaded_at", "file_name", "line_no")).alias("m"))
             .select(F.col("m.file_name").alias("file_name"), F.col("m.line_no").alias("line_no")))
    rejected_first = first.join(T.ridership_rejects(feed), ["file_name", "line_no"])
    assert rejected_first.count() == 0


def test_arrest_audit_accounts_for_every_line(spark, small, odd):
    for root in (small, odd):
        feed = read_feed(spark, root, "arrest_feed")
        bounds = read_boundaries(spark, root)
        audit = A.arrest_audit(feed, bounds).first()
        clean = A.clean_arrests(feed, bounds).count()
        rejects = A.arrest_rejects(feed, bounds).count()
        assert audit.lines_read == feed.count() == clean + rejects
        assert audit.rows_kept == clean


def test_arrest_field_rules(spark):
    # Made-up field values covering the decoding rules.
    rows = [("<18", "k", "m", "01/02/2016"), ("65+", " Q ", "F", "01/02/2016 00:00:00"),
            ("18-24", "x", "v", "02/30/2016"), ("a-b", None, "I", "1/2/2016"), ("1022", "S", "", "")]
    df = spark.createDataFrame(rows, "age string, boro string, cat string, d string")
    age_group, age_min, age_max = A._age_columns(F.col("age"))
    got = df.select(age_group, age_min, age_max,
                    A._decode(F.col("boro"), A.BOROUGH_CODES).alias("boro"),
                    A._decode(F.col("cat"), A.LAW_CATEGORY_CODES).alias("cat"),
                    A._parse_date(F.col("d")).cast("string").alias("d")).collect()
    assert [tuple(r) for r in got] == [
        ("0-17", 0, 17, "Brooklyn", "Misdemeanor", "2016-01-02 00:00:00"),
        ("65-100", 65, 100, "Queens", "Felony", "2016-01-02 00:00:00"),
        ("18-24", 18, 24, None, "Violation", None),
        (None, None, None, None, None, None),
        ("1022", None, None, "Staten Island", None, None),
    ]


def test_inspection_audit_accounts_for_every_line(spark, small, odd):
    for root in (small, odd):
        feed = read_feed(spark, root, "inspection_feed")
        audit = {r.metric: r["count"] for r in I.inspection_audit(feed).collect()}
        clean = I.clean_inspections(feed).count()
        assert audit["kept"] == clean
        dropped = sum(v for k, v in audit.items() if k not in ("lines_read", "kept"))
        assert audit["lines_read"] == clean + dropped


def test_grade_imputation(spark):
    rows = [(None, 0.0), (None, 13.0), (None, 13.5), (None, 27.0), (None, 27.5), (None, -1.0), ("Z", 40.0),
            ("N", 5.0)]
    df = spark.createDataFrame(rows, "grade string, score double")
    got = [r.g for r in df.select(I.impute_grade(F.col("grade"), F.col("score")).alias("g")).collect()]
    assert got == ["A", "A", "B", "B", "C", None, "Z", "N"]


def test_review_rows_one_per_anchor_key(spark):
    # A made-up column-oriented document: two reviews, one missing its rating.
    doc = ('{"text": {"0": "Great stay", "1": "Noisy"}, "overall": {"0": "5"}, "locality": '
           '{"0": "New York City", "1": "Boston"}, "review_id": {"0": "10", "1": "11"}}')
    docs = spark.createDataFrame([("d.json", 1, doc)], "file_name string, line_no bigint, doc string").withColumn(
        "loaded_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    rows = {r.review_id: r for r in R.review_rows_all(docs).collect()}
    assert set(rows) == {10, 11}
    assert rows[10].overall == 5.0 and rows[11].overall is None
    assert [r.review_id for r in R.clean_reviews(docs).collect()] == [10]


def test_stats_report_equals_separate_counts(spark, odd):
    clean = A.clean_arrests(read_feed(spark, odd, "arrest_feed"), read_boundaries(spark, odd))
    got = {r.label: r.value for r in A.arrest_stats_report(clean).collect()}
    want = {}
    for r in A.arrests_by_borough_year(clean).collect():
        want[f"BOROUGH_YEAR:{r.arrest_boro}:{r.year}"] = r.arrest_count
    for r in A.arrests_by_zip(clean).collect():
        want[f"ZIPCODE_TOTAL:{r.zipcode}"] = r.arrest_count
    for r in A.misdemeanors_by_zip(clean).collect():
        want[f"ZIPCODE_MISDEMEANOR:{r.zipcode}"] = r.misdemeanor_count
    for r in A.arrests_by_sex_year(clean).collect():
        want[f"GENDER_YEAR:{r.perp_sex}:{r.year}"] = r.arrest_count
    for r in A.top_age_group(clean).collect():
        want[f"AGE_GROUP_MAX:{r.age_group}"] = r.arrest_count
    assert got == want
    assert sum(v for k, v in got.items() if k.startswith("ZIPCODE_TOTAL:")) == clean.count()


def test_clean_ridership_matches_oracle(spark, small, odd):
    import math

    from oracle import clean_ridership as oracle_clean

    def norm(row):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)

    for root in (small, odd):
        feed = read_feed(spark, root, "ridership_feed")
        rows = [tuple(r) for r in feed.select("loaded_at", "file_name", "line_no", "line").collect()]
        cents = [tuple(r) for r in read_centroids(spark, root).collect()]
        got = sorted((norm(tuple(r)) for r in T.clean_ridership(feed, read_centroids(spark, root)).collect()),
                     key=repr)
        want = sorted((norm(r) for r in oracle_clean(rows, cents)), key=repr)
        assert got == want


def test_clean_inspections_matches_oracle(spark, small, odd):
    from oracle import clean_inspections as oracle_clean

    for root in (small, odd):
        feed = read_feed(spark, root, "inspection_feed")
        lines = [r.line for r in feed.select("line").collect()]
        got = sorted((tuple(r) for r in I.clean_inspections(feed).collect()), key=repr)
        assert got == sorted(oracle_clean(lines), key=repr)


def test_review_rows_match_oracle(spark, small, odd):
    import math

    from oracle import review_rows_all as oracle_rows

    def norm(row):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)

    for root in (small, odd):
        docs = read_feed(spark, root, "review_docs")
        got = sorted((norm(tuple(r)) for r in R.review_rows_all(docs).collect()), key=repr)
        want = sorted((norm(r) for r in oracle_rows([r.doc for r in docs.select("doc").collect()])), key=repr)
        assert got == want
