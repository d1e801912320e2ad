"""Edge cases of ranking, scoring and parsing, on rows made up for the test."""

from pyspark.sql import functions as F
from landed_feeds import feed_rows

from zonelytics.functions.parsing import parse_double, parse_timestamp_ntz
from zonelytics.operators.ridership import clean_ridership, rank_deliveries, parse_ridership, ridership_rejects
from zonelytics.operators.scoring import satisfaction_index
from zonelytics.sources import feeds

RECORD = "03/10/2024 {hour}:00:00 AM,subway,9,Elm St,Queens,omny,Full Fare,{rides},0,40.7{end},-73.9,POINT (-73.9 40.7)"


def records(spark):
    lines = [RECORD.format(hour="02", rides="NA", end=""), RECORD.format(hour="02", rides="5", end=""),
             RECORD.format(hour="03", rides="7", end=""), RECORD.format(hour="04", rides="7", end="d"), "", ""]
    return feed_rows(spark, lines)


def test_invalid_first_delivery_does_not_displace_a_valid_one(spark):
    feed = records(spark)
    zones = spark.createDataFrame([("10001", 40.7, -73.9)], "zipcode string, lat double, lon double")
    assert sorted(r.ridership for r in clean_ridership(feed, zones).collect()) == [5, 7]
    assert sorted(r.line_no for r in ridership_rejects(feed).collect()) == [1, 4, 5, 6]
    assert rank_deliveries(parse_ridership(feed)).where("delivery = 1").count() == 2


def test_timestamps_do_not_depend_on_the_session_zone(spark):
    texts = spark.createDataFrame([("03/10/2024 02:30:00 AM",), ("02/30/2024 02:30:00 AM",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = texts.select(parse_timestamp_ntz("t", "MM/dd/yyyy hh:mm:ss a").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in found] == ["2024-03-10 02:30:00", None]


def test_index_is_rounded_once(spark):
    row = spark.range(1).select(satisfaction_index(F.lit(None), F.lit(None), F.lit(1), F.lit(2499)).alias("x"))
    assert row.first().x == 5.79


def test_numbers_with_a_type_suffix_are_text(spark):
    rows = spark.createDataFrame([("40.7d",), (" 40.7\t",), ("1e3",), ("NaN",)], "t string")
    found = [r[0] for r in rows.select(parse_double("t")).collect()]
    assert found[:3] == [None, 40.7, 1000.0] and found[3] != found[3]


def test_larger_feeds_get_more_tasks_instead_of_longer_ones(spark, monkeypatch):
    monkeypatch.setattr(feeds, "LINES_PER_TASK", 10)
    feed = feed_rows(spark, [str(i) for i in range(200)]).coalesce(4)
    spread = feeds.spread_narrow_scan(feed)
    assert spread.rdd.getNumPartitions() == 20
    assert sorted(r.line for r in spread.collect()) == sorted(r.line for r in feed.collect())


def test_accepted_records_parse_their_timestamp_once(spark, capsys):
    parse_ridership(records(spark)).where("reason IS NULL").explain()
    assert capsys.readouterr().out.count("gettimestamp(") == 1
