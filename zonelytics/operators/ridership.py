"""Cleaning of the hourly transit ridership feed.

Each feed line is a 12-field CSV record: timestamp, transit mode, station
complex id, station name, borough, payment method, fare class, ridership,
transfers, latitude, longitude and a WKT point.  Cleaning keeps a record when
its timestamp, counts and coordinates parse, tags it with the nearest ZIP
centroid and keeps one record per (hour, station, payment method, fare class),
the earliest delivered.  Every other line is quarantined with the first reason
that applies, so kept plus rejected lines always equal lines read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.functions.csv import with_fields, with_values
from zonelytics.functions.parsing import (
    empty_to_null,
    parse_count,
    parse_double,
    parse_timestamp_ntz,
    strip_ws,
    weekday_name,
)
from zonelytics.operators.spatial import attach_nearest_zone, nearest_zone

# Field names of a raw ridership record, in file order.
RIDERSHIP_FIELDS = (
    "transit_timestamp", "transit_mode", "station_complex_id", "station_complex", "borough",
    "payment_method", "fare_class_category", "ridership", "transfers", "latitude", "longitude",
    "georeference",
)
RIDERSHIP_WIDTH = len(RIDERSHIP_FIELDS)
TIMESTAMP_PATTERN = "M/d/yyyy h:mm:ss a"
HEADER_FIRST_FIELD = "transit_timestamp"

# Reasons a line is quarantined, in the order they are tested.
REJECT_REASONS = ("header", "width", "timestamp", "count", "coordinate", "duplicate")

# The record key: parsed hour, then station id, payment method and fare class as written.
DEDUPE_KEY = ("transit_timestamp", "station_raw", "payment_raw", "fare_raw")
ARRIVAL = ("loaded_at", "file_name", "line_no")

CLEAN_COLUMNS = (
    "transit_timestamp", "year", "month", "day", "hour", "day_of_week", "transit_mode", "station_id",
    "station_name", "borough", "payment_method", "fare_class", "ridership", "transfers", "latitude",
    "longitude", "zipcode",
)


def parse_ridership(feed: DataFrame) -> DataFrame:
    """Tokenise and type every feed line; ``reason`` is NULL for a clean candidate.

    Keeps ``file_name``, ``line_no``, ``loaded_at`` and ``line`` so rejected
    lines can be quarantined as received.
    """
    tokens = with_fields(feed, "line", "doubled", keep=("file_name", "line_no", "loaded_at", "line"))

    def field(i: int):
        return F.get(F.col("f"), i)

    # Every reader asks for the reason, which needs all of these.
    tokens = with_values(
        tokens,
        transit_timestamp=parse_timestamp_ntz(strip_ws(field(0)), TIMESTAMP_PATTERN),
        ridership=parse_count(field(7)), transfers=parse_count(field(8)),
        latitude=parse_double(field(9)), longitude=parse_double(field(10)),
    )
    typed = tokens.select(
        "file_name", "line_no", "loaded_at", "line",
        F.size("f").alias("width"),
        field(0).alias("first_field"),
        "transit_timestamp",
        field(1).alias("mode_raw"),
        field(2).alias("station_raw"),
        field(3).alias("name_raw"),
        field(4).alias("borough_raw"),
        field(5).alias("payment_raw"),
        field(6).alias("fare_raw"),
        "ridership", "transfers", "latitude", "longitude",
    )
    reason = (
        F.when(F.col("first_field") == HEADER_FIRST_FIELD, "header")
        .when(F.col("width") != RIDERSHIP_WIDTH, "width")
        .when(F.col("transit_timestamp").isNull(), "timestamp")
        .when(F.col("ridership").isNull() | F.col("transfers").isNull(), "count")
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "coordinate")
    )
    return typed.withColumn("reason", reason)


def _candidates(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def dedupe_earliest(candidates: DataFrame) -> DataFrame:
    """One record per key: the earliest delivered by (loaded_at, file_name, line_no).

    A hash aggregate with a map-side partial step: re-delivered copies are
    collapsed before the shuffle and no sort is needed.
    """
    payload = [c for c in candidates.columns if c not in DEDUPE_KEY and c not in ARRIVAL]
    best = F.min(F.struct(*ARRIVAL, *payload)).alias("best")
    return candidates.groupBy(*DEDUPE_KEY).agg(best).select(*DEDUPE_KEY, "best.*")


def to_clean(rows: DataFrame, centroids: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean columns of the accepted records, with the ZIP of the nearest centroid."""
    ts = F.col("transit_timestamp")
    return (
        attach_nearest_zone(rows, centroids)
        .select(
            ts,
            F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
            F.hour(ts).alias("hour"), weekday_name(ts).alias("day_of_week"),
            empty_to_null(F.lower("mode_raw")).alias("transit_mode"),
            empty_to_null("station_raw").alias("station_id"),
            empty_to_null("name_raw").alias("station_name"),
            empty_to_null("borough_raw").alias("borough"),
            empty_to_null(F.lower("payment_raw")).alias("payment_method"),
            empty_to_null("fare_raw").alias("fare_class"),
            "ridership", "transfers", "latitude", "longitude", F.col("zone.zipcode").alias("zipcode"), *extra,
        )
    )


def clean_ridership(feed: DataFrame, centroids: DataFrame) -> DataFrame:
    """Typed, ZIP-tagged ridership records, one per (hour, station, payment method, fare class)."""
    return to_clean(dedupe_earliest(_candidates(parse_ridership(feed))), centroids)


def station_nearest_zip(feed: DataFrame, centroids: DataFrame) -> DataFrame:
    """Nearest ZIP centroid of every coordinate pair that cleaning parses."""
    return nearest_zone(_candidates(parse_ridership(feed)), centroids)


def ridership_revisions(feed: DataFrame) -> DataFrame:
    """Record keys whose latest delivery has another ridership than the earliest, which is the one cleaning keeps."""
    delivered = F.struct(*ARRIVAL, "ridership")
    keys = _candidates(parse_ridership(feed)).groupBy(*DEDUPE_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"), F.min(delivered).alias("first"), F.max(delivered).alias("latest"))
    first, latest = F.col("first.ridership"), F.col("latest.ridership")
    return keys.where(first != latest).select(
        "transit_timestamp", empty_to_null("station_raw").alias("station_id"), empty_to_null("payment_raw").alias("payment_method"),
        empty_to_null("fare_raw").alias("fare_class"), "deliveries", first.alias("first_ridership"), latest.alias("latest_ridership"),
        (latest - first).alias("ridership_change"))


def rank_deliveries(parsed: DataFrame) -> DataFrame:
    """Add ``delivery``: 1 for the earliest candidate of each key, 2+ for repeats, NULL for rejects.

    Rejects take no part in the ranking: each is a group of its own, so an
    invalid first delivery can't displace a valid later one, and rejects
    without a key don't meet in one task.
    """
    alone = F.when(F.col("reason").isNotNull(), F.xxhash64(*ARRIVAL))
    order = Window.partitionBy(alone, *DEDUPE_KEY).orderBy(*ARRIVAL)
    return parsed.withColumn(
        "delivery", F.when(F.col("reason").isNull(), F.row_number().over(order))
    )


def ridership_rejects(feed: DataFrame) -> DataFrame:
    """Every line cleaning drops, with the first reason that applies."""
    ranked = rank_deliveries(parse_ridership(feed))
    return rejects_from_ranked(ranked)


def rejects_from_ranked(ranked: DataFrame) -> DataFrame:
    reason = F.coalesce(F.col("reason"), F.when(F.col("delivery") > 1, F.lit("duplicate")))
    return (
        ranked.select("file_name", "line_no", reason.alias("reason"), "line")
        .where(F.col("reason").isNotNull())
    )


def clean_from_ranked(ranked: DataFrame, centroids: DataFrame) -> DataFrame:
    """Clean rows from the output of ``rank_deliveries`` (shares its shuffle with the rejects)."""
    winners = ranked.where(F.col("reason").isNull() & (F.col("delivery") == 1))
    return to_clean(winners, centroids)
