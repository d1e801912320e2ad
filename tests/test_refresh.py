import os
import tempfile
from collections import Counter

import pytest

from zonelytics.plans import database as DB
from zonelytics.plans import queries as Q
from zonelytics.plans.handover import describe_columns
from zonelytics.sinks import catalog
from zonelytics.sinks.tables import read_csv, read_tsv

QUERIES = {
    "mta_ridership": Q.clean_ridership,
    "nypd_arrests": Q.clean_arrests,
    "restaurant_inspections": Q.clean_inspections,
    "hotel_reviews": Q.clean_reviews,
    "master_dashboard": Q.master_dashboard,
    "analysis_dashboard": Q.analysis_dashboard,
}


def rows(table):
    return Counter(map(str, table.collect()))


def test_dashboards_from_a_database(spark, small):
    name = "test_city"
    with pytest.raises(LookupError):
        DB.rebuild_dashboards(spark, name)
    catalog.create_database(spark, name, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    with pytest.raises(LookupError):
        DB.rebuild_dashboards(spark, name)
    DB.fill_database(name, Q._clean_four(spark, small))
    DB.rebuild_dashboards(spark, name)
    other = spark.newSession()
    tables = ("master_dashboard", "analysis_dashboard", "neighborhood_analytics")
    first = [rows(other.table(f"{name}.{t}")) for t in tables]
    assert first[0] == rows(Q.master_dashboard(spark, small))
    assert first[2] == rows(Q.neighborhood_analytics(spark, small))
    DB.rebuild_dashboards(spark, name)  # a second run gives the same tables
    assert [rows(other.table(f"{name}.{t}")) for t in tables] == first
    analytics, master = {}, {r.zipcode: r.tourist_satisfaction_index for r in other.table(f"{name}.master_dashboard").collect()}
    for r in other.table(f"{name}.neighborhood_analytics").collect():
        analytics.setdefault(r.zipcode, []).append(r.tourist_satisfaction_index)
    assert {r.zipcode: (r.analysis_index_low, r.analysis_index_high, r.master_index) for r in DB.compare_indexes(spark, name).collect()} == {
        z: (min(i), max(i), master.get(int(z[:5]))) for z, i in analytics.items()}


def test_named_table_can_replace_itself_and_change_columns(spark):
    catalog.create_database(spark, "test_swap", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    catalog.replace_named_table(spark.range(5), "test_swap", "t")
    reader = spark.table("test_swap.t")
    catalog.replace_named_table(spark.table("test_swap.t").where("id > 1"), "test_swap", "t")
    assert reader.count() in (3, 5) and spark.table("test_swap.t").count() == 3
    catalog.replace_named_table(spark.range(2).selectExpr("id", "'x' AS name"), "test_swap", "t")
    assert spark.table("test_swap.t").columns == ["id", "name"]


def test_columns_are_described(spark):
    nan = float("nan")
    table = spark.createDataFrame([("a", 0.0, 1), ("", -0.0, 1), (None, nan, None), ("A ", nan, 2), ("é" * 99, None, 2), ("é" * 99, 1.5, 2)], "t string, x double, n int")
    assert {tuple(r)[1:] for r in describe_columns(table, "made_up").collect()} == {("t", 6, 4, 3, 201), ("x", 6, 5, 3, None), ("n", 6, 5, 2, None)}
    assert {tuple(r)[1:] for r in describe_columns(table.limit(0), "made_up").collect()} == {("t", 0, 0, 0, 0), ("x", 0, 0, 0, None), ("n", 0, 0, 0, None)}
