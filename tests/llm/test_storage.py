"""Intermediate tables leave nothing behind but themselves."""

from pathlib import Path

from pyspark.sql import functions as F

from zonelytics.llm.storage import SHUFFLE_CLEANUP, written


def test_shuffle_files_go_once_a_table_is_written(spark):
    local = Path(spark.sparkContext._temp_dir).parent.parent
    files = lambda: {f for f in local.glob("blockmgr-*/*/shuffle_*.data")}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP)
    table = written(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    assert files() <= before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert table.count() == 100 and table.agg(F.sum("count")).first()[0] == 10_000
