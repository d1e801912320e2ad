"""Text exports read back exactly as they were written."""

import tempfile
from collections import Counter
from datetime import datetime

import pytest

from zonelytics.sinks import tables

# Made-up values with everything that can break a text file.
TEXTS = ["plain", "a,b", "a\tb", 'say "hi"', '"', '""', '"start', 'end"', "line\nbreak", "cr\rlf\r\n", "\n", "\r", "\t", " outer ", "\\", "\\N",
         '\\"', "a\\", "é 日本 🙂", "#hash", "NULL", "null", "NaN", " ", "x" * 50_000, "'", ",", ",,", "a\x0bb", "\x01", "-", None]


@pytest.mark.parametrize("write,read", [(tables.write_csv, tables.read_csv), (tables.write_tsv, tables.read_tsv)])
def test_round_trip(spark, write, read):
    rows = [(a, i, -0.5 * i if i % 3 else None, datetime(2024, 3, 10, 2, i % 60, 0, i), b)
            for i, (a, b) in enumerate((a, b) for a in TEXTS for b in TEXTS[::3])]
    rows += [("x", None, float("inf"), None, "y"), (None, None, None, None, None)]
    table = spark.createDataFrame(rows, "first string, n long, x double, at timestamp_ntz, last string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    write(table.repartition(3), path)
    assert Counter(map(tuple, read(spark, path, table.schema).collect())) == Counter(map(tuple, table.collect()))
