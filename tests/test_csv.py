from pyspark.sql import functions as F

from oracle import split_doubled
from zonelytics.functions.csv import split_fields, with_fields
from zonelytics.sources.feeds import read_feed

# Made-up lines covering the quoting rules, including broken records.
ODD_LINES = [
    "",
    "a,b,c",
    "a,,c,",
    '"x, y",2',
    '"he said ""hi""",3',
    '"open quote, never closed',
    '"closed"tail,next',
    'mid"quote,ok',
    ' "spaced" , 4 ',
    ",",
    '""',
    '"a""',
]


def _split(spark, lines, dialect="doubled"):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return [r.f for r in df.select(split_fields("line", dialect).alias("f")).collect()]


def test_doubled_dialect_matches_oracle_on_odd_lines(spark):
    assert _split(spark, ODD_LINES) == [split_doubled(line) for line in ODD_LINES]


def test_doubled_dialect_matches_oracle_on_feeds(spark, small, odd):
    for root in (small, odd):
        for table in ("ridership_feed", "inspection_feed"):
            feed = read_feed(spark, root, table)
            got = {(r.file_name, r.line_no): (r.line, r.f)
                   for r in with_fields(feed, "line", "doubled").select("file_name", "line_no", "line", "f").collect()}
            for line, fields in got.values():
                assert fields == split_doubled(line), line


def test_backslash_dialect_unescapes(spark):
    lines = ['1,"a \\"b\\" c",3', '  "x",y']
    assert _split(spark, lines, "backslash") == [["1", 'a "b" c', "3"], ["x", "y"]]


def test_with_fields_keeps_one_row_per_line(spark):
    df = spark.createDataFrame([(line,) for line in ODD_LINES], "line string")
    out = with_fields(df, "line")
    assert out.count() == len(ODD_LINES)
    assert out.where(F.size("f") == 0).count() == 0
