"""Feed tables from lines that a test makes up."""


def feed_rows(spark, lines, loaded_at="2024-01-01 00:00:00", file_name="f.csv"):
    """A feed DataFrame from raw lines, numbered from 1 within one file."""
    rows = [(file_name, i, loaded_at, line) for i, line in enumerate(lines, start=1)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, loaded_at string, line string")
    return df.selectExpr("file_name", "line_no", "cast(loaded_at as timestamp_ntz) as loaded_at", "line")
