"""Hand the clean tables over as text files, and describe what a reader of the files gets.

Ridership, arrests and inspections are headered CSV, reviews headerless
tab-separated text.  All figures come from the files read back, so comparing
them with those of the clean tables shows whether the files lost anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.sinks.tables import read_csv, read_tsv, write_csv, write_tsv

TAB_SEPARATED = ("hotel_reviews",)
# Longer values are compared by a digest, so that they needn't travel.
LONG_TEXT = 64


def describe_columns(table: DataFrame, name: str) -> DataFrame:
    """For each column: rows, values, different values and, for text, the characters of all values.

    Empty text counts as null.  Every cell becomes one row, equal cells of a
    column are added up before they are shuffled, and so no column needs a
    pass of its own.
    """
    def cell(column: str, kind: str):
        value = F.col(f"`{column}`")
        if kind in ("double", "float"):
            text = F.when(value == 0, "0").otherwise(value.cast("string"))  # 0 and -0 are one value
        else:
            text = F.when(value.cast("string") != "", value.cast("string"))
        key = F.when(F.char_length(text) > LONG_TEXT, F.concat(F.lit("sha2:"), F.sha2(text, 256))).otherwise(text)
        return F.struct(F.lit(column).alias("column_name"), key.alias("key"),
                        (F.coalesce(F.char_length(text), F.lit(0)) if kind == "string" else F.lit(None)).cast("long").alias("length"))

    empty = reduce(DataFrame.union, [table.sparkSession.range(1).select(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("key"),
                   F.lit(0 if k == "string" else None).cast("long").alias("length"), F.lit(0).alias("one")) for c, k in table.dtypes])
    cells = table.select(F.inline(F.array(*[cell(c, k) for c, k in table.dtypes]))).withColumn("one", F.lit(1))
    counted = cells.union(empty).groupBy("column_name", "key").agg(F.sum("one").alias("n"), F.sum("length").alias("length"))
    return counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("key").isNotNull(), F.col("n"))), F.lit(0)).alias("filled_count"),
        F.count("key").alias("distinct_count"), F.sum("length").alias("text_length")).select(F.lit(name).alias("table_name"), "*")


def hand_over(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table as text under ``folder`` and describe the columns of what was written."""
    found = []
    for name, table in tables.items():
        write, read = (write_tsv, read_tsv) if name in TAB_SEPARATED else (write_csv, read_csv)
        write(table, f"{folder}/{name}")
        found.append(describe_columns(read(spark, f"{folder}/{name}", table.schema), name))
    return reduce(DataFrame.unionByName, found)
