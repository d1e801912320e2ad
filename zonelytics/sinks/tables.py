"""Writing job outputs: replaced tables, exports and keyed snapshot tables.

Every write replaces its target, so running a job twice gives the same
tables.  Library code never deletes folders: Spark's overwrite mode replaces
the target it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` over the table at ``path``."""
    df.write.mode("overwrite").format(fmt).save(path)


# Fields that hold separators, quotes or line breaks are quoted and inner quotes doubled; a
# backslash is an ordinary character.  With these options a table reads back as it was written.
_TEXT = {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": False,
         "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "lineSep": "\n"}
# Rows of one text file at most: a file with line breaks inside fields is read by a single task.
FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV; missing values and empty text are empty fields."""
    df.write.mode("overwrite").options(**_TEXT, header=True, maxRecordsPerFile=FILE_ROWS).csv(path)


def write_tsv(df: DataFrame, path: str) -> None:
    """Headerless tab-separated lines (label and value reports, review rows)."""
    df.write.mode("overwrite").options(**_TEXT, sep="\t", header=False, maxRecordsPerFile=FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that ``write_csv`` wrote, with the given columns and types; a malformed line is an error."""
    return spark.read.schema(schema).options(**_TEXT, header=True, multiLine=True, mode="FAILFAST").csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that ``write_tsv`` wrote."""
    return spark.read.schema(schema).options(**_TEXT, sep="\t", header=False, multiLine=True, mode="FAILFAST").csv(path)


def export_directory(df: DataFrame, path: str) -> None:
    """Headerless comma-separated export of a dashboard; NULL written as ``\\N``."""
    (df.write.mode("overwrite").option("header", False).option("nullValue", r"\N")
     .option("quote", '"').option("escape", '"').csv(path))


def write_profile_report(report: DataFrame, path: str) -> None:
    """The profile report as ``category<TAB>key<TAB>count`` lines in position order.

    The report is at most a few hundred rows, so it is written as one file.
    """
    write_tsv(report.orderBy("position").select("category", "key", "count").coalesce(1), path)


# --- keyed snapshot tables ---------------------------------------------------

def _versions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException:
        return None


def current_version(spark: SparkSession, table_dir: str) -> int:
    """Highest snapshot version written to ``table_dir`` (0 when none)."""
    versions = _versions(spark, table_dir)
    if versions is None:
        return 0
    return versions.select(F.max("version")).first()[0] or 0


def read_snapshot(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame | None:
    """Rows of one snapshot (the latest by default); None before the first merge."""
    versions = _versions(spark, table_dir)
    if versions is None:
        return None
    version = current_version(spark, table_dir) if version is None else version
    return versions.where(F.col("version") == version).drop("version")


def merge_latest(spark: SparkSession, table_dir: str, updates: DataFrame, key: str,
                 order: tuple[str, ...]) -> int:
    """Merge ``updates`` into the keyed table at ``table_dir``; returns the new version.

    Matched keys take the row latest by ``order``, new keys are inserted.
    The result is written as a new snapshot folder ``version=<n+1>``, so a
    merge never overwrites what readers see, and a failed merge leaves the
    previous snapshot current.  Merging the same rows again gives the same
    rows, since the latest row of a key does not change.
    """
    version = current_version(spark, table_dir)
    current = read_snapshot(spark, table_dir, version)
    rows = updates if current is None else current.unionByName(updates)
    payload = [c for c in rows.columns if c != key and c not in order]
    merged = (rows.groupBy(key).agg(F.max(F.struct(*order, *payload)).alias("latest"))
              .select(key, *[f"latest.{c}" for c in (*order, *payload)]))
    merged.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/version={version + 1}")
    return version + 1
