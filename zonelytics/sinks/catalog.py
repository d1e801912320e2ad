"""Named tables and views in a database of the session's catalog.

A replaced table keeps its name throughout: the new rows are written to a
folder of their own, and then the catalog entry is pointed there in one step.
Readers see the old rows or the new ones, and a failed write changes nothing.
Folders of earlier versions stay, as queries may still be reading them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _named(database: str, name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in (database, name))


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database with its tables under ``folder``, unless it exists."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")


def replace_named_table(df: DataFrame, database: str, name: str) -> None:
    """Give the table ``name`` the rows of ``df``, which may come from the same table."""
    spark = df.sparkSession
    table = _named(database, name)
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}/{uuid4().hex}"
    df.write.parquet(folder)
    if spark.catalog.tableExists(table):
        if spark.table(table).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
            return
        # The catalog can't swap columns in place.
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")


def replace_named_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Define a view that outlives the session."""
    spark.sql(f"CREATE OR REPLACE VIEW {_named(database, name)} AS {query}")


def read_named_tables(spark: SparkSession, database: str, names: tuple[str, ...]) -> list[DataFrame]:
    """The tables of these names; an error if the database is missing, has no tables or lacks one of them."""
    found = {t.name for t in spark.catalog.listTables(database) if not t.isTemporary} if spark.catalog.databaseExists(database) else set()
    if not found:
        raise LookupError(f"database {database} has no tables")
    if missing := set(names) - found:
        raise LookupError(f"database {database} lacks {', '.join(sorted(missing))}")
    return [spark.table(_named(database, name)) for name in names]
