"""Database tables: the Spark catalog by default, JDBC when a URL is given.

Names are lower-case ``database.table``.  Rows are swapped by pointing a table
at a new folder, so no reader meets a missing table or deleted files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import work_root


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create database ``name`` when absent, under the work root by default."""
    loc = location or f"{work_root(spark)}/ledgerline/catalog/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{loc}'")
    return name


def replace_table(df: DataFrame, name: str, jdbc_url: str | None = None,
                  properties: dict | None = None) -> None:
    """Replace table ``name`` with the rows of ``df``, creating it when absent.

    A catalog table with the same columns is refreshed in one step and keeps
    its definition; one with other columns is declared anew.  Either way the
    former files stay for results that still read them.
    """
    if jdbc_url:
        df.write.jdbc(jdbc_url, name, mode="overwrite", properties=properties or {})
        return
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in df.schema]:
            refresh_table(df, name)
            return
        spark.sql(f"DROP TABLE {name}")
    df.write.format("parquet").option("path", _new_location(spark, name)).saveAsTable(name)


def append_table(df: DataFrame, name: str, jdbc_url: str | None = None,
                 properties: dict | None = None) -> None:
    """Append the rows of ``df`` to table ``name``, creating it when absent."""
    if jdbc_url:
        df.write.jdbc(jdbc_url, name, mode="append", properties=properties or {})
    else:
        df.write.mode("append").format("parquet").saveAsTable(name)


def read_table(spark: SparkSession, name: str, jdbc_url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Read a table by its qualified name."""
    if jdbc_url:
        return spark.read.jdbc(jdbc_url, name, properties=properties or {})
    return spark.table(name)


def _new_location(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/ledgerline/tables/{name}-{uuid.uuid4().hex[:12]}"


def declare_table(spark: SparkSession, name: str, columns: list[tuple[str, str]],
                  comment: str | None = None, partitioned_by: str | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with typed columns (``VARCHAR(n)`` is enforced on write).

    The table gets its own location under the work root, so replacing its
    rows never deletes files of another table.
    """
    cols = ", ".join(f"`{c}` {t}" for c, t in columns)
    parts = f" PARTITIONED BY (`{partitioned_by}`)" if partitioned_by else ""
    extra = f" COMMENT '{comment}'" if comment else ""
    location = _new_location(spark, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} LOCATION '{location}'{extra}")


def refresh_jdbc_table(df: DataFrame, url: str, name: str, properties: dict | None = None) -> None:
    """Empty a JDBC table and refill it, keeping its definition (truncate, not drop)."""
    props = {**(properties or {}), "truncate": "true"}
    df.write.jdbc(url, name, mode="overwrite", properties=props)


def declare_jdbc_table(df: DataFrame, url: str, name: str, columns: list[tuple[str, str]],
                       properties: dict | None = None) -> None:
    """Create a JDBC table with declared column types from the rows of ``df`` (often none)."""
    types = ", ".join(f"{c} {t}" for c, t in columns)
    df.write.option("createTableColumnTypes", types).jdbc(url, name, mode="append", properties=properties or {})


def refresh_table(df: DataFrame, name: str) -> None:
    """Replace the rows of declared table ``name`` and keep its definition.

    The new rows are first inserted into a twin declared like the target at
    a new location: the insert enforces the declared types and widths, and a
    failure leaves the target untouched.  Then the table is pointed at that
    location in one step, so readers see the old rows or the new ones.  The
    previous rows stay in their folder for results that still read them.
    """
    spark = df.sparkSession
    location = _new_location(spark, name)
    twin = f"{name}__next_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {twin} LIKE {name} LOCATION '{location}'")
    try:
        df.select(*spark.table(name).columns).write.insertInto(twin, overwrite=True)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    finally:
        # The twin is external: only its catalog entry goes.
        spark.sql(f"DROP TABLE {twin}")
    spark.catalog.refreshTable(name)


def replace_partitions(df: DataFrame, name: str, partition: str) -> None:
    """Replace those partitions of table ``name`` that ``df`` has rows for; the others are not touched.

    The rows are written to a new folder, then each of their partitions is
    pointed at its part of it.  ``df`` may read the table itself, and a run
    that stops before the end leaves each partition with its old or its new
    rows.  ``partition`` must not be null and should have few values, such as dates.
    """
    spark = df.sparkSession
    location = _new_location(spark, name)
    columns = spark.table(name).columns
    df.select(*columns).repartition(partition, F.pmod(F.xxhash64(*columns), F.lit(8))).write.partitionBy(partition).parquet(location)
    for (value,) in spark.read.parquet(location).select(F.col(partition).cast("string")).distinct().collect():
        part, folder = f"PARTITION (`{partition}` = '{value}')", f"{location}/{partition}={value}"
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part} LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


def text_table_like(spark: SparkSession, df: DataFrame, name: str, width: int = 15,
                    jdbc_url: str | None = None, properties: dict | None = None) -> None:
    """Create an empty table with one ``VARCHAR(width)`` column per column of ``df``.

    Only the schema of ``df`` is used; no row is read or copied.
    """
    columns = [(c, f"VARCHAR({width})") for c in df.columns]
    if jdbc_url:
        empty = df.select(*[df[c].cast("string").alias(c) for c in df.columns]).limit(0)
        declare_jdbc_table(empty, jdbc_url, name, columns, properties)
    else:
        declare_table(spark, name, columns)
