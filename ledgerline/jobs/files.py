"""File and table I/O jobs: loads, snapshots, round trips and table DDL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.jobs import warehouse
from ledgerline.jobs.normalized import declare_store
from ledgerline.plans import market
from ledgerline.plans.normalize import TABLES as STORE_TABLES
from ledgerline.schemas import BAR_TEXT_SCHEMA, SALES_HEADERS
from ledgerline.session import fresh_dir, fresh_name, read_table
from ledgerline.sinks.files import write_csv, write_json, write_parquet
from ledgerline.sinks.tables import (
    append_table, declare_table, ensure_database, read_table as read_db_table, replace_table,
    text_table_like,
)
from ledgerline.sinks.topic import publish_files, sales_messages_of
from ledgerline.sources.files import read_csv_text, read_json_typed

STAGING_DB = "staging"


def parquet_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the sales messages dataset (answered from Parquet footers)."""
    return read_table(spark, tables_dir, "sales_messages").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the export, in no particular order."""
    return read_table(spark, tables_dir, "order_lines").limit(n)


def write_csv_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the export twice in overwrite mode as headered CSV and read it back."""
    export = read_table(spark, tables_dir, "order_lines")
    path = fresh_dir(spark, "csv_snapshot")
    write_csv(export, path)
    write_csv(export, path)
    # Spark wrote one file per partition, so reading each whole (line
    # breaks allowed inside quotes) keeps the read parallel.
    return read_csv_text(spark, path, multiline=True).select(*CSV_SNAPSHOT_COLUMNS)


def write_parquet_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write payloads in overwrite mode, then append them, and read the folder back."""
    payloads = read_table(spark, tables_dir, "quote_payloads")
    path = fresh_dir(spark, "parquet_dataset")
    write_parquet(payloads, path, "overwrite")
    write_parquet(payloads, path, "append")
    return spark.read.parquet(path)


def write_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save flattened bars as JSON records and read them back under their schema."""
    bars = market.flatten_bars(read_table(spark, tables_dir, "quote_payloads"))
    path = fresh_dir(spark, "bar_records")
    write_json(bars, path)
    return read_json_typed(spark, path, BAR_TEXT_SCHEMA)


def jdbc_overwrite_table(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None,
                         properties: dict | None = None) -> DataFrame:
    """Replace a database table with the customer dimension, twice; read it back.

    Without ``jdbc_url`` the table is a catalog table.
    """
    dim = warehouse.build_star(warehouse.clean_sales_lines(spark, tables_dir)).dim_customer
    ensure_database(spark, warehouse.WAREHOUSE_DB)
    name = f"{warehouse.WAREHOUSE_DB}.dim_customer_copy"
    replace_table(dim, name, jdbc_url, properties)
    replace_table(dim, name, jdbc_url, properties)
    return read_db_table(spark, name, jdbc_url, properties)


def read_warehouse_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the product dimension, then read it by its qualified name."""
    warehouse.build_dim_product(spark, tables_dir)
    return read_db_table(spark, f"{warehouse.WAREHOUSE_DB}.dim_product")


def load_parquet_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the payload dataset to an empty table and read the table back."""
    ensure_database(spark, STAGING_DB)
    name = f"{STAGING_DB}.{fresh_name('quote_payloads')}"
    append_table(read_table(spark, tables_dir, "quote_payloads"), name)
    return spark.table(name)


def load_file_to_table(spark: SparkSession, path: str, fmt: str, table: str,
                       jdbc_url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Append a headered CSV (every column as text) or a Parquet dataset to ``table``."""
    if fmt == "csv":
        df = read_csv_text(spark, path)
    elif fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")
    append_table(df, table, jdbc_url, properties)
    return read_db_table(spark, table, jdbc_url, properties)


def text_table_from_parquet(spark: SparkSession, tables_dir: str, width: int = 15) -> DataFrame:
    """Create an empty table with one ``varchar(width)`` column per payload column.

    Returns the created table's columns as the catalog reports them.
    """
    ensure_database(spark, STAGING_DB)
    name = f"{STAGING_DB}.{fresh_name('payload_text')}"
    text_table_like(spark, read_table(spark, tables_dir, "quote_payloads"), name, width)
    described = spark.sql(f"DESCRIBE TABLE {name}").where(~F.col("col_name").startswith("#"))
    cols = [(i + 1, r.col_name, r.data_type) for i, r in enumerate(described.collect())]
    schema = T.StructType([
        T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ])
    return spark.createDataFrame(cols, schema)


def publish_sales_file(spark: SparkSession, tables_dir: str, topic_folder: str | None = None) -> DataFrame:
    """Publish every export row as one JSON message and return what the topic received.

    Without a broker the topic is a folder of message files.
    """
    folder = topic_folder or fresh_dir(spark, "sales_topic")
    publish_files(sales_messages_of(read_table(spark, tables_dir, "order_lines")), folder)
    return spark.read.parquet(folder)


# Declared layout of the star schema.
STAR_DDL = {
    "dim_date": [("date_id", "BIGINT"), ("full_date", "DATE"), ("year", "INT"), ("month", "INT"),
                 ("day", "INT"), ("order_type", "VARCHAR(5)")],
    "dim_product": [("product_id", "STRING"), ("product_name", "STRING"), ("category", "STRING"),
                    ("sub_category", "STRING")],
    "dim_customer": [("customer_id", "STRING"), ("customer_name", "STRING"), ("segment", "STRING")],
    "dim_order": [("order_id", "STRING"), ("order_priority", "STRING"), ("ship_mode", "STRING")],
    "dim_location": [("location_id", "BIGINT"), ("city", "STRING"), ("state", "STRING"),
                     ("country", "STRING"), ("postal_code", "INT"), ("market", "STRING"),
                     ("region", "STRING")],
    "fact_sales": [("date_id", "BIGINT"), ("customer_id", "STRING"), ("product_id", "STRING"),
                   ("location_id", "BIGINT"), ("order_id", "STRING"), ("quantity", "INT"),
                   ("discount", "DOUBLE"), ("profit", "DOUBLE"), ("shipping_cost", "DOUBLE"),
                   ("sales", "DOUBLE")],
}


def declare_all(spark: SparkSession) -> None:
    """Create the warehouse, store and mart databases and their twelve tables when absent."""
    ensure_database(spark, warehouse.WAREHOUSE_DB)
    for table, columns in STAR_DDL.items():
        declare_table(spark, f"{warehouse.WAREHOUSE_DB}.{table}", columns)
    declare_store(spark)
    warehouse.declare_mart(spark)


def declare_warehouse_tables(spark: SparkSession, tables_dir: str | None = None) -> DataFrame:
    """Declare the twelve tables when absent and list every declared column:
    database, table, position, name, type.
    """
    declare_all(spark)
    names = [(warehouse.WAREHOUSE_DB, t) for t in STAR_DDL] + [
        (warehouse.STORE_DB, t.lower()) for t in STORE_TABLES
    ] + [(warehouse.MART_DB, "dm_sales_summary")]
    rows = []
    for db, table in names:
        for i, col in enumerate(spark.catalog.listColumns(f"{db}.{table}")):
            rows.append((db, table, i + 1, col.name, col.dataType))
    schema = T.StructType([
        T.StructField("database", T.StringType()), T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# DuckDB SQL of the round trips over the raw tables.

PARQUET_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM sales_messages"

CSV_SNAPSHOT_COLUMNS = ["row_id", "order_id", "customer_name", "postal_code", "product_name", "sales"]
WRITE_CSV_SNAPSHOT_SQL = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in CSV_SNAPSHOT_COLUMNS) + " FROM order_lines"

WRITE_PARQUET_DATASET_SQL = "SELECT * FROM quote_payloads UNION ALL SELECT * FROM quote_payloads"

LOAD_PARQUET_TO_TABLE_SQL = "SELECT * FROM quote_payloads"

TEXT_TABLE_FROM_PARQUET_SQL = (
    "SELECT CAST(ordinal_position AS INTEGER) AS position, column_name, 'varchar(15)' AS data_type "
    "FROM information_schema.columns WHERE table_name = 'quote_payloads'"
)

PUBLISH_SALES_FILE_SQL = "SELECT CAST(NULL AS BLOB) AS msg_key, CAST(to_json({" + ", ".join(
    f"'{h}': coalesce({n}, '')" for h, n in SALES_HEADERS
) + "}) AS VARCHAR) AS msg_value FROM order_lines"
