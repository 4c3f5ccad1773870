"""Streaming jobs over the input tables, run to completion.

Each job reads its input table as a stream (a folder of message files
stands in for the topic), runs until everything available is consumed, and
returns what the sink then holds, read back the way a downstream reader
would.  Pass ``bounded=False`` to the ``start_*`` functions of
:mod:`ledgerline.streaming` for a query that runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs.warehouse import WAREHOUSE_DB
from ledgerline.plans.cleaning import CLEAN_LINES_CTE as _CLEAN
from ledgerline.plans.cleaning import QUARANTINE_COLUMNS
from ledgerline.plans.market import BAR_TEXT_COLUMNS
from ledgerline.schemas import (
    BAR_TEXT_SCHEMA, FACT_SCHEMA, PROCESSED_SCHEMA, QUARANTINE_SCHEMA, QUOTE_PAYLOAD_SCHEMA, SALES_COLUMNS,
)
from ledgerline.session import fresh_dir, fresh_name, read_parquet_or_empty
from ledgerline.sinks.tables import declare_table, ensure_database
from ledgerline.sources.messages import file_stream, message_files, table_files
from ledgerline.streaming import market as market_streams
from ledgerline.streaming import raw_zone
from ledgerline.streaming import sales as sales_streams


def sales_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """The messages as a stream, a bounded number of files to a micro-batch."""
    return message_files(spark, table_files(tables_dir, "sales_messages"), max_files_per_trigger)


def run_clean_stream(spark: SparkSession, stream: DataFrame, zone: str, checkpoint: str, fmt: str = "json") -> DataFrame:
    """Run the cleaning stream until caught up; return the zone as committed."""
    sales_streams.start_clean_stream(stream, zone, checkpoint, True, fmt).awaitTermination()
    return sales_streams.read_processed(spark, zone, fmt)


def stream_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-clean every message into the processed zone."""
    base = fresh_dir(spark, "stream_clean")
    return run_clean_stream(spark, sales_stream(spark, tables_dir), f"{base}/processed", f"{base}/checkpoint")


def run_archive(spark: SparkSession, stream: DataFrame, zone: str, checkpoint: str) -> DataFrame:
    """Archive ``stream`` until caught up; return the raw zone as committed."""
    raw_zone.start_archive_stream(stream, zone, checkpoint, bounded=True).awaitTermination()
    return raw_zone.read_raw_zone(spark, zone)


def archive_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every message unchanged in a raw zone and read it back."""
    base = fresh_dir(spark, "archive_run")
    return run_archive(spark, sales_stream(spark, tables_dir), f"{base}/raw", f"{base}/checkpoint")


def stream_dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-clean while admitting each distinct message value once."""
    base = fresh_dir(spark, "stream_dedupe")
    zone = f"{base}/processed"
    sales_streams.start_dedupe_stream(sales_stream(spark, tables_dir), zone, f"{base}/checkpoint", True).awaitTermination()
    return sales_streams.read_processed(spark, zone).select(*SALES_COLUMNS)


def stream_hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly message counts and sales from the stream."""
    base = fresh_dir(spark, "stream_hourly")
    target = f"{base}/hourly"
    sales_streams.start_hourly_sales(sales_stream(spark, tables_dir), target, f"{base}/checkpoint", True).awaitTermination()
    return sales_streams.read_hourly_sales(spark, target)


def stream_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per order date, customer and product from the stream."""
    base = fresh_dir(spark, "stream_summary")
    target = f"{base}/summary"
    sales_streams.start_sales_summary(sales_stream(spark, tables_dir), target, f"{base}/checkpoint", True).awaitTermination()
    return sales_streams.read_sales_summary(spark, target)


def stream_quarantine_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the stream into the processed zone and a quarantine; return the quarantine."""
    base = fresh_dir(spark, "stream_quarantine")
    quarantine = f"{base}/quarantine"
    sales_streams.start_quarantine_stream(
        sales_stream(spark, tables_dir), f"{base}/processed", quarantine, f"{base}/checkpoint", True
    ).awaitTermination()
    return read_parquet_or_empty(spark, quarantine, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


def quarantine_zone(spark: SparkSession, zone: str) -> DataFrame:
    """Clean rows written by the quarantine stream."""
    return spark.read.schema(PROCESSED_SCHEMA).json(zone).select(*PROCESSED_SCHEMA.fieldNames())


def stream_intraday_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten quote payloads into bars as they land."""
    base = fresh_dir(spark, "stream_bars")
    folder = f"{base}/bars"
    payloads = file_stream(spark, table_files(tables_dir, "quote_payloads"), QUOTE_PAYLOAD_SCHEMA)
    market_streams.start_bar_stream(payloads, folder, f"{base}/checkpoint", True).awaitTermination()
    return read_parquet_or_empty(spark, folder, BAR_TEXT_SCHEMA).select(*BAR_TEXT_COLUMNS)


def run_fact_append(spark: SparkSession, stream: DataFrame, fact_path: str, checkpoint: str) -> DataFrame:
    sales_streams.start_fact_append(stream, fact_path, checkpoint, bounded=True).awaitTermination()
    return read_parquet_or_empty(spark, fact_path, FACT_SCHEMA)


CUSTOMER_TABLE = f"{WAREHOUSE_DB}.dim_customer_current"


def declare_customer_store(spark: SparkSession, table: str = CUSTOMER_TABLE) -> str:
    ensure_database(spark, table.split(".")[0])
    declare_table(spark, table, sales_streams.CUSTOMER_STORE_COLUMNS)
    return table


def run_customer_upserts(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    sales_streams.start_customer_upserts(stream, table, checkpoint, bounded=True).awaitTermination()
    # The stream moves the table in a session of its own, which this one does not notice.
    spark.catalog.refreshTable(table)
    return spark.table(table).select("customer_id", "customer_name", "segment")


def stream_upsert_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the message stream into a fresh customer table, batch by batch."""
    table = declare_customer_store(spark, f"{WAREHOUSE_DB}.{fresh_name('dim_customer_current')}")
    return run_customer_upserts(spark, sales_stream(spark, tables_dir), table, fresh_dir(spark, "customer_upserts"))


# ---------------------------------------------------------------------------
# DuckDB SQL of the stream results over the raw tables.

ARCHIVE_RAW_MESSAGES_SQL = "SELECT topic, msg_partition, msg_offset, msg_ts, msg_key, msg_value FROM sales_messages"

STREAM_DEDUPE_MESSAGES_SQL = _CLEAN + (
    "SELECT " + ", ".join(SALES_COLUMNS) + " FROM (SELECT *, row_number() OVER "
    "(PARTITION BY msg_value ORDER BY msg_offset) AS rn_value FROM clean) WHERE rn_value = 1"
)

STREAM_HOURLY_SALES_SQL = _CLEAN + (
    "SELECT time_bucket(INTERVAL 1 HOUR, msg_ts) AS window_start, "
    "time_bucket(INTERVAL 1 HOUR, msg_ts) + INTERVAL 1 HOUR AS window_end, "
    "CAST(count(*) AS BIGINT) AS messages, CAST(sum(quantity) AS BIGINT) AS quantity, "
    "CAST(sum(CAST(sales AS DECIMAL(30,4))) AS DOUBLE) AS sales FROM clean GROUP BY 1, 2"
)

STREAM_SALES_SUMMARY_SQL = _CLEAN + (
    "SELECT order_date, customer_id, product_id, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(CAST(sales AS DECIMAL(30,4))) AS DOUBLE) AS sales, "
    "CAST(sum(CAST(profit AS DECIMAL(30,4))) AS DOUBLE) AS profit FROM clean WHERE order_date IS NOT NULL GROUP BY ALL"
)
