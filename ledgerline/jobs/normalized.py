"""Normalised-store jobs over the raw sales export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.jobs.warehouse import STORE_DB
from ledgerline.plans import normalize
from ledgerline.session import fresh_dir, read_table
from ledgerline.sinks.tables import append_table, declare_table, ensure_database


def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def normalize_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (customer, name, segment) triples."""
    return normalize.normalized_table(_export(spark, tables_dir), "Customers")


def normalize_customer_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer with each address they used."""
    return normalize.normalized_table(_export(spark, tables_dir), "Customer_Locations")


def normalize_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (product, name, category, sub-category)."""
    return normalize.normalized_table(_export(spark, tables_dir), "Products")


def normalize_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order rows with typed dates."""
    return normalize.normalized_table(_export(spark, tables_dir), "Orders")


def normalize_order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order-detail rows with typed measures."""
    return normalize.normalized_table(_export(spark, tables_dir), "Order_Details")


def check_normalized_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate keys and missing required values in the normalised store."""
    return normalize.key_problems(normalize.normalized_tables(_export(spark, tables_dir)))


def check_normalized_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan references in the normalised store."""
    return normalize.reference_orphans(normalize.normalized_tables(_export(spark, tables_dir)))


def declare_store(spark: SparkSession, database: str = STORE_DB) -> None:
    ensure_database(spark, database)
    for table, columns in normalize.TABLES.items():
        declare_table(spark, f"{database}.{table.lower()}", columns)


def load_store(spark: SparkSession, raw: DataFrame, database: str = STORE_DB) -> DataFrame:
    """Derive the five tables and append each to the store; return rows written per table.

    The export is scanned and shuffled once (:func:`normalize.all_tables_at_once`);
    the deduplicated rows are staged as Parquet partitioned by table, and
    each append reads only its own partition.  Row counts are observed
    during the appends, not by counting again.
    """
    declare_store(spark, database)
    staged_path = fresh_dir(spark, "store_rows")
    rows = normalize.all_tables_at_once(raw)
    rows.write.partitionBy("table_name").parquet(staged_path)
    # Declared, because an export without rows leaves no file to infer from.
    staged = spark.read.schema(rows.schema).parquet(staged_path)
    counts = []
    for table, columns in normalize.TABLES.items():
        rows = staged.where(F.col("table_name") == table).select(*[c for c, _ in columns])
        obs = Observation(f"rows_{table}")
        append_table(rows.observe(obs, F.count(F.lit(1)).alias("n")), f"{database}.{table.lower()}")
        counts.append((table, int(obs.get["n"])))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows_written", T.LongType())])
    return spark.createDataFrame(counts, schema)


def normalized_store_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole normalisation job: export in, five appended tables out."""
    return load_store(spark, _export(spark, tables_dir))
