"""Warehouse jobs: clean lines, star schema and the sales summary mart."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.checks import key_violations, orphan_count, union_all
from ledgerline.plans.cleaning import clean_messages, decode_messages, quarantine_rows
from ledgerline.plans.customers import customer_history
from ledgerline.plans.warehouse import Star, build_star, fact_sales, sales_summary
from ledgerline.session import cut_lineage, read_table
from ledgerline.sinks.tables import declare_table, ensure_database, refresh_table, replace_table
from ledgerline.sources.ranges import column_bounds, read_table_by_ranges, replace_clustered_table

WAREHOUSE_DB = "dwh"
MART_DB = "mart"
STORE_DB = "store"

MART_TABLE = f"{MART_DB}.dm_sales_summary"

STAR_KEYS = {
    "dim_date": "date_id",
    "dim_product": "product_id",
    "dim_customer": "customer_id",
    "dim_order": "order_id",
    "dim_location": "location_id",
}
FACT_REFERENCES = [
    ("date_id", "dim_date"),
    ("customer_id", "dim_customer"),
    ("product_id", "dim_product"),
    ("location_id", "dim_location"),
    ("order_id", "dim_order"),
]


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_messages")


def decode_sales_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic messages as the 24 text fields of a sales line."""
    return decode_messages(messages(spark, tables_dir))


def clean_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded, typed and cleaned; one row per message."""
    return clean_messages(messages(spark, tables_dir))


def malformed_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that do not decode to a JSON object, written to their own table."""
    ensure_database(spark, WAREHOUSE_DB)
    replace_table(quarantine_rows(messages(spark, tables_dir)), f"{WAREHOUSE_DB}.quarantined_messages")
    return spark.table(f"{WAREHOUSE_DB}.quarantined_messages")


def write_star(spark: SparkSession, star: Star, database: str = WAREHOUSE_DB) -> Star:
    """Replace the six star tables in ``database`` and return them as stored.

    The six writes are independent Spark jobs submitted together, so small
    dimensions run alongside the fact instead of waiting behind it.
    """
    ensure_database(spark, database)
    tables = star.tables()
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [pool.submit(replace_table, df, f"{database}.{name}") for name, df in tables.items()]
        for f in futures:
            f.result()
    return Star(**{name: spark.table(f"{database}.{name}") for name in tables})


def build_warehouse(spark: SparkSession, clean: DataFrame, database: str = WAREHOUSE_DB) -> Star:
    """Build the five dimensions and the fact from ``clean`` and store them.

    The clean lines are materialised once, so the six builds share one scan
    of the decoded input instead of decoding it six times.
    """
    return write_star(spark, build_star(cut_lineage(clean)), database)


def _one_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    star = build_star(clean_sales_lines(spark, tables_dir))
    ensure_database(spark, WAREHOUSE_DB)
    replace_table(star.tables()[name], f"{WAREHOUSE_DB}.{name}")
    return spark.table(f"{WAREHOUSE_DB}.{name}")


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension: one row per observed date and role."""
    return _one_table(spark, tables_dir, "dim_date")


def build_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension from each product's latest line."""
    return _one_table(spark, tables_dir, "dim_product")


def build_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension from each customer's latest line."""
    return _one_table(spark, tables_dir, "dim_customer")


def build_dim_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order dimension from each order's latest line."""
    return _one_table(spark, tables_dir, "dim_order")


def build_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ship-to addresses with stable ids."""
    return _one_table(spark, tables_dir, "dim_location")


def build_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact at order-line grain.

    The dimensions are built from the same lines and stored with it, so its
    keys always refer to current rows.
    """
    return build_warehouse(spark, clean_sales_lines(spark, tables_dir)).fact_sales


def build_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension with history: a row per period in one segment."""
    ensure_database(spark, WAREHOUSE_DB)
    replace_table(customer_history(clean_sales_lines(spark, tables_dir)), f"{WAREHOUSE_DB}.dim_customer_history")
    return spark.table(f"{WAREHOUSE_DB}.dim_customer_history")


FACT_READ_RANGES = 8


def read_fact_by_ranges(spark: SparkSession, tables_dir: str, ranges: int = FACT_READ_RANGES) -> DataFrame:
    """Store the sales fact in date order, then read it back in ranges of its date id."""
    table = f"{WAREHOUSE_DB}.fact_sales_by_date"
    ensure_database(spark, WAREHOUSE_DB)
    replace_clustered_table(fact_sales(clean_sales_lines(spark, tables_dir)), table, "date_id")
    return read_table_by_ranges(spark, table, "date_id", *column_bounds(spark, table, "date_id"), ranges)


def declare_mart(spark: SparkSession, table: str = MART_TABLE, text_width: int | None = None) -> str:
    """Create the summary mart when absent.

    Ids and categories take any length unless ``text_width`` bounds them; a
    longer value then fails the refresh.
    """
    text = f"VARCHAR({text_width})" if text_width else "STRING"
    ensure_database(spark, table.split(".")[0])
    declare_table(spark, table, [
        ("id", "BIGINT"), ("date_id", "BIGINT"), ("customer_id", text), ("product_id", text), ("category", text),
        ("segment", text), ("quantity", "BIGINT"), ("sales", "DOUBLE"), ("profit", "DOUBLE"),
    ])
    return table


def refresh_mart(spark: SparkSession, star: Star, table: str = MART_TABLE) -> DataFrame:
    """Refresh the declared mart from the stored star, keeping its definition."""
    declare_mart(spark, table)
    refresh_table(star.summary(), table)
    return spark.table(table)


def refresh_sales_summary(spark: SparkSession, tables_dir: str, table: str = MART_TABLE) -> DataFrame:
    """Build the star, then refresh the summary mart from the stored tables."""
    star = build_warehouse(spark, clean_sales_lines(spark, tables_dir))
    return refresh_mart(spark, star, table)


def star_key_violations(star_tables: dict[str, DataFrame], mart: DataFrame | None) -> DataFrame:
    """Null or repeated primary keys in the star and the mart."""
    checks = [key_violations(star_tables[t], t, k) for t, k in STAR_KEYS.items()]
    if mart is not None:
        checks.append(key_violations(mart, "dm_sales_summary", "id"))
    return union_all(checks)


def star_orphans(star_tables: dict[str, DataFrame]) -> DataFrame:
    """Fact references that point to no dimension row, one row per reference."""
    fact = star_tables["fact_sales"]
    return union_all(
        [
            orphan_count(fact, col, star_tables[dim], STAR_KEYS[dim], f"{col}->{dim}")
            for col, dim in FACT_REFERENCES
        ]
    )


def check_star_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the star and mart, then report key violations."""
    star = build_warehouse(spark, clean_sales_lines(spark, tables_dir))
    mart = refresh_mart(spark, star)
    return star_key_violations(star.tables(), mart)


def check_star_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the star, then count orphan fact references."""
    star = build_warehouse(spark, clean_sales_lines(spark, tables_dir))
    return star_orphans(star.tables())


def summary_of(clean: DataFrame) -> DataFrame:
    """The mart computed directly from clean lines (nothing stored)."""
    star = build_star(clean)
    return sales_summary(star.fact_sales, star.dim_product, star.dim_customer, star.dim_date)


def flagship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales summary over the messages, computed without side effects."""
    return summary_of(clean_sales_lines(spark, tables_dir))
