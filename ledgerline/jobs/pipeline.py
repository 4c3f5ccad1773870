"""The whole sales flow: topic to processed zone, staging, star schema and mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.jobs import streams, warehouse
from ledgerline.jobs.files import declare_all
from ledgerline.plans.cleaning import CLEAN_LINES_CTE
from ledgerline.plans.warehouse import SALES_SUMMARY_SQL, build_star
from ledgerline.schemas import DATE_COLUMNS, DECLARED_JSON_SCHEMA, SALES_COLUMNS, STAGING_SCHEMA
from ledgerline.session import fresh_dir
from ledgerline.sinks.files import CSV_OPTIONS, write_csv
from ledgerline.sources.files import read_json_typed
from ledgerline.streaming.sales import read_processed


def stage_snapshot(spark: SparkSession, zone: str, staging: str, fmt: str = "json") -> DataFrame:
    """Rewrite the committed processed rows as one headered CSV snapshot, replacing the old one.

    Returns the snapshot read back under the staging schema.
    """
    write_csv(read_processed(spark, zone, fmt).select(*SALES_COLUMNS), staging)
    return read_staging(spark, staging)


def read_staging(spark: SparkSession, staging: str) -> DataFrame:
    """The staging snapshot under its declared schema (dates as text).

    Read with line breaks allowed inside quoted fields: the snapshot is
    written by Spark as one file per partition, so reading each file whole
    still leaves as many tasks as files.
    """
    opts = {k: v for k, v in CSV_OPTIONS.items() if "WhiteSpace" not in k}
    return spark.read.schema(STAGING_SCHEMA).options(**opts).option("multiLine", "true").csv(staging)


class StarCheckFailed(RuntimeError):
    pass


def run_warehouse(spark: SparkSession, stream: DataFrame, base: str, check: bool = True) -> DataFrame:
    """Stream-clean ``stream`` into ``{base}/processed``, stage it, build and store the star,
    check keys and references, then refresh the mart.  Returns the mart.

    The zone is columnar and the star is built from it; the CSV snapshot is
    an output for other readers.  A star that fails its checks leaves the
    previous mart in place.
    """
    zone, staging = f"{base}/processed", f"{base}/staging"
    lines = streams.run_clean_stream(spark, stream, zone, f"{base}/checkpoint", "parquet")
    stage_snapshot(spark, zone, staging, "parquet")
    declare_all(spark)
    star = warehouse.write_star(spark, build_star(lines))
    if check:
        bad_keys = warehouse.star_key_violations(star.tables(), None).limit(1).count()
        orphans = warehouse.star_orphans(star.tables()).where(F.col("orphan_rows") > 0).count()
        if bad_keys or orphans:
            raise StarCheckFailed(f"star checks failed: keys={bad_keys} references={orphans}")
    return warehouse.refresh_mart(spark, star)


def sales_warehouse_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project's entry point over the sales messages."""
    return run_warehouse(spark, streams.sales_stream(spark, tables_dir), fresh_dir(spark, "warehouse_run"))


def stage_processed_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-clean the messages, then stage the processed zone as CSV."""
    base = fresh_dir(spark, "staging_run")
    streams.run_clean_stream(spark, streams.sales_stream(spark, tables_dir), f"{base}/processed", f"{base}/checkpoint")
    return stage_snapshot(spark, f"{base}/processed", f"{base}/staging")


def read_staging_json_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed zone read under the downstream reader's declared JSON schema."""
    base = fresh_dir(spark, "declared_read")
    zone = f"{base}/processed"
    streams.run_clean_stream(spark, streams.sales_stream(spark, tables_dir), zone, f"{base}/checkpoint")
    return read_json_typed(spark, zone, DECLARED_JSON_SCHEMA).select(
        "row_id", "order_date", "ship_date", "customer_id", "postal_code", "product_id", "sales", "quantity", "profit"
    )


# ---------------------------------------------------------------------------
# DuckDB SQL of the staged and declared reads over the raw tables.

def _staging_select() -> str:
    cols = []
    for c in SALES_COLUMNS:
        cols.append(f"strftime({c}, '%Y-%m-%d') AS {c}" if c in DATE_COLUMNS else c)
    return ", ".join(cols)


STAGE_PROCESSED_SNAPSHOT_SQL = CLEAN_LINES_CTE + "SELECT " + _staging_select() + " FROM clean"

READ_STAGING_JSON_TYPED_SQL = CLEAN_LINES_CTE + (
    "SELECT TRY_CAST(row_id AS INTEGER) AS row_id, strftime(order_date, '%Y-%m-%d') AS order_date, "
    "strftime(ship_date, '%Y-%m-%d') AS ship_date, customer_id, CAST(NULL AS INTEGER) AS postal_code, product_id, "
    "sales, quantity, profit FROM clean"
)

SALES_WAREHOUSE_RUN_SQL = SALES_SUMMARY_SQL
