"""Report jobs over the sales messages and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs.warehouse import clean_sales_lines, messages, summary_of
from ledgerline.plans.warehouse import build_star
from ledgerline.plans import reports
from ledgerline.plans.baskets import order_products, products_together
from ledgerline.plans.cleaning import clean_messages, decode_messages
from ledgerline.plans.customers import cohort_retention, customer_values, value_scores
from ledgerline.plans.delivery import delivery_differences
from ledgerline.plans.ledger import MESSAGE, ledger_entries
from ledgerline.schemas import SALES_COLUMNS
from ledgerline.session import cut_lineage, read_table


def _star(spark: SparkSession, tables_dir: str):
    # The star as the warehouse jobs define it, computed in place: a report
    # reads two of its tables, each a projection or aggregate of the lines.
    return build_star(clean_sales_lines(spark, tables_dir))


def deduped_lines(spark: SparkSession, tables_dir: str, columns: list[str] = SALES_COLUMNS) -> DataFrame:
    """``columns`` of the clean lines with re-sent and corrected messages collapsed per row id."""
    clean = clean_messages(
        messages(spark, tables_dir), keep=["topic", "msg_partition", "msg_offset", "msg_ts"]
    )
    return reports.latest_sent_lines(clean, columns)


def dedupe_resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean line per row id, from the message sent last."""
    columns = [c for c in reports.DEDUPE_COLUMNS if c in SALES_COLUMNS]
    return deduped_lines(spark, tables_dir, columns).select(*reports.DEDUPE_COLUMNS)


def deduplicated_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales summary computed after collapsing re-sent lines."""
    return summary_of(deduped_lines(spark, tables_dir))


def monthly_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per current product category."""
    star = _star(spark, tables_dir)
    return reports.monthly_category_sales(star.fact_sales, star.dim_product)


def market_region_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and distinct orders per market and region."""
    return reports.market_region_sales(clean_sales_lines(spark, tables_dir))


def top_products_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the highest total sales."""
    star = _star(spark, tables_dir)
    return reports.top_products_by_sales(star.fact_sales, star.dim_product, 10)


def customer_lifetime_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime totals per customer over every line."""
    return reports.customer_lifetime_totals(clean_sales_lines(spark, tables_dir))


def ship_delay_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-to-shipment delay statistics per ship mode."""
    return reports.ship_delay_by_mode(clean_sales_lines(spark, tables_dir))


def attribute_conflicts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys whose lines disagree on an attribute."""
    return reports.attribute_conflicts(clean_sales_lines(spark, tables_dir))


def sales_line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, invalid and negative counts per column of the raw export."""
    return reports.line_quality_report(read_table(spark, tables_dir, "order_lines"))


def approx_distinct_customers_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per market."""
    return reports.approx_distinct_customers(clean_sales_lines(spark, tables_dir))


def approx_sales_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated sales percentiles per category."""
    return reports.approx_sales_quantiles(clean_sales_lines(spark, tables_dir))


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding a large share of the lines."""
    return reports.heavy_customers(clean_sales_lines(spark, tables_dir))


def cleaning_adjustments_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many values the cleaning rules replaced or changed, per measure."""
    return reports.cleaning_adjustments(decode_messages(messages(spark, tables_dir)))


def sales_by_segment_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sales, profit and distinct customers by the customer's segment at the time of the line."""
    return reports.sales_by_segment_year(clean_sales_lines(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped earlier than one at a lower offset of the same topic partition."""
    return reports.late_messages(messages(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-order month that order again in later months."""
    return cohort_retention(clean_sales_lines(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products with the number of orders that hold both."""
    return products_together(cut_lineage(order_products(clean_sales_lines(spark, tables_dir)), "baskets"))


def reconcile_export_with_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported lines that never arrived intact, and messages that match no exported line."""
    return delivery_differences(read_table(spark, tables_dir, "order_lines"), decode_messages(messages(spark, tables_dir)))


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they bought."""
    lines = deduped_lines(spark, tables_dir, ["row_id", "order_id", "order_date", "customer_id", "sales"])
    return value_scores(cut_lineage(customer_values(lines), "customer_values"))


def sales_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line and later correction as ledger entries."""
    return ledger_entries(clean_messages(messages(spark, tables_dir), keep=MESSAGE))
