"""Products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import names_nothing, names_something_sql
from ledgerline.plans.cleaning import CLEAN_LINES_CTE

# Products of an order that one task pairs with each other at a time.
BLOCK_PRODUCTS = 500


def order_products(clean: DataFrame) -> DataFrame:
    """Each product once per order, of lines that name both."""
    named = clean.where(~names_nothing(F.col("order_id")) & ~names_nothing(F.col("product_id")))
    return named.select("order_id", "product_id").distinct()


def products_together(baskets: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """For each pair of products, the orders that hold both, and those that hold each.

    ``baskets`` holds each product once per order and is read three times, so
    pass stored rows.  An order is dealt by product hash into blocks of about
    ``block`` products, and every two blocks of an order meet in a group of
    their own.  A huge order is therefore paired by many tasks, each holding
    two blocks, and its pairs leave one by one.
    """
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"),
                                            F.count(F.lit(1)).alias("products"))
    sizes = sizes.where(F.col("products") > 1).drop("products")
    dealt = baskets.join(sizes, "order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    meeting = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    groups = meeting.groupBy("order_id", low.alias("low"), high.alias("high")).agg(
        F.collect_list(F.when(F.col("own") == low, F.col("product_id"))).alias("left"),
        F.collect_list(F.when(F.col("own") == high, F.col("product_id"))).alias("right"),
    )
    pairs = groups.select("low", "high", "right", F.explode("left").alias("a")).select(
        "low", "high", "a", F.explode("right").alias("b"))
    # Within one block both sides hold the same products, so each pair comes in both orders.
    pairs = pairs.where((F.col("low") < F.col("high")) | (F.col("a") < F.col("b")))
    together = pairs.groupBy(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders"))
    alone = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ["a", "b"]:
        together = together.join(alone.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                                 f"product_{side}")
    return together.select("product_a", "product_b", "orders", "orders_a", "orders_b")


PRODUCTS_BOUGHT_TOGETHER_SQL = CLEAN_LINES_CTE + (
    ", basket AS (SELECT DISTINCT order_id, product_id FROM clean WHERE " + names_something_sql("order_id") + " AND "
    + names_something_sql("product_id") + "),\n"
    "alone AS (SELECT product_id, count(*) AS n FROM basket GROUP BY 1),\n"
    "pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders FROM basket a "
    "JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)\n"
    "SELECT product_a, product_b, orders, x.n AS orders_a, y.n AS orders_b FROM pairs "
    "JOIN alone x ON product_a = x.product_id JOIN alone y ON product_b = y.product_id"
)
