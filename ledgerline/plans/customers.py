"""Customers over time: segment history, how many come back and what they are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import money_parts, money_total
from ledgerline.functions.text import WHITE_SPACE, folded, names_nothing, names_something_sql
from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.ranks import rank_bounds, rank_score
from ledgerline.plans.cleaning import CLEAN_LINES_CTE
from ledgerline.plans.reports import DEDUPE_RESENT_LINES_SQL


def customer_history(clean: DataFrame) -> DataFrame:
    """One row per customer and unbroken run of order dates in the same segment.

    A date's segment is that of the customer's line with the greatest row id
    on it.  Case and surrounding white space do not make another segment.  A
    run is valid until the day before the next one; the last has no end.

    Lines are reduced to one per customer and date before any window, with
    map-side combining, so a customer's window holds at most one row a day.
    """
    named = clean.where(
        F.col("order_date").isNotNull() & ~names_nothing(F.col("customer_id")) & ~names_nothing(F.col("segment")))
    per_date = latest_per_key(named, ["customer_id", "order_date"], ["row_id"], ["segment"])
    dates = Window.partitionBy("customer_id").orderBy("order_date")
    segment = F.col("_segment")
    runs = (
        per_date.withColumn("_segment", folded(F.col("segment")))
        .withColumn("_before", F.lag(segment).over(dates))
        .where(F.col("_before").isNull() | (F.col("_before") != segment))
    )
    return runs.select(
        "customer_id", "segment", F.col("order_date").alias("valid_from"),
        F.date_sub(F.lead("order_date").over(dates), 1).alias("valid_to"),
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers of each first-order month that order again, by months since then.

    Each customer is reduced to the set of months they ordered in, which the
    calendar bounds, in one shuffle with map-side combining.  Their first
    month is the least of the set.
    """
    months = (
        clean.where(F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(F.year("order_date") * 12 + F.month("order_date") - 1).alias("months"))
    )
    first = F.array_min("months")
    active = months.select(first.alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"))
    # Every customer of a cohort is active in its own month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return counts.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_later", size.alias("cohort_size"), "customers",
    )


SCORES = {"recency_score": "last_order", "frequency_score": "orders", "monetary_score": "sales"}


def customer_values(lines: DataFrame) -> DataFrame:
    """Last order date, number of orders and sales of each customer, over dated lines that name one.

    Lines are summed by order first, so a customer with a large share of them
    is spread over many tasks.
    """
    named = lines.where(F.col("order_date").isNotNull() & ~names_nothing(F.col("customer_id")))
    orders = named.groupBy("customer_id", "order_id").agg(F.max("order_date").alias("last_order"), *money_parts("sales"))
    return orders.groupBy("customer_id").agg(
        F.max("last_order").alias("last_order"), F.count(F.lit(1)).alias("orders"), money_total("sales").alias("sales"))


def value_scores(customers: DataFrame, parts: int = 5) -> DataFrame:
    """``customers`` with a score from 1 to ``parts``, the best, for recency, frequency and sales.

    Equal values get equal scores.  ``customers`` is read once per score, so
    pass stored rows.
    """
    scores = {name: rank_score(column, rank_bounds(customers, column, parts)) for name, column in SCORES.items()}
    return customers.withColumns(scores)


# ---------------------------------------------------------------------------
# DuckDB SQL

_FOLDED = "lower(regexp_replace(segment, '^[" + WHITE_SPACE + "]+|[" + WHITE_SPACE + "]+$', '', 'g'))"

CUSTOMER_HISTORY_SQL = CLEAN_LINES_CTE + (
    ", per_date AS (SELECT customer_id, order_date, segment FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, "
    "order_date ORDER BY row_id DESC NULLS LAST, segment DESC) AS rn FROM clean WHERE order_date IS NOT NULL AND "
    + names_something_sql("customer_id") + " AND " + names_something_sql("segment") + ") WHERE rn = 1),\n"
    "numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) - row_number() OVER "
    "(PARTITION BY customer_id, " + _FOLDED + " ORDER BY order_date) AS run, " + _FOLDED + " AS folded FROM per_date),\n"
    "runs AS (SELECT customer_id, arg_min(segment, order_date) AS segment, min(order_date) AS valid_from "
    "FROM numbered GROUP BY customer_id, folded, run)\n"
    "SELECT customer_id, segment, valid_from, CAST(lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) "
    "- INTERVAL 1 DAY AS DATE) AS valid_to FROM runs"
)

CUSTOMER_COHORT_RETENTION_SQL = CLEAN_LINES_CTE + (
    ", dated AS (SELECT customer_id, date_trunc('month', order_date) AS m FROM clean WHERE order_date IS NOT NULL),\n"
    "cohorts AS (SELECT customer_id, min(m) AS c FROM dated GROUP BY 1),\n"
    "sizes AS (SELECT c, count(*) AS cohort_size FROM cohorts GROUP BY 1)\n"
    "SELECT CAST(c AS DATE) AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_later, cohort_size, "
    "count(DISTINCT customer_id) AS customers FROM dated JOIN cohorts USING (customer_id) JOIN sizes USING (c) GROUP BY ALL"
)

CUSTOMER_VALUE_SCORES_SQL = (
    "WITH lines AS (" + DEDUPE_RESENT_LINES_SQL + "),\n"
    "c AS (SELECT customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS orders, "
    "CAST(sum(CAST(sales AS DECIMAL(30,4))) AS DOUBLE) AS sales FROM lines WHERE order_date IS NOT NULL AND "
    + names_something_sql("customer_id") + " GROUP BY 1)\n"
    "SELECT *, " + ", ".join(
        f"CAST(1 + 5 * (rank() OVER (ORDER BY {column}) - 1) // (SELECT count(*) FROM c) AS INTEGER) AS {name}"
        for name, column in SCORES.items()) + " FROM c"
)
