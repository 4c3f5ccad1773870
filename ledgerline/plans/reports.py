"""Sales reports over clean lines and the star schema.

Each report aggregates as early as it can: lines are summed per the finest
key the report needs before any join, so joins and final groupings see one
row per key instead of one per line, and a key holding a large share of the
lines is combined map-side rather than in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerline.functions.dates import parse_day_month_year
from ledgerline.functions.money import money_parts, money_sum, money_total
from ledgerline.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from ledgerline.functions.text import is_missing
from ledgerline.operators.latest import latest_per_key
from ledgerline.plans.cleaning import CLEAN_LINES_CTE, DECODE_SALES_MESSAGES_SQL
from ledgerline.plans.warehouse import _FACT_SELECT, _latest_sql, summary_sql
from ledgerline.schemas import DECIMAL_MEASURES, SALES_COLUMNS


# ---------------------------------------------------------------------------
# Resent lines

DEDUPE_ORDER = ["msg_ts", "topic", "msg_partition", "msg_offset"]


def latest_sent_lines(clean_with_ts: DataFrame, columns: list[str] = SALES_COLUMNS) -> DataFrame:
    """One clean line per non-null row id with its message and ``columns``: the one sent last.

    Messages compare by ``msg_ts``, then topic, partition and offset, all
    descending.
    """
    lines = clean_with_ts.where(F.col("row_id").isNotNull())
    values = [c for c in columns if c not in ("row_id", *DEDUPE_ORDER)]
    latest = latest_per_key(lines, "row_id", DEDUPE_ORDER, values + ["topic", "msg_partition", "msg_offset"])
    return latest.select("topic", "msg_partition", "msg_offset", *[c for c in columns if c not in DEDUPE_ORDER])


DEDUPE_COLUMNS = [
    "topic", "row_id", "msg_partition", "msg_offset", "order_id", "order_date", "ship_date",
    "customer_id", "product_id", "sales", "quantity", "discount", "profit", "shipping_cost",
]

_DEDUPED_CTE = CLEAN_LINES_CTE.replace(
    "FROM decoded)\n",
    "FROM decoded),\n"
    "latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY msg_ts DESC, "
    "topic DESC, msg_partition DESC, msg_offset DESC) AS rn_sent FROM clean WHERE row_id IS NOT NULL) "
    "WHERE rn_sent = 1)\n",
)

DEDUPE_RESENT_LINES_SQL = _DEDUPED_CTE + "SELECT " + ", ".join(DEDUPE_COLUMNS) + " FROM latest"

DEDUPLICATED_SALES_SUMMARY_SQL = summary_sql(
    _DEDUPED_CTE.replace("FROM clean WHERE row_id IS NOT NULL", "FROM clean0 WHERE row_id IS NOT NULL")
    .replace("clean AS (SELECT", "clean0 AS (SELECT")
    .replace("WHERE rn_sent = 1)\n", "WHERE rn_sent = 1),\nclean AS (SELECT * FROM latest)\n")
)


# ---------------------------------------------------------------------------
# Star reports

def _date_parts(date_id: Column) -> tuple[Column, Column]:
    # An Order date id is yyyymmdd * 10 + 1.
    return (
        F.floor(date_id / 100000).cast("int"),
        (F.floor(date_id / 1000) % 100).cast("int"),
    )


def monthly_category_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, quantity, sales and profit per (year, month, current category)."""
    year, month = _date_parts(F.col("date_id"))
    per_product = (
        fact.where(F.col("date_id").isNotNull())
        .groupBy(year.alias("year"), month.alias("month"), "product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            *money_parts("sales"), *money_parts("profit"),
        )
    )
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    return joined.groupBy("year", "month", "category").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_total("sales").alias("sales"),
        money_total("profit").alias("profit"),
    )


def market_region_sales(clean: DataFrame) -> DataFrame:
    """Lines, distinct orders, sales and profit per (market, region) of the ship-to address."""
    per_order = clean.where(F.col("order_id").isNotNull()).groupBy("market", "region", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *money_parts("sales"), *money_parts("profit"),
    )
    return per_order.groupBy("market", "region").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        money_total("sales").alias("sales"),
        money_total("profit").alias("profit"),
    )


def top_products_by_sales(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest total sales, ranked 1..k.

    Ties go to the smaller product id.  The top ``k`` are taken per
    partition and merged, so no global sort of all products is needed.
    """
    totals = fact.groupBy("product_id").agg(money_sum("sales").alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col("product_id").asc()).limit(k)
    named = top.join(products.select("product_id", "product_name"), "product_id", "left")
    # Ranks only the k rows kept, so one partition suffices.
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("product_id").asc()))
    return named.select(
        rank.cast("int").alias("rank"), "product_id", "product_name",
        F.col("total").alias("sales"),
    )


# ---------------------------------------------------------------------------
# Line reports

def customer_lifetime_totals(clean: DataFrame) -> DataFrame:
    """Per customer: distinct orders, lines, quantity, sales, profit, first and last order date."""
    per_order = clean.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        *money_parts("sales"), *money_parts("profit"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return per_order.groupBy("customer_id").agg(
        F.count("order_id").cast("bigint").alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_total("sales").alias("sales"),
        money_total("profit").alias("profit"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )


def ship_delay_by_mode(clean: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode, over lines with both dates."""
    delay = F.datediff(F.col("ship_date"), F.col("order_date"))
    dated = clean.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    return dated.select("ship_mode", delay.alias("d")).groupBy("ship_mode").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.avg("d").cast("double").alias("avg_days"),
        F.min("d").cast("int").alias("min_days"),
        F.max("d").cast("int").alias("max_days"),
        F.sum(F.when(F.col("d") < 0, 1).otherwise(0)).cast("bigint").alias("early_lines"),
    )


# Attributes that latest-line selection resolves, per entity and key.
CONFLICT_CHECKS = [
    ("product", "product_id", ["product_name", "category", "sub_category"]),
    ("customer", "customer_id", ["customer_name", "segment"]),
    ("order", "order_id", ["order_priority", "ship_mode"]),
]


def attribute_conflicts(clean: DataFrame) -> DataFrame:
    """Keys whose lines hold more than one distinct value of an attribute.

    Lines are unpivoted to (entity, key, attribute, value) and counted per
    value first; a second grouping counts the values and sums the lines.
    """
    pairs = [
        F.struct(F.lit(entity).alias("entity"), F.col(key).alias("key_value"),
                 F.lit(attr).alias("attribute"), F.col(attr).alias("value"))
        for entity, key, attrs in CONFLICT_CHECKS
        for attr in attrs
    ]
    long = clean.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    per_value = long.groupBy("entity", "key_value", "attribute", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_key = per_value.groupBy("entity", "key_value", "attribute").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        F.sum("n").cast("bigint").alias("lines"),
    )
    return per_key.where(F.col("distinct_values") > 1)


# ---------------------------------------------------------------------------
# Export profile

def _rule_checks(name: str) -> tuple[Column, Column]:
    """(invalid, negative) conditions for a non-missing value of column ``name``."""
    c = F.col(name)
    t = F.trim(c)
    if name in ("row_id", "quantity"):
        return ~t.rlike(INTEGER_PATTERN), F.lit(False)
    if name in DECIMAL_MEASURES:
        valid = t.rlike(DECIMAL_PATTERN)
        return ~valid, valid & (t.try_cast("double") < 0)
    if name == "order_date":
        return parse_day_month_year(c, "-").isNull(), F.lit(False)
    if name == "ship_date":
        return parse_day_month_year(c, "/").isNull(), F.lit(False)
    return F.lit(False), F.lit(False)


def line_quality_report(raw: DataFrame) -> DataFrame:
    """Per export column: rows, missing, invalid and negative values.

    One pass with 72 conditional counts and a single global aggregate; the
    one-row result is unpivoted into 24 rows.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name in SALES_COLUMNS:
        missing = is_missing(F.col(name))
        invalid, negative = _rule_checks(name)
        aggs += [
            F.count(F.when(missing, 1)).alias(f"{name}__missing"),
            F.count(F.when(~missing & invalid, 1)).alias(f"{name}__invalid"),
            F.count(F.when(~missing & negative, 1)).alias(f"{name}__negative"),
        ]
    wide = raw.agg(*aggs)
    long = wide.select(
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.col(f"{name}__missing").alias("missing"),
                        F.col(f"{name}__invalid").alias("invalid"),
                        F.col(f"{name}__negative").alias("negative"),
                    )
                    for name in SALES_COLUMNS
                ]
            )
        ).alias("s"),
    )
    return long.select(
        F.col("s.column_name").alias("column_name"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("s.missing").cast("bigint").alias("missing"),
        F.col("s.invalid").cast("bigint").alias("invalid"),
        F.col("s.negative").cast("bigint").alias("negative"),
    )


# ---------------------------------------------------------------------------
# Estimates

def approx_distinct_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per market."""
    return clean.groupBy("market").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers")
    )


def approx_sales_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line sales per category.

    ``percentile_approx`` keeps a mergeable quantile summary per partition;
    with ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    agg = clean.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("q"))
    return agg.select("category", "lines", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_customers(clean: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Customers holding at least ``report_share`` of all lines, with their line counts.

    Counts are exact (a grouped count combined map-side), so every customer
    at or above 1% is found and none below 0.5% is; the total line count is
    a scalar subquery, not a join.
    """
    counts = clean.groupBy("customer_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = counts.select(F.sum("est_lines")).scalar()
    return counts.where(F.col("est_lines") >= total * F.lit(report_share)).select(
        "customer_id", F.col("est_lines").cast("bigint")
    )


def sales_by_segment_year(clean: DataFrame) -> DataFrame:
    """Sales, profit and distinct customers per (year, segment) of dated lines.

    The segment is the line's own, so a customer who changed it counts in both.
    """
    per_customer = clean.where(F.col("order_date").isNotNull()).groupBy(
        F.year("order_date").alias("year"), "segment", "customer_id").agg(*money_parts("sales"), *money_parts("profit"))
    return per_customer.groupBy("year", "segment").agg(
        money_total("sales").alias("sales"),
        money_total("profit").alias("profit"),
        F.count("customer_id").alias("customers"),
    )


def late_messages(messages: DataFrame, block: int = 100_000) -> DataFrame:
    """Messages stamped earlier than the latest stamp at lower offsets of their topic partition.

    The running maximum is taken in blocks of offsets: within each block, and
    over the blocks' own maximums, so a partition's messages never meet in one
    task.
    """
    source = ["topic", "msg_partition"]
    rows = messages.select(*source, "msg_offset", "msg_ts", F.floor(F.col("msg_offset") / block).alias("block"))
    earlier_blocks = Window.partitionBy(*source).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*source, "block").agg(F.max("msg_ts").alias("latest")).select(
        *source, "block", F.max("latest").over(earlier_blocks).alias("before_block"))
    earlier = Window.partitionBy(*source, "block").orderBy("msg_offset").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("before_block", F.max("msg_ts").over(earlier))
    return rows.join(blocks, [*source, "block"]).select(
        *source, "msg_offset", "msg_ts", latest.alias("latest_before"),
    ).where("msg_ts < latest_before").withColumn(
        "late_us", F.unix_micros("latest_before") - F.unix_micros("msg_ts"))


# ---------------------------------------------------------------------------
# SQL

_FACT_CTE = CLEAN_LINES_CTE + ", fact AS (" + _FACT_SELECT + "),\n"
_DP = "dp AS (" + _latest_sql("product_id", ["product_name", "category", "sub_category"]) + ")\n"

MONTHLY_CATEGORY_SALES_SQL = _FACT_CTE + _DP + (
    "SELECT CAST(floor(date_id / 100000) AS INTEGER) AS year, CAST(floor(date_id / 1000) % 100 AS INTEGER) AS month, "
    "dp.category, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity, "
    "CAST(sum(CAST(sales AS DECIMAL(30,4))) AS DOUBLE) AS sales, CAST(sum(CAST(profit AS DECIMAL(30,4))) AS DOUBLE) AS profit "
    "FROM fact JOIN dp USING (product_id) WHERE date_id IS NOT NULL GROUP BY ALL"
)

MARKET_REGION_SALES_SQL = _FACT_CTE.rstrip(",\n") + "\n" + (
    "SELECT market, region, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, "
    "CAST(sum(CAST(sales AS DECIMAL(30,4))) AS DOUBLE) AS sales, CAST(sum(CAST(profit AS DECIMAL(30,4))) AS DOUBLE) AS profit "
    "FROM clean WHERE order_id IS NOT NULL GROUP BY ALL"
)

TOP_PRODUCTS_BY_SALES_SQL = _FACT_CTE + _DP + (
    ", tot AS (SELECT product_id, sum(CAST(sales AS DECIMAL(30,4))) AS total FROM fact GROUP BY product_id)\n"
    "SELECT CAST(row_number() OVER (ORDER BY total DESC, product_id ASC) AS INTEGER) AS rank, tot.product_id, "
    "dp.product_name, CAST(total AS DOUBLE) AS sales FROM tot LEFT JOIN dp USING (product_id) "
    "ORDER BY total DESC, product_id ASC LIMIT 10"
)

CUSTOMER_LIFETIME_TOTALS_SQL = CLEAN_LINES_CTE + (
    "SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(CAST(sales AS DECIMAL(30,4))) AS DOUBLE) AS sales, "
    "CAST(sum(CAST(profit AS DECIMAL(30,4))) AS DOUBLE) AS profit, min(order_date) AS first_order, "
    "max(order_date) AS last_order FROM clean GROUP BY customer_id"
)

SHIP_DELAY_BY_MODE_SQL = CLEAN_LINES_CTE + (
    "SELECT ship_mode, CAST(count(*) AS BIGINT) AS lines, avg(ship_date - order_date) AS avg_days, "
    "CAST(min(ship_date - order_date) AS INTEGER) AS min_days, CAST(max(ship_date - order_date) AS INTEGER) AS max_days, "
    "CAST(count(*) FILTER (WHERE ship_date - order_date < 0) AS BIGINT) AS early_lines "
    "FROM clean WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY ship_mode"
)

ATTRIBUTE_CONFLICTS_REPORT_SQL = CLEAN_LINES_CTE + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{entity}' AS entity, {key} AS key_value, '{attr}' AS attribute, {attr} AS value FROM clean"
    for entity, key, attrs in CONFLICT_CHECKS
    for attr in attrs
) + ")\nSELECT entity, key_value, attribute, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values, " \
    "CAST(count(*) AS BIGINT) AS lines FROM long GROUP BY ALL HAVING count(DISTINCT value) > 1"


def _quality_sql_row(name: str) -> str:
    missing = f"({name} IS NULL OR trim({name}, ' ') = '')"
    t = f"trim({name}, ' ')"
    if name in ("row_id", "quantity"):
        invalid = f"NOT regexp_full_match({t}, '{INTEGER_PATTERN}')"
        negative = "false"
    elif name in DECIMAL_MEASURES:
        valid = f"regexp_full_match({t}, '{DECIMAL_PATTERN}')"
        invalid = f"NOT {valid}"
        negative = f"({valid} AND TRY_CAST({t} AS DOUBLE) < 0)"
    elif name in ("order_date", "ship_date"):
        sep = "-" if name == "order_date" else "/"
        pat = f"^[0-9]{{1,2}}[{sep}][0-9]{{1,2}}[{sep}][0-9]{{4}}$"
        invalid = (f"NOT coalesce(regexp_full_match({name}, '{pat}') AND "
                   f"try_strptime({name}, '%d{sep}%m{sep}%Y') IS NOT NULL, false)")
        negative = "false"
    else:
        invalid = "false"
        negative = "false"
    return (
        f"SELECT '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS missing, "
        f"CAST(count(*) FILTER (WHERE NOT {missing} AND {invalid}) AS BIGINT) AS invalid, "
        f"CAST(count(*) FILTER (WHERE NOT {missing} AND {negative}) AS BIGINT) AS negative FROM order_lines"
    )


SALES_LINE_QUALITY_REPORT_SQL = " UNION ALL ".join(_quality_sql_row(n) for n in SALES_COLUMNS)


# ---------------------------------------------------------------------------
# What cleaning changed

ADJUSTED_MEASURES = ["sales", "quantity", "discount", "profit", "shipping_cost"]


def cleaning_adjustments(decoded: DataFrame) -> DataFrame:
    """Per measure, how many decoded lines the cleaning rules changed.

    ``missing`` and ``invalid`` count values replaced by 0 because they were
    absent or did not parse (NaN included); ``negative_zeroed`` counts
    negative sales set to 0 and ``sign_flipped`` negative profits made
    positive.  One global aggregate over the decoded lines.
    """
    aggs = [F.count(F.lit(1)).alias("lines")]
    for m in ADJUSTED_MEASURES:
        c = F.col(m)
        t = F.trim(c)
        missing = is_missing(c)
        valid = t.rlike(INTEGER_PATTERN if m == "quantity" else DECIMAL_PATTERN)
        negative = valid & (t.try_cast("double") < 0)
        aggs += [
            F.count(F.when(missing, 1)).alias(f"{m}__missing"),
            F.count(F.when(~missing & ~valid, 1)).alias(f"{m}__invalid"),
            F.count(F.when(~missing & negative & F.lit(m == "sales"), 1)).alias(f"{m}__neg"),
            F.count(F.when(~missing & negative & F.lit(m == "profit"), 1)).alias(f"{m}__flip"),
        ]
    wide = decoded.agg(*aggs)
    long = wide.select(
        "lines",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(f"{m}__missing").alias("missing"),
                     F.col(f"{m}__invalid").alias("invalid"), F.col(f"{m}__neg").alias("negative_zeroed"),
                     F.col(f"{m}__flip").alias("sign_flipped"))
            for m in ADJUSTED_MEASURES
        ])).alias("s"),
    )
    return long.select(
        F.col("s.measure").alias("measure"), F.col("lines").cast("bigint").alias("lines"),
        *[F.col(f"s.{k}").cast("bigint").alias(k) for k in ["missing", "invalid", "negative_zeroed", "sign_flipped"]],
    )


def _adjust_sql_row(m: str) -> str:
    missing = f"({m} IS NULL OR trim({m}, ' ') = '')"
    t = f"trim({m}, ' ')"
    pattern = INTEGER_PATTERN if m == "quantity" else DECIMAL_PATTERN
    valid = f"coalesce(regexp_full_match({t}, '{pattern}'), false)"
    negative = f"({valid} AND TRY_CAST({t} AS DOUBLE) < 0)"
    neg = negative if m == "sales" else "false"
    flip = negative if m == "profit" else "false"
    return (
        f"SELECT '{m}' AS measure, CAST(count(*) AS BIGINT) AS lines, "
        f"CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS missing, "
        f"CAST(count(*) FILTER (WHERE NOT {missing} AND NOT {valid}) AS BIGINT) AS invalid, "
        f"CAST(count(*) FILTER (WHERE NOT {missing} AND {neg}) AS BIGINT) AS negative_zeroed, "
        f"CAST(count(*) FILTER (WHERE NOT {missing} AND {flip}) AS BIGINT) AS sign_flipped FROM decoded"
    )


def _decoded_cte() -> str:
    return DECODE_SALES_MESSAGES_SQL[: DECODE_SALES_MESSAGES_SQL.rindex("\nSELECT")] + "\n"


CLEANING_ADJUSTMENTS_REPORT_SQL = _decoded_cte() + " UNION ALL ".join(_adjust_sql_row(m) for m in ADJUSTED_MEASURES)

SALES_BY_SEGMENT_YEAR_SQL = CLEAN_LINES_CTE + (
    "SELECT CAST(year(order_date) AS INTEGER) AS year, segment, "
    "CAST(sum(CAST(sales AS DECIMAL(30,4))) AS DOUBLE) AS sales, CAST(sum(CAST(profit AS DECIMAL(30,4))) AS DOUBLE) AS profit, "
    "count(DISTINCT customer_id) AS customers FROM clean WHERE order_date IS NOT NULL GROUP BY ALL"
)

LATE_MESSAGE_REPORT_SQL = (
    "WITH seen AS (SELECT topic, msg_partition, msg_offset, msg_ts, max(msg_ts) OVER (PARTITION BY topic, msg_partition "
    "ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM sales_messages)\n"
    "SELECT *, epoch_us(latest_before) - epoch_us(msg_ts) AS late_us FROM seen WHERE msg_ts < latest_before"
)
