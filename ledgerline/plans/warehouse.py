"""Star schema and sales summary mart built from clean sales lines.

Every surrogate key is a pure function of row values (see
:mod:`ledgerline.functions.keys`), so the fact computes its keys in the same
projection that reads the lines: no dimension has to be joined back, and the
ids agree across runs, retries and executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import day_number
from ledgerline.functions.keys import distinct_ids, stable_id, stable_id_sql
from ledgerline.functions.money import money_sum
from ledgerline.functions.numbers import parse_integer
from ledgerline.operators.latest import latest_per_key
from ledgerline.plans.cleaning import CLEAN_LINES_CTE

ROLE_CODE = {"Order": 1, "Ship": 2}
LATEST_ORDER = ["order_date", "row_id"]
LOCATION_COLUMNS = ["city", "state", "country", "postal_code", "market", "region"]
FACT_MEASURES = ["quantity", "discount", "profit", "shipping_cost", "sales"]


def date_id(date: Column, role: str) -> Column:
    """``yyyymmdd * 10 + role`` (1 Order, 2 Ship); a null date counts as 0."""
    return (F.coalesce(day_number(date), F.lit(0)).cast("bigint") * 10 + ROLE_CODE[role])


def order_date_id(date: Column) -> Column:
    """The fact's reference to the Order row of ``date``; null for a null date."""
    return F.when(date.isNotNull(), day_number(date).cast("bigint") * 10 + ROLE_CODE["Order"])


def postal_number(text: Column) -> Column:
    """Postal code text as an int: spaces trimmed, leading zeros dropped, else null."""
    return parse_integer(text, "int")


def location_id(city: Column, state: Column, country: Column, postal: Column,
                market: Column, region: Column) -> Column:
    return stable_id(city, state, country, postal, market, region)


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per observed (date, role); a null date forms a row per role."""
    roles = clean.select(
        F.explode(
            F.array(
                F.struct(F.col("order_date").alias("full_date"), F.lit("Order").alias("order_type")),
                F.struct(F.col("ship_date").alias("full_date"), F.lit("Ship").alias("order_type")),
            )
        ).alias("r")
    ).select("r.*").distinct()
    d = F.col("full_date")
    return roles.select(
        F.when(F.col("order_type") == "Order", date_id(d, "Order"))
        .otherwise(date_id(d, "Ship"))
        .alias("date_id"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.col("order_type"),
    )


def dim_product(clean: DataFrame) -> DataFrame:
    """Name, category and sub-category from each product's latest line."""
    return latest_per_key(clean, "product_id", LATEST_ORDER, ["product_name", "category", "sub_category"])


def dim_customer(clean: DataFrame) -> DataFrame:
    """Name and segment from each customer's latest line; no history."""
    return latest_per_key(clean, "customer_id", LATEST_ORDER, ["customer_name", "segment"])


def dim_order(clean: DataFrame) -> DataFrame:
    """Priority and ship mode from each order's latest line."""
    return latest_per_key(clean, "order_id", LATEST_ORDER, ["order_priority", "ship_mode"])


def dim_location(clean: DataFrame) -> DataFrame:
    """Distinct ship-to addresses with a stable 64-bit id."""
    addr = clean.select(
        "city", "state", "country", postal_number(F.col("postal_code")).alias("postal_code"),
        "market", "region",
    ).distinct()
    return addr.select(
        location_id(*[F.col(c) for c in LOCATION_COLUMNS]).alias("location_id"), *LOCATION_COLUMNS
    )


def fact_sales(clean: DataFrame) -> DataFrame:
    """One row per line with a non-null order id: five keys and five measures.

    A map-only projection: the keys are computed, not looked up.
    """
    return clean.where(F.col("order_id").isNotNull()).select(
        order_date_id(F.col("order_date")).alias("date_id"),
        "customer_id",
        "product_id",
        location_id(
            F.col("city"), F.col("state"), F.col("country"), postal_number(F.col("postal_code")),
            F.col("market"), F.col("region"),
        ).alias("location_id"),
        "order_id",
        *FACT_MEASURES,
    )


def sales_summary(fact: DataFrame, products: DataFrame, customers: DataFrame,
                  dates: DataFrame) -> DataFrame:
    """Totals per (date_id, customer_id, product_id) with current category and segment.

    The fact is aggregated first (partial aggregation runs map-side), so the
    dimension joins see one row per mart row instead of one per line.
    """
    totals = (
        fact.where(F.col("date_id").isNotNull())
        .groupBy("date_id", "customer_id", "product_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("quantity"),
            money_sum("sales").alias("sales"),
            money_sum("profit").alias("profit"),
        )
    )
    dated = totals.join(dates.select("date_id").distinct(), "date_id", "left_semi")
    with_dims = dated.join(products.select("product_id", "category"), "product_id").join(
        customers.select("customer_id", "segment"), "customer_id"
    )
    grain = ["date_id", "customer_id", "product_id"]
    mart = with_dims.select(
        stable_id(*map(F.col, grain)).alias("id"), *grain, "category", "segment", "quantity", "sales", "profit")
    return distinct_ids(mart, "id", grain)


@dataclass
class Star:
    """The five dimensions and the fact built from one set of clean lines."""

    dim_date: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_order: DataFrame
    dim_location: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_product": self.dim_product,
            "dim_customer": self.dim_customer,
            "dim_order": self.dim_order,
            "dim_location": self.dim_location,
            "fact_sales": self.fact_sales,
        }

    def summary(self) -> DataFrame:
        return sales_summary(self.fact_sales, self.dim_product, self.dim_customer, self.dim_date)


def build_star(clean: DataFrame) -> Star:
    return Star(
        dim_date=dim_date(clean),
        dim_product=dim_product(clean),
        dim_customer=dim_customer(clean),
        dim_order=dim_order(clean),
        dim_location=dim_location(clean),
        fact_sales=fact_sales(clean),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL of the same tables over ``sales_messages``.

def _latest_sql(key: str, values: list[str], source: str = "clean") -> str:
    order = ", ".join(
        f"{c} DESC NULLS LAST" for c in ["order_date", "row_id", *values]
    )
    cols = ", ".join(values)
    return (
        f"SELECT {key}, {cols} FROM (SELECT {key}, {cols}, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY {order}) AS rn FROM {source}) WHERE rn = 1"
    )


_DAYNUM = "(year({d}) * 10000 + month({d}) * 100 + day({d}))"
_POSTAL_SQL = "CASE WHEN regexp_full_match(trim(postal_code, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(postal_code, ' ') AS INTEGER) END"
_LOCATION_ID_SQL = stable_id_sql("city", "state", "country", _POSTAL_SQL, "market", "region")

_DIM_DATE_BODY = (
    "SELECT CAST(coalesce(" + _DAYNUM.format(d="full_date") + ", 0) AS BIGINT) * 10 + "
    "CASE order_type WHEN 'Order' THEN 1 ELSE 2 END AS date_id, full_date, "
    "CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month, "
    "CAST(day(full_date) AS INTEGER) AS day, order_type FROM ("
    "SELECT DISTINCT order_date AS full_date, 'Order' AS order_type FROM clean "
    "UNION SELECT DISTINCT ship_date, 'Ship' FROM clean)"
)
DIM_DATE_SQL = CLEAN_LINES_CTE + _DIM_DATE_BODY

DIM_PRODUCT_SQL = CLEAN_LINES_CTE + _latest_sql("product_id", ["product_name", "category", "sub_category"])
DIM_CUSTOMER_SQL = CLEAN_LINES_CTE + _latest_sql("customer_id", ["customer_name", "segment"])
DIM_ORDER_SQL = CLEAN_LINES_CTE + _latest_sql("order_id", ["order_priority", "ship_mode"])

_DIM_LOCATION_BODY = (
    "SELECT " + stable_id_sql("city", "state", "country", "postal_code", "market", "region")
    + " AS location_id, city, state, country, postal_code, market, region FROM (SELECT DISTINCT city, state, "
    "country, " + _POSTAL_SQL + " AS postal_code, market, region FROM clean)"
)
DIM_LOCATION_SQL = CLEAN_LINES_CTE + _DIM_LOCATION_BODY

_FACT_SELECT = (
    "SELECT CASE WHEN order_date IS NOT NULL THEN CAST(" + _DAYNUM.format(d="order_date")
    + " AS BIGINT) * 10 + 1 END AS date_id, customer_id, product_id, " + _LOCATION_ID_SQL
    + " AS location_id, order_id, quantity, discount, profit, shipping_cost, sales FROM clean "
    "WHERE order_id IS NOT NULL"
)

FACT_SALES_SQL = CLEAN_LINES_CTE + _FACT_SELECT


_STAR_CTES = (
    ", fact AS (" + _FACT_SELECT + "),\n"
    "dd AS (" + _DIM_DATE_BODY + "),\n"
    "dp AS (" + _latest_sql("product_id", ["product_name", "category", "sub_category"]) + "),\n"
    "dc AS (" + _latest_sql("customer_id", ["customer_name", "segment"]) + "),\n"
    "dor AS (" + _latest_sql("order_id", ["order_priority", "ship_mode"]) + "),\n"
    "dl AS (" + _DIM_LOCATION_BODY + "),\n"
    "agg AS (SELECT date_id, customer_id, product_id, CAST(sum(quantity) AS BIGINT) AS quantity, "
    "CAST(sum(CAST(sales AS DECIMAL(30,4))) AS DOUBLE) AS sales, "
    "CAST(sum(CAST(profit AS DECIMAL(30,4))) AS DOUBLE) AS profit FROM fact "
    "WHERE date_id IS NOT NULL GROUP BY ALL),\n"
    "mart AS (SELECT " + stable_id_sql("agg.date_id", "agg.customer_id", "agg.product_id")
    + " AS id, agg.date_id, agg.customer_id, agg.product_id, dp.category, dc.segment, "
    "agg.quantity, agg.sales, agg.profit FROM agg JOIN dp ON agg.product_id = dp.product_id "
    "JOIN dc ON agg.customer_id = dc.customer_id WHERE agg.date_id IN (SELECT date_id FROM dd))\n"
)


def summary_sql(clean_cte: str) -> str:
    """The mart in DuckDB SQL over a ``clean`` relation defined by ``clean_cte``."""
    return clean_cte + _STAR_CTES + "SELECT * FROM mart"


SALES_SUMMARY_SQL = summary_sql(CLEAN_LINES_CTE)

_KEYED = [("dim_date", "dd", "date_id"), ("dim_product", "dp", "product_id"),
          ("dim_customer", "dc", "customer_id"), ("dim_order", "dor", "order_id"),
          ("dim_location", "dl", "location_id"), ("dm_sales_summary", "mart", "id")]

CHECK_STAR_PRIMARY_KEYS_SQL = CLEAN_LINES_CTE + _STAR_CTES + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {a} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, a, k in _KEYED
)

_REFS = [("date_id", "dim_date", "dd"), ("customer_id", "dim_customer", "dc"), ("product_id", "dim_product", "dp"),
         ("location_id", "dim_location", "dl"), ("order_id", "dim_order", "dor")]

CHECK_STAR_FOREIGN_KEYS_SQL = CLEAN_LINES_CTE + _STAR_CTES + " UNION ALL ".join(
    f"SELECT '{c}->{t}' AS reference, CAST(count(*) AS BIGINT) AS orphan_rows FROM fact "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {a} WHERE {c} IS NOT NULL)"
    for c, t, a in _REFS
)
