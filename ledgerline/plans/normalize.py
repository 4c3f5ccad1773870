"""The normalised store: five relational tables derived from the raw export.

The export is used as it is, without the cleaning rules: empty text counts
as null and everything else is kept.  Each table is the distinct set of its
columns (nulls compare equal) among rows whose key is present, so a key can
repeat when its lines disagree; :func:`key_problems` reports that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_day_month_year
from ledgerline.functions.numbers import parse_fixed_decimal, parse_integer
from ledgerline.functions.text import empty_to_null
from ledgerline.operators.checks import orphan_count, union_all

# Declared names and types of the five tables.
TABLES: dict[str, list[tuple[str, str]]] = {
    "Customers": [("Customer_ID", "STRING"), ("Customer_Name", "STRING"), ("Segment", "STRING")],
    "Customer_Locations": [
        ("Customer_ID", "STRING"), ("City", "STRING"), ("State", "STRING"), ("Country", "STRING"),
        ("Postal_Code", "STRING"), ("Market", "STRING"), ("Region", "STRING"),
    ],
    "Products": [
        ("Product_ID", "STRING"), ("Product_Name", "STRING"), ("Category", "STRING"),
        ("Sub_Category", "STRING"),
    ],
    "Orders": [
        ("Order_ID", "STRING"), ("Order_Date", "DATE"), ("Ship_Date", "DATE"), ("Ship_Mode", "STRING"),
        ("Customer_ID", "STRING"), ("Order_Priority", "STRING"),
    ],
    "Order_Details": [
        ("Row_ID", "BIGINT"), ("Order_ID", "STRING"), ("Product_ID", "STRING"), ("Quantity", "INT"),
        ("Sales", "DECIMAL(10,2)"), ("Discount", "DECIMAL(5,2)"), ("Profit", "DECIMAL(10,2)"),
        ("Shipping_Cost", "DECIMAL(10,2)"),
    ],
}

PRIMARY_KEYS = {
    "Customers": "Customer_ID",
    "Customer_Locations": "Customer_ID",
    "Products": "Product_ID",
    "Orders": "Order_ID",
    "Order_Details": "Row_ID",
}
REQUIRED = {"Customers": "Customer_Name", "Products": "Product_Name"}
REFERENCES = [
    ("Customer_Locations", "Customer_ID", "Customers", "Customer_ID"),
    ("Orders", "Customer_ID", "Customers", "Customer_ID"),
    ("Order_Details", "Order_ID", "Orders", "Order_ID"),
    ("Order_Details", "Product_ID", "Products", "Product_ID"),
]


def _t(name: str) -> Column:
    return empty_to_null(F.col(name))


def _column_exprs(table: str) -> list[Column]:
    """Converted columns of ``table`` from raw export columns."""
    return [expr.alias(name) for name, expr in _named_exprs(table)]


def _named_exprs(table: str) -> list[tuple[str, Column]]:
    if table == "Customers":
        return [("Customer_ID", _t("customer_id")), ("Customer_Name", _t("customer_name")),
                ("Segment", _t("segment"))]
    if table == "Customer_Locations":
        return [("Customer_ID", _t("customer_id")), ("City", _t("city")), ("State", _t("state")),
                ("Country", _t("country")), ("Postal_Code", _t("postal_code")),
                ("Market", _t("market")), ("Region", _t("region"))]
    if table == "Products":
        return [("Product_ID", _t("product_id")), ("Product_Name", _t("product_name")),
                ("Category", _t("category")), ("Sub_Category", _t("sub_category"))]
    if table == "Orders":
        return [("Order_ID", _t("order_id")),
                ("Order_Date", parse_day_month_year(_t("order_date"), "-")),
                ("Ship_Date", parse_day_month_year(_t("ship_date"), "/")),
                ("Ship_Mode", _t("ship_mode")), ("Customer_ID", _t("customer_id")),
                ("Order_Priority", _t("order_priority"))]
    if table == "Order_Details":
        return [("Row_ID", parse_integer(_t("row_id"), "bigint")), ("Order_ID", _t("order_id")),
                ("Product_ID", _t("product_id")),
                ("Quantity", parse_integer(_t("quantity"), "int")),
                ("Sales", parse_fixed_decimal(_t("sales"), 10, 2)),
                ("Discount", parse_fixed_decimal(_t("discount"), 5, 2)),
                ("Profit", parse_fixed_decimal(_t("profit"), 10, 2)),
                ("Shipping_Cost", parse_fixed_decimal(_t("shipping_cost"), 10, 2))]
    raise KeyError(table)


# Every column of the five tables once, with its type, for the combined pass.
ALL_COLUMNS: list[tuple[str, str]] = list(
    dict((c, t) for cols in TABLES.values() for c, t in cols).items()
)


def all_tables_at_once(raw: DataFrame) -> DataFrame:
    """The five tables' distinct rows in one pass over the export.

    Each export line is expanded into one row per table (``table_name`` plus
    the union of all columns, null where a table lacks one); a single
    distinct then deduplicates every table at once, so the export is read
    once and shuffled once.
    """
    rows = []
    for table in TABLES:
        exprs = dict(_named_exprs(table))
        keep = _required_filter(table, exprs)
        rows.append(
            F.struct(
                F.lit(table).alias("table_name"),
                keep.alias("_keep"),
                *[(exprs[c] if c in exprs else F.lit(None)).cast(t).alias(c) for c, t in ALL_COLUMNS],
            )
        )
    expanded = raw.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return expanded.where(F.col("_keep")).drop("_keep").distinct()


def _required_filter(table: str, exprs: dict[str, Column] | None = None) -> Column:
    col = (lambda c: exprs[c]) if exprs is not None else F.col
    if table == "Order_Details":
        return col("Row_ID").isNotNull() & col("Product_ID").isNotNull()
    return col(PRIMARY_KEYS[table]).isNotNull()


def normalized_table(raw: DataFrame, table: str) -> DataFrame:
    """One normalised table: converted columns, key required, distinct rows."""
    return raw.select(*_column_exprs(table)).where(_required_filter(table)).distinct()


def normalized_tables(raw: DataFrame) -> dict[str, DataFrame]:
    return {t: normalized_table(raw, t) for t in TABLES}


def key_problems(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys and missing required values, one row per (table, key, violation)."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        df = tables[table]
        required = REQUIRED.get(table)
        aggs = [F.count(F.lit(1)).alias("rows")]
        if required:
            aggs.append(F.count(F.when(F.col(required).isNull(), 1)).alias("missing"))
        per_key = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(*aggs)
        frames.append(
            per_key.where(F.col("rows") > 1).select(
                F.lit(table).alias("table_name"), "key_value", F.lit("duplicate_key").alias("violation"),
                F.col("rows").cast("bigint").alias("row_count"),
            )
        )
        if required:
            frames.append(
                per_key.where(F.col("missing") > 0).select(
                    F.lit(table).alias("table_name"), "key_value", F.lit("null_required").alias("violation"),
                    F.col("missing").cast("bigint").alias("row_count"),
                )
            )
    return union_all(frames)


def reference_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts for the four declared references."""
    return union_all(
        [
            orphan_count(tables[child], col, tables[parent], pkey, f"{child}.{col}->{parent}")
            for child, col, parent, pkey in REFERENCES
        ]
    )


# ---------------------------------------------------------------------------
# DuckDB SQL over ``order_lines``.

def _e(c: str) -> str:
    return f"nullif({c}, '')"


def _int_sql(c: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({_e(c)}, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({_e(c)}, ' ') AS {t}) END"


def _dec_sql(c: str, p: int, s: int) -> str:
    v = f"trim({_e(c)}, ' ')"
    return (f"CASE WHEN regexp_full_match({v}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN "
            f"TRY_CAST(round(TRY_CAST({v} AS DECIMAL(38,18)), {s}) AS DECIMAL({p},{s})) END")


def _date_sql(c: str, sep: str) -> str:
    pat = f"^[0-9]{{1,2}}[{sep}][0-9]{{1,2}}[{sep}][0-9]{{4}}$"
    return (f"CASE WHEN regexp_full_match({_e(c)}, '{pat}') THEN "
            f"CAST(try_strptime({_e(c)}, '%d{sep}%m{sep}%Y') AS DATE) END")


_SQL_SELECT = {
    "Customers": f"SELECT DISTINCT {_e('customer_id')} AS Customer_ID, {_e('customer_name')} AS Customer_Name, "
                 f"{_e('segment')} AS Segment FROM order_lines WHERE {_e('customer_id')} IS NOT NULL",
    "Customer_Locations": "SELECT DISTINCT " + ", ".join(
        f"{_e(c)} AS {n}" for c, n in [("customer_id", "Customer_ID"), ("city", "City"), ("state", "State"),
                                       ("country", "Country"), ("postal_code", "Postal_Code"),
                                       ("market", "Market"), ("region", "Region")]
    ) + f" FROM order_lines WHERE {_e('customer_id')} IS NOT NULL",
    "Products": "SELECT DISTINCT " + ", ".join(
        f"{_e(c)} AS {n}" for c, n in [("product_id", "Product_ID"), ("product_name", "Product_Name"),
                                       ("category", "Category"), ("sub_category", "Sub_Category")]
    ) + f" FROM order_lines WHERE {_e('product_id')} IS NOT NULL",
    "Orders": f"SELECT DISTINCT {_e('order_id')} AS Order_ID, {_date_sql('order_date', '-')} AS Order_Date, "
              f"{_date_sql('ship_date', '/')} AS Ship_Date, {_e('ship_mode')} AS Ship_Mode, "
              f"{_e('customer_id')} AS Customer_ID, {_e('order_priority')} AS Order_Priority "
              f"FROM order_lines WHERE {_e('order_id')} IS NOT NULL",
    "Order_Details": f"SELECT DISTINCT * FROM (SELECT {_int_sql('row_id', 'BIGINT')} AS Row_ID, "
                     f"{_e('order_id')} AS Order_ID, {_e('product_id')} AS Product_ID, "
                     f"{_int_sql('quantity', 'INTEGER')} AS Quantity, {_dec_sql('sales', 10, 2)} AS Sales, "
                     f"{_dec_sql('discount', 5, 2)} AS Discount, {_dec_sql('profit', 10, 2)} AS Profit, "
                     f"{_dec_sql('shipping_cost', 10, 2)} AS Shipping_Cost FROM order_lines) "
                     "WHERE Row_ID IS NOT NULL AND Product_ID IS NOT NULL",
}

NORMALIZE_CUSTOMERS_SQL = _SQL_SELECT["Customers"]
NORMALIZE_CUSTOMER_LOCATIONS_SQL = _SQL_SELECT["Customer_Locations"]
NORMALIZE_PRODUCTS_SQL = _SQL_SELECT["Products"]
NORMALIZE_ORDERS_SQL = _SQL_SELECT["Orders"]
NORMALIZE_ORDER_DETAILS_SQL = _SQL_SELECT["Order_Details"]

_STORE_CTE = "WITH " + ",\n".join(f"{t} AS ({q})" for t, q in _SQL_SELECT.items()) + "\n"

CHECK_NORMALIZED_KEYS_SQL = _STORE_CTE + " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, 'duplicate_key' AS violation, "
        f"CAST(count(*) AS BIGINT) AS row_count FROM {t} GROUP BY {k} HAVING count(*) > 1"
        for t, k in PRIMARY_KEYS.items()
    ]
    + [
        f"SELECT '{t}', CAST({PRIMARY_KEYS[t]} AS VARCHAR), 'null_required', CAST(count(*) AS BIGINT) "
        f"FROM {t} WHERE {r} IS NULL GROUP BY {PRIMARY_KEYS[t]}"
        for t, r in REQUIRED.items()
    ]
)

CHECK_NORMALIZED_FOREIGN_KEYS_SQL = _STORE_CTE + " UNION ALL ".join(
    f"SELECT '{c}.{col}->{p}' AS reference, CAST(count(*) AS BIGINT) AS orphan_rows FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    for c, col, p, pk in REFERENCES
)
