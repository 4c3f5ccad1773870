"""Column names, types and declared table layouts shared by every stage.

The sales export has 24 fields.  They travel as text until the cleaning step
types them; every stage after that uses the snake-case names below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source headers of the sales export, in file order, each paired with the
# snake-case column name used everywhere inside the library.
SALES_HEADERS: list[tuple[str, str]] = [
    ("Row ID", "row_id"),
    ("Order ID", "order_id"),
    ("Order Date", "order_date"),
    ("Ship Date", "ship_date"),
    ("Ship Mode", "ship_mode"),
    ("Customer ID", "customer_id"),
    ("Customer Name", "customer_name"),
    ("Segment", "segment"),
    ("City", "city"),
    ("State", "state"),
    ("Country", "country"),
    ("Postal Code", "postal_code"),
    ("Market", "market"),
    ("Region", "region"),
    ("Product ID", "product_id"),
    ("Category", "category"),
    ("Sub-Category", "sub_category"),
    ("Product Name", "product_name"),
    ("Sales", "sales"),
    ("Quantity", "quantity"),
    ("Discount", "discount"),
    ("Profit", "profit"),
    ("Shipping Cost", "shipping_cost"),
    ("Order Priority", "order_priority"),
]

SALES_COLUMNS: list[str] = [name for _, name in SALES_HEADERS]
HEADER_OF: dict[str, str] = {name: header for header, name in SALES_HEADERS}

DATE_COLUMNS = ["order_date", "ship_date"]
DECIMAL_MEASURES = ["sales", "discount", "profit", "shipping_cost"]
INTEGER_COLUMNS = ["row_id", "quantity"]
MEASURES = ["sales", "quantity", "discount", "profit", "shipping_cost"]
# The sixteen descriptive text columns: everything that is not an id, a date
# or a measure.  Cleaning replaces their missing values by a sentinel.
TEXT_COLUMNS: list[str] = [
    c for c in SALES_COLUMNS if c not in {"row_id", *DATE_COLUMNS, *MEASURES}
]

# Raw export: every field is text.
RAW_SALES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SALES_COLUMNS])

# Identity of a message on the topic.
MESSAGE_ID_COLUMNS = ["topic", "msg_partition", "msg_offset"]

# A topic message, with the column names the library uses.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)


def _clean_type(name: str) -> T.DataType:
    if name == "row_id":
        return T.LongType()
    if name == "quantity":
        return T.IntegerType()
    if name in DATE_COLUMNS:
        return T.DateType()
    if name in DECIMAL_MEASURES:
        return T.DoubleType()
    return T.StringType()


# A cleaned sales line (without message identity).
CLEAN_SALES_SCHEMA = T.StructType([T.StructField(c, _clean_type(c)) for c in SALES_COLUMNS])

# The processed zone: message identity followed by the cleaned line.
PROCESSED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        *CLEAN_SALES_SCHEMA.fields,
    ]
)


# The staging reader's declared schema: dates stay text, the postal code is
# read as text so leading zeros survive the CSV round trip.
def _staging_type(name: str) -> T.DataType:
    if name in DATE_COLUMNS:
        return T.StringType()
    return _clean_type(name)


STAGING_SCHEMA = T.StructType([T.StructField(c, _staging_type(c)) for c in SALES_COLUMNS])


# The schema a downstream JSON reader of the processed zone declares: dates as
# text, row_id and quantity int, postal code int, other measures double.  A
# JSON value of the wrong kind reads as null.
def _declared_json_type(name: str) -> T.DataType:
    if name in ("row_id", "quantity", "postal_code"):
        return T.IntegerType()
    if name in DECIMAL_MEASURES:
        return T.DoubleType()
    return T.StringType()


DECLARED_JSON_SCHEMA = T.StructType(
    [T.StructField(c, _declared_json_type(c)) for c in SALES_COLUMNS]
)

# A quarantined message: identity, time, its text and why it was set aside.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# A row of the sales fact.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("shipping_cost", T.DoubleType()),
        T.StructField("sales", T.DoubleType()),
    ]
)

# Quote service payload row.
QUOTE_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Keys of one 5-minute bar inside an intraday payload, in payload order.
BAR_FIELDS: list[tuple[str, str]] = [
    ("1. open", "open"),
    ("2. high", "high"),
    ("3. low", "low"),
    ("4. close", "close"),
    ("5. volume", "volume"),
]
TIME_SERIES_KEY = "Time Series (5min)"

BAR_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        *[T.StructField(name, T.StringType()) for _, name in BAR_FIELDS],
    ]
)

# Company overview keys, in the order the output lists them, paired with the
# output column names.
OVERVIEW_FIELDS: list[tuple[str, str]] = [
    ("Name", "name"),
    ("AssetType", "asset_type"),
    ("Exchange", "exchange"),
    ("Currency", "currency"),
    ("Country", "country"),
    ("Sector", "sector"),
    ("Industry", "industry"),
    ("Description", "description"),
    ("MarketCapitalization", "market_capitalization"),
    ("PERatio", "pe_ratio"),
    ("DividendYield", "dividend_yield"),
    ("52WeekHigh", "week52_high"),
    ("52WeekLow", "week52_low"),
    ("SharesOutstanding", "shares_outstanding"),
    ("LatestQuarter", "latest_quarter"),
]
# Keys a quote service puts in an object instead of data when it refuses.
REFUSAL_KEYS = ["Note", "Information", "Error Message"]
