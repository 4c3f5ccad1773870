"""Decoding topic messages and cleaning sales lines.

``decode_messages`` turns message bytes into the 24 text fields of a line;
``clean_lines`` types and cleans them.  Both are row-wise projections with no
shuffle, so they serve batch reads and streams alike and keep every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_date_any
from ledgerline.functions.json import json_kind, parse_object
from ledgerline.functions.numbers import parse_decimal, parse_integer, zero_if_null
from ledgerline.functions.text import SENTINEL, fill_missing_text
from ledgerline.schemas import (
    DECIMAL_MEASURES,
    MESSAGE_ID_COLUMNS,
    SALES_COLUMNS,
    SALES_HEADERS,
    TEXT_COLUMNS,
)


def message_text(value: Column) -> Column:
    """The message bytes as UTF-8 text."""
    return value.cast("string")


def valid_text(value: Column) -> Column:
    """The message bytes as text when they are valid UTF-8, else null."""
    text = message_text(value)
    return F.when(F.is_valid_utf8(text), text)


def decode_messages(messages: DataFrame, value_col: str = "msg_value",
                    keep: list[str] | None = None) -> DataFrame:
    """One row per message with the 24 sales fields as text.

    Each field takes the value of its source header; a missing key or JSON
    null gives null, extra keys are ignored and a number gives its literal.
    A message that is not a JSON object (null, truncated, an array, plain
    text) gives nulls in all 24 fields but is kept.
    """
    keep = MESSAGE_ID_COLUMNS if keep is None else keep
    parsed = parse_object(valid_text(F.col(value_col)), [h for h, _ in SALES_HEADERS])
    # Parse once per message.  The parse is wrapped in a one-element
    # explode so that later filters on decoded or cleaned columns (inferred
    # join keys, date filters) stay above it instead of being pushed down
    # into a second evaluation of the parse; the fields are then cheap
    # struct lookups.
    once = messages.select(*keep, F.explode(F.array(parsed)).alias("_parsed"))
    return once.select(*keep, *[F.col("_parsed")[header].alias(name) for header, name in SALES_HEADERS])


def clean_lines(decoded: DataFrame, sentinel: str = SENTINEL, net_profit: bool = False,
                keep: list[str] | None = None,
                date_forms: dict[str, list[tuple[str, str]]] | None = None) -> DataFrame:
    """Type and clean decoded lines; never drops a row.

    * ``row_id``: trimmed integer text as bigint, else null.
    * ``quantity``: trimmed integer text as int, else 0.
    * sales, discount, profit, shipping cost: trimmed decimal text as double;
      unparseable, missing or NaN give 0.  Negative sales give 0 and profit is
      its absolute value unless ``net_profit`` is set.
    * ``order_date`` as d-M-yyyy and ``ship_date`` as d/M/yyyy, else null;
      ``date_forms`` may list further forms per column, tried in order.
    * The sixteen text columns: missing text becomes ``sentinel``.
    """
    keep = [c for c in MESSAGE_ID_COLUMNS if c in decoded.columns] if keep is None else keep
    col = F.col
    forms = date_forms or {}
    # First parse each measure once, then apply the rules to the parsed
    # values; the rules refer to a value several times.
    parsed = decoded.select(
        *keep, *[c for c in SALES_COLUMNS if c not in DECIMAL_MEASURES],
        *[zero_if_null(parse_decimal(col(m))).alias(m) for m in DECIMAL_MEASURES],
    )
    measures = {m: col(m) for m in DECIMAL_MEASURES}
    measures["sales"] = F.when(col("sales") <= 0, F.lit(0.0)).otherwise(col("sales"))
    if not net_profit:
        measures["profit"] = F.abs(col("profit"))
    exprs = {
        "row_id": parse_integer(col("row_id"), "bigint"),
        "order_date": parse_date_any(col("order_date"), [("dmy", "-"), *forms.get("order_date", [])]),
        "ship_date": parse_date_any(col("ship_date"), [("dmy", "/"), *forms.get("ship_date", [])]),
        "quantity": F.coalesce(parse_integer(col("quantity"), "int"), F.lit(0)),
        **measures,
        **{c: fill_missing_text(col(c), sentinel) for c in TEXT_COLUMNS},
    }
    return parsed.select(*keep, *[exprs[c].alias(c) for c in SALES_COLUMNS])


QUARANTINE_COLUMNS = ["topic", "msg_partition", "msg_offset", "msg_ts", "value_text", "reason"]


def quarantine_rows(messages: DataFrame) -> DataFrame:
    """Messages that are not a JSON object, with their text and the reason."""
    kind = json_kind(message_text(F.col("msg_value")))
    return messages.select(
        "topic", "msg_partition", "msg_offset", "msg_ts",
        F.make_valid_utf8(message_text(F.col("msg_value"))).alias("value_text"),
        kind.alias("reason"),
    ).where(F.col("reason").isNotNull())


def clean_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode and clean in one projection."""
    keep = MESSAGE_ID_COLUMNS if keep is None else keep
    return clean_lines(decode_messages(messages, keep=keep), keep=keep)


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL over the raw ``sales_messages`` table.  Other
# queries build on the ``clean`` relation this defines.

_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _sql_field(header: str) -> str:
    path = '$."' + header + '"'
    return (
        f"CASE WHEN obj THEN CASE json_type(j, '{path}') WHEN 'VARCHAR' THEN json_extract_string(j, '{path}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '{path}') AS VARCHAR) END END"
    )


def _sql_decimal(c: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match(trim({c}), '{_DEC}') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END, 0.0)"
    )


def _sql_integer(c: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{_INT}') THEN TRY_CAST(trim({c}) AS {t}) END"


def _sql_date(c: str, sep: str) -> str:
    pat = f"^[0-9]{{1,2}}[{sep}][0-9]{{1,2}}[{sep}][0-9]{{4}}$"
    fmt = f"%d{sep}%m{sep}%Y"
    return f"CASE WHEN regexp_full_match({c}, '{pat}') THEN CAST(try_strptime({c}, '{fmt}') AS DATE) END"


def _sql_text(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR trim({c}, ' ') = '' THEN '{SENTINEL}' ELSE {c} END"


_DECODED_SQL = (
    "raw AS (SELECT topic, msg_partition, msg_offset, msg_ts, msg_value, "
    "try(decode(msg_value)) AS t FROM sales_messages),\n"
    # A bare NaN is not JSON to DuckDB; quote it so the object still parses
    # and the field keeps the literal text NaN.
    "fixed AS (SELECT *, regexp_replace(t, ':\\s*(-?NaN|-?Infinity)\\s*([,}])', ': \"\\1\"\\2', 'g') AS j0 FROM raw),\n"
    "valid AS (SELECT *, CASE WHEN json_valid(j0) THEN j0 END AS j FROM fixed),\n"
    "parsed AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj FROM valid),\n"
    "decoded AS (SELECT topic, msg_partition, msg_offset, msg_ts, msg_value, "
    + ", ".join(f"{_sql_field(h)} AS {n}" for h, n in SALES_HEADERS)
    + " FROM parsed)"
)

_CLEAN_EXPRS = {
    "row_id": _sql_integer("row_id", "BIGINT"),
    "order_date": _sql_date("order_date", "-"),
    "ship_date": _sql_date("ship_date", "/"),
    "quantity": f"coalesce({_sql_integer('quantity', 'INTEGER')}, 0)",
    "sales": f"CASE WHEN {_sql_decimal('sales')} <= 0 THEN 0.0 ELSE {_sql_decimal('sales')} END",
    "discount": _sql_decimal("discount"),
    "profit": f"abs({_sql_decimal('profit')})",
    "shipping_cost": _sql_decimal("shipping_cost"),
    **{c: _sql_text(c) for c in TEXT_COLUMNS},
}

CLEAN_LINES_CTE = (
    "WITH "
    + _DECODED_SQL
    + ",\nclean AS (SELECT topic, msg_partition, msg_offset, msg_ts, msg_value, "
    + ", ".join(f"{_CLEAN_EXPRS[c]} AS {c}" for c in SALES_COLUMNS)
    + " FROM decoded)\n"
)

DECODE_SALES_MESSAGES_SQL = (
    "WITH " + _DECODED_SQL + "\nSELECT topic, msg_partition, msg_offset, "
    + ", ".join(SALES_COLUMNS) + " FROM decoded"
)

CLEAN_SALES_LINES_SQL = (
    CLEAN_LINES_CTE + "SELECT topic, msg_partition, msg_offset, " + ", ".join(SALES_COLUMNS) + " FROM clean"
)

MALFORMED_MESSAGE_REPORT_SQL = (
    "WITH raw AS (SELECT topic, msg_partition, msg_offset, msg_ts, msg_value, try(decode(msg_value)) AS t FROM sales_messages),\n"
    "v AS (SELECT *, CASE WHEN json_valid(t) THEN t END AS j FROM raw),\n"
    "k AS (SELECT *, CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'empty' "
    "WHEN j IS NULL THEN 'not_json' WHEN json_type(j) <> 'OBJECT' THEN 'not_object' END AS reason FROM v)\n"
    "SELECT topic, msg_partition, msg_offset, msg_ts, t AS value_text, reason FROM k WHERE reason IS NOT NULL"
)
